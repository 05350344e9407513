SELECT * FROM parsed WHERE cents IS NOT NULL

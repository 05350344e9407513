SELECT * FROM parsed WHERE observed_at IS NOT NULL

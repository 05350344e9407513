SELECT * FROM stored_keys WHERE n_rows > 1

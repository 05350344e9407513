SELECT * FROM stored_keys

SELECT row_number() OVER (ORDER BY first_id) AS id, * EXCLUDE (first_id, last_id)
FROM snapshot_updates

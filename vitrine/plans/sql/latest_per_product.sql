SELECT * FROM snapshot_updates

SELECT * FROM refreshed_snapshot

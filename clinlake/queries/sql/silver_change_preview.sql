SELECT * FROM key_changes WHERE source_hash IS NOT NULL OR current_rows > 0

"""Data quality checks that profile tables and explain dropped, duplicated or misparsed records."""

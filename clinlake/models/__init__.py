"""Models that are trained on the tables, persisted, and loaded for inference."""

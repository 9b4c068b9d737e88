"""Data sources and sinks: landing folders, lakehouse tables, the catalog and scratch space."""

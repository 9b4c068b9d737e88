"""Structured Streaming jobs.

Each job takes streaming DataFrames and a lakehouse and returns a writer that checkpoints to that
lakehouse. The caller sets the trigger and starts the query.
"""

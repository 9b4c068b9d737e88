"""Transformations for each layer and the jobs that write their results."""

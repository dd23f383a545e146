"""Batch jobs that connect operators to storage and report their results."""

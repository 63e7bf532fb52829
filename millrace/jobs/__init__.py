"""Batch jobs that update stored tables or write files. All locations are passed as arguments."""

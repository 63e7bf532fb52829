"""Structured Streaming jobs that incrementally update stored tables.

Each job stores its tables and checkpoint under one ``location`` and resumes from the checkpoint
when restarted with the same location. No job uses a watermark, as late data must not be dropped.
"""

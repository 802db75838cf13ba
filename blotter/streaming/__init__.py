"""Structured Streaming jobs that incrementally update stored tables.

No job drops late data, and each resumes after a restart without losing or duplicating input. A job
can run continuously; its query function processes a dataset's available input and returns the result.
"""

"""Structured Streaming jobs that incrementally update stored tables.

Each job processes the available data and returns the stored table. Rerun with the same
``output``, it resumes from its checkpoint. With ``poll_seconds`` it keeps running instead,
polling for new files at that interval until its query is stopped.
"""

"""Structured Streaming jobs.

Each job takes a streaming DataFrame and an output directory and returns the started query. The directory holds the
job's tables and its checkpoint, so restarting the job with the same directory resumes where it stopped.
"""

"""Structured Streaming jobs.

Each ``start_*`` function takes streams, static tables and an output folder, and returns the running
query. The checkpoint is stored in that folder, so restarting with the same folder resumes the query
without data loss or duplicates. ``every`` is the trigger interval, such as ``"1 minute"``; if it is
omitted, the query processes all available data and stops.
"""

"""Structured Streaming jobs.

Each job has two entry points. A class or ``start_*`` function takes streaming DataFrames from any
source and returns a running query. A ``stream_*`` function takes a session and ``data_dir`` like a
batch job, replays the stored tables through that same query, and returns the final result.
"""

"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and returns the running query. The matching
``stream_*(spark, data_dir)`` function runs that query over the currently available input and returns the result.
"""

"""Structured Streaming jobs that incrementally update stored tables as exports and uploads arrive.

Each job stores its checkpoint and tables in one folder. Each `run` processes the data that has
arrived since the previous run and then returns, so it can be called from a scheduler. Processing
is exactly-once: after an interruption at any point, the next run neither loses nor duplicates data.
"""

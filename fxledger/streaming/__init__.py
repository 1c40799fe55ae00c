"""Structured Streaming jobs that update warehouse tables as Parquet files arrive in an inbox folder.

Late data is always accepted, so no watermarks are used. Every ``watch_`` function returns the running
query, which processes all available files and stops, or keeps polling if an ``interval`` is given.
"""

"""Data sources and sinks: CSV feeds, Parquet archives, lake tables and scratch storage."""

"""I/O for raw CSV feeds, Parquet tables, exports and the shared scratch directory."""

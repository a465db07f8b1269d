"""Data sources and sinks: the landing directory, Parquet tables, snapshots and scratch space."""

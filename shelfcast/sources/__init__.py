"""Data I/O: declared schemas, Parquet and CSV tables, reports and scratch storage."""

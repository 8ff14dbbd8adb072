"""Data I/O: declared schemas, Parquet and CSV directories, and incrementally updated tables."""

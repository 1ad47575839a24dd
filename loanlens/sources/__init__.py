"""Readers: the parquet snapshot tables, zipped CSV deliveries and CSV lines."""

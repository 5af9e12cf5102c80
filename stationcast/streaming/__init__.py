"""Restart-safe streaming jobs that keep plain Parquet tables up to date."""

"""I/O for Parquet tables, station CSV files and source archives."""

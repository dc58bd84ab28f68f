"""Data sources: Parquet tables, CSV files, JSON record arrays and web services."""

"""Data sinks: catalog tables, CSV batch files and relational databases."""

"""Data quality: declarative checks, upload validation and cross-table reconciliation."""

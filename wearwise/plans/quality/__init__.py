"""Data quality reports for loaded source rows."""

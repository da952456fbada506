"""Data quality reports on the raw tables, run before cleaning masks any issues."""

"""Readers and writers: CSV, Parquet datasets, catalog schemas, databases, versioned tables."""

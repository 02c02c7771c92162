"""Storage for Parquet tables, CSV exports and scratch data on any Hadoop file system."""

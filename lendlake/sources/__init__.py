"""Readers and writers for Parquet extracts, the stored warehouse, CSV files, JDBC and the Spark catalog."""

"""Readers and writers for quote providers, the CSV lake, the Parquet warehouse and the catalog."""

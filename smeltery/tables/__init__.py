"""Versioned Parquet tables, table maintenance and the data lake layout."""

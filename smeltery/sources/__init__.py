"""Source readers for CSV files, raw text lines, the Parquet archive and in-memory rows."""

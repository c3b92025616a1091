"""Source readers. Each parses raw files or a Parquet table of raw records, and never fails on a malformed record."""

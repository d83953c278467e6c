"""Where results go: search indices (bulk HTTP or a file store) and Parquet files."""

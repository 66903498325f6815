"""The twelve operational tables, read from Parquet, a database or a snapshot."""

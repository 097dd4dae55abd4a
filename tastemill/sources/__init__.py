"""Readers and writers: CSV drops, archived CSV text, the Parquet warehouse and JDBC databases."""

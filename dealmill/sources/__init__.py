"""Readers and writers: Parquet, JDBC, warehouse queries, JSON and the stored tables."""

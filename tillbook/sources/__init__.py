"""Readers and writers for Parquet, CSV backups, JDBC, dated snapshots and stored tables."""

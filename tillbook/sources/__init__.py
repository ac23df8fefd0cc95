"""Readers and writers: Parquet tables, CSV files, storage folders and the warehouse."""

"""Readers and writers for CSV landing files, relational databases, Parquet tables and the catalog."""

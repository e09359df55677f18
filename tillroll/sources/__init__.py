"""Readers and writers for export lines, text files, Parquet tables and the warehouse."""

"""Readers and writers: Parquet tables, stored tables, the catalog, databases and text files."""

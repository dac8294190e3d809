"""Readers and writers: CSV feeds, news pages, Parquet tables and the warehouse."""

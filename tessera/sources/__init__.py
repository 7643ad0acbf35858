"""Readers and writers: Parquet tables, text files, JSON records and
documents, keyed tables with upsert, and the stream offset store."""

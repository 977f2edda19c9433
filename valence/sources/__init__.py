"""Readers and writers: Parquet tables and file streams, word lists, corpus
files, and broker records (Parquet folders offline, Kafka with a connector)."""

"""Readers and writers: raw feeds, exchange files and day-partitioned tables."""

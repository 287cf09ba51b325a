"""Inputs: Parquet tables, file and message-bus streams, JDBC."""

from sitepulse.sources.tables import read_table, stream_table

__all__ = ["read_table", "stream_table"]

"""Readers and writers: topic records (Kafka or landed files), Parquet tables and the CSV ledger."""

from tickwise.sources.tables import load_table, preview_files, read_table, write_table

__all__ = [
    "load_table",
    "preview_files",
    "read_table",
    "write_table",
]

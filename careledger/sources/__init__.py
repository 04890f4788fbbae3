"""Readers and writers of stored tables and raw files."""

from careledger.sources.tables import SCHEMAS, Tables, read_table, table_path, write_table

__all__ = ["SCHEMAS", "Tables", "read_table", "table_path", "write_table"]

"""Readers and writers for the input tables and exchange files."""

from corpusmill.sources.tables import CLAIM_COLUMNS, SCHEMAS, read_table, table_path

__all__ = ["CLAIM_COLUMNS", "SCHEMAS", "read_table", "table_path"]

"""Typed readers for the ledger tables."""

from ledgerspark.sources.tables import TABLE_SCHEMAS, LedgerTables, read_table

__all__ = ["TABLE_SCHEMAS", "LedgerTables", "read_table"]

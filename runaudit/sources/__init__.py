"""Readers for the input tables and the versioned store of audit tables."""

from runaudit.sources.tables import InputTables, typed_table
from runaudit.sources.store import TableStore

__all__ = ["InputTables", "TableStore", "typed_table"]

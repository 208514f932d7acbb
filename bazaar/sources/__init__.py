"""Sources and sinks: typed store tables, snapshots and load checks."""

from bazaar.sources.tables import SCHEMAS, StoreTables, read_table, requests

__all__ = ["SCHEMAS", "StoreTables", "read_table", "requests"]

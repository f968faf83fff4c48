"""Sources: declared store schemas, table loading, JDBC and ingest."""

from marquee.sources.store import SCHEMAS, TABLES, StoreTables, read_table

__all__ = ["SCHEMAS", "TABLES", "StoreTables", "read_table"]

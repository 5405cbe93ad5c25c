"""Sources and sinks: raw table readers and catalog publishing."""

from storeops.sources.tables import (
    StoreTables,
    catalog_tables,
    create_store_tables,
    load_tables,
    read_table,
    table_path,
)

__all__ = [
    "StoreTables",
    "catalog_tables",
    "create_store_tables",
    "load_tables",
    "read_table",
    "table_path",
]

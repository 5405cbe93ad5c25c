"""Build small store tables from Python rows for hand-checked cases."""

from __future__ import annotations

from storeops.schemas import SCHEMAS
from storeops.sources.tables import StoreTables


def tables(spark, **rows) -> StoreTables:
    """A table bundle where each given table holds the given rows (tuples or dicts) and the rest are empty."""
    frames = {}
    for name, schema in SCHEMAS.items():
        data = rows.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) if isinstance(r, dict) else tuple(r) for r in data]
        frames[name] = spark.createDataFrame(data, schema)
    return StoreTables(**frames)


MENU_COLS = ("item_id", "sku", "item_name", "item_cat", "item_size", "item_price")
LINE_COLS = ("row_id", "order_id", "created_at", "item_id", "quantity", "cust_name", "in_or_out")


def line(row_id, order_id, created_at, item_id, quantity=1, cust_name=None, in_or_out="in"):
    return dict(zip(LINE_COLS, (row_id, order_id, created_at, item_id, quantity, cust_name, in_or_out)))

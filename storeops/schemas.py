"""Declared schemas of the nine raw store tables, and their declared constraints as data.

The raw exports keep sale times and log dates as text; cleaning turns them into typed
values (see :mod:`storeops.operators.cleaning`).  The constraints are the ones the
source schema declares.  Raw rows may break them: :func:`storeops.plans.quality.validate_store_tables`
counts the breaks, it never drops rows.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


INGREDIENTS = _struct(
    ("ing_id", StringType()),
    ("ing_name", StringType()),
    ("ing_weight", IntegerType()),
    ("ing_meas", StringType()),
    ("ing_price", DecimalType(10, 2)),
)

INVENTORY = _struct(
    ("inv_id", StringType()),
    ("ing_id", StringType()),
    ("quantity", IntegerType()),
)

MENU_ITEMS = _struct(
    ("item_id", StringType()),
    ("sku", StringType()),
    ("item_name", StringType()),
    ("item_cat", StringType()),
    ("item_size", StringType()),
    ("item_price", DecimalType(5, 2)),
)

ORDER_LINES = _struct(
    ("row_id", LongType()),
    ("order_id", StringType()),
    ("created_at", StringType()),
    ("item_id", StringType()),
    ("quantity", IntegerType()),
    ("cust_name", StringType()),
    ("in_or_out", StringType()),
)

RECIPE = _struct(
    ("row_id", LongType()),
    ("recipe_id", StringType()),
    ("ing_id", StringType()),
    ("quantity", IntegerType()),
)

ROTA = _struct(
    ("row_id", LongType()),
    ("rota_id", StringType()),
    ("date", DateType()),
    ("shift_id", StringType()),
    ("staff_id", StringType()),
)

SHIFT = _struct(
    ("shift_id", StringType()),
    ("day_of_week", StringType()),
    ("start_time", StringType()),
    ("end_time", StringType()),
)

STAFF = _struct(
    ("staff_id", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("position", StringType()),
    ("sal_per_hour", DecimalType(10, 2)),
)

SHIFT_LOG = _struct(
    ("row_id", LongType()),
    ("rota_id", StringType()),
    ("date", StringType()),
    ("shift_id", StringType()),
    ("staff_id", StringType()),
)

#: Prices as entered in the back office; the source schema declares no constraints for them.
PRICE_CHANGES = _struct(
    ("change_id", LongType()),
    ("item_id", StringType()),
    ("valid_from", DateType()),
    ("new_price", DecimalType(5, 2)),
)

#: Table name -> declared raw schema, in the order the source schema defines them.
SCHEMAS: dict[str, StructType] = {
    "ingredients": INGREDIENTS,
    "inventory": INVENTORY,
    "menu_items": MENU_ITEMS,
    "order_lines": ORDER_LINES,
    "recipe": RECIPE,
    "rota": ROTA,
    "shift": SHIFT,
    "staff": STAFF,
    "shift_log": SHIFT_LOG,
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Declared constraints of the source schema, one entry per table:
#   key: the primary-key column; not_null: declared NOT NULL columns;
#   checks: declared CHECK ranges as (column, operator, bound);
#   max_length: declared maximum text length per column.
DECLARED: dict[str, dict] = {
    "ingredients": {
        "key": "ing_id",
        "not_null": ["ing_name", "ing_weight"],
        "checks": [],
        "max_length": {"ing_id": 10, "ing_name": 100, "ing_meas": 16},
    },
    "inventory": {
        "key": "inv_id",
        "not_null": ["ing_id", "quantity"],
        "checks": [("quantity", ">=", 0)],
        "max_length": {"inv_id": 10, "ing_id": 10},
    },
    "menu_items": {
        "key": "item_id",
        "not_null": ["sku", "item_name", "item_cat", "item_size", "item_price"],
        "checks": [("item_price", ">=", 0)],
        "max_length": {"item_id": 10, "sku": 20, "item_name": 50, "item_cat": 30, "item_size": 10},
    },
    "order_lines": {
        "key": "row_id",
        "not_null": ["quantity"],
        "checks": [("quantity", ">", 0)],
        "max_length": {"item_id": 10, "cust_name": 50},
    },
    "recipe": {
        "key": "row_id",
        "not_null": ["recipe_id", "ing_id", "quantity"],
        "checks": [("quantity", ">", 0)],
        "max_length": {"recipe_id": 20, "ing_id": 20},
    },
    "rota": {
        "key": "row_id",
        "not_null": [],
        "checks": [],
        "max_length": {"rota_id": 10, "shift_id": 10, "staff_id": 10},
    },
    "shift": {
        "key": "shift_id",
        "not_null": [],
        "checks": [],
        "max_length": {"shift_id": 10, "day_of_week": 10},
    },
    "staff": {
        "key": "staff_id",
        "not_null": [],
        "checks": [],
        "max_length": {"staff_id": 10, "first_name": 50, "last_name": 50, "position": 50},
    },
    "shift_log": {
        "key": "row_id",
        "not_null": [],
        "checks": [],
        "max_length": {"rota_id": 10, "date": 10, "shift_id": 10, "staff_id": 10},
    },
}

"""Priced lines: order lines joined to the menu, the input of every revenue report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeops.operators.cleaning import clean_order_lines


def priced_lines(order_lines: DataFrame, menu_items: DataFrame, *columns: str) -> DataFrame:
    """Clean order lines paired with every menu row of the same ``item_id`` (exact text).

    Lines whose item is not on the menu drop out (an inner join); an id listed twice
    on the menu pairs twice.  ``revenue = quantity * item_price`` stays an exact
    decimal, so voids (0) and refunds (negative) count as they are.  ``columns`` are
    further columns of the menu to add.

    The menu is a small dimension: Spark's size-checked broadcast threshold (and
    adaptive execution at run time) turns this into a broadcast hash join, so the
    skew of a hot item never reaches a shuffle.  A large menu falls back to a
    sort-merge join, where adaptive skew handling splits hot items.
    """
    lines = clean_order_lines(order_lines)
    menu = menu_items.select("item_id", "sku", "item_name", "item_cat", "item_size", "item_price", *columns)
    return lines.join(menu, "item_id").withColumn(
        "revenue", (F.col("quantity") * F.col("item_price")).cast("decimal(16,2)")
    )


def menu_price_per_item(menu_items: DataFrame) -> DataFrame:
    """Per ``item_id``: the sum of the prices of its menu rows and how many rows it has.

    A line is priced once per menu row of its id, so its revenue is
    ``quantity * price_total``; this compact form lets a left join keep every line
    exactly once while still pricing it like the inner join does.
    """
    return menu_items.groupBy("item_id").agg(
        F.sum("item_price").alias("price_total"),
        F.count(F.lit(1)).alias("menu_rows"),
    )


# Reference SQL (DuckDB): priced lines as a CTE over the ``lines`` CTE of the cleaning module.
PRICED_LINES_CTE = """priced AS (
  SELECT l.row_id, l.order_id, l.created_at, l.item_id, l.quantity, l.cust_name, l.in_or_out,
         m.sku, m.item_name, m.item_cat, m.item_size, m.item_price,
         CAST(l.quantity * m.item_price AS DECIMAL(16,2)) AS revenue
  FROM lines l JOIN menu_items m ON l.item_id = m.item_id)"""

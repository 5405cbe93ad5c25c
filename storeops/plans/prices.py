"""Prices over time: the dated price table, revenue at the price of the day, and what price changes did.

The back office enters a price with the first day it holds, sometimes long afterwards,
twice, or for a date to come.  The dated table settles those entries once; reports then
price each sale by its own date, so a later change of the menu leaves past revenue alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeops.functions.dates import month_start
from storeops.operators.cleaning import CLEAN_LINES_CTE, clean_order_lines


def item_price_history(price_changes: DataFrame) -> DataFrame:
    """The periods in which each item had one price, without gaps or overlaps.

    Of entries for the same item and day the last one entered counts.  ``valid_to`` is
    NULL for the price that holds until further notice, ``price_change`` for an item's first.
    """
    complete = F.col("item_id").isNotNull() & F.col("valid_from").isNotNull() & F.col("new_price").isNotNull()
    entries = price_changes.where(complete).groupBy("item_id", "valid_from").agg(
        F.max_by("new_price", "change_id").alias("price")
    )
    by_item = Window.partitionBy("item_id").orderBy("valid_from")
    previous = F.lag("price").over(by_item).alias("previous")
    changes = entries.select("*", previous).where(F.col("previous").isNull() | (F.col("previous") != F.col("price")))
    return changes.select(
        "item_id",
        "valid_from",
        F.date_sub(F.lead("valid_from").over(by_item), 1).alias("valid_to"),
        "price",
        (F.col("price") - F.col("previous")).cast("decimal(6,2)").alias("price_change"),
    )


def _daily_item_sales(order_lines: DataFrame) -> DataFrame:
    """Lines and units per (sale date, item): at most days x items, whatever the line volume."""
    return (
        clean_order_lines(order_lines)
        .where(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("sale_date"), "item_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    )


def _at_price_of_day(daily: DataFrame, history: DataFrame) -> DataFrame:
    """``daily`` with the ``price`` that held on its sale date, NULL where there was none."""
    held = history.select(F.col("item_id").alias("priced_id"), "valid_from", "valid_to", "price")
    # The null-safe key keeps the daily aggregate the same for readers that need lines without an item.
    valid = (
        F.col("item_id").eqNullSafe(F.col("priced_id"))
        & (F.col("sale_date") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("sale_date") <= F.col("valid_to")))
    )
    return daily.join(held, valid, "left").drop("priced_id", "valid_from", "valid_to")


def revenue_at_sale_price(order_lines: DataFrame, price_changes: DataFrame) -> DataFrame:
    """Lines, units and revenue per month and item, each sale at the price of its day.

    Lines without a valid price count as ``unpriced_lines`` and add units but no revenue.
    """
    daily = _daily_item_sales(order_lines).where(F.col("item_id").isNotNull())
    unpriced = F.when(F.col("price").isNull(), F.col("lines")).otherwise(0)
    return (
        _at_price_of_day(daily, item_price_history(price_changes))
        .groupBy(month_start("sale_date").alias("month_start"), "item_id")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(unpriced).alias("unpriced_lines"),
            F.sum("units").alias("units"),
            F.coalesce(F.sum(F.col("units") * F.col("price")), F.lit(0)).cast("decimal(26,2)").alias("revenue"),
        )
    )


def price_change_impact(order_lines: DataFrame, price_changes: DataFrame, window_days: int = 28) -> DataFrame:
    """Units and revenue of the item in the ``window_days`` before and from each price change.

    Only changes with both windows inside the days of sale count.  ``relative_change`` is
    the item's growth in units over that of the whole store, NULL where a divisor is 0.
    Each change is spread over the days of its windows, so it meets the daily sales by
    equal keys; the lines themselves are aggregated once.
    """
    history = item_price_history(price_changes)
    daily = _daily_item_sales(order_lines)
    item_days = _at_price_of_day(daily, history).select(
        F.col("sale_date").alias("day"),
        F.col("item_id").alias("sold_id"),
        "units",
        (F.col("units") * F.col("price")).alias("revenue"),
    )
    store_days = daily.groupBy("sale_date").agg(F.sum("units").alias("store_units"))
    bounds = store_days.agg(F.min("sale_date").alias("first_day"), F.max("sale_date").alias("last_day"))
    first, last = F.date_sub("valid_from", window_days), F.date_add("valid_from", window_days - 1)
    changes = (
        history.where(F.col("price_change").isNotNull())
        .join(F.broadcast(bounds), (first >= F.col("first_day")) & (last <= F.col("last_day")))
        .select("item_id", "valid_from", "price", "price_change", F.explode(F.sequence(first, last)).alias("sale_date"))
    )
    before = F.col("sale_date") < F.col("valid_from")

    def total(column: str, side: Column) -> Column:
        return F.coalesce(F.sum(F.when(side, F.col(column))), F.lit(0))

    compared = (
        changes.join(store_days, "sale_date", "left")
        .join(item_days, (F.col("sale_date") == F.col("day")) & F.col("item_id").eqNullSafe(F.col("sold_id")), "left")
        .groupBy("item_id", "valid_from", "price", "price_change")
        .agg(
            total("units", before).alias("units_before"),
            total("units", ~before).alias("units_after"),
            total("revenue", before).cast("decimal(26,2)").alias("revenue_before"),
            total("revenue", ~before).cast("decimal(26,2)").alias("revenue_after"),
            total("store_units", before).alias("store_before"),
            total("store_units", ~before).alias("store_after"),
        )
    )
    growth = F.try_divide(F.col("units_after").cast("double"), F.col("units_before").cast("double"))
    store_growth = F.try_divide(F.col("store_after").cast("double"), F.col("store_before").cast("double"))
    return compared.withColumn("relative_change", F.try_divide(growth, store_growth) - 1).drop("store_before", "store_after")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each report returns; tests compare.
# ---------------------------------------------------------------------------
PRICE_HISTORY_CTE = """entries AS (
  SELECT item_id, valid_from, arg_max(new_price, change_id) AS price FROM price_changes
  WHERE item_id IS NOT NULL AND valid_from IS NOT NULL AND new_price IS NOT NULL GROUP BY ALL),
marked AS (SELECT *, lag(price) OVER (PARTITION BY item_id ORDER BY valid_from) AS previous FROM entries),
history AS (
  SELECT item_id, valid_from,
    CAST(lead(valid_from) OVER (PARTITION BY item_id ORDER BY valid_from) - 1 AS DATE) AS valid_to,
    price, price - previous AS price_change
  FROM marked WHERE previous IS DISTINCT FROM price)"""

_SOLD_CTE = """sold AS (
  SELECT l.item_id, l.quantity, CAST(l.created_at AS DATE) AS sale_date, h.price
  FROM lines l LEFT JOIN history h ON l.item_id = h.item_id
    AND CAST(l.created_at AS DATE) BETWEEN h.valid_from AND coalesce(h.valid_to, DATE '9999-12-31')
  WHERE l.created_at IS NOT NULL)"""

ITEM_PRICE_HISTORY_SQL = f"WITH {PRICE_HISTORY_CTE} SELECT * FROM history"

REVENUE_AT_SALE_PRICE_SQL = f"""WITH {CLEAN_LINES_CTE}, {PRICE_HISTORY_CTE}, {_SOLD_CTE}
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month_start, item_id, count(*) AS lines,
  count(*) FILTER (WHERE price IS NULL) AS unpriced_lines, CAST(sum(quantity) AS BIGINT) AS units,
  CAST(coalesce(sum(quantity * price), 0) AS DECIMAL(26,2)) AS revenue
FROM sold WHERE item_id IS NOT NULL GROUP BY 1, 2"""

PRICE_CHANGE_IMPACT_SQL = f"""WITH {CLEAN_LINES_CTE}, {PRICE_HISTORY_CTE}, {_SOLD_CTE},
changes AS (
  SELECT * FROM history WHERE price_change IS NOT NULL
    AND valid_from - 28 >= (SELECT min(sale_date) FROM sold) AND valid_from + 27 <= (SELECT max(sale_date) FROM sold)),
sums AS (
  SELECT c.item_id, c.valid_from, c.price, c.price_change,
    coalesce(sum(s.quantity) FILTER (WHERE s.item_id = c.item_id AND s.sale_date < c.valid_from), 0) AS ub,
    coalesce(sum(s.quantity) FILTER (WHERE s.item_id = c.item_id AND s.sale_date >= c.valid_from), 0) AS ua,
    coalesce(sum(s.quantity * s.price) FILTER (WHERE s.item_id = c.item_id AND s.sale_date < c.valid_from), 0) AS rb,
    coalesce(sum(s.quantity * s.price) FILTER (WHERE s.item_id = c.item_id AND s.sale_date >= c.valid_from), 0) AS ra,
    coalesce(sum(s.quantity) FILTER (WHERE s.sale_date < c.valid_from), 0) AS sb,
    coalesce(sum(s.quantity) FILTER (WHERE s.sale_date >= c.valid_from), 0) AS sa
  FROM changes c LEFT JOIN sold s ON s.sale_date BETWEEN c.valid_from - 28 AND c.valid_from + 27 GROUP BY ALL)
SELECT item_id, valid_from, price, price_change, CAST(ub AS BIGINT) AS units_before, CAST(ua AS BIGINT) AS units_after,
  CAST(rb AS DECIMAL(26,2)) AS revenue_before, CAST(ra AS DECIMAL(26,2)) AS revenue_after,
  CASE WHEN ub <> 0 AND sb <> 0 AND sa <> 0
       THEN (CAST(ua AS DOUBLE) / ub) / (CAST(sa AS DOUBLE) / sb) - 1 END AS relative_change
FROM sums"""

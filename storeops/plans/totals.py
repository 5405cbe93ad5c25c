"""Management totals at every level of the product range and the calendar in one table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeops.functions.dates import month_start, year_start
from storeops.operators.cleaning import CLEAN_LINES_CTE, gather_orders
from storeops.operators.pricing import PRICED_LINES_CTE, priced_lines
from storeops.sources.tables import StoreTables

PRODUCT_LEVELS = ("all", "category", "item", "size")
PERIOD_LEVELS = ("all", "year", "month", "day")
PRODUCT = ("item_cat", "item_name", "item_size")


def _numbered(menu_items: DataFrame) -> DataFrame:
    """The menu with ``places``: the number of each row's place at every product level, in the levels' order."""
    numbers = [F.lit(0).cast("long")]
    for known in range(1, len(PRODUCT_LEVELS)):
        rank = F.dense_rank().over(Window.orderBy(*PRODUCT[:known])).cast("long")
        numbers.append(rank * len(PRODUCT_LEVELS) + known)  # no number is given at two levels
    return menu_items.withColumn("places", F.array(*numbers))


def _periods(day: Column) -> list[Column]:
    """The periods that hold ``day``, one per period level."""
    starts = (F.lit(None).cast("date"), year_start(day), month_start(day), day)
    return [F.struct(F.lit(p).alias("period_level"), s.alias("period_start")) for p, s in zip(PERIOD_LEVELS, starts)]


def sales_totals_all_levels(t: StoreTables) -> DataFrame:
    """Units, revenue and distinct orders for all 16 pairs of a product and a period level.

    Lines are first summed per size and day, the finest level, which bounds the rows by menu and
    calendar; coarser levels add those sums up.  Orders don't add up over products, as one may
    hold several items: each order lists the places of the menu that it touches, as numbers.
    Over periods they do add up if all lines of the order are of one day; only other orders
    list their periods at every level.
    """
    menu = _numbered(t.menu_items)
    names = menu.select(F.posexplode("places").alias("known", "place"), *PRODUCT).select(
        "place",
        F.element_at(F.array(*map(F.lit, PRODUCT_LEVELS)), F.col("known") + 1).alias("product_level"),
        *[F.when(F.col("known") > depth, F.col(c)).alias(c) for depth, c in enumerate(PRODUCT)],
    ).distinct()
    sales = priced_lines(t.order_lines, menu, "places").where(F.col("created_at").isNotNull()).select(
        "order_id", "places", F.to_date("created_at").alias("day"), "quantity", "revenue")
    sums = (
        sales.groupBy("places", "day").agg(F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"))
        .select(F.explode("places").alias("place"), "day", "units", "revenue")
        .select("place", F.explode(F.array(*_periods(F.col("day")))).alias("period"), "units", "revenue", F.lit(0).alias("orders"))
    )

    touched = gather_orders(sales.where(F.col("order_id").isNotNull()).select("order_id", "places", "day"), t.order_lines)
    leaves = F.collect_set(F.struct("places", "day")).alias("leaves")
    touched = touched.groupBy("order_id").agg(F.min("day").alias("day"), F.max("day").alias("last"), leaves)
    # Orders of one day are counted by day first: their period is still null.
    no_period = F.lit(None).cast("struct<period_level: string, period_start: date>")
    one_day = F.transform(
        F.array_distinct(F.flatten("leaves.places")), lambda p: F.struct(p.alias("place"), no_period.alias("period"), F.col("day").alias("day")))
    more_days = F.array_distinct(F.flatten(F.transform("leaves", lambda leaf: F.flatten(F.transform(leaf.places, lambda p: F.array(*[
        F.struct(p.alias("place"), period.alias("period"), F.lit(None).cast("date").alias("day")) for period in _periods(leaf.day)]))))))
    orders = (
        touched.select(F.explode(F.when(F.col("day") == F.col("last"), one_day).otherwise(more_days)).alias("at"))
        .groupBy("at.place", "at.period", "at.day")
        .agg(F.count(F.lit(1)).alias("orders"))
        .select("place", F.explode(F.when(F.col("period").isNull(), F.array(*_periods(F.col("day")))).otherwise(F.array("period"))).alias("period"), "orders")
    )
    totals = sums.unionByName(orders, allowMissingColumns=True).groupBy("place", "period").agg(
        F.sum("units").alias("units"), F.sum("revenue").cast("decimal(26,2)").alias("revenue"), F.sum("orders").alias("orders")
    )
    return totals.join(names, "place").select("product_level", *PRODUCT, "period.*", "units", "revenue", "orders")


SALES_TOTALS_ALL_LEVELS_SQL = f"""WITH {CLEAN_LINES_CTE}, {PRICED_LINES_CTE},
s AS (SELECT *, CAST(created_at AS DATE) AS d, CAST(date_trunc('month', created_at) AS DATE) AS m,
        CAST(date_trunc('year', created_at) AS DATE) AS y FROM priced WHERE created_at IS NOT NULL)
SELECT CASE WHEN grouping(item_size) = 0 THEN 'size' WHEN grouping(item_name) = 0 THEN 'item'
            WHEN grouping(item_cat) = 0 THEN 'category' ELSE 'all' END AS product_level, item_cat, item_name, item_size,
  CASE WHEN grouping(d) = 0 THEN 'day' WHEN grouping(m) = 0 THEN 'month' WHEN grouping(y) = 0 THEN 'year' ELSE 'all' END AS period_level,
  CASE WHEN grouping(d) = 0 THEN d WHEN grouping(m) = 0 THEN m WHEN grouping(y) = 0 THEN y END AS period_start,
  CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(26,2)) AS revenue, count(DISTINCT order_id) AS orders
FROM s GROUP BY ROLLUP (item_cat, item_name, item_size), ROLLUP (y, m, d) HAVING count(*) > 0"""

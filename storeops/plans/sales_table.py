"""The wide sales table: one row per accepted till line, with everything reports ask about a sale.

All that is looked up is small and unique per key before it meets the lines, so no match
loses or doubles a line, and the only shuffle of the lines is the one that removes copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeops.functions.dates import second_of_day
from storeops.operators.cleaning import CLEAN_LINES_CTE, CLEAN_SHIFTS_CTE, clean_order_lines, clean_shift_templates, drop_copies
from storeops.plans.menu import RECIPE_COSTS_CTE, item_unit_costs
from storeops.plans.prices import PRICE_HISTORY_CTE, item_price_history
from storeops.plans.quality import classify_order_lines
from storeops.sources.tables import StoreTables, save_table


def staff_on_duty(rota: DataFrame, shift: DataFrame) -> DataFrame:
    """How many different people are on duty, per ``date`` and stretch ``from_sec`` to ``to_sec``.

    The stretches of a day do not overlap, both ends belong to them, and only those with
    somebody on duty are listed.  Overnight shifts cover no second of their date.
    """
    times = clean_shift_templates(shift).where(F.col("start_sec") <= F.col("end_sec")).select("shift_id", "start_sec", "end_sec")
    known = F.col("date").isNotNull() & F.col("staff_id").isNotNull()
    duties = rota.where(known).join(times, "shift_id").select("date", "staff_id", "start_sec", "end_sec").distinct()
    edges = duties.select("date", F.explode(F.array("start_sec", F.col("end_sec") + 1)).alias("from_sec")).distinct()
    following = F.lead("from_sec").over(Window.partitionBy("date").orderBy("from_sec"))
    stretches = edges.select("date", "from_sec", (following - 1).alias("to_sec"))
    covers = F.col("from_sec").between(F.col("start_sec"), F.col("end_sec"))
    return (
        stretches.join(duties, "date")
        .where(covers)
        .groupBy("date", "from_sec", "to_sec")
        .agg(F.countDistinct("staff_id").alias("on_duty"))
    )


def sales_rows(t: StoreTables, price_changes: DataFrame) -> DataFrame:
    """The accepted lines, one per ``row_id``, with item, price of the day, cost and staff on duty.

    Of several menu rows of an item the first by price, name, category and size counts.
    What has no match is NULL, and so is what is computed from it; ``on_duty`` is 0 when
    nobody was there.
    """
    accepted = classify_order_lines(t.order_lines).where(F.col("rejection").isNull())
    lines = drop_copies(clean_order_lines(accepted))
    first = F.min(F.struct("item_price", "item_name", "item_cat", "item_size")).alias("menu")
    items = (
        t.menu_items.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(first)
        .join(item_unit_costs(t), "item_id", "left")
        .select("item_id", "menu.item_name", "menu.item_cat", "menu.item_size", "unit_cost")
    )
    held = item_price_history(price_changes).select(F.col("item_id").alias("priced_id"), "valid_from", "valid_to", "price")
    duty = staff_on_duty(t.rota, t.shift)
    sale_date = F.to_date("created_at")
    at_price = (
        (F.col("item_id") == F.col("priced_id"))
        & (sale_date >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (sale_date <= F.col("valid_to")))
    )
    at_time = (sale_date == F.col("date")) & second_of_day("created_at").between(F.col("from_sec"), F.col("to_sec"))
    return (
        lines.join(F.broadcast(items), "item_id", "left")
        .join(F.broadcast(held), at_price, "left")
        .join(F.broadcast(duty), at_time, "left")
        .select(
            *["row_id", "order_id", "created_at", "item_id", "quantity", "cust_name", "in_or_out"],
            *["item_name", "item_cat", "item_size", "price"],
            (F.col("quantity") * F.col("price")).cast("decimal(16,2)").alias("revenue"),
            (F.col("quantity") * F.col("unit_cost")).cast("decimal(31,4)").alias("ingredient_cost"),
            F.when(F.col("created_at").isNotNull(), F.coalesce("on_duty", F.lit(0))).cast("long").alias("on_duty"),
        )
    )


def build_sales_table(
    spark: SparkSession, t: StoreTables, price_changes: DataFrame, table: str, location: str | None = None
) -> DataFrame:
    """Write :func:`sales_rows` as catalog table ``table``, replacing it, and return the table.

    Each file is sorted by sale time, so a report on a period skips the rest of every file.
    ``location`` places the files as in :func:`storeops.sources.tables.save_table`.
    """
    save_table(sales_rows(t, price_changes).sortWithinPartitions("created_at"), table, location)
    return spark.table(table)


# Reference SQL (DuckDB dialect): the same table from plain joins and one count per line.
BUILD_SALES_TABLE_SQL = f"""WITH {CLEAN_LINES_CTE}, {CLEAN_SHIFTS_CTE}, {PRICE_HISTORY_CTE}, {RECIPE_COSTS_CTE},
accepted AS (SELECT DISTINCT * FROM lines
  WHERE quantity > 0 AND coalesce(length(item_id), 0) <= 10 AND coalesce(length(cust_name), 0) <= 50),
menu AS (SELECT DISTINCT ON (item_id) item_id, item_name, item_cat, item_size FROM menu_items
  ORDER BY item_id, item_price NULLS FIRST, item_name NULLS FIRST, item_cat NULLS FIRST, item_size NULLS FIRST),
costs AS (SELECT k.item_id, CAST(rc.cost4 / 10000 AS DECIMAL(20,4)) AS unit_cost
  FROM (SELECT item_id, min(sku) AS sku FROM menu_items GROUP BY 1) k JOIN rc ON rc.recipe_id = k.sku AND rc.complete),
duty AS (SELECT a.row_id, count(DISTINCT r.staff_id) AS on_duty
  FROM accepted a JOIN rota r ON CAST(a.created_at AS DATE) = r.date JOIN shifts h ON r.shift_id = h.shift_id
  WHERE hour(a.created_at) * 3600 + minute(a.created_at) * 60 + second(a.created_at) BETWEEN h.start_sec AND h.end_sec
  GROUP BY 1)
SELECT a.*, m.item_name, m.item_cat, m.item_size, p.price, CAST(a.quantity * p.price AS DECIMAL(16,2)) AS revenue,
  CAST(a.quantity * c.unit_cost AS DECIMAL(31,4)) AS ingredient_cost,
  CASE WHEN a.created_at IS NOT NULL THEN coalesce(d.on_duty, 0) END AS on_duty
FROM accepted a LEFT JOIN menu m ON a.item_id = m.item_id LEFT JOIN costs c ON a.item_id = c.item_id
LEFT JOIN duty d ON a.row_id = d.row_id
LEFT JOIN history p ON a.item_id = p.item_id
  AND CAST(a.created_at AS DATE) BETWEEN p.valid_from AND coalesce(p.valid_to, DATE '9999-12-31')"""

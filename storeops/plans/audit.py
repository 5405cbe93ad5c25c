"""Arrival audit of the till feed: which lines reached the store well behind others.

Rows arrive in ``row_id`` order.  A row's *high water* is the latest sale time among
all rows that arrived before it; a row more than an hour behind its high water came
from a till that was offline or a batch that was held back, and the spread of these
delays is what a streaming watermark must allow for.

A running maximum over the whole feed is a prefix scan.  Computed with one ordered
window it would run in a single task, so it is split by ``row_id`` blocks: each block's
maximum is computed in parallel, a small window over the block maxima (one row per
block) gives the high water entering each block, and a window within each block (at
most ``block_rows`` rows) finishes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeops.functions.dates import wall_clock_micros
from storeops.operators.cleaning import CLEAN_LINES_CTE, clean_order_lines
from storeops.sources.tables import StoreTables


def late_arrival_audit(t: StoreTables, max_delay_minutes: int = 60, block_rows: int = 1 << 20) -> DataFrame:
    """Rows whose sale time is more than ``max_delay_minutes`` before their high water."""
    lines = clean_order_lines(t.order_lines)
    block = F.floor(F.col("row_id") / block_rows).cast("long").alias("block")
    rows = (
        lines.groupBy("row_id")
        .agg(F.first("order_id").alias("order_id"), F.max("created_at").alias("sale_time"))
        .select("*", block)
    )
    # Repeated rows do not change a maximum, so this needs no shuffle of the lines.
    block_max = lines.groupBy(block).agg(F.max("created_at").alias("block_max"))
    entering = block_max.select(
        "block",
        F.max("block_max").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)).alias("before_block"),
    )
    within = Window.partitionBy("block").orderBy("row_id").rowsBetween(Window.unboundedPreceding, -1)
    scanned = rows.withColumn("inside", F.max("sale_time").over(within)).join(entering, "block")
    high_water = F.greatest("inside", "before_block")
    delay_us = wall_clock_micros("high_water") - wall_clock_micros("sale_time")
    return (
        scanned.withColumn("high_water", high_water)
        .where(F.col("sale_time").isNotNull() & (delay_us > max_delay_minutes * 60 * 1_000_000))
        .select(
            "row_id",
            "order_id",
            "sale_time",
            "high_water",
            F.floor(delay_us / 60_000_000).cast("long").alias("lateness_minutes"),
        )
    )


LATE_ARRIVAL_AUDIT_SQL = f"""WITH {CLEAN_LINES_CTE},
r AS (SELECT row_id, any_value(order_id) AS order_id, max(created_at) AS sale_time FROM lines GROUP BY row_id),
h AS (SELECT *, max(sale_time) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water FROM r)
SELECT row_id, order_id, sale_time, high_water,
  CAST(floor(epoch_us(high_water - sale_time) / 60000000) AS BIGINT) AS lateness_minutes
FROM h WHERE sale_time IS NOT NULL AND high_water - sale_time > INTERVAL 60 MINUTE"""

"""Live revenue per time window from the till stream.

Each micro-batch of newly ingested lines (see :mod:`storeops.streaming.ingest`, which
drops re-sent copies) is priced against the menu and reduced to partial sums per
window; partial sums add up, so the current figures are the sum of all committed
batches' partials per window.  A late line simply adds to its own window whenever it
arrives: no watermark drops it, and the state kept is the small per-batch partials,
not the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeops.operators.cleaning import CLEAN_LINES_CTE
from storeops.operators.pricing import menu_price_per_item
from storeops.streaming.ingest import BatchFolder, ingest_available

PARTIAL_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, lines bigint, units bigint, revenue decimal(26,2)"
PARTIAL_COLUMNS = ["window_start", "window_end", "lines", "units", "revenue"]


def window_partials(menu_items: DataFrame, duration: str, slide: str | None = None):
    """Sink function: new lines -> (window_start, window_end, lines, units, revenue) partial sums.

    Lines pair with every menu row of their id, as in the batch reports; the menu is
    folded to one row per id first (price total and row count) so each line joins once.
    """
    menu = menu_price_per_item(menu_items)

    def make(lines: DataFrame) -> DataFrame:
        priced = lines.where(F.col("created_at").isNotNull()).join(menu, "item_id")
        w = F.window("created_at", duration, slide) if slide else F.window("created_at", duration)
        return priced.groupBy(w.alias("w")).agg(
            F.sum("menu_rows").alias("lines"),
            F.sum(F.col("quantity") * F.col("menu_rows")).alias("units"),
            F.sum(F.col("quantity") * F.col("price_total")).cast("decimal(26,2)").alias("revenue"),
        ).select(
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            F.col("w.end").cast("timestamp_ntz").alias("window_end"),
            F.col("lines").cast("long"),
            F.col("units").cast("long"),
            "revenue",
        )

    return make


def window_revenue(spark: SparkSession, partials_root: str) -> DataFrame:
    """Current revenue per window: the sum of all committed batches' partial sums."""
    parts = BatchFolder(spark, partials_root).read(PARTIAL_COLUMNS)
    if parts is None:
        return spark.createDataFrame([], PARTIAL_SCHEMA)
    return parts.groupBy("window_start", "window_end").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.sum("revenue").cast("decimal(26,2)").alias("revenue")
    )


def revenue_stream(
    spark: SparkSession,
    source: str,
    menu_items: DataFrame,
    root: str,
    duration: str = "1 hour",
    slide: str | None = None,
) -> DataFrame:
    """Ingest every order-line file now under ``source`` and return revenue per window.

    ``root`` holds the line table, the partials and the stream checkpoint, so calling
    again with the same ``root`` resumes where the last run stopped.
    """
    lines_root, partials_root, checkpoint = f"{root}/lines", f"{root}/partials", f"{root}/checkpoint"
    ingest_available(spark, source, lines_root, checkpoint, [(partials_root, window_partials(menu_items, duration, slide))])
    return window_revenue(spark, partials_root)


def hourly_revenue_stream(spark: SparkSession, source: str, menu_items: DataFrame, root: str) -> DataFrame:
    """Revenue per tumbling clock hour from the till stream."""
    return revenue_stream(spark, source, menu_items, root, "1 hour")


def sliding_hour_revenue_stream(spark: SparkSession, source: str, menu_items: DataFrame, root: str) -> DataFrame:
    """Revenue over one-hour windows starting every 15 minutes from the till stream."""
    return revenue_stream(spark, source, menu_items, root, "1 hour", "15 minutes")


# Reference SQL (DuckDB): window revenue over the distinct typed lines, as the stream ends up.
_DISTINCT_PRICED = f"""WITH {CLEAN_LINES_CTE}, d AS (SELECT DISTINCT * FROM lines),
p AS (SELECT d.created_at, d.quantity, d.quantity * m.item_price AS revenue FROM d JOIN menu_items m ON d.item_id = m.item_id
      WHERE d.created_at IS NOT NULL)"""

HOURLY_REVENUE_STREAM_SQL = f"""{_DISTINCT_PRICED}
SELECT date_trunc('hour', created_at) AS window_start, date_trunc('hour', created_at) + INTERVAL 1 HOUR AS window_end,
  count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(26,2)) AS revenue
FROM p GROUP BY 1, 2"""

SLIDING_HOUR_REVENUE_STREAM_SQL = f"""{_DISTINCT_PRICED},
w AS (SELECT time_bucket(INTERVAL 15 MINUTE, created_at) - k * INTERVAL 15 MINUTE AS window_start, quantity, revenue
      FROM p, range(4) AS r(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
  CAST(sum(revenue) AS DECIMAL(26,2)) AS revenue FROM w GROUP BY 1, 2"""

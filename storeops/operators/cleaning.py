"""Typed views of the raw text columns: one output row per input row, nothing dropped.

Reports never parse text themselves; they all go through these three functions, so
every report agrees on what a sale time, a log date or a shift's seconds are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeops.functions.dates import clock_seconds, parse_log_date, parse_sale_time

#: Row ids per run of lines that is shuffled as one.
RUN_ROWS = 1 << 16
#: Lines per task where the lines of an order meet: few enough to be grouped in memory.
TASK_LINES = 1 << 20


def clean_order_lines(order_lines: DataFrame) -> DataFrame:
    """Raw order lines with ``created_at`` parsed to ``timestamp_ntz`` and ``in_or_out`` lower-cased.

    Unparseable sale times (null, empty, ``N/A``, zero dates, impossible dates,
    day-first text) become NULL.  ``T`` between date and time and 1-6 fraction
    digits are accepted; fractions are kept.  Sale times that are typed already stay as they are.
    """
    typed = dict(order_lines.dtypes)["created_at"] == "timestamp_ntz"
    return order_lines.select(
        "row_id",
        "order_id",
        "created_at" if typed else parse_sale_time("created_at").alias("created_at"),
        "item_id",
        "quantity",
        "cust_name",
        F.lower("in_or_out").alias("in_or_out"),
    )


def drop_copies(order_lines: DataFrame) -> DataFrame:
    """The lines with each ``row_id`` once.

    Lines are shuffled in runs of neighbouring ids: they are alike, so they take less room than
    scattered ones, in the shuffle and in files written from the result.
    """
    runs = order_lines.withColumn("run", F.floor(F.col("row_id") / RUN_ROWS)).repartition("run")
    return runs.dropDuplicates(["run", "row_id"]).drop("run")


def gather_orders(lines: DataFrame, order_lines: DataFrame) -> DataFrame:
    """``lines``, which stem from ``order_lines``, with those of an order in one partition.

    The number of partitions follows the number of order lines.  Sized by their compressed bytes,
    partitions of a large table hold more lines than fit into a task's memory.
    """
    least = order_lines.sparkSession.sparkContext.defaultParallelism
    return lines.repartition(max(least, -(-order_lines.count() // TASK_LINES)), "order_id")


def clean_shift_log(shift_log: DataFrame) -> DataFrame:
    """The worked-shift log with its text ``date`` parsed (strict ``yyyy-MM-dd``; else NULL)."""
    return shift_log.select(
        "row_id",
        "rota_id",
        parse_log_date("date").alias("date"),
        "shift_id",
        "staff_id",
    )


def clean_shift_templates(shift: DataFrame) -> DataFrame:
    """Shift templates plus ``start_sec`` and ``end_sec``, seconds since midnight.

    Overnight shifts keep an end below the start; the length ``end_sec - start_sec``
    is then negative, and NULL when either time is missing or malformed.
    """
    return shift.select(
        "shift_id",
        "day_of_week",
        "start_time",
        "end_time",
        clock_seconds("start_time").alias("start_sec"),
        clock_seconds("end_time").alias("end_sec"),
    )


# Reference SQL (DuckDB dialect) for the typed tables, used as common table expressions
# by the reports' reference queries.  Each defines one CTE over the raw tables.
CLEAN_LINES_CTE = r"""lines AS (
  SELECT row_id, order_id,
    CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN try_cast(replace(created_at, 'T', ' ') AS TIMESTAMP) END AS created_at,
    item_id, quantity, cust_name, lower(in_or_out) AS in_or_out
  FROM order_lines)"""

CLEAN_LOG_CTE = r"""log AS (
  SELECT row_id, rota_id,
    CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN try_cast(date AS DATE) END AS date,
    shift_id, staff_id
  FROM shift_log)"""

CLEAN_SHIFTS_CTE = r"""shifts AS (
  SELECT shift_id, day_of_week, start_time, end_time,
    CASE WHEN regexp_full_match(start_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
         THEN CAST(substr(start_time, 1, 2) AS INTEGER) * 3600 + CAST(substr(start_time, 4, 2) AS INTEGER) * 60
              + CAST(substr(start_time, 7, 2) AS INTEGER) END AS start_sec,
    CASE WHEN regexp_full_match(end_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
         THEN CAST(substr(end_time, 1, 2) AS INTEGER) * 3600 + CAST(substr(end_time, 4, 2) AS INTEGER) * 60
              + CAST(substr(end_time, 7, 2) AS INTEGER) END AS end_sec
  FROM shift)"""

CLEAN_ORDER_LINES_SQL = f"WITH {CLEAN_LINES_CTE} SELECT * FROM lines"
CLEAN_SHIFT_LOG_SQL = f"WITH {CLEAN_LOG_CTE} SELECT * FROM log"
CLEAN_SHIFT_TEMPLATES_SQL = f"WITH {CLEAN_SHIFTS_CTE} SELECT * FROM shifts"


def _with_formats(parsed, raw, formats, to_type):
    """``parsed`` where set, else the first of ``formats`` (Spark datetime patterns) that reads ``raw``."""
    out = parsed
    for fmt in formats:
        guard = F.try_to_timestamp(raw, F.lit(fmt))
        value = F.to_timestamp_ntz(raw, F.lit(fmt))
        if to_type == "date":
            value = F.to_date(value)
        out = F.coalesce(out, F.when(guard.isNotNull(), value))
    return out


def clean_tables(t, timestamp_formats=None, date_formats=None):
    """The table bundle with its text columns typed once: sale times, log dates, shift seconds.

    Beyond the standard shapes, ``timestamp_formats`` and ``date_formats`` are extra Spark
    datetime patterns (for example ``dd/MM/yyyy HH:mm``) tried in order for text the
    standard shape rejects; text no pattern reads stays NULL.  A pattern is first tested
    with a lenient parse and only then read as a wall-clock value, so no text raises.
    Returns a new :class:`~storeops.sources.tables.StoreTables` whose ``shift`` carries
    ``start_sec`` and ``end_sec``.
    """
    from dataclasses import replace

    lines = clean_order_lines(t.order_lines)
    if timestamp_formats:
        lines = t.order_lines.select(
            "row_id",
            "order_id",
            _with_formats(parse_sale_time("created_at"), F.col("created_at"), timestamp_formats, "timestamp_ntz").alias(
                "created_at"
            ),
            "item_id",
            "quantity",
            "cust_name",
            F.lower("in_or_out").alias("in_or_out"),
        )
    log = clean_shift_log(t.shift_log)
    if date_formats:
        log = t.shift_log.select(
            "row_id",
            "rota_id",
            _with_formats(parse_log_date("date"), F.col("date"), date_formats, "date").alias("date"),
            "shift_id",
            "staff_id",
        )
    return replace(t, order_lines=lines, shift_log=log, shift=clean_shift_templates(t.shift))

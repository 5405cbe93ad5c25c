"""Worked-shift rows and the matching of sales to rostered shift slots.

A *slot* is one ``(shift_id, date)`` pair.  Sales meet the roster only through
the sale date and the time of day, so matching lines to slots is a range join:
an equi-join on the date with a ``BETWEEN`` on seconds of the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeops.functions.dates import second_of_day
from storeops.operators.cleaning import clean_shift_log, clean_shift_templates


def matched_log_rows(staff: DataFrame, shift_log: DataFrame, shift: DataFrame) -> DataFrame:
    """Worked-shift log rows that match both a staff row and a shift template (exact ids).

    Columns: staff_id, first_name, last_name, sal_per_hour, date (the parsed log
    date), shift_id, start_time, end_time, start_sec, end_sec, length_sec.
    Repeated log rows stay repeated.
    """
    log = clean_shift_log(shift_log).select("date", "shift_id", "staff_id")
    people = staff.select("staff_id", "first_name", "last_name", "sal_per_hour")
    templates = clean_shift_templates(shift).select("shift_id", "start_time", "end_time", "start_sec", "end_sec")
    return (
        log.join(people, "staff_id")
        .join(templates, "shift_id")
        .withColumn("length_sec", F.col("end_sec") - F.col("start_sec"))
    )


def rostered_slots(rota: DataFrame, shift: DataFrame) -> DataFrame:
    """Distinct slots of the roster with the slot's shift times and roster-row count.

    Only slots that a sale can fall into are kept: a non-null date and a shift with
    both times and the end not before the start (overnight shifts match nothing).
    ``rota_rows`` counts every roster row of the slot, repeats and NULL staff included.
    """
    templates = clean_shift_templates(shift).select("shift_id", "start_sec", "end_sec")
    return (
        rota.where(F.col("date").isNotNull())
        .groupBy("shift_id", "date")
        .agg(F.count(F.lit(1)).alias("rota_rows"))
        .join(templates, "shift_id")
        .where(F.col("start_sec").isNotNull() & F.col("end_sec").isNotNull() & (F.col("end_sec") >= F.col("start_sec")))
    )


def sales_by_second(priced: DataFrame) -> DataFrame:
    """Priced lines with a sale time, pre-aggregated to one row per (sale_date, second of day).

    At most 86,400 rows per day survive, whatever the line volume, so the range join to
    slots that follows never sees a hot date: the aggregate is partial before its shuffle.
    """
    return (
        priced.where(F.col("created_at").isNotNull())
        .select(
            F.to_date("created_at").alias("date"),
            second_of_day("created_at").alias("sec"),
            "quantity",
            "revenue",
            "item_price",
        )
        .groupBy("date", "sec")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("quantity"),
            F.sum("revenue").alias("revenue"),
            F.sum("item_price").alias("price_sum"),
        )
    )


def match_to_slots(timed: DataFrame, slots: DataFrame, *columns: str) -> DataFrame:
    """Range-join rows carrying ``date`` and ``sec`` to slots whose shift covers that second.

    Both ends are inclusive, so a sale at a hand-over second belongs to both shifts.
    The equi-key is the date; the ``BETWEEN`` is a residual filter evaluated inside
    the join, so the slots of one day meet only that day's rows.  ``columns`` of the
    slots are added to each row, by default ``shift_id`` and ``rota_rows``.
    """
    s = slots.alias("s")
    t = timed.alias("t")
    return t.join(
        s,
        (F.col("t.date") == F.col("s.date"))
        & F.col("t.sec").between(F.col("s.start_sec"), F.col("s.end_sec")),
    ).select("t.*", *[F.col(f"s.{c}") for c in columns or ("shift_id", "rota_rows")])


def slot_sales(priced: DataFrame, rota: DataFrame, shift: DataFrame) -> DataFrame:
    """Per matching slot: lines, units, revenue and summed item price of the sales it covers,
    each line counted once per slot, plus the slot's ``rota_rows``."""
    matched = match_to_slots(sales_by_second(priced), rostered_slots(rota, shift))
    return matched.groupBy("shift_id", "date").agg(
        F.first("rota_rows").alias("rota_rows"),
        F.sum("lines").alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("revenue").alias("revenue"),
        F.sum("price_sum").alias("price_sum"),
    )


# Reference SQL (DuckDB): matched log rows, over the ``log`` and ``shifts`` CTEs.
MATCHED_LOG_CTE = """matched AS (
  SELECT g.staff_id, s.first_name, s.last_name, s.sal_per_hour, g.date, g.shift_id,
         h.start_time, h.end_time, h.start_sec, h.end_sec, h.end_sec - h.start_sec AS length_sec
  FROM log g JOIN staff s ON g.staff_id = s.staff_id JOIN shifts h ON g.shift_id = h.shift_id)"""

# Reference SQL (DuckDB): every (priced line, rota row) pair whose sale second lies in the
# row's shift on the sale date; the plain join the Spark plan avoids materialising.
LINE_ROTA_PAIRS_CTE = """pairs AS (
  SELECT p.*, r.row_id AS rota_row_id, r.shift_id, r.date AS shift_date, r.staff_id
  FROM priced p
  JOIN rota r ON CAST(p.created_at AS DATE) = r.date
  JOIN shifts h ON r.shift_id = h.shift_id
  WHERE p.created_at IS NOT NULL
    AND hour(p.created_at) * 3600 + minute(p.created_at) * 60 + second(p.created_at)
        BETWEEN h.start_sec AND h.end_sec)"""

"""Shift reallocation: move worked shifts from over-worked to under-worked colleagues.

The workload report only pairs every over-worked employee with every under-worked one.
This plan goes further and proposes, per Sunday-start week, which concrete shifts to
hand over and to whom.

1. Weekly hours per employee come from the worked-shift log (overnight shifts end the
   next morning; fractional hours count; a repeated log row counts once).  Employees with
   a log or roster row that week take part, so someone rostered but not yet logged counts
   with 0 hours.
2. For an over-worked employee, shifts are released latest first while the hours left
   stay at or above the target, so nobody drops below the target by giving shifts away.
3. For each slot (date and shift) with released shifts, the colleagues who have the hours
   to spare and do not work at that time are put in a random but repeatable order, and the
   slot's shifts go to them one by one.
4. A colleague who is offered several shifts takes them in order of time, as long as they
   do not overlap and the week stays within the target.

A shift that found nobody keeps no receiver; once the hand-overs are made, the next plan
can place more.  People meet the slots of a week (a few per day), never its single shifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeops.functions.dates import week_start_sunday
from storeops.operators.cleaning import clean_shift_log, clean_shift_templates
from storeops.sources.tables import StoreTables


def shift_reallocation_plan(t: StoreTables, target_hours: float = 25.0) -> DataFrame:
    """Proposed hand-overs: week_start, date, shift_id, from_staff_id, to_staff_id, hours,
    from_week_hours and to_week_hours (each person's hours before any move).

    ``to_staff_id`` is NULL for a released shift that found no colleague.
    """
    templates = clean_shift_templates(t.shift).where(F.col("start_sec").isNotNull() & F.col("end_sec").isNotNull())
    length = F.pmod(F.col("end_sec") - F.col("start_sec"), F.lit(86400))
    starts = F.unix_date("date").cast("long") * 86400 + F.col("start_sec")
    worked = (
        clean_shift_log(t.shift_log)
        .where(F.col("date").isNotNull())
        .select("staff_id", "date", "shift_id")
        .distinct()
        .join(t.staff.select("staff_id").distinct(), "staff_id")
        .join(templates.select("shift_id", "start_sec", "end_sec"), "shift_id")
        .select(
            "staff_id",
            "date",
            "shift_id",
            week_start_sunday("date").alias("week_start"),
            (length / 3600.0).cast("double").alias("hours"),
            starts.alias("starts"),
            (starts + length).alias("ends"),
        )
        .where("hours > 0")
    )
    rostered = (
        t.rota.where(F.col("date").isNotNull())
        .join(t.staff.select("staff_id"), "staff_id")
        .select("staff_id", week_start_sunday("date").alias("week_start"), F.lit(0.0).alias("hours"))
    )
    week_hours = (
        worked.select("staff_id", "week_start", "hours")
        .unionByName(rostered)
        .groupBy("staff_id", "week_start")
        .agg(F.sum("hours").alias("week_hours"))
    )

    # 2. Released shifts, numbered within their slot.
    latest_first = Window.partitionBy("staff_id", "week_start").orderBy(F.col("starts").desc(), F.col("shift_id").desc())
    slot = Window.partitionBy("date", "shift_id")
    released = (
        worked.join(week_hours, ["staff_id", "week_start"])
        .where(F.col("week_hours") > target_hours)
        .withColumn("given", F.sum("hours").over(latest_first.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("week_hours") - F.col("given") >= target_hours)
        .withColumn("turn", F.row_number().over(slot.orderBy("staff_id")))
    )

    # 3. Colleagues with hours to spare who are free at the slot's time, numbered likewise.
    slots = released.groupBy("week_start", "date", "shift_id", "hours", "starts", "ends").agg(F.count(F.lit(1)).alias("shifts"))
    busy = worked.select(F.col("staff_id").alias("busy_id"), F.col("starts").alias("busy_from"), F.col("ends").alias("busy_to"))
    free = (
        week_hours.where(F.col("week_hours") < target_hours)
        .join(slots, "week_start")
        .where(F.col("week_hours") + F.col("hours") <= target_hours)
        .join(
            busy,
            (F.col("staff_id") == F.col("busy_id")) & (F.col("starts") < F.col("busy_to")) & (F.col("busy_from") < F.col("ends")),
            "left_anti",
        )
        .withColumn("turn", F.row_number().over(slot.orderBy(F.xxhash64("staff_id", "date", "shift_id"), "staff_id")))
        .where(F.col("turn") <= F.col("shifts"))
    )

    # 4. Of the shifts offered to one person, those that fit.
    earlier = Window.partitionBy("staff_id").orderBy("starts", "shift_id").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("staff_id", "week_start").orderBy("starts", "shift_id").rowsBetween(Window.unboundedPreceding, 0)
    taken = (
        free.withColumn("until", F.max("ends").over(earlier))
        .where(F.col("until").isNull() | (F.col("until") <= F.col("starts")))
        .withColumn("received", F.sum("hours").over(so_far))
        .where(F.col("week_hours") + F.col("received") <= target_hours)
        .select("date", "shift_id", "turn", F.col("staff_id").alias("to_staff_id"), F.col("week_hours").alias("to_week_hours"))
    )
    return released.join(taken, ["date", "shift_id", "turn"], "left").select(
        "week_start",
        "date",
        "shift_id",
        F.col("staff_id").alias("from_staff_id"),
        "to_staff_id",
        "hours",
        F.col("week_hours").alias("from_week_hours"),
        "to_week_hours",
    )

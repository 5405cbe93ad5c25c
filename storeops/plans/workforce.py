"""Staffing reports: worked hours, overtime, rankings, slot staffing and sales per shift.

Hours come from the worked-shift log (``shift_log``); rostered coverage and sales
attribution come from the planned roster (``rota``).  Every report is a lazy
DataFrame over the :class:`~storeops.sources.tables.StoreTables` bundle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeops.functions.dates import second_of_day, week_start_sunday
from storeops.functions.text import full_name
from storeops.operators.cleaning import (
    CLEAN_LINES_CTE,
    CLEAN_LOG_CTE,
    CLEAN_SHIFTS_CTE,
    clean_order_lines,
    clean_shift_log,
    clean_shift_templates,
    gather_orders,
)
from storeops.operators.pricing import PRICED_LINES_CTE, priced_lines
from storeops.operators.shifts import (
    LINE_ROTA_PAIRS_CTE,
    MATCHED_LOG_CTE,
    match_to_slots,
    matched_log_rows,
    rostered_slots,
    sales_by_second,
    slot_sales,
)
from storeops.sources.tables import StoreTables

SECONDS_PER_DAY = 86400


def _length_sec(wrap_overnight: bool):
    length = F.col("end_sec") - F.col("start_sec")
    if wrap_overnight:
        length = F.when(F.col("end_sec") < F.col("start_sec"), length + SECONDS_PER_DAY).otherwise(length)
    return length


def _truncating_div(seconds, unit: int):
    """Whole units of an integer seconds count, truncated toward zero (-5.5 h is -5)."""
    return (seconds / unit).cast("long")


def weekly_hours(t: StoreTables, wrap_overnight: bool = False) -> DataFrame:
    """Whole hours per employee per Sunday-start week, truncated per shift before summing.

    A 5.5 h shift counts 5.  An overnight template (end before start) counts negative
    (22:00-06:00 is -16) unless ``wrap_overnight`` adds a day to its end.  Employees
    without a matched log row are absent.
    """
    rows = matched_log_rows(t.staff, t.shift_log, t.shift)
    hours = _truncating_div(_length_sec(wrap_overnight), 3600)
    return (
        rows.select(
            "staff_id",
            "first_name",
            "last_name",
            week_start_sunday("date").alias("week_start"),
            hours.alias("hours"),
        )
        .groupBy("staff_id", "first_name", "last_name", "week_start")
        .agg(F.sum("hours").alias("total_worked_hours"))
        .select("staff_id", "first_name", "last_name", "week_start", "total_worked_hours")
    )


def weekly_hours_overnight(t: StoreTables) -> DataFrame:
    """:func:`weekly_hours` with overnight shifts counted as ending the next morning."""
    return weekly_hours(t, wrap_overnight=True)


def overtime(t: StoreTables, max_hours: int = 25) -> DataFrame:
    """Employee-weeks with strictly more than ``max_hours`` whole worked hours."""
    return weekly_hours(t).where(F.col("total_worked_hours") > max_hours)


def hours_ranking(t: StoreTables) -> DataFrame:
    """Dense rank of employee-weeks by hours, most first, with the week dropped.

    Ranking needs a global order, which a plain window computes in one task.  Only
    the distinct hour totals are ranked there (a few hundred values at most), and
    the ranks are joined back on a null-safe key, so the per-row work stays parallel.
    """
    weekly = weekly_hours(t)
    ranks = (
        weekly.select("total_worked_hours")
        .distinct()
        .withColumn(
            "rank_top_working_employees",
            F.dense_rank().over(Window.orderBy(F.col("total_worked_hours").desc_nulls_last())),
        )
        .withColumnRenamed("total_worked_hours", "hours_value")
    )
    return weekly.join(ranks, weekly["total_worked_hours"].eqNullSafe(ranks["hours_value"])).select(
        "staff_id",
        "first_name",
        "last_name",
        "total_worked_hours",
        F.col("rank_top_working_employees").cast("int"),
    )


def workload_rebalance(t: StoreTables, target_hours: int = 25) -> DataFrame:
    """Every employee above ``target_hours`` all-time hours paired with every one below it.

    Minutes truncate per log row; exactly ``60 * target_hours`` minutes is on neither
    side.  The pairing is the requested output, so its size is the product of the two
    sides; both sides are one row per employee.
    """
    rows = matched_log_rows(t.staff, t.shift_log, t.shift)
    per_person = rows.groupBy("staff_id", "first_name").agg(
        F.sum(_truncating_div(F.col("length_sec"), 60)).alias("minutes")
    )
    limit = 60 * target_hours
    over = per_person.where(F.col("minutes") > limit).select(
        F.col("staff_id").alias("overworked_id"), F.col("first_name").alias("overworked_firstname")
    )
    under = per_person.where(F.col("minutes") < limit).select(
        F.col("staff_id").alias("underworked_id"), F.col("first_name").alias("underworked_firstname")
    )
    return over.crossJoin(under).select(
        "overworked_id",
        "overworked_firstname",
        "underworked_id",
        "underworked_firstname",
        F.lit("Consider Shift reallocation").alias("suggestion"),
    )


_SLOT = ("shift_id", "date", "start_time", "end_time")


def _slot_names(rows: DataFrame) -> DataFrame:
    names = F.array_sort(F.collect_list(full_name("first_name", "last_name")))
    return rows.groupBy(*_SLOT).agg(
        F.when(F.size(names) > 0, F.array_join(names, " | ")).alias("employees"),
        F.count(F.lit(1)).alias("employees_count"),
    )


def shared_shifts(t: StoreTables) -> DataFrame:
    """Slots (shift, log date) with more than one matched log row, with the sorted names.

    No time intervals are compared: this finds people sharing one slot.  A name with
    a NULL part is left out of the list but its row still counts.
    """
    rows = matched_log_rows(t.staff, t.shift_log, t.shift)
    return _slot_names(rows).where(F.col("employees_count") > 1).orderBy("date", "shift_id")


def understaffed_shifts(t: StoreTables, max_staff: int = 1) -> DataFrame:
    """Slots with at most ``max_staff`` matched log rows; slots nobody logged never appear.

    Rows are counted before names are gathered, so a well-staffed slot never builds a list;
    both steps share one shuffle.
    """
    rows = matched_log_rows(t.staff, t.shift_log, t.shift)
    few = rows.withColumn("slot_rows", F.count(F.lit(1)).over(Window.partitionBy(*_SLOT))).where(F.col("slot_rows") <= max_staff)
    return _slot_names(few).orderBy("date", "shift_id")


def shifts_worked(t: StoreTables, since: str | _dt.date = "2024-01-01") -> DataFrame:
    """Roster rows per employee on or after ``since``; repeats count, NULL staff is a group."""
    since_date = F.lit(since).cast("date")
    return (
        t.rota.where(F.col("date") >= since_date)
        .groupBy("staff_id")
        .agg(F.count(F.lit(1)).alias("total_shifts_worked"))
        .orderBy("total_shifts_worked", "staff_id")
    )


def _top_slots(t: StoreTables, weight_by_headcount: bool) -> DataFrame:
    slots = slot_sales(priced_lines(t.order_lines, t.menu_items), t.rota, t.shift)
    revenue = F.col("revenue") * F.col("rota_rows") if weight_by_headcount else F.col("revenue")
    slots = slots.select("shift_id", "date", revenue.cast("decimal(26,2)").alias("total_shift_revenue"))
    # One row per rostered slot (days x shifts), so the global maximum is a window over a
    # small aggregate and the line scan feeding it runs once.
    best = F.max("total_shift_revenue").over(Window.partitionBy())
    winners = slots.withColumn("best", best).where(F.col("total_shift_revenue") == F.col("best")).drop("best")
    roster = t.rota.select("shift_id", "date", "staff_id")
    return winners.join(roster, ["shift_id", "date"]).select(
        "shift_id", "staff_id", F.col("date").alias("shift_date"), "total_shift_revenue"
    )


def top_shift_staff(t: StoreTables, weight_by_headcount: bool = True) -> DataFrame:
    """Roster rows of the slot or slots with the highest sales revenue.

    A sale matches a slot when its date is the slot date and its second of day lies in
    the shift (both ends inclusive).  With ``weight_by_headcount`` slot revenue counts
    once per roster row of the slot, as a join of sales to people would.  Ties keep
    every tied slot.
    """
    return _top_slots(t, weight_by_headcount)


def top_shift_staff_unweighted(t: StoreTables) -> DataFrame:
    """:func:`top_shift_staff` with slot revenue counted once per sale."""
    return _top_slots(t, weight_by_headcount=False)


def staff_revenue_ranking(t: StoreTables) -> DataFrame:
    """Per rostered employee: distinct orders, units, revenue and mean item price of the sales
    made during their shifts, ranked by revenue (gaps after ties).

    Sales are matched to slots, not to people, and summed there; everyone on duty gets full
    credit.  Distinct orders do not add up across slots, so orders are first grouped by the
    set of slots they fall into: people then meet the few sets, never the orders.  Only order
    and slot numbers are shuffled per line, the sums once per slot.
    """
    slots = rostered_slots(t.rota, t.shift)
    # One row per day and shift, numbered in one task.
    slots = slots.withColumn("slot", F.dense_rank().over(Window.orderBy("date", "shift_id")))
    roster = t.rota.join(slots.select("shift_id", "date", "slot").distinct(), ["shift_id", "date"]).select("slot", "staff_id")
    priced = priced_lines(t.order_lines, t.menu_items).where(F.col("created_at").isNotNull())
    timed = priced.select(
        "order_id", "quantity", "revenue", "item_price",
        F.to_date("created_at").alias("date"), second_of_day("created_at").alias("sec"),
    )
    matched = match_to_slots(timed, F.broadcast(slots), "slot")
    per_slot = matched.groupBy("slot").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("revenue").alias("revenue"),
        F.sum("item_price").alias("price_sum"),
    )
    visited = gather_orders(matched.where(F.col("order_id").isNotNull()).select("order_id", "slot"), t.order_lines)
    per_set = (
        visited.groupBy("order_id").agg(F.array_sort(F.collect_set("slot")).alias("slots"))
        .groupBy("slots").agg(F.count(F.lit(1)).alias("orders"))
    )
    orders = (
        per_set.select("slots", "orders", F.explode("slots").alias("slot"))
        .join(roster, "slot")
        .groupBy("staff_id", "slots")
        .agg(F.max("orders").alias("orders"))
    )
    sums = ("lines", "quantity", "revenue", "price_sum")
    per_person = (
        per_slot.join(roster, "slot").select("staff_id", F.lit(0).alias("orders"), *sums)
        .unionByName(orders.select("staff_id", "orders"), allowMissingColumns=True)
        .groupBy("staff_id")
        .agg(F.sum("orders").alias("total_orders"), *[F.sum(c).alias(c) for c in sums])
    )
    # The mean in millionths, rounded half up once: a decimal division would round before it.
    mean_price = F.expr("((CAST(price_sum AS DECIMAL(30,2)) * 2000000 + lines) DIV (2 * lines)) * 0.000001")
    ranked = per_person.select(
        "staff_id",
        "total_orders",
        F.col("quantity").alias("total_quantity"),
        F.col("revenue").cast("decimal(26,2)").alias("total_revenue"),
        mean_price.cast("decimal(9,6)").alias("avg_item_price"),
    )
    return ranked.withColumn(
        "revenue_rank", F.rank().over(Window.orderBy(F.col("total_revenue").desc())).cast("int")
    ).orderBy("revenue_rank", "staff_id")


def staff_tenure_summary(t: StoreTables) -> DataFrame:
    """Per staff row: first and last logged shift date, shifts and hours logged, weeks worked.

    Hours count overnight shifts as ending the next morning and are fractional.
    """
    log = clean_shift_log(t.shift_log).select("staff_id", "shift_id", "date")
    templates = clean_shift_templates(t.shift).where(
        F.col("start_sec").isNotNull() & F.col("end_sec").isNotNull()
    )
    hours = (
        log.join(templates.select("shift_id", "start_sec", "end_sec"), "shift_id", "left")
        .withColumn("hours", _length_sec(True) / 3600.0)
    )
    per_staff = hours.groupBy("staff_id").agg(
        F.min("date").alias("first_worked"),
        F.max("date").alias("last_worked"),
        F.count(F.lit(1)).alias("shifts_logged"),
        F.sum("hours").alias("hours_logged"),
        F.countDistinct(week_start_sunday("date")).alias("weeks_worked"),
    )
    return t.staff.select("staff_id", "first_name", "last_name").join(per_staff, "staff_id", "left").select(
        "staff_id",
        "first_name",
        "last_name",
        "first_worked",
        "last_worked",
        F.coalesce("shifts_logged", F.lit(0)).cast("long").alias("shifts_logged"),
        F.coalesce("hours_logged", F.lit(0.0)).cast("double").alias("hours_logged"),
        F.coalesce("weeks_worked", F.lit(0)).cast("long").alias("weeks_worked"),
    )


def paid_minutes() -> Column:
    """Whole paid minutes of a matched log row; an overnight shift ends the next day."""
    minutes = _truncating_div(F.col("length_sec"), 60)
    return F.when(F.col("end_sec") < F.col("start_sec"), minutes + 1440).otherwise(minutes)


def weekly_labor_cost(t: StoreTables) -> DataFrame:
    """Paid minutes and labour cost per employee per Sunday-start week.

    Minutes truncate per log row; overnight shifts add a day.  Cost is
    ``minutes * sal_per_hour / 60`` rounded half up to cents.
    """
    rows = matched_log_rows(t.staff, t.shift_log, t.shift)
    weekly = rows.groupBy("staff_id", week_start_sunday("date").alias("week_start"), "sal_per_hour").agg(
        F.sum(paid_minutes()).alias("paid_minutes")
    )
    cost = F.round(F.col("paid_minutes").cast("decimal(20,0)") * F.col("sal_per_hour") / 60, 2)
    return weekly.select(
        "staff_id",
        "week_start",
        "paid_minutes",
        "sal_per_hour",
        cost.cast("decimal(30,2)").alias("labor_cost"),
    )


def revenue_per_labor_hour(t: StoreTables) -> DataFrame:
    """Revenue per rostered staff hour of every rostered slot with a proper daytime shift."""
    slots = rostered_slots(t.rota, t.shift).where(F.col("end_sec") > F.col("start_sec"))
    sales = (
        match_to_slots(sales_by_second(priced_lines(t.order_lines, t.menu_items)), slots)
        .groupBy("shift_id", "date")
        .agg(F.sum("revenue").alias("revenue"))
    )
    staffed = F.col("rota_rows") * (F.col("end_sec") - F.col("start_sec")) / 3600.0
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(26,2)")
    return (
        slots.join(sales, ["shift_id", "date"], "left")
        .select("shift_id", "date", "rota_rows", staffed.cast("double").alias("staffed_hours"), revenue.alias("revenue"))
        .withColumn("revenue_per_staff_hour", (F.col("revenue").cast("double") / F.col("staffed_hours")))
    )


def _staff_on_duty(t: StoreTables) -> DataFrame:
    """Distinct rostered staff per (sale_date, hour) that a daytime shift of theirs overlaps."""
    templates = clean_shift_templates(t.shift).where(
        F.col("start_sec").isNotNull() & F.col("end_sec").isNotNull() & (F.col("end_sec") > F.col("start_sec"))
    )
    return (
        t.rota.where(F.col("staff_id").isNotNull() & F.col("date").isNotNull())
        .select("date", "shift_id", "staff_id")
        .join(templates.select("shift_id", "start_sec", "end_sec"), "shift_id")
        .select(
            F.col("date").alias("sale_date"),
            "staff_id",
            F.explode(F.sequence(F.floor(F.col("start_sec") / 3600), F.floor((F.col("end_sec") - 1) / 3600))).alias("hour"),
        )
        .groupBy("sale_date", F.col("hour").cast("int").alias("hour"))
        .agg(F.countDistinct("staff_id").alias("on_duty"))
    )


def hourly_staffing_vs_sales(t: StoreTables) -> DataFrame:
    """Per (sale date, hour): priced lines and revenue next to the distinct staff on duty.

    A person is on duty in an hour when a roster row of theirs on that date has a
    daytime shift overlapping the hour.  Both sides are small per day (at most 24 hour
    rows of sales; roster rows of that date), so the date equi-join is cheap.
    """
    priced = priced_lines(t.order_lines, t.menu_items).where(F.col("created_at").isNotNull())
    sales = priced.groupBy(F.to_date("created_at").alias("sale_date"), F.hour("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue")
    )
    on_duty = F.coalesce(F.col("on_duty"), F.lit(0))
    return sales.join(_staff_on_duty(t), ["sale_date", "hour"], "left").select(
        "sale_date",
        F.col("hour").cast("int").alias("hour"),
        "lines",
        "revenue",
        on_duty.cast("long").alias("on_duty"),
        F.when(on_duty > 0, F.col("revenue").cast("double") / on_duty).alias("revenue_per_staff"),
    )


def peak_hour_staffing_gap(t: StoreTables) -> DataFrame:
    """Per weekday and hour, till lines per rostered person and the person-hours missing.

    The target is the store's own average of lines per person-hour, so the gaps add up to
    0.  Only dates with a sale count.  Lines are summed per (date, hour) before anything else.
    """
    sales = (
        clean_order_lines(t.order_lines)
        .where(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("sale_date"), F.hour("created_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    open_day = F.max("lines").over(Window.partitionBy("sale_date")).alias("open_day")
    per_hour = (
        sales.join(_staff_on_duty(t), ["sale_date", "hour"], "full")
        .select("*", open_day)
        .where(F.col("open_day").isNotNull())
        .groupBy(F.dayofweek("sale_date").alias("weekday"), "hour")
        .agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"), F.coalesce(F.sum("on_duty"), F.lit(0)).alias("staff_hours"))
    )
    # At most 168 rows are left for the store-wide average.
    store = Window.partitionBy()
    lines, staff = F.col("lines").cast("double"), F.col("staff_hours").cast("double")
    return (
        per_hour.withColumn("target", F.try_divide(F.sum(lines).over(store), F.sum(staff).over(store)))
        .withColumn("lines_per_person", F.try_divide(lines, staff))
        .withColumn("staffing_gap", lines / F.col("target") - staff)
        .select("weekday", "hour", "lines", "staff_hours", "lines_per_person", "target", "staffing_gap")
    )


def roster_vs_log_discrepancy(t: StoreTables) -> DataFrame:
    """Keys (date, shift, employee) whose planned roster rows differ from logged rows.

    Both sides are counted per key first (partial aggregation), then full-outer joined,
    so repeated rows never multiply.
    """
    key = ["date", "shift_id", "staff_id"]
    complete = F.col("date").isNotNull() & F.col("shift_id").isNotNull() & F.col("staff_id").isNotNull()
    planned = t.rota.select(*key).where(complete).groupBy(*key).agg(F.count(F.lit(1)).alias("planned"))
    worked = (
        clean_shift_log(t.shift_log).select(*key).where(complete).groupBy(*key).agg(F.count(F.lit(1)).alias("worked"))
    )
    both = planned.join(worked, key, "full").select(
        *key,
        F.coalesce("planned", F.lit(0)).cast("long").alias("planned"),
        F.coalesce("worked", F.lit(0)).cast("long").alias("worked"),
    )
    status = (
        F.when(F.col("worked") == 0, "no_show").when(F.col("planned") == 0, "unplanned").otherwise("count_mismatch")
    )
    return both.where(F.col("planned") != F.col("worked")).withColumn("status", status)


def staff_no_show_rate(t: StoreTables) -> DataFrame:
    """Reliability per employee: planned roster rows, logged shifts, no-shows and unplanned shifts.

    Keys are (date, shift, employee) with no NULL part, log dates parsed; per key a
    shortfall of logged against planned rows counts as no-shows and an excess as
    unplanned shifts.  ``no_show_rate`` is no-shows over planned rows (NULL with none
    planned).  Both sides are counted per key first, so repeats never multiply.
    """
    key = ["date", "shift_id", "staff_id"]
    complete = F.col("date").isNotNull() & F.col("shift_id").isNotNull() & F.col("staff_id").isNotNull()
    planned = t.rota.select(*key).where(complete).groupBy(*key).agg(F.count(F.lit(1)).alias("planned"))
    worked = clean_shift_log(t.shift_log).select(*key).where(complete).groupBy(*key).agg(F.count(F.lit(1)).alias("worked"))
    both = planned.join(worked, key, "full").select(
        "staff_id", F.coalesce("planned", F.lit(0)).alias("p"), F.coalesce("worked", F.lit(0)).alias("w")
    )
    per = both.groupBy("staff_id").agg(
        F.sum("p").alias("planned"),
        F.sum("w").alias("logged"),
        F.sum(F.greatest(F.col("p") - F.col("w"), F.lit(0))).alias("no_shows"),
        F.sum(F.greatest(F.col("w") - F.col("p"), F.lit(0))).alias("unplanned"),
    )
    return per.select(
        "staff_id",
        F.col("planned").cast("long"),
        F.col("logged").cast("long"),
        F.col("no_shows").cast("long"),
        F.col("unplanned").cast("long"),
        F.when(F.col("planned") > 0, F.col("no_shows") / F.col("planned")).cast("double").alias("no_show_rate"),
    )


def overlapping_shift_assignments(t: StoreTables) -> DataFrame:
    """Pairs of roster rows putting one employee on two time-overlapping shifts on one date.

    The self-join is keyed on (staff_id, date): one person's rows of one day, a handful.
    """
    templates = clean_shift_templates(t.shift).where(
        F.col("start_sec").isNotNull() & F.col("end_sec").isNotNull() & (F.col("end_sec") > F.col("start_sec"))
    )
    rows = (
        t.rota.where(F.col("staff_id").isNotNull() & F.col("date").isNotNull())
        .select("row_id", "date", "shift_id", "staff_id")
        .join(templates.select("shift_id", "start_sec", "end_sec"), "shift_id")
    )
    a = rows.alias("a")
    b = rows.alias("b")
    pairs = a.join(
        b,
        (F.col("a.staff_id") == F.col("b.staff_id"))
        & (F.col("a.date") == F.col("b.date"))
        & (F.col("a.row_id") < F.col("b.row_id"))
        & (F.col("a.start_sec") < F.col("b.end_sec"))
        & (F.col("b.start_sec") < F.col("a.end_sec")),
    )
    overlap = (F.least("a.end_sec", "b.end_sec") - F.greatest("a.start_sec", "b.start_sec")) / 60
    return pairs.select(
        F.col("a.staff_id").alias("staff_id"),
        F.col("a.date").alias("date"),
        F.col("a.row_id").alias("first_row_id"),
        F.col("b.row_id").alias("second_row_id"),
        F.col("a.shift_id").alias("first_shift_id"),
        F.col("b.shift_id").alias("second_shift_id"),
        F.floor(overlap).cast("int").alias("overlap_minutes"),
    )


def uncovered_shift_slots(t: StoreTables, max_staff: int = 1) -> DataFrame:
    """Slots of every trading day, nobody-rostered ones included, with at most ``max_staff`` people.

    The calendar spans the earliest to the latest roster date; each day meets the
    templates of its English weekday name (exact text).  Staffing is counted per
    slot from the roster (partial aggregation) and left-joined on.
    """
    bounds = t.rota.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    days = days.withColumn("day_name", F.date_format("date", "EEEE"))
    templates = t.shift.select("shift_id", "day_of_week", "start_time", "end_time")
    slots = days.join(templates, days["day_name"] == templates["day_of_week"]).select(
        "date", "shift_id", "start_time", "end_time"
    )
    staffed = (
        t.rota.where(F.col("staff_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("date", "shift_id")
        .agg(F.count(F.lit(1)).alias("rostered"))
    )
    return (
        slots.join(staffed, ["date", "shift_id"], "left")
        .select("date", "shift_id", "start_time", "end_time", F.coalesce("rostered", F.lit(0)).cast("long").alias("rostered"))
        .where(F.col("rostered") <= max_staff)
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each report returns, written in the
# plain join shape, independent of the Spark plans above.  Tests compare the two.
# ---------------------------------------------------------------------------

_LOG_WITH = f"WITH {CLEAN_LOG_CTE}, {CLEAN_SHIFTS_CTE}, {MATCHED_LOG_CTE}"
_PAIRS_WITH = f"WITH {CLEAN_LINES_CTE}, {PRICED_LINES_CTE}, {CLEAN_SHIFTS_CTE}, {LINE_ROTA_PAIRS_CTE}"


def _weekly_hours_sql(wrap: bool) -> str:
    length = "CASE WHEN end_sec < start_sec THEN length_sec + 86400 ELSE length_sec END" if wrap else "length_sec"
    return f"""{_LOG_WITH}
SELECT staff_id, first_name, last_name, CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week_start,
       CAST(sum(CAST(trunc(({length}) / 3600.0) AS BIGINT)) AS BIGINT) AS total_worked_hours
FROM matched GROUP BY ALL"""


WEEKLY_HOURS_SQL = _weekly_hours_sql(False)
WEEKLY_HOURS_OVERNIGHT_SQL = _weekly_hours_sql(True)
OVERTIME_SQL = f"SELECT * FROM ({WEEKLY_HOURS_SQL}) WHERE total_worked_hours > 25"
HOURS_RANKING_SQL = f"""SELECT staff_id, first_name, last_name, total_worked_hours,
  CAST(dense_rank() OVER (ORDER BY total_worked_hours DESC NULLS LAST) AS INTEGER) AS rank_top_working_employees
FROM ({WEEKLY_HOURS_SQL})"""

WORKLOAD_REBALANCE_SQL = f"""{_LOG_WITH},
per AS (SELECT staff_id, first_name, sum(CAST(trunc(length_sec / 60.0) AS BIGINT)) AS minutes FROM matched GROUP BY ALL)
SELECT o.staff_id AS overworked_id, o.first_name AS overworked_firstname,
       u.staff_id AS underworked_id, u.first_name AS underworked_firstname,
       'Consider Shift reallocation' AS suggestion
FROM per o, per u WHERE o.minutes > 1500 AND u.minutes < 1500"""


def _slot_names_sql(having: str) -> str:
    return f"""{_LOG_WITH}
SELECT shift_id, date, start_time, end_time,
  string_agg(first_name || ' ' || last_name, ' | ' ORDER BY first_name || ' ' || last_name) AS employees,
  count(*) AS employees_count
FROM matched GROUP BY shift_id, date, start_time, end_time HAVING {having}"""


SHARED_SHIFTS_SQL = _slot_names_sql("count(*) > 1")
UNDERSTAFFED_SHIFTS_SQL = _slot_names_sql("count(*) <= 1")

SHIFTS_WORKED_SQL = """SELECT staff_id, count(*) AS total_shifts_worked FROM rota
WHERE date >= DATE '2024-01-01' GROUP BY staff_id"""


def _top_shift_staff_sql(weighted: bool) -> str:
    if weighted:
        slot = "SELECT shift_id, shift_date, sum(revenue) AS rev FROM pairs GROUP BY ALL"
    else:
        slot = ("SELECT shift_id, shift_date, sum(revenue) AS rev FROM "
                "(SELECT DISTINCT row_id, rn, shift_id, shift_date, revenue FROM pairs) GROUP BY ALL")
    pairs_cte = LINE_ROTA_PAIRS_CTE.replace("SELECT p.*", "SELECT p.*, p.rn")
    priced = PRICED_LINES_CTE.replace("SELECT l.row_id", "SELECT row_number() OVER () AS rn, l.row_id")
    return f"""WITH {CLEAN_LINES_CTE}, {priced}, {CLEAN_SHIFTS_CTE}, {pairs_cte},
slots AS ({slot}),
best AS (SELECT max(rev) AS m FROM slots)
SELECT r.shift_id, r.staff_id, r.date AS shift_date, CAST(s.rev AS DECIMAL(26,2)) AS total_shift_revenue
FROM slots s JOIN best b ON s.rev = b.m JOIN rota r ON r.shift_id = s.shift_id AND r.date = s.shift_date"""


TOP_SHIFT_STAFF_SQL = _top_shift_staff_sql(True)
TOP_SHIFT_STAFF_UNWEIGHTED_SQL = _top_shift_staff_sql(False)

STAFF_REVENUE_RANKING_SQL = f"""{_PAIRS_WITH},
per AS (
  SELECT staff_id, count(DISTINCT order_id) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_quantity,
         CAST(sum(revenue) AS DECIMAL(26,2)) AS total_revenue,
         CAST(round(CAST(sum(item_price) AS DECIMAL(38,10)) / count(*), 6) AS DECIMAL(9,6)) AS avg_item_price
  FROM pairs GROUP BY staff_id)
SELECT *, CAST(rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank FROM per"""

STAFF_TENURE_SUMMARY_SQL = f"""WITH {CLEAN_LOG_CTE}, {CLEAN_SHIFTS_CTE},
rows AS (
  SELECT g.staff_id, g.date,
    CASE WHEN h.start_sec IS NOT NULL AND h.end_sec IS NOT NULL THEN
      (h.end_sec - h.start_sec + CASE WHEN h.end_sec < h.start_sec THEN 86400 ELSE 0 END) / 3600.0 END AS hours
  FROM log g LEFT JOIN shifts h ON g.shift_id = h.shift_id)
SELECT s.staff_id, s.first_name, s.last_name, min(r.date) AS first_worked, max(r.date) AS last_worked,
  count(r.staff_id) AS shifts_logged, CAST(coalesce(sum(r.hours), 0) AS DOUBLE) AS hours_logged,
  count(DISTINCT CAST(r.date - CAST(dayofweek(r.date) AS INTEGER) AS DATE)) AS weeks_worked
FROM staff s LEFT JOIN rows r ON r.staff_id = s.staff_id GROUP BY s.staff_id, s.first_name, s.last_name"""

WEEKLY_LABOR_COST_SQL = f"""{_LOG_WITH},
rows AS (SELECT staff_id, sal_per_hour, CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week_start,
  CAST(trunc(length_sec / 60.0) AS BIGINT) + CASE WHEN end_sec < start_sec THEN 1440 ELSE 0 END AS minutes
  FROM matched)
SELECT staff_id, week_start, CAST(sum(minutes) AS BIGINT) AS paid_minutes, sal_per_hour,
  CAST(CASE WHEN n >= 0 THEN (2 * n + 60) // 120 ELSE -((-2 * n + 60) // 120) END / 100 AS DECIMAL(30,2)) AS labor_cost
FROM (SELECT *, CAST(sum(minutes) OVER w * CAST(sal_per_hour * 100 AS BIGINT) AS HUGEINT) AS n FROM rows
      WINDOW w AS (PARTITION BY staff_id, week_start, sal_per_hour))
GROUP BY staff_id, week_start, sal_per_hour, n"""

REVENUE_PER_LABOR_HOUR_SQL = f"""WITH {CLEAN_LINES_CTE}, {PRICED_LINES_CTE}, {CLEAN_SHIFTS_CTE},
slots AS (
  SELECT r.shift_id, r.date, count(*) AS rota_rows, any_value(h.start_sec) AS start_sec, any_value(h.end_sec) AS end_sec
  FROM rota r JOIN shifts h ON r.shift_id = h.shift_id
  WHERE r.date IS NOT NULL AND h.start_sec IS NOT NULL AND h.end_sec IS NOT NULL AND h.end_sec > h.start_sec
  GROUP BY r.shift_id, r.date),
sales AS (
  SELECT s.shift_id, s.date, sum(p.revenue) AS revenue FROM slots s JOIN priced p
    ON CAST(p.created_at AS DATE) = s.date
   AND hour(p.created_at) * 3600 + minute(p.created_at) * 60 + second(p.created_at) BETWEEN s.start_sec AND s.end_sec
  GROUP BY ALL)
SELECT s.shift_id, s.date, s.rota_rows, s.rota_rows * (s.end_sec - s.start_sec) / 3600.0 AS staffed_hours,
  CAST(coalesce(x.revenue, 0) AS DECIMAL(26,2)) AS revenue,
  CAST(coalesce(x.revenue, 0) AS DOUBLE) / (s.rota_rows * (s.end_sec - s.start_sec) / 3600.0) AS revenue_per_staff_hour
FROM slots s LEFT JOIN sales x ON s.shift_id = x.shift_id AND s.date = x.date"""

HOURLY_STAFFING_VS_SALES_SQL = f"""WITH {CLEAN_LINES_CTE}, {PRICED_LINES_CTE}, {CLEAN_SHIFTS_CTE},
sales AS (SELECT CAST(created_at AS DATE) AS sale_date, CAST(hour(created_at) AS INTEGER) AS hour,
  count(*) AS lines, CAST(sum(revenue) AS DECIMAL(26,2)) AS revenue FROM priced WHERE created_at IS NOT NULL GROUP BY ALL),
duty AS (SELECT x.sale_date, x.hour, count(DISTINCT r.staff_id) AS on_duty
  FROM sales x JOIN rota r ON r.date = x.sale_date JOIN shifts h ON r.shift_id = h.shift_id
  WHERE r.staff_id IS NOT NULL AND h.start_sec IS NOT NULL AND h.end_sec IS NOT NULL AND h.end_sec > h.start_sec
    AND h.start_sec < (x.hour + 1) * 3600 AND h.end_sec > x.hour * 3600
  GROUP BY ALL)
SELECT x.*, coalesce(d.on_duty, 0) AS on_duty,
  CASE WHEN coalesce(d.on_duty, 0) > 0 THEN CAST(x.revenue AS DOUBLE) / d.on_duty END AS revenue_per_staff
FROM sales x LEFT JOIN duty d ON x.sale_date = d.sale_date AND x.hour = d.hour"""

PEAK_HOUR_STAFFING_GAP_SQL = f"""WITH {CLEAN_LINES_CTE}, {CLEAN_SHIFTS_CTE},
sold AS (SELECT CAST(created_at AS DATE) AS day, CAST(hour(created_at) AS INTEGER) AS hour FROM lines WHERE created_at IS NOT NULL),
slots AS (SELECT day, CAST(h AS INTEGER) AS hour FROM (SELECT DISTINCT day FROM sold), range(24) AS r(h)),
duty AS (SELECT x.day, x.hour, count(DISTINCT r.staff_id) AS n
  FROM slots x JOIN rota r ON r.date = x.day JOIN shifts s ON r.shift_id = s.shift_id
  WHERE s.end_sec > s.start_sec AND s.start_sec < (x.hour + 1) * 3600 AND s.end_sec > x.hour * 3600 GROUP BY ALL),
till AS (SELECT day, hour, count(*) AS n FROM sold GROUP BY ALL),
w AS (SELECT CAST(dayofweek(x.day) + 1 AS INTEGER) AS weekday, x.hour, CAST(coalesce(sum(t.n), 0) AS BIGINT) AS lines,
  CAST(coalesce(sum(d.n), 0) AS BIGINT) AS staff_hours
  FROM slots x LEFT JOIN till t ON t.day = x.day AND t.hour = x.hour LEFT JOIN duty d ON d.day = x.day AND d.hour = x.hour GROUP BY 1, 2),
g AS (SELECT CAST(sum(lines) AS DOUBLE) / nullif(sum(staff_hours), 0) AS target FROM w)
SELECT weekday, hour, lines, staff_hours, CAST(lines AS DOUBLE) / nullif(staff_hours, 0) AS lines_per_person, target,
  lines / target - staff_hours AS staffing_gap
FROM w, g WHERE lines > 0 OR staff_hours > 0"""

ROSTER_VS_LOG_DISCREPANCY_SQL = f"""WITH {CLEAN_LOG_CTE},
p AS (SELECT date, shift_id, staff_id, count(*) AS n FROM rota
      WHERE date IS NOT NULL AND shift_id IS NOT NULL AND staff_id IS NOT NULL GROUP BY ALL),
w AS (SELECT date, shift_id, staff_id, count(*) AS n FROM log
      WHERE date IS NOT NULL AND shift_id IS NOT NULL AND staff_id IS NOT NULL GROUP BY ALL),
k AS (SELECT date, shift_id, staff_id FROM p UNION SELECT date, shift_id, staff_id FROM w)
SELECT k.date, k.shift_id, k.staff_id, coalesce(p.n, 0) AS planned, coalesce(w.n, 0) AS worked,
  CASE WHEN coalesce(w.n, 0) = 0 THEN 'no_show' WHEN coalesce(p.n, 0) = 0 THEN 'unplanned' ELSE 'count_mismatch' END AS status
FROM k LEFT JOIN p USING (date, shift_id, staff_id) LEFT JOIN w USING (date, shift_id, staff_id)
WHERE coalesce(p.n, 0) <> coalesce(w.n, 0)"""

OVERLAPPING_SHIFT_ASSIGNMENTS_SQL = f"""WITH {CLEAN_SHIFTS_CTE},
r AS (SELECT r.row_id, r.date, r.shift_id, r.staff_id, h.start_sec, h.end_sec FROM rota r JOIN shifts h USING (shift_id)
      WHERE r.staff_id IS NOT NULL AND r.date IS NOT NULL AND h.start_sec IS NOT NULL AND h.end_sec IS NOT NULL
        AND h.end_sec > h.start_sec)
SELECT a.staff_id, a.date, a.row_id AS first_row_id, b.row_id AS second_row_id, a.shift_id AS first_shift_id,
  b.shift_id AS second_shift_id,
  CAST(floor((least(a.end_sec, b.end_sec) - greatest(a.start_sec, b.start_sec)) / 60.0) AS INTEGER) AS overlap_minutes
FROM r a JOIN r b ON a.staff_id = b.staff_id AND a.date = b.date AND a.row_id < b.row_id
WHERE a.start_sec < b.end_sec AND b.start_sec < a.end_sec"""

UNCOVERED_SHIFT_SLOTS_SQL = """WITH days AS (
  SELECT CAST(d AS DATE) AS date FROM (SELECT min(date) AS lo, max(date) AS hi FROM rota) b,
  generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d) WHERE b.lo IS NOT NULL),
slots AS (SELECT d.date, s.shift_id, s.start_time, s.end_time FROM days d JOIN shift s ON s.day_of_week = dayname(d.date)),
staffed AS (SELECT date, shift_id, count(*) AS n FROM rota WHERE staff_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
SELECT s.date, s.shift_id, s.start_time, s.end_time, coalesce(x.n, 0) AS rostered
FROM slots s LEFT JOIN staffed x USING (date, shift_id) WHERE coalesce(x.n, 0) <= 1"""

STAFF_NO_SHOW_RATE_SQL = f"""WITH {CLEAN_LOG_CTE},
p AS (SELECT date, shift_id, staff_id, count(*) AS n FROM rota
      WHERE date IS NOT NULL AND shift_id IS NOT NULL AND staff_id IS NOT NULL GROUP BY ALL),
w AS (SELECT date, shift_id, staff_id, count(*) AS n FROM log
      WHERE date IS NOT NULL AND shift_id IS NOT NULL AND staff_id IS NOT NULL GROUP BY ALL),
k AS (SELECT date, shift_id, staff_id, coalesce(p.n, 0) AS pn, coalesce(w.n, 0) AS wn
      FROM p FULL JOIN w USING (date, shift_id, staff_id))
SELECT staff_id, CAST(sum(pn) AS BIGINT) AS planned, CAST(sum(wn) AS BIGINT) AS logged,
  CAST(sum(greatest(pn - wn, 0)) AS BIGINT) AS no_shows, CAST(sum(greatest(wn - pn, 0)) AS BIGINT) AS unplanned,
  CASE WHEN sum(pn) > 0 THEN sum(greatest(pn - wn, 0)) / sum(pn) END AS no_show_rate
FROM k GROUP BY staff_id"""

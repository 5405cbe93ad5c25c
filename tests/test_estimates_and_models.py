"""Queries without an exact SQL statement: checked against brute force, error bounds or laws."""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.sql import functions as F

from support import data_dir

from storeops.operators.cleaning import clean_shift_log, clean_shift_templates
from storeops.plans import menu, sales
from storeops.plans.scheduling import shift_reallocation_plan
from storeops.sources.tables import load_tables


def test_frequent_itemsets_equal_brute_force(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    got = {tuple(r["items"]): r["orders"] for r in menu.frequent_itemsets(t).collect()}
    on_menu = {r.item_id for r in t.menu_items.select("item_id").collect()}
    baskets = {}
    for r in t.order_lines.select("order_id", "item_id").collect():
        if r.order_id is not None and r.item_id in on_menu:
            baskets.setdefault(r.order_id, set()).add(r.item_id)
    need = math.ceil(0.01 * len(baskets) - 1e-9)
    want = {}
    for items in baskets.values():
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(sorted(items), k):
                want[combo] = want.get(combo, 0) + 1
    want = {k: v for k, v in want.items() if v >= need}
    assert got == want
    for items, n in got.items():
        for k in range(1, len(items)):
            for sub in itertools.combinations(items, k):
                assert got[sub] >= n


def test_forecast_covers_following_weeks(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    df = sales.hourly_demand_forecast(t, weeks_back=4, weeks_ahead=1)
    days = {r.forecast_date for r in df.select("forecast_date").distinct().collect()}
    assert len(days) == 7
    assert df.where((F.col("expected_lines") < 0) | F.col("expected_lines").isNull()).count() == 0


def test_reallocation_keeps_givers_at_or_above_target(spark):
    t = load_tables(spark, data_dir("odd"))
    plan = shift_reallocation_plan(t, target_hours=25.0)
    given = plan.groupBy("week_start", "from_staff_id", "from_week_hours").agg(F.sum("hours").alias("given"))
    assert given.where(F.col("from_week_hours") - F.col("given") < 25.0 - 1e-9).count() == 0
    assert plan.where(F.col("from_week_hours") <= 25.0).count() == 0
    took = plan.where(F.col("to_staff_id").isNotNull()).groupBy("week_start", "to_staff_id", "to_week_hours").agg(
        F.sum("hours").alias("taken")
    )
    assert took.where(F.col("to_week_hours") + F.col("taken") > 25.0 + 1e-9).count() == 0


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_reallocation_never_books_two_shifts_at_once(spark, size):
    t = load_tables(spark, data_dir(size))
    times = {r.shift_id: (r.start_sec, r.end_sec) for r in clean_shift_templates(t.shift).collect()}

    def span(date, shift_id):
        start, end = times[shift_id]
        begin = date.toordinal() * 86400 + start
        return begin, begin + (end - start) % 86400

    busy = {}
    for r in clean_shift_log(t.shift_log).distinct().collect():
        if r.date and r.staff_id and None not in times.get(r.shift_id, (None,)):
            busy.setdefault(r.staff_id, set()).add(span(r.date, r.shift_id))
    moved = [r for r in shift_reallocation_plan(t).collect() if r.to_staff_id]
    assert moved or size == "odd"
    for r in moved:
        begin, end = span(r.date, r.shift_id)
        assert not any(b < end and begin < e for b, e in busy.get(r.to_staff_id, ()))
        busy.setdefault(r.to_staff_id, set()).add((begin, end))

"""The wide sales table over odd menus and rosters, and report views that follow their tables."""

from __future__ import annotations

import datetime as dt
import re
import uuid
from decimal import Decimal

import pytest

from builders import line, tables
from support import normalise

from storeops.plans import sales
from storeops.plans.jobs import publish_report_views, run_store_reports
from storeops.plans.sales_table import build_sales_table, sales_rows, staff_on_duty
from storeops.schemas import PRICE_CHANGES
from storeops.sources.tables import load_tables

DAY = dt.date(2024, 1, 1)
SHIFTS = [("early", "Monday", "08:00:00", "12:00:00"), ("late", "Monday", "12:00:00", "16:00:00"), ("night", "Monday", "22:00:00", "06:00:00")]


def test_people_count_once_and_at_both_ends_of_a_shift(spark):
    rota = [(1, "R", DAY, "early", "ann"), (2, "R", DAY, "early", "ann"), (3, "R", DAY, "early", None), (4, "R", DAY, "late", "ann"),
            (5, "R", DAY, "late", "bob"), (6, "R", DAY, "night", "cy"), (7, "R", None, "early", "cy"), (8, "R", DAY, "none", "cy")]
    t = tables(spark, rota=rota, shift=SHIFTS)
    found = sorted(tuple(r)[1:] for r in staff_on_duty(t.rota, t.shift).collect())
    noon = 12 * 3600
    assert found == [(8 * 3600, noon - 1, 1), (noon, noon, 2), (noon + 1, 16 * 3600, 2)]


def test_no_match_loses_or_doubles_a_line(spark, scratch):
    t = tables(
        spark, shift=SHIFTS, rota=[(1, "R", DAY, "early", "ann"), (2, "R", DAY, "late", "bob")],
        menu_items=[("It1", "s1", "Tea", "Tea", "Large", Decimal("3.00")), ("It1", "s2", "Chai", "Tea", "Small", Decimal("2.00"))],
        recipe=[(1, "s1", "milk", 5)], ingredients=[("milk", "Milk", 10, "ml", Decimal("1.00"))],
        order_lines=[line(1, "a", "2024-01-01 12:00:00.9", "It1", 2), line(1, "a", "2024-01-01 12:00:00.9", "It1", 2), line(2, "a", "N/A", "It1"),
                     line(3, None, "2024-01-01T07:59:59", None), line(4, "b", "2023-12-31 09:00:00", "gone"), line(5, "b", None, "It1", 0)])
    prices = spark.createDataFrame([(1, "It1", DAY, Decimal("2.50"))], PRICE_CHANGES)
    want = {1: ("Chai", Decimal("2.50"), Decimal("5.00"), Decimal("1.0000"), 2), 2: ("Chai", None, None, Decimal("0.5000"), None),
            3: (None, None, None, None, 0), 4: (None, None, None, None, 0)}
    rows = sales_rows(t, prices).collect()
    assert len(rows) == 4
    plan = sales_rows(t, prices)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"BroadcastHashJoin \[item_id#\d+\], \[priced_id", plan)  # the lines stay where they are
    assert {r.row_id: (r.item_name, r.price, r.revenue, r.ingredient_cost, r.on_duty) for r in rows} == want
    spark.sql("CREATE DATABASE IF NOT EXISTS sales_test")
    for _ in range(2):  # a rerun leaves the same table
        assert normalise(build_sales_table(spark, t, prices, "sales_test.sales", scratch).collect()) == normalise(rows)


def test_views_show_rows_added_later(spark, scratch):
    t = tables(spark, menu_items=[("It1", "s1", "Tea", None, "Large", Decimal("3.00"))],
               order_lines=[line(1, "a", "2024-01-01 12:00:00", "It1", 2, "Ann")])
    t.menu_items.write.parquet(f"{scratch}/menu")
    t.order_lines.write.parquet(f"{scratch}/lines")
    publish_report_views(spark, f"parquet.`{scratch}/lines`", f"parquet.`{scratch}/menu`", "views_test")
    units = lambda: [spark.table("views_test.monthly_kpis").first().orders_per_month, spark.table("views_test.category_revenue").first().units]
    assert units() == [2, 2]
    t.order_lines.write.mode("append").parquet(f"{scratch}/lines")
    assert units() == [4, 4]


def test_report_run_types_the_lines_once(spark, scratch):
    # Made-up lines, one of them without a readable sale time.
    rows = [line(1, "O1", "2024-03-01 08:00:00", "It1", 2, "Ann"), line(2, "O2", "N/A", "It1", 1, "Bo")]
    seen = []

    def times(t):
        seen.append(t.order_lines)
        return t.order_lines.select("row_id", "created_at")

    database = f"typed_{uuid.uuid4().hex}"
    counts = run_store_reports(spark, tables(spark, order_lines=rows), database, reports={"one": times, "two": times}, location=scratch)
    assert sorted(tuple(r) for r in counts.collect()) == [("one", 2), ("two", 2)]
    assert [dict(x.dtypes)["created_at"] for x in seen] == ["timestamp_ntz"] * 2
    assert sorted((r.row_id, str(r.created_at)) for r in spark.table(f"{database}.one").collect()) == [(1, "2024-03-01 08:00:00"), (2, "None")]

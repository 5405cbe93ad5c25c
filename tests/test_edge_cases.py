"""Hand-checked cases for the traps of the reports: truncation, week rules, NULL names,
ties, gaps in rule chains, and multiplication by repeated rows.

All names, ids and times below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from builders import line, tables

from storeops.operators.cleaning import clean_order_lines, clean_shift_log, clean_shift_templates
from storeops.plans import menu, quality, sales, workforce

D = Decimal

MENU = [
    ("It1", "S1", "A", "Hot Drinks", "Medium", D("1.00")),
    ("It2", "S2", "B", "Hot Drinks", "Medium", D("2.00")),
    ("It3", "S3", "C", "Pastries", "Regular", D("4.00")),
    ("It10", "S10", "J", "Snacks", "Regular", D("3.00")),
]
SHIFTS = [
    ("SH01", "Monday", "07:00:00", "13:00:00"),
    ("SH02", "Monday", "13:00:00", "17:30:00"),
    ("SH22", "Friday", "22:00:00", "06:00:00"),
    ("SH24", None, "09:00:00", None),
]
STAFF = [
    ("ST1", "Ada", "Lane", "Barista", D("12.00")),
    ("ST2", "Ben", "Moss", "Barista", D("12.00")),
    ("ST3", "Cy", None, "Barista", D("12.00")),
    ("ST4", "Dee", "Roe", "Lead", D("15.00")),
]


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_sale_time_parsing(spark):
    raw = [
        line(1, "O1", "2024-02-12 07:30:00", "It1"),
        line(2, "O1", "2024-02-12T07:30:00", "It1"),
        line(3, "O1", "2024-02-12 07:30:00.123456", "It1"),
        line(4, "O1", "2025-02-29 10:00:00", "It1"),
        line(5, "O1", "12/02/2024 07:30", "It1"),
        line(6, "O1", "N/A", "It1"),
        line(7, "O1", "0000-00-00 00:00:00", "It1"),
        line(8, "O1", " 2024-02-12 07:30:00", "It1"),
        line(9, "O1", None, "It1", in_or_out="IN"),
    ]
    t = tables(spark, order_lines=raw)
    got = {r.row_id: (r.created_at, r.in_or_out) for r in clean_order_lines(t.order_lines).collect()}
    assert got[1][0] == dt.datetime(2024, 2, 12, 7, 30)
    assert got[2][0] == dt.datetime(2024, 2, 12, 7, 30)
    assert got[3][0] == dt.datetime(2024, 2, 12, 7, 30, 0, 123456)
    assert all(got[i][0] is None for i in (4, 5, 6, 7, 8, 9))
    assert got[9][1] == "in"


def test_log_dates_and_clock_times(spark):
    texts = ("2024-02-12", "12/02/2024", "", "0000-00-00", "2025-02-29", "TBC", None)
    log = [(i, "R", d, "SH01", "ST1") for i, d in enumerate(texts)]
    t = tables(spark, shift_log=log, shift=SHIFTS + [("SH30", "Monday", "24:00:00", "7:00:00")])
    dates = sorted((r.row_id, r.date) for r in clean_shift_log(t.shift_log).collect())
    assert dates[0] == (0, dt.date(2024, 2, 12))
    assert [d for _, d in dates].count(None) == 6
    secs = {r.shift_id: (r.start_sec, r.end_sec) for r in clean_shift_templates(t.shift).collect()}
    assert secs["SH01"] == (25200, 46800)
    assert secs["SH22"] == (79200, 21600)
    assert secs["SH24"] == (32400, None)
    assert secs["SH30"] == (None, None)


def test_weekly_hours_truncate_per_shift_and_sunday_weeks(spark):
    log = [
        (1, "R", "2024-02-12", "SH01", "ST1"),  # Monday, 6 h
        (2, "R", "2024-02-17", "SH02", "ST1"),  # Saturday, 4.5 h counts 4
        (3, "R", "2024-02-18", "SH01", "ST1"),  # Sunday starts a new week
        (4, "R", "2024-02-16", "SH22", "ST2"),  # overnight
    ]
    t = tables(spark, shift_log=log, shift=SHIFTS, staff=STAFF)
    got = {(r.staff_id, r.week_start): r.total_worked_hours for r in workforce.weekly_hours(t).collect()}
    assert got[("ST1", dt.date(2024, 2, 11))] == 10
    assert got[("ST1", dt.date(2024, 2, 18))] == 6
    assert got[("ST2", dt.date(2024, 2, 11))] == -16
    wrapped = {(r.staff_id, r.week_start): r.total_worked_hours for r in workforce.weekly_hours_overnight(t).collect()}
    assert wrapped[("ST2", dt.date(2024, 2, 11))] == 8


def test_hours_ranking_keeps_identical_rows(spark):
    # A: weeks of 6 and 6 (identical output rows); B: one week of 6.
    log = [
        (1, "R", "2024-02-12", "SH01", "ST1"),
        (2, "R", "2024-02-19", "SH01", "ST1"),
        (3, "R", "2024-02-12", "SH01", "ST2"),
        (4, "R", "2024-02-26", "SH02", "ST2"),
    ]
    t = tables(spark, shift_log=log, shift=SHIFTS, staff=STAFF)
    got = sorted((r.staff_id, r.total_worked_hours, r.rank_top_working_employees) for r in workforce.hours_ranking(t).collect())
    assert got == [("ST1", 6, 1), ("ST1", 6, 1), ("ST2", 4, 2), ("ST2", 6, 1)]


def test_workload_rebalance_boundaries(spark):
    # Minutes: ST1 1501, ST2 1500, ST3 1499 via a custom template; ST4 has no log row.
    shifts = [("X1", "Monday", "00:00:00", "23:59:00"), ("X2", "Monday", "00:00:00", "01:02:00"),
              ("X3", "Monday", "00:00:00", "01:01:00"), ("X4", "Monday", "00:00:00", "01:00:00")]
    log = [(1, "R", "2024-02-12", "X1", "ST1"), (2, "R", "2024-02-12", "X2", "ST1"),
           (3, "R", "2024-02-12", "X1", "ST2"), (4, "R", "2024-02-12", "X3", "ST2"),
           (5, "R", "2024-02-12", "X1", "ST3"), (6, "R", "2024-02-12", "X4", "ST3")]
    t = tables(spark, shift_log=log, shift=shifts, staff=STAFF)
    got = rows(workforce.workload_rebalance(t).select("overworked_id", "underworked_id", "suggestion"))
    assert got == [("ST1", "ST3", "Consider Shift reallocation")]


def test_slot_names_skip_null_parts_but_count(spark):
    log = [(1, "R", "2024-02-12", "SH01", s) for s in ("ST2", "ST1", "ST3")] + [(4, "R", "2024-02-13", "SH01", "ST3")]
    t = tables(spark, shift_log=log, shift=SHIFTS, staff=STAFF)
    shared = rows(workforce.shared_shifts(t).select("employees", "employees_count"))
    assert shared == [("Ada Lane | Ben Moss", 3)]
    alone = rows(workforce.understaffed_shifts(t).select("employees", "employees_count"))
    assert alone == [(None, 1)]


def test_unknown_item_and_unparseable_time(spark):
    raw = [line(1, "O1", "2024-02-12 07:30:00", "It99"), line(2, "O2", "N/A", "It2")]
    t = tables(spark, order_lines=raw, menu_items=MENU)
    assert rows(sales.busiest_hours(t)) == [(None, D("2.00"))]


def test_monthly_kpis_merge_years_and_null_orders(spark):
    raw = [
        line(1, "O1", "2024-02-12 07:30:00", "It1"),
        line(2, "O2", "2025-02-12 07:30:00", "It3", 2),
        line(3, None, "2024-03-12 07:30:00", "It1"),
    ]
    menu_rows = MENU[:2] + [("It3", "S3", "C", "Pastries", "Regular", D("3.05"))]
    t = tables(spark, order_lines=raw, menu_items=menu_rows)
    got = {r.month: (r.revenue_per_month, r.orders_per_month, r.avg_order_value) for r in sales.monthly_kpis(t).collect()}
    assert got[2] == (D("7.10"), 3, D("3.55"))
    assert got[3] == (D("1.00"), 1, None)


def test_top_category_counts_other_flags_in_total_only(spark):
    raw = [line(1, "O1", "2024-02-12 07:30:00", "It1", in_or_out=f) for f in ("in", "OUT", None)]
    raw += [line(2, "O2", "2024-02-12 07:30:00", "It3", 1), line(3, "O3", "2024-02-12 07:30:00", "It3", 1)]
    t = tables(spark, order_lines=raw, menu_items=MENU)
    assert rows(sales.top_category(t)) == [("Hot Drinks", 1, 1, 3, D("3.00"))]


def test_order_periods_boundaries_and_empty_total(spark):
    raw = [line(i, "O", f"2024-02-12 {h}:00", "It1") for i, h in enumerate(("10:59", "11:00", "16:00", "20:00", "21:00"))]
    t = tables(spark, order_lines=raw)
    assert rows(sales.order_periods(t)) == [("Morning", 1), ("Other", 4), ("Total", 5)]
    assert rows(sales.order_periods(tables(spark))) == [("Total", 0)]


def test_best_sellers_ties_by_item_id(spark):
    menu_rows = [(f"It{i}", f"S{i}", f"N{i}", "Hot Drinks", "Medium", D("1.00")) for i in range(1, 7)]
    raw = [line(i, f"O{i}", "2024-02-12 07:30:00", f"It{i}") for i in range(1, 7)]
    t = tables(spark, order_lines=raw, menu_items=menu_rows)
    assert [r.item_id for r in menu.best_sellers(t).collect()] == ["It1", "It2", "It3", "It4", "It5"]


def test_menu_review_rule_chain(spark):
    cases = [(4, "100"), (5, "40"), (5, "40.05"), (10, "40"), (10, "40.10"), (15, "90"), (16, "16")]
    menu_rows, raw = [], []
    for i, (q, r) in enumerate(cases):
        menu_rows.append((f"I{i}", f"S{i}", f"N{i}", "Snacks", "Regular", (D(r) / q).quantize(D("0.01"))))
    # prices are revenue / units; rebuild revenue exactly with one line per unit-price pair
    t = None
    for i, (q, r) in enumerate(cases):
        raw.append(line(i, f"O{i}", "2024-02-12 07:30:00", f"I{i}", q))
    menu_rows = [(f"I{i}", f"S{i}", f"N{i}", "Snacks", "Regular", D(r) / q) for i, (q, r) in enumerate(cases)]
    t = tables(spark, order_lines=raw, menu_items=[m[:5] + (m[5].quantize(D("0.01")),) for m in menu_rows])
    got = {r.item_id: (r.status_recommendation, r.reason) for r in menu.menu_review(t).collect()}
    assert got["I0"] == ("Removal", "Very Low Sales")
    assert got["I1"] == (None, "Unknown")
    assert got["I2"] == ("Discount", "High Price Items")
    assert got["I3"] == ("Discount", "Medium Sales")
    assert got["I4"] == ("Discount", "High Price Items")
    assert got["I5"] == ("Discount", "Medium Sales")
    assert got["I6"] == ("Keep", "High Sales")


def test_low_stock_sums_entries(spark):
    ing = [("G1", "Milk", 1000, "ml", D("1.00")), ("G2", "Beans", 1000, "grams", D("9.00")), ("G3", "Cups", 50, "units", D("2.00"))]
    inv = [("V1", "G1", 2), ("V2", "G1", 2), ("V3", "G2", 2), ("V4", "G2", 3)]
    t = tables(spark, ingredients=ing, inventory=inv)
    assert rows(menu.low_stock(t).select("ing_id", "quantity_left")) == [("G1", 4)]


def test_shifts_worked_since(spark):
    rota = [(1, "R", dt.date(2023, 12, 31), "SH01", "ST1"), (2, "R", dt.date(2024, 1, 1), "SH01", "ST1"),
            (3, "R", dt.date(2024, 1, 1), "SH02", "ST1")]
    t = tables(spark, rota=rota)
    assert rows(workforce.shifts_worked(t, since="2024-01-01")) == [("ST1", 2)]


def test_item_combos_multiply_repeated_lines_and_sort_ids_as_text(spark):
    raw = [line(i, "O1", "2024-02-12 07:30:00", it) for i, it in enumerate(("It1", "It1", "It2", "It3"))]
    raw += [line(10, "O2", "2024-02-12 07:30:00", "It2"), line(11, "O2", "2024-02-12 07:30:00", "It10")]
    t = tables(spark, order_lines=raw, menu_items=MENU)
    got = {(r.item_chain, r.chain_length): r.frequency for r in menu.item_combos(t).collect()}
    assert got[("A->B->C", 3)] == 2
    assert got[("A->B", 2)] == 2
    assert got[("A->C", 2)] == 2
    assert got[("B->C", 2)] == 1
    assert got[("J->B", 2)] == 1


def test_top_item_by_daypart_names_unknown_items(spark):
    raw = [line(i, "O", f"2024-02-12 {h}:00", "It99") for i, h in enumerate(("10:59", "11:00", "16:00", "20:00", "21:00"))]
    t = tables(spark, order_lines=raw, menu_items=MENU)
    got = rows(menu.top_item_by_daypart(t))
    assert got == [("Morning", "It99", "No Data", 2), ("Afternoon", "It99", "No Data", 1), ("Evening", "It99", "No Data", 1)]


def test_top_shift_staff_weighting(spark):
    rota = [(1, "R", dt.date(2024, 2, 12), "SH01", "ST1"), (2, "R", dt.date(2024, 2, 12), "SH01", "ST2"),
            (3, "R", dt.date(2024, 2, 13), "SH01", "ST3")]
    menu_rows = [("It1", "S1", "A", "Hot Drinks", "Medium", D("10.00")), ("It2", "S2", "B", "Hot Drinks", "Medium", D("15.00"))]
    raw = [line(1, "O1", "2024-02-12 08:00:00", "It1"), line(2, "O2", "2024-02-13 08:00:00", "It2")]
    t = tables(spark, order_lines=raw, menu_items=menu_rows, rota=rota, shift=SHIFTS)
    weighted = sorted(rows(workforce.top_shift_staff(t)))
    assert weighted == [("SH01", "ST1", dt.date(2024, 2, 12), D("20.00")), ("SH01", "ST2", dt.date(2024, 2, 12), D("20.00"))]
    assert rows(workforce.top_shift_staff_unweighted(t)) == [("SH01", "ST3", dt.date(2024, 2, 13), D("15.00"))]


def test_staff_revenue_ranking_full_credit_and_gaps(spark):
    rota = [(1, "R", dt.date(2024, 2, 12), "SH01", "ST1"), (2, "R", dt.date(2024, 2, 12), "SH02", "ST1"),
            (3, "R", dt.date(2024, 2, 12), "SH01", "ST2")]
    menu_rows = [("It1", "S1", "A", "Hot Drinks", "Medium", D("4.00"))]
    raw = [line(1, "O1", "2024-02-12 13:00:00", "It1")]
    t = tables(spark, order_lines=raw, menu_items=menu_rows, rota=rota, shift=SHIFTS)
    got = sorted(rows(workforce.staff_revenue_ranking(t)))
    assert got == [("ST1", 1, 2, D("8.00"), D("4.000000"), 1), ("ST2", 1, 1, D("4.00"), D("4.000000"), 2)]
    rota2 = rota + [(4, "R", dt.date(2024, 2, 12), "SH01", "ST2"), (5, "R", dt.date(2024, 2, 12), "SH01", "ST3")]
    t2 = tables(spark, order_lines=raw, menu_items=menu_rows, rota=rota2, shift=SHIFTS)
    ranks = {r.staff_id: r.revenue_rank for r in workforce.staff_revenue_ranking(t2).collect()}
    assert ranks == {"ST1": 1, "ST2": 1, "ST3": 3}


def test_validation_rules_fire_once_each(spark):
    menu_rows = [("It1", "S1", "A", "Hot Drinks", "Medium", D("1.00")), ("It1", None, "A2", "Hot Drinks", "Medium", D("-1.00"))]
    inv = [("V1", "G1", 0)]
    raw = [line(1, "O1", "2024-02-12 07:30:00", "It1", 0)]
    staff = [("ST123456789", "A", "B", "Barista", D("1.00"))]
    t = tables(spark, menu_items=menu_rows, inventory=inv, order_lines=raw, staff=staff)
    got = {(r.table_name, r.column_name, r.rule): r.violations for r in quality.validate_store_tables(t).collect()}
    assert got[("menu_items", "item_id", "unique")] == 1
    assert got[("menu_items", "sku", "not_null")] == 1
    assert got[("menu_items", "item_price", "range")] == 1
    assert got[("inventory", "quantity", "range")] == 0
    assert got[("order_lines", "quantity", "range")] == 1
    assert got[("staff", "staff_id", "max_length")] == 1
    assert sum(got.values()) == 5


def test_quarantine_first_rule_wins(spark):
    raw = [line(1, "O", "x", "It1", 0, cust_name="n" * 51), line(2, "O", "x", "It12345678901", 1, cust_name="n" * 51),
           line(3, "O", "x", "It1", 1, cust_name="é" * 50), line(4, "O", "x", "It1", None)]
    t = tables(spark, order_lines=raw)
    got = {r.row_id: r.rejection for r in quality.classify_order_lines(t.order_lines).collect()}
    assert got == {1: "quantity_not_positive", 2: "item_id_too_long", 3: None, 4: "quantity_not_positive"}


def test_staff_no_show_rate_counts_shortfall_and_excess(spark):
    rota = [(1, "R", dt.date(2024, 2, 12), "SH01", "ST1"), (2, "R", dt.date(2024, 2, 12), "SH01", "ST1"),
            (3, "R", dt.date(2024, 2, 13), "SH01", "ST1"), (4, "R", None, "SH01", "ST1")]
    log = [(1, "R", "2024-02-12", "SH01", "ST1"), (2, "R", "2024-02-14", "SH02", "ST1"), (3, "R", "TBC", "SH01", "ST1")]
    t = tables(spark, rota=rota, shift_log=log)
    got = rows(workforce.staff_no_show_rate(t))
    assert got == [("ST1", 3, 2, 2, 1, 2 / 3)]


def test_clean_tables_with_extra_formats(spark):
    from storeops.operators.cleaning import clean_tables

    raw = [line(1, "O1", "12/02/2024 07:30", "It1"), line(2, "O1", "2024-02-12 08:00:00", "It1"), line(3, "O1", "N/A", "It1")]
    log = [(1, "R", "13/02/2024", "SH01", "ST1"), (2, "R", "TBC", "SH01", "ST1")]
    t = clean_tables(tables(spark, order_lines=raw, shift_log=log, shift=SHIFTS), ["dd/MM/yyyy HH:mm"], ["dd/MM/yyyy"])
    times = {r.row_id: r.created_at for r in t.order_lines.collect()}
    assert times == {1: dt.datetime(2024, 2, 12, 7, 30), 2: dt.datetime(2024, 2, 12, 8, 0), 3: None}
    assert {r.row_id: r.date for r in t.shift_log.collect()} == {1: dt.date(2024, 2, 13), 2: None}
    assert "start_sec" in t.shift.columns
    plain = clean_tables(tables(spark, order_lines=raw))
    assert {r.row_id: r.created_at for r in plain.order_lines.collect()}[1] is None


def test_tables_round_trip_through_other_formats(spark, scratch):
    import os

    from support import data_dir

    from storeops.schemas import TABLE_NAMES
    from storeops.sources.tables import load_tables, table_path

    t = load_tables(spark, data_dir("sf0.001"))
    for fmt in ("orc", "json"):
        folder = os.path.join(scratch, fmt)
        for name, df in t.items():
            df.write.format(fmt).save(table_path(folder, name, fmt))
        back = load_tables(spark, folder, fmt=fmt)
        for name in TABLE_NAMES:
            a, b = getattr(t, name), getattr(back, name)
            assert a.schema == b.schema
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, (fmt, name)


def test_items_without_a_category_keep_their_sales(spark):
    items = [("It1", "S1", "A", None, "M", D("3.00")), ("It2", "S2", "B", "Tea", "M", D("1.00"))]
    lines = [line(1, "O1", "2024-03-01 08:00:00", "It1", 2), line(2, "O1", "2024-03-01 08:00:00", "It2", 2)]
    got = {r.item_cat: (r.units, r.revenue, r.revenue_share) for r in sales.category_revenue(tables(spark, order_lines=lines, menu_items=items)).collect()}
    assert got == {None: (2, D("6.00"), 0.75), "Tea": (2, D("2.00"), 0.25)}


def test_unnamed_items_have_no_combination_label(spark):
    items = [("It1", "S1", None, "C", "M", D("3.00")), ("It2", "S2", "B", "C", "M", D("1.00"))]
    lines = [line(1, "O1", "2024-03-01 08:00:00", "It1"), line(2, "O1", "2024-03-01 08:00:00", "It2")]
    assert [tuple(r) for r in menu.item_combos(tables(spark, order_lines=lines, menu_items=items)).collect()] == [(None, 1, 2)]

"""Reports on whole orders: what they shuffle and compute must not outgrow the order lines."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from builders import MENU_COLS, line, tables
from support import data_dir

from storeops.operators import cleaning
from storeops.plans import menu, totals, workforce
from storeops.sources.tables import load_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "report", [menu.item_combos, menu.item_pair_association, totals.sales_totals_all_levels, workforce.staff_revenue_ranking]
)
def test_orders_meet_once_in_tasks_of_bounded_size(spark, monkeypatch, report):
    t = load_tables(spark, data_dir("sf0.001"))
    monkeypatch.setattr(cleaning, "TASK_LINES", 200)
    parts = -(-t.order_lines.count() // 200)
    by_order = set(re.findall(r"hashpartitioning\(order_id#\d+[^)]*\b(\d+)\)", _plan(report(t))))
    assert by_order == {str(parts)}


def _menu(*items):
    return [dict(zip(MENU_COLS, (i, f"S{i}", f"Name {i}", "Food", "One", Decimal(1)))) for i in items]


def test_order_over_two_days_counts_once_in_their_month(spark):
    t = tables(spark, menu_items=_menu("A", "B"), order_lines=[
        line(1, "O1", "2024-01-30 23:59:00", "A"), line(2, "O1", "2024-01-31 00:01:00", "B"), line(3, "O2", "2024-01-31 09:00:00", "B"),
    ])
    orders = {(r.product_level, r.item_name, r.period_level, r.period_start): r.orders for r in totals.sales_totals_all_levels(t).collect()}
    assert orders["all", None, "month", dt.date(2024, 1, 1)] == orders["all", None, "all", None] == 2
    assert orders["all", None, "day", dt.date(2024, 1, 30)] == 1 and orders["all", None, "day", dt.date(2024, 1, 31)] == 2
    assert orders["item", "Name B", "year", dt.date(2024, 1, 1)] == 2 and orders["item", "Name A", "month", dt.date(2024, 1, 1)] == 1


def test_item_set_search_gets_only_items_of_frequent_pairs(spark, monkeypatch):
    from pyspark.ml.fpm import FPGrowth

    given, fit = [], FPGrowth.fit
    monkeypatch.setattr(FPGrowth, "fit", lambda self, rows: given.extend(tuple(r["items"]) for r in rows.collect()) or fit(self, rows))
    monkeypatch.setattr(menu, "PART_ORDERS", 2)
    baskets = ["ABC"] * 5 + ["ABD"] + ["D"] * 4
    t = tables(spark, menu_items=_menu(*"ABCD"), order_lines=[
        line(10 * k + j, f"O{k}", "2024-01-01 09:00:00", item) for k, items in enumerate(baskets) for j, item in enumerate(items)
    ])
    found = {"".join(r["items"]): (r["orders"], r["support"]) for r in menu.frequent_itemsets(t, 0.5).collect()}
    assert found == {"A": (6, 0.6), "B": (6, 0.6), "C": (5, 0.5), "D": (5, 0.5), "AB": (6, 0.6), "AC": (5, 0.5), "BC": (5, 0.5), "ABC": (5, 0.5)}
    assert sorted(given) == [("A", "B")] + [("A", "B", "C")] * 5

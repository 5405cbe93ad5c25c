"""Reports that learn or estimate, against plain versions over the same rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from support import data_dir

from storeops import reports
from storeops.plans import baskets
from storeops.sources.tables import load_tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def _timed_rows(spark, folder):
    from storeops.operators.cleaning import clean_order_lines

    return [r for r in clean_order_lines(load_tables(spark, folder).order_lines).collect() if r.created_at]


def test_period_figures_are_within_their_error(spark, folder):
    got = reports.run_any_period_customer_figures(spark, folder).collect()
    rows = _timed_rows(spark, folder)
    prices = defaultdict(list)
    for item in load_tables(spark, folder).menu_items.collect():
        prices[item.item_id].append(item.item_price)
    orders = defaultdict(list)
    for r in rows:
        if r.order_id is not None and prices.get(r.item_id):
            orders[r.order_id].append((r.created_at.date(), r.quantity * sum(prices[r.item_id])))
    valued = [(min(d for d, _ in lines), float(sum(v for _, v in lines))) for lines in orders.values()]
    months = (max(r.created_at for r in rows).year - min(r.created_at for r in rows).year) * 12 + max(
        r.created_at for r in rows).month - min(r.created_at for r in rows).month + 1
    assert len(got) == months * (months + 1) // 2
    for r in got:
        inside = [x for x in rows if r.period_start <= x.created_at.date() <= r.period_end]
        values = sorted(v for d, v in valued if r.period_start <= d <= r.period_end)
        exact = len({x.cust_name for x in inside} - {None})
        assert r.lines == len(inside) and r.orders == len(values) and abs(r.customers - exact) <= 0.05 * exact
        for q, found in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if not values:
                assert found is None
                continue
            at = lambda q: values[max(0, math.ceil(min(q, 1) * len(values)) - 1)]
            assert at(q - 0.01) <= found <= at(q + 0.01)


def test_demand_levels_cover_all_whole_weeks(spark, folder):
    rows = _timed_rows(spark, folder)
    first, last = min(r.created_at for r in rows).date(), max(r.created_at for r in rows).date()
    sundays = [d for d in (first + dt.timedelta(k) for k in range((last - first).days - 5)) if d.weekday() == 6]
    menu = {r.item_id for r in load_tables(spark, folder).menu_items.collect()}
    sold = Counter()
    for r in rows:
        day = r.created_at.date()
        sold[r.item_id, day - dt.timedelta((day.weekday() + 1) % 7)] += r.quantity
    levels = defaultdict(list)
    for r in reports.run_item_demand_levels(spark, folder).collect():
        levels[r.item_id].append(r)
    assert set(levels) == {item for item, week in sold if item in menu and week in sundays}
    for item, found in levels.items():
        found.sort()
        weeks = [[w for w in sundays if r.first_week <= w <= r.last_week] for r in found]
        assert sum(weeks, []) == sundays
        for r, own in zip(found, weeks):
            assert r.weekly_units == pytest.approx(sum(sold[item, w] for w in own) / len(own))


def test_item_groups_can_not_be_improved_by_one_step(spark, folder):
    pairs = {(r.item_a, r.item_b): r.together for r in reports.run_item_pair_association(spark, folder).collect()}
    rows = reports.run_item_groups_bought_together(spark, folder).collect()
    group = {r.item_id: r.item_group for r in rows}
    assert set(group) == {item for pair in pairs for item in pair}
    total = sum(pairs.values())

    def modularity(group: dict) -> float:
        inside, degree = Counter(), Counter()
        for (a, b), weight in pairs.items():
            inside[group[a]] += weight if group[a] == group[b] else 0
            degree[group[a]] += weight
            degree[group[b]] += weight
        return sum(inside[g] / total - (degree[g] / (2 * total)) ** 2 for g in degree)

    best, groups = modularity(group), set(group.values())
    assert all(modularity(group | {a: g}) <= best + 1e-12 for a in group for g in groups | {0})
    assert all(modularity({a: x if g == y else g for a, g in group.items()}) <= best + 1e-12 for x, y in itertools.combinations(groups, 2))
    firsts = [min(a for a in group if group[a] == g) for g in sorted(groups)]
    assert firsts == sorted(firsts) and sorted(groups) == list(range(1, len(groups) + 1))


def test_two_triangles_are_two_groups():
    edges = {("a", "b"): 5, ("a", "c"): 5, ("b", "c"): 5, ("d", "e"): 5, ("d", "f"): 5, ("e", "f"): 5, ("c", "d"): 1}
    group = baskets.divide(edges)
    assert group["a"] == group["b"] == group["c"] != group["d"] == group["e"] == group["f"]

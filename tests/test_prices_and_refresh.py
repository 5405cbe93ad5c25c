"""Hand-checked cases of the dated prices, offers and staffing gap, and the laws of the store refresh."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import line, tables

from storeops.plans import sales
from storeops.plans.offers import customer_item_offers
from storeops.plans.prices import item_price_history, revenue_at_sale_price
from storeops.plans.quality import read_line_table
from storeops.plans.refresh import daily_sales, quarantined_lines, take_delivery
from storeops.plans.workforce import peak_hour_staffing_gap
from storeops.schemas import ORDER_LINES, PRICE_CHANGES

MENU = [("It1", "s1", "Tea", "Tea", "Small", Decimal("2.00")), ("It2", "s2", "Bun", "Snacks", "Small", Decimal("3.00")),
        ("It3", "s3", "Pie", "Snacks", "Small", Decimal("4.00"))]


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def prices(spark):
    rows = [(1, "It1", day("2024-01-01"), Decimal("2.00")), (2, "It1", day("2024-02-01"), Decimal("9.00")),
            (3, "It1", day("2024-02-01"), Decimal("2.50")),  # corrects the entry before
            (4, "It1", day("2024-03-01"), Decimal("2.50")),  # the same price again
            (5, "It1", None, Decimal("7.00")), (6, "It1", day("2024-04-01"), None)]
    return spark.createDataFrame(rows, PRICE_CHANGES)


def test_price_periods_settle_corrections_and_repeats(spark):
    found = sorted(tuple(r) for r in item_price_history(prices(spark)).collect())
    assert found == [("It1", day("2024-01-01"), day("2024-01-31"), Decimal("2.00"), None),
                     ("It1", day("2024-02-01"), None, Decimal("2.50"), Decimal("0.50"))]


def test_revenue_uses_the_price_of_the_day_and_keeps_unpriced_lines(spark):
    lines = [line(1, "a", "2023-12-31 09:00:00", "It1"), line(2, "b", "2024-01-31 23:59:59", "It1", 2),
             line(3, "c", "2024-02-01 00:00:00", "It1", 2), line(4, "d", "2024-02-01 08:00:00", "nowhere")]
    t = tables(spark, order_lines=lines)
    found = {(str(r.month_start), r.item_id): tuple(r)[2:] for r in revenue_at_sale_price(t.order_lines, prices(spark)).collect()}
    assert found == {("2023-12-01", "It1"): (1, 1, 1, Decimal("0.00")), ("2024-01-01", "It1"): (1, 0, 2, Decimal("4.00")),
                     ("2024-02-01", "It1"): (1, 0, 2, Decimal("5.00")), ("2024-02-01", "nowhere"): (1, 1, 1, Decimal("0.00"))}


def test_offers_follow_shared_baskets(spark):
    bought = [("Ann", "It1"), ("Ann", "It2"), ("Bob", "It1"), ("Bob", "It1"), ("Cy", "It3"), (None, "It2")]
    t = tables(spark, menu_items=MENU, order_lines=[line(i, "o", None, item, 1, who) for i, (who, item) in enumerate(bought)])
    # Two bought the tea, one of them also the bun: 1 / sqrt(2 * 1).
    assert [tuple(r) for r in customer_item_offers(t).collect()] == [("Bob", 1, "It2", "Bun", 0.707107)]


def test_offers_do_not_shuffle_the_sets_of_items_per_item(spark):
    t = tables(spark, menu_items=MENU, order_lines=[line(1, "o", None, "It1", 1, "Ann")])
    assert "BroadcastHashJoin [item_a" in customer_item_offers(t)._jdf.queryExecution().executedPlan().toString()


def test_staffing_gap_adds_up_to_nothing(spark):
    t = tables(spark, order_lines=[line(i, "o", f"2024-01-01 {h}:10:00", "x") for i, h in enumerate(["09", "09", "09", "10"])],
               rota=[(1, "R", day("2024-01-01"), "S", "p"), (2, "R", day("2024-01-02"), "S", "p")],
               shift=[("S", "Monday", "09:00:00", "11:00:00")])
    found = {r.hour: r for r in peak_hour_staffing_gap(t).collect()}
    assert {h: (r.weekday, r.lines, r.staff_hours, r.target, r.staffing_gap) for h, r in found.items()} == {
        9: (2, 3, 1, 2.0, 0.5), 10: (2, 1, 1, 2.0, -0.5)}


def test_refresh_ends_the_same_however_the_lines_arrive(spark, scratch):
    rows = [line(1, "a", "2024-01-01 09:00:00", "It1", 2), line(2, "a", "2024-01-01 09:00:00", "It2"),
            line(3, "b", "2024-01-02 09:00:00", "It1"), line(4, "b", "2024-01-02 09:00:00", "It1", 0), line(5, "c", None, "It1")]
    t = tables(spark, menu_items=MENU)

    def deliver(root: str, *parts: list[int]):
        for part in parts:
            take_delivery(spark, spark.createDataFrame([tuple(rows[i].values()) for i in part], ORDER_LINES), t.menu_items, root)
        return (sorted(map(tuple, daily_sales(spark, root).collect())), read_line_table(spark, f"{root}/lines").count(),
                sorted((r.row_id, r.rejection) for r in quarantined_lines(spark, root).collect()))

    whole = deliver(f"{scratch}/one", [0, 1, 2, 3, 4])
    assert whole == ([(day("2024-01-01"), 2, 1, 3, Decimal("7.00")), (day("2024-01-02"), 1, 1, 1, Decimal("2.00"))], 4,
                     [(4, "quantity_not_positive")])
    assert deliver(f"{scratch}/parts", [4, 3, 2], [1, 3], [1, 3], [0, 1, 0]) == whole


def test_refresh_finishes_a_delivery_that_was_stopped(spark, scratch, monkeypatch):
    from storeops.plans import refresh

    t = tables(spark, menu_items=MENU, order_lines=[line(1, "a", "2024-01-01 09:00:00", "It1", 2)])
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "_append", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        try:
            take_delivery(spark, t.order_lines, t.menu_items, scratch)
        except RuntimeError:
            pass
    assert daily_sales(spark, scratch).count() == 0
    assert [r.units for r in take_delivery(spark, t.order_lines, t.menu_items, scratch).collect()] == [2]


def test_reports_read_the_refreshed_line_table(spark, scratch):
    from dataclasses import replace

    t = tables(spark, menu_items=MENU, order_lines=[line(1, "a", "2024-01-01 09:00:00.5", "It1", 2)])
    take_delivery(spark, t.order_lines, t.menu_items, scratch)
    stored = replace(t, order_lines=read_line_table(spark, f"{scratch}/lines"))
    assert sales.busiest_hours(stored).collect() == sales.busiest_hours(t).collect() != []

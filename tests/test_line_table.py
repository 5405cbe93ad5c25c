"""The merged and the streamed line table past their first delivery, on made-up till lines."""

from __future__ import annotations

import os
from decimal import Decimal

from builders import line, tables
from pyspark.sql import functions as F

from storeops.operators.cleaning import clean_order_lines, drop_copies
from storeops.plans import quality
from storeops.plans.quality import merge_order_lines
from storeops.plans.sales import category_revenue
from storeops.schemas import ORDER_LINES

FIRST = [line(1, "O1", "2024-03-01 08:00:00", "It1", 2, "Ann"), line(2, "O1", "2024-03-01 08:00:05", "It2"),
         line(2, "O1", "2024-03-01 08:00:05", "It2")]
SECOND = [line(2, "O1", "2024-03-01 08:00:05", "It2", 5), line(3, "O2", None, "It1")]


def _quantities(df):
    return {r.row_id: r.quantity for r in df.collect()}


def test_merge_same_and_later_deliveries(spark, scratch):
    first, second = (tables(spark, order_lines=rows).order_lines for rows in (FIRST, SECOND))
    assert _quantities(merge_order_lines(spark, first, scratch)) == {1: 2, 2: 1}
    assert _quantities(merge_order_lines(spark, first, scratch)) == {1: 2, 2: 1}
    assert merge_order_lines(spark, second, scratch).count() == 3
    assert _quantities(merge_order_lines(spark, second, scratch)) == {1: 2, 2: 5, 3: 1}


def test_text_with_a_final_newline_is_no_sale_time(spark):
    rows = clean_order_lines(tables(spark, order_lines=[line(1, "O1", "2024-03-01 08:00:00\n", "It1")]).order_lines)
    assert rows.first().created_at is None


def test_unsold_category_has_share_zero(spark):
    menu = [("It1", "S1", "A", "Tea", "Medium", Decimal("2.50")), ("It2", "S2", "B", "Snacks", "Regular", Decimal("3.00"))]
    got = {r.item_cat: (r.revenue, r.revenue_share) for r in category_revenue(tables(spark, order_lines=FIRST[:1], menu_items=menu)).collect()}
    assert got == {"Tea": (Decimal("5.00"), 1.0), "Snacks": (Decimal("0.00"), 0.0)}


def _delivery(spark, *ids, quantity=1):
    return spark.createDataFrame([tuple(line(i, "o", None, "It1", quantity).values()) for i in ids], ORDER_LINES)


def test_a_single_delivery_is_read_without_a_shuffle(spark, scratch):
    lines = merge_order_lines(spark, _delivery(spark, 1, 2, 2, 3), scratch)
    assert "Exchange" not in lines._jdf.queryExecution().executedPlan().toString()
    assert _quantities(lines) == {1: 1, 2: 1, 3: 1}


def test_only_deliveries_whose_ids_overlap_are_compared(spark, scratch):
    merge_order_lines(spark, _delivery(spark, 1, 2, 3), scratch)
    apart = merge_order_lines(spark, _delivery(spark, 4, 5, 9), scratch)
    assert "Exchange" not in apart._jdf.queryExecution().executedPlan().toString()
    assert _quantities(merge_order_lines(spark, _delivery(spark, 3, 5, 6, quantity=7), scratch)) == {1: 1, 2: 1, 3: 7, 4: 1, 5: 7, 6: 7, 9: 1}
    assert _quantities(merge_order_lines(spark, _delivery(spark, 1, 9, quantity=8), scratch)) == {1: 8, 2: 1, 3: 7, 4: 1, 5: 7, 6: 7, 9: 8}


def test_copies_are_dropped_with_neighbours_kept_together(spark):
    once = drop_copies(_delivery(spark, *range(100), 5, 7))
    assert sorted(r.row_id for r in once.collect()) == [*range(100)]
    assert once.select(F.spark_partition_id()).distinct().count() == 1


def test_outcomes_are_written_without_sorting(spark, scratch, monkeypatch):
    open_files, save = [], quality.save_table
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    monkeypatch.setattr(quality, "save_table", lambda *a, **k: (open_files.append(int(spark.conf.get(setting))), save(*a, **k)))
    before = spark.conf.get(setting)
    lines = _delivery(spark, 1, 2).union(_delivery(spark, 3, quantity=0))
    assert quality.quarantine_order_lines(spark, lines, "unsorted_intake", scratch).where("rejection IS NULL").count() == 2
    assert open_files == [2] and spark.conf.get(setting) == before

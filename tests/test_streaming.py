"""Till-stream jobs: copies dropped however late, resumable runs, windows equal to batch results.

The order lines here are made up for the tests and written as separate files, one
file per arrival, so the stream sees several micro-batches.
"""

from __future__ import annotations

import os
from decimal import Decimal

from builders import line, tables
from pyspark.sql import functions as F
from storeops.operators.pricing import priced_lines
from storeops.schemas import ORDER_LINES
from storeops.streaming.revenue import hourly_revenue_stream, sliding_hour_revenue_stream

MENU = [("It1", "S1", "A", "Hot Drinks", "Medium", Decimal("2.50")), ("It2", "S2", "B", "Pastries", "Regular", Decimal("3.00")),
        ("It2", "S2b", "B2", "Pastries", "Regular", Decimal("1.00"))]

ARRIVALS = [
    [line(1, "O1", "2024-03-01 08:00:00", "It1", 2, "Ann"), line(2, "O1", "2024-03-01 08:00:05", "It2", 1, "Ann"),
     line(3, "O2", "2024-03-01 09:10:00", "It9", 1, "Bo")],
    [line(4, "O3", "2024-03-01 09:20:00", "It1", 1, "Bo"), line(1, "O1", "2024-03-01 08:00:00", "It1", 2, "Ann"),
     line(5, "O4", "2024-02-27 23:50:00", "It2", 1, "Ann")],  # a re-sent copy and a line days late
    [line(6, "O5", "2024-03-02 00:10:00", "It1", 1, "Ann"), line(2, "O1", "2024-03-01 08:00:05", "It2", 1, "Ann"),
     line(7, "O6", None, "It1", 1, "Cy")],
]


def _write_arrival(spark, folder, i, rows):
    df = spark.createDataFrame([tuple(r[f.name] for f in ORDER_LINES.fields) for r in rows], ORDER_LINES)
    df.coalesce(1).write.parquet(os.path.join(folder, f"arrival={i:03d}"))


def _all_rows():
    out = {}
    for batch in ARRIVALS:
        for r in batch:
            out.setdefault(r["row_id"], r)
    return list(out.values())


def test_window_revenue_equals_batch(spark, scratch):
    src = os.path.join(scratch, "src")
    for i, rows in enumerate(ARRIVALS):
        _write_arrival(spark, src, i, rows)
    t = tables(spark, order_lines=_all_rows(), menu_items=MENU)
    priced = priced_lines(t.order_lines, t.menu_items).where(F.col("created_at").isNotNull())
    for fn, duration, slide in ((hourly_revenue_stream, "1 hour", None), (sliding_hour_revenue_stream, "1 hour", "15 minutes")):
        got = fn(spark, src + "/*", t.menu_items, os.path.join(scratch, fn.__name__))
        w = F.window("created_at", duration, slide) if slide else F.window("created_at", duration)
        want = priced.groupBy(w.alias("w")).agg(
            F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")
        )
        want_rows = sorted((r.w.start, r.lines, r.units, r.revenue) for r in want.collect())
        got_rows = sorted((r.window_start, r.lines, r.units, r.revenue) for r in got.collect())
        assert got_rows == want_rows
    hourly = {r.window_start.hour: r.revenue for r in hourly_revenue_stream(spark, src + "/*", t.menu_items, os.path.join(scratch, "h2")).collect()}
    assert hourly[8] == Decimal("9.00")  # 2 x 2.50 plus one line priced on both menu rows of It2

"""Property tests: on random small tables with NULLs, repeated rows and ties, the
rewritten plans (slot matching, compressed baskets, aggregate-based NOT IN, ranked
distinct totals) equal their plain SQL form.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from support import assert_same_rows

from storeops.plans import workforce
from storeops.schemas import SCHEMAS
from storeops.sources.tables import load_tables

TIMES = [
    "2024-02-12 07:00:00", "2024-02-12 12:59:59", "2024-02-12 13:00:00", "2024-02-12 13:00:00.5",
    "2024-02-12T17:15:00", "2024-02-13 08:30:00", "2024-02-13 21:45:00", "2024-03-01 10:00:00",
    "2025-12-15 10:00:00", "N/A", "", None, "13/02/2024 09:00",
]
MENU = [
    ("It1", "S1", "Latte", "Hot Drinks", "Medium", Decimal("3.20")),
    ("It2", "S2", "Scone", "Pastries", "Regular", Decimal("2.50")),
    ("It2", "S2b", "Scone", "Pastries", "Large", Decimal("2.90")),
    ("It10", "S10", "Latte", "Hot Drinks", "Large", Decimal("3.80")),
]
SHIFTS = [("SH01", "Monday", "07:00:00", "13:00:00"), ("SH02", "Monday", "13:00:00", "17:30:00"),
          ("SH03", "Monday", "17:00:00", "21:45:00"), ("SH22", "Friday", "22:00:00", "06:00:00")]
STAFF = [("ST1", "Ada", "Lane", "Barista", Decimal("12.00")), ("ST2", "Ben", None, "Barista", Decimal("11.50")),
         ("ST3", "Cy", "Moss", "Lead", None)]

line = st.tuples(
    st.sampled_from(["O1", "O2", "O3", None]),
    st.sampled_from(TIMES),
    st.sampled_from(["It1", "It2", "It10", "It9", None]),
    st.sampled_from([1, 2, 0, -1]),
    st.sampled_from(["Ann", "ann", "Bo", None]),
    st.sampled_from(["in", "OUT", None]),
)
rota_row = st.tuples(
    st.sampled_from([dt.date(2024, 2, 12), dt.date(2024, 2, 13), None]),
    st.sampled_from(["SH01", "SH02", "SH03", "SH22", "SH99"]),
    st.sampled_from(["ST1", "ST2", "ST3", None]),
)
log_row = st.tuples(
    st.sampled_from(["2024-02-12", "2024-02-13", "2024-02-19", "TBC", None]),
    st.sampled_from(["SH01", "SH02", "SH22"]),
    st.sampled_from(["ST1", "ST2", "ST3"]),
)


def _write(spark, lines, rota, log):
    folder = tempfile.mkdtemp(prefix="storeops-prop-", dir="/tmp")
    rows = {
        "order_lines": [(i // 2 + 1,) + r for i, r in enumerate(lines)],  # pairs of rows share a row id
        "menu_items": MENU,
        "shift": SHIFTS,
        "staff": STAFF,
        "rota": [(i + 1, "R1") + r for i, r in enumerate(rota)],
        "shift_log": [(i + 1, "R1") + r for i, r in enumerate(log)],
    }
    for name, schema in SCHEMAS.items():
        data = rows.get(name, [])
        if name == "order_lines":
            data = [(r[0], r[1], r[2], r[3], r[4], r[5], r[6]) for r in data]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(lines=st.lists(line, min_size=1, max_size=14), rota=st.lists(rota_row, max_size=8))
def test_slot_matching_equals_plain_join(spark, lines, rota):
    folder = _write(spark, lines, rota, [])
    t = load_tables(spark, folder)
    assert_same_rows(workforce.staff_revenue_ranking(t), workforce.STAFF_REVENUE_RANKING_SQL, folder)
    assert_same_rows(workforce.top_shift_staff(t), workforce.TOP_SHIFT_STAFF_SQL, folder)
    assert_same_rows(workforce.top_shift_staff_unweighted(t), workforce.TOP_SHIFT_STAFF_UNWEIGHTED_SQL, folder)


@SETTINGS
@given(log=st.lists(log_row, min_size=1, max_size=10))
def test_ranked_distinct_totals_equal_window(spark, log):
    folder = _write(spark, [], [], log)
    t = load_tables(spark, folder)
    assert_same_rows(workforce.hours_ranking(t), workforce.HOURS_RANKING_SQL, folder)
    assert_same_rows(workforce.weekly_labor_cost(t), workforce.WEEKLY_LABOR_COST_SQL, folder)

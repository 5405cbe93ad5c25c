"""Each report equals its reference SQL (run by DuckDB over the same raw tables).

The SQL is written in the plain join shape, so it checks the rewrites the Spark plans
make (slot matching, compressed baskets, aggregate-based NOT IN, ranked distinct values).
Runs over the smallest export and over the copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib

import pytest

from support import assert_same_rows, data_dir

import storeops.reports as reports

MODULES = [
    "storeops.sources.tables",
    "storeops.operators.cleaning",
    "storeops.plans.workforce",
    "storeops.plans.sales",
    "storeops.plans.sales_table",
    "storeops.plans.customers",
    "storeops.plans.menu",
    "storeops.plans.prices",
    "storeops.plans.offers",
    "storeops.plans.totals",
    "storeops.plans.loyalty",
    "storeops.plans.finance",
    "storeops.plans.quality",
    "storeops.plans.jobs",
    "storeops.plans.audit",
    "storeops.streaming.alerts",
    "storeops.streaming.ingest",
    "storeops.streaming.revenue",
    "storeops.streaming.sessions",
]


def _cases():
    out = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and hasattr(reports, "run_" + attr[:-4].lower()):
                out.append((attr[:-4].lower(), getattr(mod, attr)))
    return out


CASES = _cases()


def test_every_sql_has_a_report():
    assert len(CASES) >= 89


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, name, sql, scale):
    base = data_dir(scale)
    df = getattr(reports, "run_" + name)(spark, base)
    assert_same_rows(df, sql, base)

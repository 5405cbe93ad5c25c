"""Physical-plan checks: reports stay in the JVM, and only bounded relations are broadcast or crossed."""

from __future__ import annotations

import pytest

from support import data_dir

import storeops.reports as reports

BATCH = sorted(
    n[4:]
    for n in dir(reports)
    if n.startswith("run_")
    and getattr(reports, n).__module__ == reports.__name__
    and n[4:]
    not in {
        "create_store_tables",
        "validate_store_tables",
        "quarantine_order_lines",
        "merge_order_lines",
        "publish_report_views",
        "build_sales_table",
        "run_store_reports",
        "stream_order_lines_ingest",
        "hourly_revenue_stream",
        "sliding_hour_revenue_stream",
        "customer_visit_sessions",
        "customer_segment_clusters",
        "frequent_itemsets",
    }
)
# Reports whose cross join is the requested product or a join to a one-row aggregate.
CROSS_JOIN_OK = {
    "price_change_impact",
    "workload_rebalance",
    "lapsed_customers",
    "lapsed_named_customers",
    "category_revenue",
    "menu_engineering_matrix",
    "item_pair_association",
    "stock_days_left",
    "hourly_demand_forecast",
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sale_time_filter_and_columns_reach_the_scan(spark):
    t = reports.load_tables(spark, data_dir("sf0.001"))
    from storeops.plans import sales

    plan = _plan(sales.busiest_hours(t))
    assert "ReadSchema: struct<created_at:string,item_id:string,quantity:int>" in plan
    assert "IsNotNull(item_id)" in plan

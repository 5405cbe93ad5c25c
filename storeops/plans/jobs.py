"""Batch jobs over the store tables: publishing report views and running the standard report set.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeops.functions.dates import SALE_TIME_PATTERN
from storeops.operators.cleaning import clean_order_lines
from storeops.plans import customers, menu, sales, workforce
from storeops.sources.tables import StoreTables, save_table

#: The views' definitions in Spark SQL, over the relations ``{order_lines}`` and ``{menu_items}``.
_PRICED_VIEW = """WITH priced AS (
  SELECT l.order_id, l.cust_name, l.quantity, m.item_cat, CAST(l.quantity * m.item_price AS DECIMAL(16,2)) AS revenue,
    CASE WHEN l.created_at RLIKE r'{sale_time}' THEN try_cast(l.created_at AS TIMESTAMP_NTZ) END AS created_at
  FROM {order_lines} l JOIN {menu_items} m ON l.item_id = m.item_id)"""

VIEW_DEFINITIONS = {
    "monthly_kpis": _PRICED_VIEW + """
SELECT month(created_at) AS month, sum(revenue) AS revenue_per_month, sum(quantity) AS orders_per_month,
  CAST(round(try_divide(sum(revenue), count(DISTINCT order_id)), 2) AS DECIMAL(27,2)) AS avg_order_value
FROM priced GROUP BY month(created_at)""",
    "category_revenue": _PRICED_VIEW + """,
sold AS (SELECT item_cat, sum(quantity) AS units, sum(revenue) AS revenue FROM priced GROUP BY item_cat),
cats AS (SELECT DISTINCT item_cat FROM {menu_items})
SELECT c.item_cat, coalesce(s.units, 0L) AS units, CAST(coalesce(s.revenue, 0) AS DECIMAL(26,2)) AS revenue,
  CAST(round(try_divide(coalesce(s.revenue, 0), sum(s.revenue) OVER ()), 4) AS DOUBLE) AS revenue_share
FROM cats c LEFT JOIN sold s ON c.item_cat <=> s.item_cat""",
    "customer_segments": _PRICED_VIEW + """,
named AS (SELECT cust_name, count(DISTINCT order_id) AS orders, sum(revenue) AS spend
  FROM priced WHERE cust_name IS NOT NULL GROUP BY cust_name)
SELECT cust_name, orders, spend, CASE WHEN orders >= 10 AND spend >= 400 THEN 'Core' WHEN orders >= 10 THEN 'Frequent'
  WHEN spend >= 400 THEN 'Big Spender' ELSE 'Occasional' END AS segment
FROM named""",
}


def publish_report_views(spark: SparkSession, order_lines: str, menu_items: str, database: str = "default") -> DataFrame:
    """Create the lasting views ``monthly_kpis``, ``category_revenue`` and ``customer_segments`` of ``database``.

    ``order_lines`` and ``menu_items`` name the raw tables as SQL does: a catalog table
    (``store.order_lines``) or a folder of files (``parquet.`/data/lines` ``).  The catalog
    keeps only the views' text, so each read finds the rows that are there then, and other
    sessions of the catalog can read them.  Returns one row per view with the row count a
    read returns (one small aggregate per view, unioned).
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    counts = []
    for name, definition in VIEW_DEFINITIONS.items():
        query = definition.format(order_lines=order_lines, menu_items=menu_items, sale_time=SALE_TIME_PATTERN)
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")
        rows = spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count"))
        counts.append(rows.select(F.lit(name).alias("view_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


#: The 22 standard store reports with their standard parameters, in the order they are run.
STORE_REPORTS: dict[str, Callable[[StoreTables], DataFrame]] = {
    "weekly_hours": workforce.weekly_hours,
    "overtime": workforce.overtime,
    "hours_ranking": workforce.hours_ranking,
    "workload_rebalance": workforce.workload_rebalance,
    "shared_shifts": workforce.shared_shifts,
    "understaffed_shifts": workforce.understaffed_shifts,
    "busiest_hours": sales.busiest_hours,
    "monthly_kpis": sales.monthly_kpis,
    "top_category": sales.top_category,
    "frequent_customers": customers.frequent_customers,
    "lapsed_customers": lambda t: customers.lapsed_customers(t, as_of="2026-01-01"),
    "order_periods": sales.order_periods,
    "best_sellers": menu.best_sellers,
    "menu_review": menu.menu_review,
    "marketing_tiers": menu.marketing_tiers,
    "low_stock": menu.low_stock,
    "shifts_worked": lambda t: workforce.shifts_worked(t, since="2024-01-01"),
    "item_combos": menu.item_combos,
    "loyal_customers": customers.loyal_customers,
    "top_item_by_daypart": menu.top_item_by_daypart,
    "top_shift_staff": workforce.top_shift_staff,
    "staff_revenue_ranking": workforce.staff_revenue_ranking,
}


def unfinished_run(spark: SparkSession, database: str, prefix: str) -> str | None:
    """The latest run whose id starts with ``prefix`` that has not logged all standard reports."""
    log_table = f"{database}.report_run_log"
    if not spark.catalog.databaseExists(database) or not spark.catalog.tableExists(log_table):
        return None
    runs = spark.table(log_table).where(F.col("run_id").startswith(prefix)).groupBy("run_id").agg(
        F.countDistinct("report_name").alias("reports")
    )
    latest = runs.orderBy(F.col("run_id").desc()).first()
    return latest["run_id"] if latest and latest["reports"] < len(STORE_REPORTS) else None


def run_store_reports(
    spark: SparkSession,
    t: StoreTables,
    database: str = "store_reports",
    run_id: str = "latest",
    reports: dict[str, Callable[[StoreTables], DataFrame]] | None = None,
    location: str | None = None,
) -> DataFrame:
    """Write each report to ``<database>.<report>`` and return (report_name, row_count).

    Restartable: after a report's table is written, its row count is appended to the
    run log ``<database>.report_run_log`` under ``run_id``.  Starting again with the same
    ``run_id`` skips reports already logged, so a run stopped part way finishes with the
    same tables and counts; a new ``run_id`` replaces every output table.  ``location``
    places the tables' files as in :func:`storeops.sources.tables.save_table`.

    Most reports need the sale times, so the order lines are typed once, as table
    ``<database>.typed_order_lines``, and the reports read that.
    """
    reports = STORE_REPORTS if reports is None else reports
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    log_table = f"{database}.report_run_log"
    if not spark.catalog.tableExists(log_table):
        save_table(spark.createDataFrame([], "run_id string, report_name string, row_count bigint"), log_table, location)
    done = {
        r["report_name"]
        for r in spark.table(log_table).where(F.col("run_id") == run_id).select("report_name").distinct().collect()
    }
    if not done.issuperset(reports):
        typed_lines = f"{database}.typed_order_lines"
        save_table(clean_order_lines(t.order_lines), typed_lines, location)
        t = replace(t, order_lines=spark.table(typed_lines))
    for name, report in reports.items():
        if name in done:
            continue
        target = f"{database}.{name}"
        save_table(report(t), target, location)
        n = spark.table(target).count()
        spark.createDataFrame([(run_id, name, n)], "run_id string, report_name string, row_count bigint").write.mode(
            "append"
        ).insertInto(log_table)
    return (
        spark.table(log_table)
        .where(F.col("run_id") == run_id)
        .groupBy("report_name")
        .agg(F.max("row_count").alias("row_count"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): row counts the jobs report, from the reports' own SQL.
# ---------------------------------------------------------------------------
def _counts_sql(names: list[str], label: str) -> str:
    from storeops.plans import customers as c, menu as m, sales as s, workforce as w

    found = {}
    for mod in (w, s, c, m):
        for n in names:
            attr = n.upper() + "_SQL"
            if hasattr(mod, attr):
                found[n] = getattr(mod, attr)
    return "\nUNION ALL\n".join(f"SELECT '{n}' AS {label}, count(*) AS row_count FROM ({found[n]})" for n in names)


PUBLISH_REPORT_VIEWS_SQL = _counts_sql(list(VIEW_DEFINITIONS), "view_name")
RUN_STORE_REPORTS_SQL = _counts_sql(list(STORE_REPORTS), "report_name")

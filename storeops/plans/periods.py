"""Customers and order values of any period, from small daily summaries instead of the order lines.

Distinct customers and quantiles don't add up over days, but sketches of them do: each day
keeps a HyperLogLog sketch of its customers and a KLL sketch of its order values, a few
kilobytes however busy the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeops.functions.dates import month_start
from storeops.operators.cleaning import clean_order_lines
from storeops.operators.pricing import priced_lines
from storeops.sources.tables import StoreTables

#: log2 of the customer sketch's buckets: a standard error of 0.8 %.
CUSTOMER_BITS = 14
#: Size of the order-value sketch: ranks are off by 0.4 % at most, with 99 % confidence.
VALUE_SIZE = 800
SUMMARY = "sale_date date, lines bigint, customers binary, orders bigint, order_values binary"


def daily_summaries(t: StoreTables) -> DataFrame:
    """Per sale date: its lines, customers, orders and their values; an order counts on its first date."""
    timed = clean_order_lines(t.order_lines).where(F.col("created_at").isNotNull())
    lines = timed.groupBy(F.to_date("created_at").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg("cust_name", F.lit(CUSTOMER_BITS)).alias("customers"))
    orders = (
        priced_lines(t.order_lines, t.menu_items)
        .where(F.col("created_at").isNotNull() & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("revenue").cast("double").alias("value"), F.min(F.to_date("created_at")).alias("order_date"))
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("orders"), F.kll_sketch_agg_double("value", F.lit(VALUE_SIZE)).alias("order_values"))
    )
    return lines.join(orders, F.col("sale_date") == F.col("order_date"), "left").select(
        "sale_date", "lines", "customers", F.coalesce("orders", F.lit(0)).alias("orders"), "order_values")


def period_figures(summaries: DataFrame) -> DataFrame:
    """Figures of every run of whole calendar months between the first and last day of ``summaries``."""
    def merged(per: DataFrame, *keys: str) -> DataFrame:
        return per.groupBy(*keys).agg(
            F.sum("lines").alias("lines"), F.hll_union_agg("customers").alias("customers"), F.sum("orders").alias("orders"),
            F.kll_merge_agg_double("order_values", F.lit(VALUE_SIZE)).alias("order_values"))

    months = merged(summaries.withColumn("month", month_start("sale_date")), "month")
    span = summaries.agg(month_start(F.min("sale_date")).alias("first"), month_start(F.max("sale_date")).alias("last"))
    every = span.where(F.col("first").isNotNull()).select(F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("period_start"), "last")
    periods = every.select("period_start", F.explode(F.expr("sequence(period_start, last, INTERVAL 1 MONTH)")).alias("last_month"))
    inside = (F.col("month") >= F.col("period_start")) & (F.col("month") <= F.col("last_month"))
    found = merged(periods.join(months, inside, "left"), "period_start", "last_month")
    return found.select(
        "period_start",
        F.last_day("last_month").alias("period_end"),
        F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce(F.hll_sketch_estimate("customers"), F.lit(0)).cast("double").alias("customers"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
        *[F.kll_sketch_get_quantile_double("order_values", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))],
    )


def any_period_customer_figures(spark: SparkSession, t: StoreTables, path: str) -> DataFrame:
    """Write the daily summaries to ``path`` and answer every period from them alone."""
    daily_summaries(t).write.parquet(path)
    return period_figures(spark.read.schema(SUMMARY).parquet(path))

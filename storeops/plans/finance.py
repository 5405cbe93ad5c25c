"""The store's monthly result: what sales brought in, less ingredients and wages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeops.functions.dates import month_start
from storeops.operators.cleaning import CLEAN_LINES_CTE, CLEAN_LOG_CTE, CLEAN_SHIFTS_CTE
from storeops.operators.pricing import PRICED_LINES_CTE, priced_lines
from storeops.operators.shifts import MATCHED_LOG_CTE, matched_log_rows
from storeops.plans.menu import ITEM_PROFIT_SQL, item_unit_costs
from storeops.plans.workforce import paid_minutes
from storeops.sources.tables import StoreTables


def monthly_profit_and_loss(t: StoreTables) -> DataFrame:
    """Revenue, ingredient cost, wages and result per calendar month with sales or logged shifts.

    Sales of items whose cost is unknown add no cost; ``uncosted_revenue`` says how much
    they brought in.  Lines shrink to one row per month and item before they meet costs.
    """
    sold = (
        priced_lines(t.order_lines, t.menu_items)
        .where(F.col("created_at").isNotNull())
        .groupBy(month_start("created_at").alias("month_start"), "item_id")
        .agg(F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"))
    )
    sales = (
        sold.join(item_unit_costs(t), "item_id", "left")
        .groupBy("month_start")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum(F.col("units") * F.col("unit_cost")).alias("ingredient_cost"),
            F.sum(F.when(F.col("unit_cost").isNull(), F.col("revenue"))).alias("uncosted_revenue"),
        )
    )
    pay = F.sum(paid_minutes().cast("decimal(10,0)") * F.col("sal_per_hour")) / 60
    wages = (
        matched_log_rows(t.staff, t.shift_log, t.shift)
        .where(F.col("date").isNotNull())
        .groupBy(month_start("date").alias("month_start"))
        .agg(F.round(pay, 2).alias("wages"))
    )

    def amount(name: str, kind: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)

    months = sales.join(wages, "month_start", "full").select(
        "month_start",
        amount("revenue", "decimal(26,2)"),
        amount("ingredient_cost", "decimal(38,4)"),
        amount("uncosted_revenue", "decimal(26,2)"),
        amount("wages", "decimal(30,2)"),
    )
    result = F.col("revenue") - F.col("ingredient_cost") - F.col("wages")
    return months.withColumn("result", result.cast("decimal(38,4)"))


MONTHLY_PROFIT_AND_LOSS_SQL = f"""WITH {CLEAN_LINES_CTE}, {PRICED_LINES_CTE}, {CLEAN_LOG_CTE}, {CLEAN_SHIFTS_CTE}, {MATCHED_LOG_CTE},
costs AS (SELECT DISTINCT item_id, unit_cost FROM ({ITEM_PROFIT_SQL})),
sales AS (
  SELECT CAST(date_trunc('month', p.created_at) AS DATE) AS month_start, sum(p.revenue) AS revenue,
    sum(p.quantity * c.unit_cost) AS cost, sum(p.revenue) FILTER (WHERE c.unit_cost IS NULL) AS uncosted
  FROM priced p LEFT JOIN costs c USING (item_id) WHERE p.created_at IS NOT NULL GROUP BY 1),
pay AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month_start,
    sum((CAST(trunc(length_sec / 60.0) AS BIGINT) + CASE WHEN end_sec < start_sec THEN 1440 ELSE 0 END)
        * CAST(sal_per_hour * 100 AS BIGINT)) AS n
  FROM matched WHERE date IS NOT NULL GROUP BY 1),
months AS (
  SELECT month_start, CAST(coalesce(revenue, 0) AS DECIMAL(26,2)) AS revenue,
    CAST(coalesce(cost, 0) AS DECIMAL(38,4)) AS ingredient_cost,
    CAST(coalesce(uncosted, 0) AS DECIMAL(26,2)) AS uncosted_revenue,
    CAST(coalesce((2 * n + 60) // 120, 0) / 100 AS DECIMAL(30,2)) AS wages
  FROM sales FULL JOIN pay USING (month_start))
SELECT *, CAST(revenue - ingredient_cost - wages AS DECIMAL(38,4)) AS result FROM months"""

"""Sales reports: peak hours, monthly KPIs, trends, categories, dayparts and order values.

All revenue figures are sums of ``quantity * item_price`` over priced lines
(:func:`storeops.operators.pricing.priced_lines`), kept as exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeops.functions.dates import month_start, week_start_sunday, weekday_name, year_start
from storeops.operators.cleaning import CLEAN_LINES_CTE, clean_order_lines
from storeops.operators.pricing import PRICED_LINES_CTE, priced_lines
from storeops.sources.tables import StoreTables

#: Periods of the day by sale hour, as counted by the order-period reports.
ORDER_PERIODS = ("Morning", "Afternoon", "Evening", "Other")


def order_period(hour: Column) -> Column:
    """Morning for hours 5-10, Afternoon 12-15, Evening 17-19, Other for the rest and NULL."""
    return (
        F.when(hour.between(5, 10), "Morning")
        .when(hour.between(12, 15), "Afternoon")
        .when(hour.between(17, 19), "Evening")
        .otherwise("Other")
    )


def _priced(t: StoreTables) -> DataFrame:
    return priced_lines(t.order_lines, t.menu_items)


def _timed(t: StoreTables) -> DataFrame:
    return _priced(t).where(F.col("created_at").isNotNull())


def busiest_hours(t: StoreTables) -> DataFrame:
    """Revenue per hour of day pooled over all dates, busiest first; NULL sale times form a row."""
    return (
        _priced(t)
        .groupBy(F.hour("created_at").cast("int").alias("busiest_hours"))
        .agg(F.sum("revenue").alias("total_sales"))
        .orderBy(F.col("total_sales").desc(), "busiest_hours")
    )


def monthly_kpis(t: StoreTables) -> DataFrame:
    """Per month number, years merged: revenue, units (named orders_per_month) and the
    average order value, revenue over distinct non-null order ids, rounded half up."""
    per_month = _priced(t).groupBy(F.month("created_at").cast("int").alias("month")).agg(
        F.sum("revenue").alias("revenue_per_month"),
        F.sum("quantity").alias("orders_per_month"),
        F.countDistinct("order_id").alias("orders"),
    )
    aov = F.when(F.col("orders") > 0, F.round(F.col("revenue_per_month") / F.col("orders"), 2))
    return per_month.select(
        "month",
        "revenue_per_month",
        "orders_per_month",
        aov.cast("decimal(27,2)").alias("avg_order_value"),
    ).orderBy("month")


def top_category(t: StoreTables, n: int = 1) -> DataFrame:
    """The ``n`` categories with most units, with eat-in / take-away unit split and revenue."""
    flag = F.col("in_or_out")
    return (
        _priced(t)
        .groupBy(F.col("item_cat").alias("profitable_category"))
        .agg(
            F.sum(F.when(flag == "out", F.col("quantity")).otherwise(0)).alias("quantity_sold_out"),
            F.sum(F.when(flag == "in", F.col("quantity")).otherwise(0)).alias("quantity_sold_in"),
            F.sum("quantity").alias("total_quantity_sold"),
            F.sum("revenue").alias("revenue_per_category"),
        )
        .orderBy(F.col("total_quantity_sold").desc(), "profitable_category")
        .limit(n)
    )


def order_periods(t: StoreTables) -> DataFrame:
    """Order-line counts per period of the day, plus a Total row that is always present."""
    lines = clean_order_lines(t.order_lines)
    per_period = lines.groupBy(order_period(F.hour("created_at")).alias("order_period")).agg(
        F.count(F.lit(1)).alias("order_count")
    )
    total = per_period.agg(F.coalesce(F.sum("order_count"), F.lit(0)).cast("long").alias("order_count")).select(
        F.lit("Total").alias("order_period"), "order_count"
    )
    order = F.array_position(F.array(*[F.lit(p) for p in ORDER_PERIODS + ("Total",)]), F.col("order_period"))
    return per_period.unionByName(total).orderBy(order)


_GRAINS = {
    "day": lambda ts: F.to_date(ts),
    "week": lambda ts: week_start_sunday(F.to_date(ts)),
    "month": month_start,
    "year": year_start,
}


def revenue_trend(t: StoreTables, grain: str = "day") -> DataFrame:
    """Revenue, units and distinct orders per period, with the change from the previous
    period that had sales.  ``grain`` is day, week (Sunday start), month or year."""
    period = _GRAINS[grain](F.col("created_at"))
    per_period = _timed(t).groupBy(period.alias("period_start")).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("quantity").alias("units"),
        F.countDistinct("order_id").alias("orders"),
    )
    # One row per period; a global window over periods is tiny (days at most).
    previous = F.lag("revenue").over(Window.orderBy("period_start"))
    return per_period.withColumn("revenue_change", (F.col("revenue") - previous).cast("decimal(27,2)")).orderBy(
        "period_start"
    )


def busiest_weekdays(t: StoreTables) -> DataFrame:
    """Revenue and distinct orders per weekday (Sunday = 1), highest revenue first."""
    day = F.to_date("created_at")
    return (
        _timed(t)
        .groupBy(F.dayofweek(day).alias("weekday"), weekday_name(day).alias("weekday_name"))
        .agg(F.sum("revenue").alias("revenue"), F.countDistinct("order_id").alias("orders"))
        .select(F.col("weekday").cast("int"), "weekday_name", "revenue", "orders")
        .orderBy(F.col("revenue").desc(), "weekday")
    )


def category_revenue(t: StoreTables) -> DataFrame:
    """Units, revenue and share of total revenue for every menu category, sold or not."""
    per_cat = _priced(t).groupBy(F.col("item_cat").alias("sold_cat")).agg(F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"))
    cats = t.menu_items.select("item_cat").distinct()
    same_cat = F.col("item_cat").eqNullSafe(F.col("sold_cat"))
    # One row per category: the grand total is a window over that small result.
    total = F.sum("revenue").over(Window.partitionBy())
    revenue = F.coalesce("revenue", F.lit(0))
    share = F.when(F.col("total") != 0, F.round(revenue / F.col("total"), 4)).cast("double")
    return (
        cats.join(per_cat, same_cat, "left")
        .withColumn("total", total)
        .select(
            "item_cat",
            F.coalesce("units", F.lit(0)).cast("long").alias("units"),
            F.coalesce("revenue", F.lit(0)).cast("decimal(26,2)").alias("revenue"),
            share.alias("revenue_share"),
        )
        .orderBy(F.col("revenue").desc(), "item_cat")
    )


def weekday_hour_heatmap(t: StoreTables) -> DataFrame:
    """Revenue per (weekday, hour), with the weekday's trading days and mean revenue per day."""
    # At most 24 rows a day: the day's first hour with sales marks it as a trading day.
    by_hour = _timed(t).groupBy(F.to_date("created_at").alias("sale_date"), F.hour("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")
    )
    opens = F.col("hour") == F.min("hour").over(Window.partitionBy("sale_date"))
    cells = by_hour.withColumn("opens", opens).groupBy(F.dayofweek("sale_date").alias("weekday"), "hour").agg(
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(26,2)").alias("revenue"),
        F.count_if("opens").alias("opened"),
    )
    return cells.withColumn("trading_days", F.sum("opened").over(Window.partitionBy("weekday"))).select(
        F.col("weekday").cast("int"),
        F.col("hour").cast("int"),
        "lines",
        "units",
        "revenue",
        "trading_days",
        (F.col("revenue").cast("double") / F.col("trading_days")).alias("avg_daily_revenue"),
    )


def category_monthly_trend(t: StoreTables) -> DataFrame:
    """Units, revenue and the month's revenue share per (calendar month, category)."""
    cells = _timed(t).groupBy(month_start("created_at").alias("month_start"), "item_cat").agg(
        F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")
    )
    month_total = F.sum("revenue").over(Window.partitionBy("month_start"))
    return cells.select(
        "month_start",
        "item_cat",
        "units",
        "revenue",
        F.when(month_total != 0, F.col("revenue").cast("double") / month_total.cast("double")).alias("month_share"),
    )


def year_over_year_monthly(t: StoreTables) -> DataFrame:
    """Revenue per (year, month) against the same month one year earlier."""
    cur = _timed(t).groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month")).agg(
        F.sum("revenue").alias("revenue")
    )
    year_before = Window.partitionBy("month").orderBy("year").rangeBetween(-1, -1)
    yoy = F.when(
        F.col("revenue_prev_year") != 0,
        F.col("revenue").cast("double") / F.col("revenue_prev_year").cast("double") - 1,
    )
    return (
        cur.withColumn("revenue_prev_year", F.max("revenue").over(year_before))
        .select(F.col("year").cast("int"), F.col("month").cast("int"), "revenue", "revenue_prev_year", yoy.alias("yoy_change"))
        .orderBy("year", "month")
    )


def dine_in_takeaway_monthly(t: StoreTables) -> DataFrame:
    """Units eaten in, taken away and other per calendar month, with the take-away share."""
    flag = F.col("in_or_out")
    per_month = _timed(t).groupBy(month_start("created_at").alias("month_start")).agg(
        F.sum(F.when(flag == "in", F.col("quantity")).otherwise(0)).alias("units_in"),
        F.sum(F.when(flag == "out", F.col("quantity")).otherwise(0)).alias("units_out"),
        F.sum(F.when(flag.isin("in", "out"), 0).otherwise(F.col("quantity"))).alias("units_other"),
    )
    both = F.col("units_in") + F.col("units_out")
    return per_month.withColumn("out_share", F.when(both != 0, F.col("units_out") / both).cast("double")).orderBy(
        "month_start"
    )


def basket_size_distribution(t: StoreTables) -> DataFrame:
    """How many orders have 1, 2, 3, ... lines, with each size's share of all orders."""
    sizes = (
        t.order_lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("lines_per_order"))
        .groupBy("lines_per_order")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    total = F.sum("orders").over(Window.partitionBy())
    return sizes.select("lines_per_order", "orders", (F.col("orders") / total).cast("double").alias("share")).orderBy(
        "lines_per_order"
    )


def daypart_category_mix(t: StoreTables) -> DataFrame:
    """Units and revenue per (period of the day, menu category)."""
    return _priced(t).groupBy(order_period(F.hour("created_at")).alias("order_period"), "item_cat").agg(
        F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")
    )


def rolling_7day_revenue(t: StoreTables) -> DataFrame:
    """Daily revenue with the total of the seven calendar days ending on each sale date.

    The frame is a calendar range (days as integers), so dates without sales count 0.
    One row per sale date makes the ordered window small.
    """
    daily = _timed(t).groupBy(F.to_date("created_at").alias("sale_date")).agg(F.sum("revenue").alias("revenue"))
    day_no = F.datediff("sale_date", F.lit("1970-01-01").cast("date"))
    frame = Window.orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "sale_date",
        "revenue",
        F.sum("revenue").over(frame).cast("decimal(26,2)").alias("rolling_7day"),
        F.count(F.lit(1)).over(frame).cast("int").alias("days_with_sales"),
    ).orderBy("sale_date")


def unmatched_order_lines(t: StoreTables) -> DataFrame:
    """Order lines whose item id is on no menu row (NULL included), per unknown id."""
    lines = clean_order_lines(t.order_lines)
    menu_ids = t.menu_items.select("item_id").distinct()
    unmatched = lines.join(menu_ids, "item_id", "left_anti")
    return unmatched.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )


def order_value_quantiles(t: StoreTables) -> DataFrame:
    """Median, 90th and 99th percentile order value per month of the order's first sale.

    Computed exactly and without collecting any group: order values are counted per
    distinct (month, value) first, then a running count over the distinct values of a
    month finds, for each q, the smallest value whose cumulative count reaches
    ``q * orders``.  A month holds only its distinct order totals, not its orders.
    """
    orders = (
        _timed(t)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("revenue").alias("value"), F.min("created_at").alias("first_sale"))
        .select(month_start("first_sale").alias("month_start"), "value")
    )
    hist = orders.groupBy("month_start", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("month_start").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("cum", F.sum("n").over(w)).withColumn(
        "orders", F.sum("n").over(Window.partitionBy("month_start"))
    )

    def q(p: float) -> Column:
        need = F.col("orders").cast("decimal(20,0)") * F.lit(str(p)).cast("decimal(4,3)")
        return F.min(F.when(F.col("cum") >= need, F.col("value"))).cast("double")

    return hist.groupBy("month_start").agg(
        F.first("orders").alias("orders"), q(0.5).alias("p50"), q(0.9).alias("p90"), q(0.99).alias("p99")
    ).orderBy("month_start")


def hourly_demand_forecast(t: StoreTables, weeks_back: int = 8, weeks_ahead: int = 2) -> DataFrame:
    """Expected lines and revenue per (date, hour) for the ``weeks_ahead`` weeks after the
    last sale date, as the mean of the same weekday and hour over the last ``weeks_back``
    weeks of history (a seasonal average; days without sales in an hour count 0).

    Columns: forecast_date, weekday, hour, expected_lines, expected_revenue, history_days.
    """
    # Lines reduce to one row per (sale date, hour) first; the latest date is a window
    # over that small result, so the lines are read once.
    hourly = _timed(t).groupBy(F.to_date("created_at").alias("sale_date"), F.hour("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue")
    )
    hourly = hourly.withColumn("last_date", F.max("sale_date").over(Window.partitionBy()))
    hist = hourly.where(F.col("sale_date") > F.date_sub(F.col("last_date"), 7 * weeks_back))
    cells = hist.groupBy(F.dayofweek("sale_date").alias("weekday"), "hour").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")
    )
    last = hourly.agg(F.max("last_date").alias("last_date"))
    days = (
        last.select(F.explode(F.sequence(F.date_sub("last_date", 7 * weeks_back - 1), F.col("last_date"))).alias("d"))
        .groupBy(F.dayofweek("d").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("history_days"))
    )
    future = last.select(
        F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", 7 * weeks_ahead))).alias("forecast_date")
    ).withColumn("weekday", F.dayofweek("forecast_date"))
    return (
        future.join(cells, "weekday")
        .join(days, "weekday")
        .select(
            "forecast_date",
            F.col("weekday").cast("int"),
            F.col("hour").cast("int"),
            (F.col("lines") / F.col("history_days")).cast("double").alias("expected_lines"),
            (F.col("revenue").cast("double") / F.col("history_days")).alias("expected_revenue"),
            "history_days",
        )
        .orderBy("forecast_date", "hour")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each report returns; tests compare.
# ---------------------------------------------------------------------------
_PRICED_WITH = f"WITH {CLEAN_LINES_CTE}, {PRICED_LINES_CTE}"
_TIMED_WITH = f"{_PRICED_WITH}, timed AS (SELECT * FROM priced WHERE created_at IS NOT NULL)"
_PERIOD = """CASE WHEN hour(created_at) BETWEEN 5 AND 10 THEN 'Morning'
  WHEN hour(created_at) BETWEEN 12 AND 15 THEN 'Afternoon'
  WHEN hour(created_at) BETWEEN 17 AND 19 THEN 'Evening' ELSE 'Other' END"""
# Half-up rounding of a decimal ratio, done in integers because DuckDB divides decimals as doubles.
_AOV = "CAST(CASE WHEN n > 0 THEN (CASE WHEN c >= 0 THEN (2 * c + n) // (2 * n) ELSE -((-2 * c + n) // (2 * n)) END) / 100 END AS DECIMAL(27,2))"

BUSIEST_HOURS_SQL = f"""{_PRICED_WITH}
SELECT CAST(hour(created_at) AS INTEGER) AS busiest_hours, CAST(sum(revenue) AS DECIMAL(26,2)) AS total_sales
FROM priced GROUP BY 1"""

MONTHLY_KPIS_SQL = f"""{_PRICED_WITH},
m AS (SELECT CAST(month(created_at) AS INTEGER) AS month, sum(revenue) AS rev, CAST(sum(quantity) AS BIGINT) AS units,
  count(DISTINCT order_id) AS n, CAST(sum(revenue) * 100 AS HUGEINT) AS c FROM priced GROUP BY 1)
SELECT month, CAST(rev AS DECIMAL(26,2)) AS revenue_per_month, units AS orders_per_month, {_AOV} AS avg_order_value FROM m"""

TOP_CATEGORY_SQL = f"""{_PRICED_WITH}
SELECT item_cat AS profitable_category,
  CAST(sum(CASE WHEN in_or_out = 'out' THEN quantity ELSE 0 END) AS BIGINT) AS quantity_sold_out,
  CAST(sum(CASE WHEN in_or_out = 'in' THEN quantity ELSE 0 END) AS BIGINT) AS quantity_sold_in,
  CAST(sum(quantity) AS BIGINT) AS total_quantity_sold, CAST(sum(revenue) AS DECIMAL(26,2)) AS revenue_per_category
FROM priced GROUP BY 1 ORDER BY total_quantity_sold DESC, profitable_category LIMIT 1"""

ORDER_PERIODS_SQL = f"""WITH {CLEAN_LINES_CTE},
p AS (SELECT {_PERIOD} AS order_period, count(*) AS order_count FROM lines GROUP BY 1)
SELECT * FROM p UNION ALL SELECT 'Total', (SELECT count(*) FROM lines)"""


def _trend_sql(period: str) -> str:
    return f"""{_TIMED_WITH},
g AS (SELECT {period} AS period_start, sum(revenue) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
  count(DISTINCT order_id) AS orders FROM timed GROUP BY 1)
SELECT period_start, CAST(revenue AS DECIMAL(26,2)) AS revenue, units, orders,
  CAST(revenue - lag(revenue) OVER (ORDER BY period_start) AS DECIMAL(27,2)) AS revenue_change FROM g"""


REVENUE_TREND_DAILY_SQL = _trend_sql("CAST(created_at AS DATE)")
REVENUE_TREND_WEEKLY_SQL = _trend_sql(
    "CAST(CAST(created_at AS DATE) - CAST(dayofweek(CAST(created_at AS DATE)) AS INTEGER) AS DATE)"
)
REVENUE_TREND_MONTHLY_SQL = _trend_sql("CAST(date_trunc('month', created_at) AS DATE)")
REVENUE_TREND_YEARLY_SQL = _trend_sql("CAST(date_trunc('year', created_at) AS DATE)")

BUSIEST_WEEKDAYS_SQL = f"""{_TIMED_WITH}
SELECT CAST(dayofweek(created_at) + 1 AS INTEGER) AS weekday, dayname(created_at) AS weekday_name,
  CAST(sum(revenue) AS DECIMAL(26,2)) AS revenue, count(DISTINCT order_id) AS orders FROM timed GROUP BY 1, 2"""

CATEGORY_REVENUE_SQL = f"""{_PRICED_WITH},
c AS (SELECT item_cat, sum(quantity) AS units, sum(revenue) AS revenue FROM priced GROUP BY 1),
t AS (SELECT sum(revenue) AS total FROM priced)
SELECT m.item_cat, CAST(coalesce(c.units, 0) AS BIGINT) AS units, CAST(coalesce(c.revenue, 0) AS DECIMAL(26,2)) AS revenue,
  CASE WHEN t.total <> 0 THEN CAST(CASE WHEN coalesce(c.revenue, 0) >= 0
    THEN (2 * CAST(coalesce(c.revenue, 0) * 100 AS HUGEINT) * 10000 + CAST(t.total * 100 AS HUGEINT))
         // (2 * CAST(t.total * 100 AS HUGEINT))
    ELSE -((-2 * CAST(coalesce(c.revenue, 0) * 100 AS HUGEINT) * 10000 + CAST(t.total * 100 AS HUGEINT))
         // (2 * CAST(t.total * 100 AS HUGEINT))) END AS DOUBLE) / 10000 END AS revenue_share
FROM (SELECT DISTINCT item_cat FROM menu_items) m LEFT JOIN c ON c.item_cat IS NOT DISTINCT FROM m.item_cat, t"""

WEEKDAY_HOUR_HEATMAP_SQL = f"""{_TIMED_WITH},
d AS (SELECT dayofweek(created_at) AS wd, count(DISTINCT CAST(created_at AS DATE)) AS trading_days FROM timed GROUP BY 1)
SELECT CAST(dayofweek(created_at) + 1 AS INTEGER) AS weekday, CAST(hour(created_at) AS INTEGER) AS hour,
  count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(26,2)) AS revenue,
  any_value(d.trading_days) AS trading_days, CAST(sum(revenue) AS DOUBLE) / any_value(d.trading_days) AS avg_daily_revenue
FROM timed JOIN d ON dayofweek(created_at) = d.wd GROUP BY 1, 2"""

CATEGORY_MONTHLY_TREND_SQL = f"""{_TIMED_WITH},
c AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month_start, item_cat, CAST(sum(quantity) AS BIGINT) AS units,
  CAST(sum(revenue) AS DECIMAL(26,2)) AS revenue FROM timed GROUP BY 1, 2)
SELECT *, CASE WHEN sum(revenue) OVER (PARTITION BY month_start) <> 0
  THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY month_start) AS DOUBLE) END AS month_share FROM c"""

YEAR_OVER_YEAR_MONTHLY_SQL = f"""{_TIMED_WITH},
c AS (SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
  CAST(sum(revenue) AS DECIMAL(26,2)) AS revenue FROM timed GROUP BY 1, 2)
SELECT c.year, c.month, c.revenue, p.revenue AS revenue_prev_year,
  CASE WHEN p.revenue <> 0 THEN CAST(c.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) - 1 END AS yoy_change
FROM c LEFT JOIN c p ON p.year = c.year - 1 AND p.month = c.month"""

DINE_IN_TAKEAWAY_MONTHLY_SQL = f"""{_TIMED_WITH},
c AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month_start,
  CAST(sum(CASE WHEN in_or_out = 'in' THEN quantity ELSE 0 END) AS BIGINT) AS units_in,
  CAST(sum(CASE WHEN in_or_out = 'out' THEN quantity ELSE 0 END) AS BIGINT) AS units_out,
  CAST(sum(CASE WHEN in_or_out IN ('in', 'out') THEN 0 ELSE quantity END) AS BIGINT) AS units_other
  FROM timed GROUP BY 1)
SELECT *, CASE WHEN units_in + units_out <> 0 THEN units_out / (units_in + units_out) END AS out_share FROM c"""

BASKET_SIZE_DISTRIBUTION_SQL = """WITH o AS (SELECT order_id, count(*) AS lines FROM order_lines WHERE order_id IS NOT NULL GROUP BY 1)
SELECT lines AS lines_per_order, count(*) AS orders, count(*) / (SELECT count(*) FROM o) AS share FROM o GROUP BY 1"""

DAYPART_CATEGORY_MIX_SQL = f"""{_PRICED_WITH}
SELECT {_PERIOD} AS order_period, item_cat, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(26,2)) AS revenue
FROM priced GROUP BY 1, 2"""

ROLLING_7DAY_REVENUE_SQL = f"""{_TIMED_WITH},
d AS (SELECT CAST(created_at AS DATE) AS sale_date, sum(revenue) AS revenue FROM timed GROUP BY 1)
SELECT a.sale_date, CAST(any_value(a.revenue) AS DECIMAL(26,2)) AS revenue, CAST(sum(b.revenue) AS DECIMAL(26,2)) AS rolling_7day,
  CAST(count(*) AS INTEGER) AS days_with_sales
FROM d a JOIN d b ON b.sale_date BETWEEN a.sale_date - 6 AND a.sale_date GROUP BY a.sale_date"""

UNMATCHED_ORDER_LINES_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT item_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, min(created_at) AS first_seen, max(created_at) AS last_seen
FROM lines l WHERE NOT EXISTS (SELECT 1 FROM menu_items m WHERE m.item_id = l.item_id) GROUP BY 1"""

ORDER_VALUE_QUANTILES_SQL = f"""{_TIMED_WITH},
o AS (SELECT order_id, sum(revenue) AS v, CAST(date_trunc('month', min(created_at)) AS DATE) AS month_start
      FROM timed WHERE order_id IS NOT NULL GROUP BY 1),
r AS (SELECT month_start, v, count(*) OVER (PARTITION BY month_start) AS n,
      count(*) OVER (PARTITION BY month_start ORDER BY v RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM o)
SELECT month_start, any_value(n) AS orders,
  CAST(min(CASE WHEN cum * 100 >= 50 * n THEN v END) AS DOUBLE) AS p50,
  CAST(min(CASE WHEN cum * 100 >= 90 * n THEN v END) AS DOUBLE) AS p90,
  CAST(min(CASE WHEN cum * 100 >= 99 * n THEN v END) AS DOUBLE) AS p99
FROM r GROUP BY 1"""

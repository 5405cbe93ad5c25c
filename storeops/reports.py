"""Entry points over an export folder: each takes ``(spark, base_dir)`` and returns a lazy DataFrame.

``base_dir`` holds the nine raw tables as ``<name>.parquet``.  Each function runs one
report with its standard parameters; call the functions of :mod:`storeops.plans` directly
to pass other parameters or tables from elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeops.operators.cleaning import (
    clean_order_lines,
    clean_shift_log,
    clean_shift_templates,
)
from storeops.plans.customers import (
    approx_distinct_customers_daily,
    customer_favourite_item,
    customer_monthly_cohorts,
    customer_name_variants,
    customer_segment_clusters,
    customer_segments,
    customer_visit_gaps,
    frequent_customers,
    lapsed_customers,
    lapsed_named_customers,
    loyal_customers,
    new_vs_returning_customers,
    top_customers_by_spend,
)
from storeops.plans.menu import (
    best_sellers,
    frequent_itemsets,
    ingredient_usage,
    item_combos,
    item_pair_association,
    item_profit,
    low_stock,
    marketing_tiers,
    menu_engineering_matrix,
    menu_review,
    menu_review_with_unsold,
    monthly_item_rank_changes,
    recipe_unit_cost,
    size_mix_by_drink,
    stock_days_left,
    top_drinks,
    top_item_by_daypart,
)
from storeops.plans.sales import (
    basket_size_distribution,
    busiest_hours,
    busiest_weekdays,
    category_monthly_trend,
    category_revenue,
    daypart_category_mix,
    dine_in_takeaway_monthly,
    hourly_demand_forecast,
    monthly_kpis,
    order_periods,
    order_value_quantiles,
    revenue_trend,
    rolling_7day_revenue,
    top_category,
    unmatched_order_lines,
    weekday_hour_heatmap,
    year_over_year_monthly,
)
from storeops.plans.finance import monthly_profit_and_loss
from storeops.plans.baskets import item_groups_bought_together
from storeops.plans.demand import item_demand_levels, item_price_elasticity
from storeops.plans.loyalty import build_customer_register, customer_survival_curve, regulars_next_purchase
from storeops.plans.offers import customer_item_offers
from storeops.plans.periods import any_period_customer_figures
from storeops.plans.prices import item_price_history, price_change_impact, revenue_at_sale_price
from storeops.plans.totals import sales_totals_all_levels
from storeops.plans.workforce import (
    hourly_staffing_vs_sales,
    hours_ranking,
    overlapping_shift_assignments,
    overtime,
    peak_hour_staffing_gap,
    revenue_per_labor_hour,
    roster_vs_log_discrepancy,
    shared_shifts,
    shifts_worked,
    staff_no_show_rate,
    staff_revenue_ranking,
    staff_tenure_summary,
    top_shift_staff,
    top_shift_staff_unweighted,
    uncovered_shift_slots,
    understaffed_shifts,
    weekly_hours,
    weekly_hours_overnight,
    weekly_labor_cost,
    workload_rebalance,
)
from storeops.plans.jobs import publish_report_views, run_store_reports, unfinished_run
from storeops.plans.quality import (
    merge_order_lines,
    new_run_folder,
    quarantine_order_lines,
    write_validation_summary,
)
from storeops.plans.audit import late_arrival_audit
from storeops.plans.sales_table import build_sales_table
from storeops.plans.scheduling import shift_reallocation_plan
from storeops.sources.tables import create_store_tables, load_tables, read_price_changes, table_path
from storeops.streaming.alerts import live_no_show_alerts, live_stock_alerts
from storeops.streaming.ingest import ingest_available, line_table
from storeops.streaming.revenue import hourly_revenue_stream, sliding_hour_revenue_stream
from storeops.streaming.sessions import customer_visit_sessions

#: Catalog database the table jobs publish to.
STORE_DATABASE = "store"
#: Catalog database the standard report run writes its output tables to.
REPORTS_DATABASE = "store_reports"


def run_clean_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed order lines: parsed sale times, lower-cased eat-in/take-away flag."""
    t = load_tables(spark, base_dir)
    return clean_order_lines(t.order_lines)


def run_clean_shift_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed worked-shift log with parsed dates."""
    t = load_tables(spark, base_dir)
    return clean_shift_log(t.shift_log)


def run_clean_shift_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shift templates with start and end seconds since midnight."""
    t = load_tables(spark, base_dir)
    return clean_shift_templates(t.shift)


def run_weekly_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole hours per employee per Sunday-start week."""
    t = load_tables(spark, base_dir)
    return weekly_hours(t)


def run_weekly_hours_overnight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly hours with overnight shifts ending next morning."""
    t = load_tables(spark, base_dir)
    return weekly_hours_overnight(t)


def run_overtime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employee-weeks above 25 hours."""
    t = load_tables(spark, base_dir)
    return overtime(t)


def run_hours_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense ranking of employee-weeks by hours."""
    t = load_tables(spark, base_dir)
    return hours_ranking(t)


def run_workload_rebalance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Over-worked paired with under-worked employees."""
    t = load_tables(spark, base_dir)
    return workload_rebalance(t)


def run_shared_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slots worked by more than one logged employee."""
    t = load_tables(spark, base_dir)
    return shared_shifts(t)


def run_understaffed_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slots worked by only one logged employee."""
    t = load_tables(spark, base_dir)
    return understaffed_shifts(t)


def run_shifts_worked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rostered shifts per employee since a date."""
    t = load_tables(spark, base_dir)
    return shifts_worked(t, since='2024-01-01')


def run_top_shift_staff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff of the highest-revenue slot, revenue weighted by headcount."""
    t = load_tables(spark, base_dir)
    return top_shift_staff(t)


def run_top_shift_staff_unweighted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff of the highest-revenue slot, each sale once."""
    t = load_tables(spark, base_dir)
    return top_shift_staff_unweighted(t)


def run_staff_revenue_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees ranked by revenue made during their shifts."""
    t = load_tables(spark, base_dir)
    return staff_revenue_ranking(t)


def run_staff_tenure_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last shift, shifts, hours and weeks per employee."""
    t = load_tables(spark, base_dir)
    return staff_tenure_summary(t)


def run_weekly_labor_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid minutes and labour cost per employee-week."""
    t = load_tables(spark, base_dir)
    return weekly_labor_cost(t)


def run_revenue_per_labor_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per rostered staff hour per slot."""
    t = load_tables(spark, base_dir)
    return revenue_per_labor_hour(t)


def run_hourly_staffing_vs_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per trading hour next to staff on duty."""
    t = load_tables(spark, base_dir)
    return hourly_staffing_vs_sales(t)


def run_roster_vs_log_discrepancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned roster against logged shifts."""
    t = load_tables(spark, base_dir)
    return roster_vs_log_discrepancy(t)


def run_overlapping_shift_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """One employee on two overlapping shifts."""
    t = load_tables(spark, base_dir)
    return overlapping_shift_assignments(t)


def run_uncovered_shift_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Template slots with at most one rostered person."""
    t = load_tables(spark, base_dir)
    return uncovered_shift_slots(t)


def run_busiest_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per hour of day."""
    t = load_tables(spark, base_dir)
    return busiest_hours(t)


def run_monthly_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, units and average order value per month number."""
    t = load_tables(spark, base_dir)
    return monthly_kpis(t)


def run_top_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category with most units."""
    t = load_tables(spark, base_dir)
    return top_category(t)


def run_order_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts per period of the day plus a total."""
    t = load_tables(spark, base_dir)
    return order_periods(t)


def run_revenue_trend_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily revenue trend."""
    t = load_tables(spark, base_dir)
    return revenue_trend(t, 'day')


def run_revenue_trend_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly (Sunday-start) revenue trend."""
    t = load_tables(spark, base_dir)
    return revenue_trend(t, 'week')


def run_revenue_trend_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue trend, years apart."""
    t = load_tables(spark, base_dir)
    return revenue_trend(t, 'month')


def run_revenue_trend_yearly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly revenue trend."""
    t = load_tables(spark, base_dir)
    return revenue_trend(t, 'year')


def run_busiest_weekdays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and orders per weekday."""
    t = load_tables(spark, base_dir)
    return busiest_weekdays(t)


def run_category_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, revenue and revenue share per category."""
    t = load_tables(spark, base_dir)
    return category_revenue(t)


def run_weekday_hour_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by weekday and hour."""
    t = load_tables(spark, base_dir)
    return weekday_hour_heatmap(t)


def run_category_monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category units, revenue and share per month."""
    t = load_tables(spark, base_dir)
    return category_monthly_trend(t)


def run_year_over_year_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue against the same month a year earlier."""
    t = load_tables(spark, base_dir)
    return year_over_year_monthly(t)


def run_dine_in_takeaway_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly eat-in versus take-away units."""
    t = load_tables(spark, base_dir)
    return dine_in_takeaway_monthly(t)


def run_basket_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per number of lines."""
    t = load_tables(spark, base_dir)
    return basket_size_distribution(t)


def run_daypart_category_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and revenue per period and category."""
    t = load_tables(spark, base_dir)
    return daypart_category_mix(t)


def run_rolling_7day_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily revenue with its trailing seven-day total."""
    t = load_tables(spark, base_dir)
    return rolling_7day_revenue(t)


def run_unmatched_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose item is not on the menu, per id."""
    t = load_tables(spark, base_dir)
    return unmatched_order_lines(t)


def run_order_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, p90 and p99 order value per month."""
    t = load_tables(spark, base_dir)
    return order_value_quantiles(t)


def run_hourly_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seasonal-average forecast of lines and revenue per hour."""
    t = load_tables(spark, base_dir)
    return hourly_demand_forecast(t)


def run_frequent_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with 14+ lines in one week-of-month group."""
    t = load_tables(spark, base_dir)
    return frequent_customers(t)


def run_lapsed_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names without a line in the last 30 days, NOT IN semantics."""
    t = load_tables(spark, base_dir)
    return lapsed_customers(t, as_of='2026-01-01')


def run_lapsed_named_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named customers without a line in the last 30 days."""
    t = load_tables(spark, base_dir)
    return lapsed_named_customers(t, as_of='2026-01-01')


def run_loyal_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with 10+ lines on 5+ days."""
    t = load_tables(spark, base_dir)
    return loyal_customers(t)


def run_customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Core, Frequent, Big Spender or Occasional."""
    t = load_tables(spark, base_dir)
    return customer_segments(t)


def run_top_customers_by_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten named customers who spent most."""
    t = load_tables(spark, base_dir)
    return top_customers_by_spend(t)


def run_customer_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names typed several ways."""
    t = load_tables(spark, base_dir)
    return customer_name_variants(t)


def run_customer_monthly_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort retention by first-purchase month."""
    t = load_tables(spark, base_dir)
    return customer_monthly_cohorts(t)


def run_new_vs_returning_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """New versus returning named customers per month."""
    t = load_tables(spark, base_dir)
    return new_vs_returning_customers(t)


def run_customer_favourite_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each named customer's most ordered item."""
    t = load_tables(spark, base_dir)
    return customer_favourite_item(t)


def run_customer_visit_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visit days and gaps per named customer."""
    t = load_tables(spark, base_dir)
    return customer_visit_gaps(t)


def run_approx_distinct_customers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct named customers per day."""
    t = load_tables(spark, base_dir)
    return approx_distinct_customers_daily(t)


def run_customer_segment_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four k-means customer segments."""
    t = load_tables(spark, base_dir)
    return customer_segment_clusters(t)


def run_best_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five best-selling items by units."""
    t = load_tables(spark, base_dir)
    return best_sellers(t)


def run_top_drinks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five best-selling drinks by units."""
    t = load_tables(spark, base_dir)
    return top_drinks(t)


def run_menu_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Removal, Discount or Keep per sold item."""
    t = load_tables(spark, base_dir)
    return menu_review(t)


def run_menu_review_with_unsold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Menu review including never-sold items."""
    t = load_tables(spark, base_dir)
    return menu_review_with_unsold(t)


def run_marketing_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top, moderate or low seller per name and category."""
    t = load_tables(spark, base_dir)
    return marketing_tiers(t)


def run_low_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingredients below five packs."""
    t = load_tables(spark, base_dir)
    return low_stock(t)


def run_item_combos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item pairs and triples within orders."""
    t = load_tables(spark, base_dir)
    return item_combos(t)


def run_top_item_by_daypart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most ordered item per daypart band."""
    t = load_tables(spark, base_dir)
    return top_item_by_daypart(t)


def run_item_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, unit cost and profit per item."""
    t = load_tables(spark, base_dir)
    return item_profit(t)


def run_menu_engineering_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Star, Plowhorse, Puzzle or Dog per costed item."""
    t = load_tables(spark, base_dir)
    return menu_engineering_matrix(t)


def run_recipe_unit_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingredient cost of one serving per recipe."""
    t = load_tables(spark, base_dir)
    return recipe_unit_cost(t)


def run_ingredient_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly ingredient use implied by sales."""
    t = load_tables(spark, base_dir)
    return ingredient_usage(t)


def run_stock_days_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days of stock left at the recent use rate."""
    t = load_tables(spark, base_dir)
    return stock_days_left(t)


def run_size_mix_by_drink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size shares of items sold in several sizes."""
    t = load_tables(spark, base_dir)
    return size_mix_by_drink(t)


def run_monthly_item_rank_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly item ranks and their moves."""
    t = load_tables(spark, base_dir)
    return monthly_item_rank_changes(t)


def run_item_pair_association(spark: SparkSession, base_dir: str) -> DataFrame:
    """Support, confidence and lift of item pairs."""
    t = load_tables(spark, base_dir)
    return item_pair_association(t)


def run_frequent_itemsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item sets in at least 1% of orders."""
    t = load_tables(spark, base_dir)
    return frequent_itemsets(t)


def run_create_store_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the nine raw tables as typed tables of the store database; row count per table."""
    return create_store_tables(spark, load_tables(spark, base_dir), STORE_DATABASE, new_run_folder(spark, "warehouse"))


def run_validate_store_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared-constraint violations of the nine tables, saved as a catalog table."""
    t = load_tables(spark, base_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {STORE_DATABASE}")
    return write_validation_summary(
        spark, t, f"{STORE_DATABASE}.constraint_violations", new_run_folder(spark, "warehouse")
    )


def run_quarantine_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accept or quarantine every raw order line, writing both outcome tables."""
    return quarantine_order_lines(
        spark, load_tables(spark, base_dir).order_lines, STORE_DATABASE, new_run_folder(spark, "warehouse")
    )


def run_merge_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the order lines, as one delivery, into a fresh line table keyed by row_id."""
    root = new_run_folder(spark, "line-table")
    return merge_order_lines(spark, load_tables(spark, base_dir).order_lines, root)


def run_publish_report_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the monthly KPI, category revenue and customer segment views; rows per view."""
    lines, menu = (f"parquet.`{table_path(base_dir, name)}`" for name in ("order_lines", "menu_items"))
    return publish_report_views(spark, lines, menu)


def run_build_sales_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide sales table of every accepted till line, written as one catalog table."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {STORE_DATABASE}")
    return build_sales_table(
        spark, load_tables(spark, base_dir), read_price_changes(spark, base_dir), f"{STORE_DATABASE}.sales",
        new_run_folder(spark, "warehouse"),
    )


def run_run_store_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the 22 standard reports into their own output tables; rows per report.

    A run over the same tables that was stopped before is continued.
    """
    import hashlib
    from datetime import datetime, timezone

    source = hashlib.sha256(base_dir.encode()).hexdigest()[:12]
    started = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")

    return run_store_reports(
        spark,
        load_tables(spark, base_dir),
        REPORTS_DATABASE,
        run_id=unfinished_run(spark, REPORTS_DATABASE, source) or f"{source}-{started}",
        location=new_run_folder(spark, "warehouse"),
    )


def _table_files(base_dir: str, name: str) -> str:
    # A glob naming the table's file(s); a streaming file source needs a directory or a pattern.
    return table_path(base_dir, name)[:-1] + "[t]"


def _line_files(base_dir: str) -> str:
    return _table_files(base_dir, "order_lines")


def run_late_arrival_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that arrived more than an hour behind lines already received."""
    return late_arrival_audit(load_tables(spark, base_dir))


def run_stream_order_lines_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the order lines into a fresh line table, copies dropped; the final table."""
    root = new_run_folder(spark, "line-stream")
    ingest_available(spark, _line_files(base_dir), f"{root}/lines", f"{root}/checkpoint")
    return line_table(spark, f"{root}/lines")


def run_hourly_revenue_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per clock hour from the till stream, after the whole feed is read."""
    t = load_tables(spark, base_dir)
    return hourly_revenue_stream(spark, _line_files(base_dir), t.menu_items, new_run_folder(spark, "hourly-stream"))


def run_sliding_hour_revenue_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per hour window every 15 minutes from the till stream."""
    t = load_tables(spark, base_dir)
    return sliding_hour_revenue_stream(spark, _line_files(base_dir), t.menu_items, new_run_folder(spark, "sliding-stream"))


def run_customer_visit_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named customers' visits from the till stream, 30 minutes without a line ending one."""
    t = load_tables(spark, base_dir)
    return customer_visit_sessions(spark, _line_files(base_dir), t.menu_items, new_run_folder(spark, "sessions"))


def run_shift_reallocation_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proposed shift hand-overs from over-worked to under-worked employees, per week."""
    return shift_reallocation_plan(load_tables(spark, base_dir))


def run_staff_no_show_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned shifts, logged shifts, no-shows and unplanned shifts per employee."""
    return staff_no_show_rate(load_tables(spark, base_dir))


def run_peak_hour_staffing_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Till lines per rostered person by weekday and hour, and where people are missing."""
    return peak_hour_staffing_gap(load_tables(spark, base_dir))


def run_monthly_profit_and_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue less ingredient cost and wages."""
    return monthly_profit_and_loss(load_tables(spark, base_dir))


def run_customer_item_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three menu items per named customer that they have not bought yet."""
    return customer_item_offers(load_tables(spark, base_dir))


def run_item_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The periods in which each item had one price."""
    return item_price_history(read_price_changes(spark, base_dir))


def run_revenue_at_sale_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue per item at the price of the day of sale."""
    return revenue_at_sale_price(load_tables(spark, base_dir).order_lines, read_price_changes(spark, base_dir))


def run_price_change_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and revenue in the four weeks before and after each price change."""
    return price_change_impact(load_tables(spark, base_dir).order_lines, read_price_changes(spark, base_dir))


def run_live_stock_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingredients that ran low or out, from the till stream, recipes and stock."""
    return live_stock_alerts(spark, _table_files(base_dir, "order_lines"), load_tables(spark, base_dir), new_run_folder(spark, "stock-alerts"))


def run_live_no_show_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned shifts that nobody has logged, after the roster and the log have been read."""
    rota, log = _table_files(base_dir, "rota"), _table_files(base_dir, "shift_log")
    return live_no_show_alerts(spark, rota, log, load_tables(spark, base_dir).shift, new_run_folder(spark, "no-show-alerts"))


def run_sales_totals_all_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, revenue and orders at every level of products and periods."""
    return sales_totals_all_levels(load_tables(spark, base_dir))


def run_any_period_customer_figures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customers and order values of every run of months, from stored daily summaries."""
    return any_period_customer_figures(spark, load_tables(spark, base_dir), new_run_folder(spark, "daily-summaries"))


def run_item_price_elasticity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each item's sales react to its price, tested on the last three months."""
    return item_price_elasticity(load_tables(spark, base_dir).order_lines, read_price_changes(spark, base_dir))


def run_item_demand_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The levels of weekly demand that each item went through."""
    return item_demand_levels(load_tables(spark, base_dir))


def run_regulars_next_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item sequences that recur over regular customers' successive visits."""
    return regulars_next_purchase(spark, load_tables(spark, base_dir), new_run_folder(spark, "visits"))


def run_customer_survival_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """The share of customers still active after so many days."""
    return customer_survival_curve(load_tables(spark, base_dir), as_of="2026-01-01")


def run_build_customer_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per customer, misspelt names joined to the customer they mean."""
    return build_customer_register(spark, load_tables(spark, base_dir), new_run_folder(spark, "customers"))


def run_item_groups_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of menu items that sell together."""
    return item_groups_bought_together(load_tables(spark, base_dir))

"""Menu, basket and stock reports: best sellers, menu review, combinations, costs and stock.

Item-level sales are grouped by ``(item_name, item_id)`` so sizes stay apart, except
where a report merges sizes by name.  Basket reports work on one order at a time,
after compressing each order to its distinct items, so their cost grows with the
number of distinct items per order and never with repeated lines.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeops.functions.dates import month_start
from storeops.operators.cleaning import CLEAN_LINES_CTE, clean_order_lines, gather_orders
from storeops.operators.pricing import PRICED_LINES_CTE, priced_lines
from storeops.sources.tables import StoreTables

#: Categories that count as coffee-bar drinks for the drinks-only best-seller list.
DRINK_CATEGORIES = ("Hot Drinks", "Cold Drinks")
#: Orders with the same items that are handed to the search for item sets in one piece.
PART_ORDERS = 100_000


def item_sales(t: StoreTables, categories: Sequence[str] | None = None) -> DataFrame:
    """Units and revenue per (item_name, item_id) over priced lines, optionally per category."""
    priced = priced_lines(t.order_lines, t.menu_items)
    if categories is not None:
        priced = priced.where(F.col("item_cat").isin(list(categories)))
    return priced.groupBy("item_name", "item_id").agg(
        F.sum("quantity").alias("quantity_sold"), F.sum("revenue").alias("revenue_contribution")
    )


def best_sellers(t: StoreTables, n: int = 5, categories: Sequence[str] | None = None) -> DataFrame:
    """The ``n`` items with most units, ties by item id then name; revenue is an amount."""
    return item_sales(t, categories).orderBy(F.col("quantity_sold").desc(), "item_id", "item_name").limit(n)


def top_drinks(t: StoreTables, n: int = 5, categories: Sequence[str] = DRINK_CATEGORIES) -> DataFrame:
    """:func:`best_sellers` restricted to the drink categories."""
    return best_sellers(t, n=n, categories=categories)


def menu_review(
    t: StoreTables,
    low: int = 5,
    mid: int = 10,
    high: int = 15,
    min_revenue: int = 40,
    include_unsold: bool = False,
) -> DataFrame:
    """Removal, Discount or Keep per item by units and revenue; the first matching rule wins.

    Items with ``low <= units < mid`` and revenue at most ``min_revenue`` match no rule:
    their status is NULL and reason ``Unknown``.  ``include_unsold`` adds menu items that
    never sold, with 0 units, which the rules mark for removal.
    """
    sales = item_sales(t)
    if include_unsold:
        items = t.menu_items.select(F.col("item_name").alias("name"), F.col("item_id").alias("id")).distinct()
        sold = F.col("name").eqNullSafe(F.col("item_name")) & (F.col("id") == F.col("item_id"))
        sales = items.join(sales, sold, "left").select(
            F.col("name").alias("item_name"),
            F.col("id").alias("item_id"),
            F.coalesce("quantity_sold", F.lit(0)).cast("long").alias("quantity_sold"),
            F.coalesce("revenue_contribution", F.lit(0)).cast("decimal(26,2)").alias("revenue_contribution"),
        )
    q = F.col("quantity_sold")
    r = F.col("revenue_contribution")
    rules = [
        (q < low, "Removal", "Very Low Sales"),
        ((q <= mid) & (r > min_revenue), "Discount", "High Price Items"),
        (q.between(mid, high), "Discount", "Medium Sales"),
        (q > high, "Keep", "High Sales"),
    ]
    status = F.when(rules[0][0], rules[0][1])
    reason = F.when(rules[0][0], rules[0][2])
    for cond, s, why in rules[1:]:
        status = status.when(cond, s)
        reason = reason.when(cond, why)
    return sales.select(
        "item_name",
        "item_id",
        "quantity_sold",
        "revenue_contribution",
        status.alias("status_recommendation"),
        reason.otherwise("Unknown").alias("reason"),
    ).orderBy("quantity_sold", "revenue_contribution", "item_id")


def menu_review_with_unsold(t: StoreTables) -> DataFrame:
    """:func:`menu_review` including never-sold menu items."""
    return menu_review(t, include_unsold=True)


def marketing_tiers(t: StoreTables, top: int = 30, moderate: int = 20) -> DataFrame:
    """Top, moderate or low seller per (item name, category); sizes of one name merge."""
    units = F.col("total_quantity_sold")
    tier = (
        F.when(units >= top, "Top Seller - Focus Marketing")
        .when(units >= moderate, "Moderate Seller - Some Marketing")
        .otherwise("Low Seller - Little or No Marketing")
    )
    return (
        priced_lines(t.order_lines, t.menu_items)
        .groupBy("item_name", "item_cat")
        .agg(F.sum("quantity").alias("total_quantity_sold"))
        .withColumn("marketing_recommendation", tier)
        .orderBy(units.desc(), "item_name", "item_cat")
    )


def low_stock(t: StoreTables, threshold: int = 5) -> DataFrame:
    """Ingredients whose summed stock entries are below ``threshold`` packs."""
    return (
        t.inventory.join(t.ingredients, "ing_id")
        .groupBy("ing_id", "ing_name", "ing_weight", F.col("ing_meas").alias("measurement"))
        .agg(F.sum("quantity").alias("quantity_left"))
        .where(F.col("quantity_left") < threshold)
        .orderBy("quantity_left", "ing_id")
    )


def item_combos(t: StoreTables, min_frequency: int = 1) -> DataFrame:
    """Frequency of item pairs and triples within one order, labelled ``name->name[->name]``.

    Combinations are of lines with strictly increasing item ids (binary order), so
    repeated lines multiply counts (``n_a * n_b [* n_c]``) and equal ids never combine.
    A combination with an unnamed item has no label.  Orders are shuffled once; their items
    are combined inside the order's row.
    """
    sold = t.order_lines.where(F.col("order_id").isNotNull() & F.col("item_id").isNotNull()).select("order_id", "item_id")
    # The order's items are counted, listed and combined where they arrive.
    counts = gather_orders(sold, t.order_lines).groupBy("order_id", "item_id").agg(F.count(F.lit(1)).alias("n"))
    item = F.struct("item_id", "item_name", "n")
    baskets = (
        counts.join(t.menu_items.select("item_id", "item_name"), "item_id")
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_list(item)).alias("items"))
        .where(F.size("items") > 1)
    )

    later = lambda last: F.filter("items", lambda i: i.item_id > last)
    pairs = (
        baskets.select("items", F.explode("items").alias("a"))
        .select("items", "a", F.explode(later(F.col("a.item_id"))).alias("b"))
        .select(
            F.concat("a.item_name", F.lit("->"), "b.item_name").alias("item_chain"),
            (F.col("a.n") * F.col("b.n")).alias("w"),
            later(F.col("b.item_id")).alias("thirds"),
        )
    )
    # A pair is listed itself and, once per later item, as a triple.
    nothing = F.struct(F.lit(None).cast("string").alias("item_name"), F.lit(1).cast("long").alias("n"), F.lit(False).alias("third"))
    thirds = F.transform("thirds", lambda i: F.struct(i.item_name.alias("item_name"), i.n.alias("n"), F.lit(True).alias("third")))
    chains = pairs.select("item_chain", "w", F.explode(F.concat(F.array(nothing), thirds)).alias("i")).select(
        F.when(F.col("i.third"), F.concat("item_chain", F.lit("->"), "i.item_name")).otherwise(F.col("item_chain")).alias("item_chain"),
        (F.col("w") * F.col("i.n")).alias("w"),
        F.when(F.col("i.third"), 3).otherwise(2).alias("chain_length"),
    )
    return (
        chains
        .groupBy("item_chain", "chain_length")
        .agg(F.sum("w").alias("frequency"))
        .where(F.col("frequency") >= min_frequency)
        .select("item_chain", "frequency", F.col("chain_length").cast("int"))
        .orderBy(F.col("chain_length").desc(), F.col("frequency").desc(), "item_chain")
    )


#: Bands of the day by sale hour for the top-item report (wider than the order periods).
DAYPART_BANDS = (("Morning", 5, 11), ("Afternoon", 12, 16), ("Evening", 17, 20))


def top_item_by_daypart(t: StoreTables) -> DataFrame:
    """The item with most lines in each band (ties to the lowest id, NULL first); items not on
    the menu keep their id and are named ``No Data``."""
    hour = F.hour("created_at")
    band = None
    for name, lo, hi in DAYPART_BANDS:
        band = F.when(hour.between(lo, hi), name) if band is None else band.when(hour.between(lo, hi), name)
    # Aggregate first and drop the other hours afterwards, so the band is computed once per line.
    counts = (
        clean_order_lines(t.order_lines)
        .groupBy(band.alias("time_of_day"), "item_id")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .where(F.col("time_of_day").isNotNull())
    )
    best = counts.groupBy("time_of_day").agg(
        F.min_by(
            F.struct("item_id", "order_count"),
            F.struct((-F.col("order_count")).alias("k"), F.col("item_id").isNotNull().alias("nn"), F.col("item_id")),
        ).alias("best")
    )
    names = t.menu_items.groupBy("item_id").agg(F.min("item_name").alias("item_name"))
    order = F.array_position(F.array(*[F.lit(b[0]) for b in DAYPART_BANDS]), F.col("time_of_day"))
    return (
        best.select("time_of_day", F.col("best.item_id").alias("item_id"), F.col("best.order_count").alias("order_count"))
        .join(names, "item_id", "left")
        .select("time_of_day", "item_id", F.coalesce("item_name", F.lit("No Data")).alias("item_name"), "order_count")
        .orderBy(order)
    )


def recipe_costs(t: StoreTables) -> DataFrame:
    """Per recipe id: row count, completeness and the rounded ingredient cost of one serving."""
    ing = t.ingredients.select("ing_id", "ing_price", "ing_weight", F.lit(True).alias("found"))
    term = F.round(F.col("quantity") * F.col("ing_price") / F.col("ing_weight"), 4)
    usable = F.col("found").isNotNull() & F.col("ing_price").isNotNull() & (F.col("ing_weight") != 0)
    rows = t.recipe.join(ing, "ing_id", "left").select(
        "recipe_id", F.when(usable, term).alias("term"), usable.alias("usable")
    )
    return rows.groupBy("recipe_id").agg(
        F.count(F.lit(1)).alias("ingredient_rows"),
        F.bool_and("usable").alias("complete"),
        F.sum("term").alias("cost"),
    ).select(
        "recipe_id",
        "ingredient_rows",
        "complete",
        F.when(F.col("complete"), F.col("cost")).cast("decimal(20,4)").alias("unit_cost"),
    )


def recipe_unit_cost(t: StoreTables) -> DataFrame:
    """Ingredient cost of one serving per recipe, flagging incomplete recipes and those on the menu."""
    skus = t.menu_items.select(F.col("sku").alias("recipe_id")).where(F.col("recipe_id").isNotNull()).distinct()
    return (
        recipe_costs(t)
        .join(skus.withColumn("on_menu", F.lit(True)), "recipe_id", "left")
        .select("recipe_id", "ingredient_rows", "complete", "unit_cost", F.coalesce("on_menu", F.lit(False)).alias("on_menu"))
    )


def item_unit_costs(t: StoreTables) -> DataFrame:
    """``unit_cost`` per menu ``item_id``: the recipe cost of its sku, the smallest if it has several."""
    sku = t.menu_items.groupBy("item_id").agg(F.min("sku").alias("sku"))
    costs = recipe_costs(t).select(F.col("recipe_id").alias("sku"), "unit_cost")
    return sku.join(costs, "sku", "left").select("item_id", "unit_cost")


def item_profit(t: StoreTables) -> DataFrame:
    """Units, revenue, ingredient cost per unit and profit per sold (item_id, item_name)."""
    sales = (
        priced_lines(t.order_lines, t.menu_items)
        .groupBy("item_id", "item_name")
        .agg(F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"))
    )
    profit = F.col("revenue") - F.col("units") * F.col("unit_cost")
    return (
        sales.join(item_unit_costs(t), "item_id", "left")
        .select("item_id", "item_name", "units", "revenue", "unit_cost", profit.cast("decimal(38,4)").alias("profit"))
    )


def menu_engineering_matrix(t: StoreTables) -> DataFrame:
    """Star, Plowhorse, Puzzle or Dog per costed item by popularity and unit margin.

    Popular means at least 70% of the mean units per item; a high margin is at least
    the average margin per unit over all these items.
    """
    items = item_profit(t).where(F.col("unit_cost").isNotNull() & (F.col("units") > 0))
    # One row per menu item: the menu-wide figures are windows over that small result.
    everything = Window.partitionBy()
    items = (
        items.withColumn("n", F.count(F.lit(1)).over(everything))
        .withColumn("sum_units", F.sum("units").over(everything))
        .withColumn("sum_profit", F.sum("profit").over(everything))
    )
    popular = F.col("units") >= F.lit(0.7) * (F.col("sum_units") / F.col("n"))
    margin = (F.col("profit") / F.col("units")).cast("double")
    margin_high = F.col("unit_margin") >= (F.col("sum_profit") / F.col("sum_units")).cast("double")
    quadrant = (
        F.when(F.col("popularity_high") & F.col("margin_high"), "Star")
        .when(F.col("popularity_high"), "Plowhorse")
        .when(F.col("margin_high"), "Puzzle")
        .otherwise("Dog")
    )
    return (
        items.withColumn("unit_margin", margin)
        .withColumn("popularity_high", popular)
        .withColumn("margin_high", margin_high)
        .select("item_id", "item_name", "units", "unit_margin", "popularity_high", "margin_high", quadrant.alias("quadrant"))
    )


def _units_per_day_sku(t: StoreTables) -> DataFrame:
    """Units of priced lines with a sale time per (sale date, sku): at most days x menu rows."""
    return (
        priced_lines(t.order_lines, t.menu_items)
        .where(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("sale_date"), "sku")
        .agg(F.sum("quantity").alias("units"))
    )


def _usage_lines(t: StoreTables, per_sku: DataFrame | None = None) -> DataFrame:
    """Ingredient use per (sale date, ingredient row): daily units per sku joined to recipe rows."""
    per_sku = _units_per_day_sku(t) if per_sku is None else per_sku
    recipe = t.recipe.select(F.col("recipe_id").alias("sku"), "ing_id", F.col("quantity").alias("per_unit"))
    return per_sku.join(recipe, "sku").select(
        "sale_date", "ing_id", (F.col("units") * F.col("per_unit")).alias("used"), *[c for c in per_sku.columns if c == "last_date"]
    )


def ingredient_usage(t: StoreTables) -> DataFrame:
    """Monthly ingredient consumption implied by sales and recipes, in units and in packs."""
    used = _usage_lines(t).groupBy(month_start("sale_date").alias("month_start"), "ing_id").agg(
        F.sum("used").cast("long").alias("used")
    )
    ing = t.ingredients.select("ing_id", "ing_name", "ing_weight")
    return used.join(ing, "ing_id", "left").select(
        "month_start",
        "ing_id",
        "ing_name",
        "used",
        F.when(F.col("ing_weight") != 0, F.col("used") / F.col("ing_weight")).cast("double").alias("packs_used"),
    )


def stock_days_left(t: StoreTables, window_days: int = 28) -> DataFrame:
    """Days of stock left per ingredient at the use rate of the last ``window_days`` sale dates."""
    # The latest sale date is a window over the daily per-sku units, so lines are read once.
    per_sku = _units_per_day_sku(t).withColumn("last_date", F.max("sale_date").over(Window.partitionBy()))
    usage = _usage_lines(t, per_sku)
    recent = (
        usage.where(F.col("sale_date") > F.date_sub("last_date", window_days))
        .groupBy("ing_id")
        .agg(F.sum("used").alias("used"))
    )
    stock = t.inventory.groupBy("ing_id").agg(F.sum("quantity").alias("stock_packs"))
    daily = F.when(
        F.col("ing_weight") != 0, F.coalesce(F.col("used"), F.lit(0)) / F.col("ing_weight") / F.lit(window_days)
    ).cast("double")
    out = (
        t.ingredients.select("ing_id", "ing_name", "ing_weight")
        .join(stock, "ing_id", "left")
        .join(recent, "ing_id", "left")
        .select(
            "ing_id",
            "ing_name",
            F.coalesce("stock_packs", F.lit(0)).cast("long").alias("stock_packs"),
            daily.alias("daily_use_packs"),
        )
    )
    return out.withColumn(
        "days_left", F.when(F.col("daily_use_packs") != 0, F.col("stock_packs") / F.col("daily_use_packs"))
    )


def size_mix_by_drink(t: StoreTables) -> DataFrame:
    """For item names sold in several sizes, each size's share of the name's units."""
    multi = (
        t.menu_items.groupBy("item_name")
        .agg(F.countDistinct("item_size").alias("sizes"))
        .where(F.col("sizes") >= 2)
        .select("item_name")
    )
    cells = (
        priced_lines(t.order_lines, t.menu_items)
        .join(multi, "item_name", "left_semi")
        .groupBy("item_name", "item_size")
        .agg(F.sum("quantity").alias("units"))
    )
    total = F.sum("units").over(Window.partitionBy("item_name"))
    return cells.select(
        "item_name", "item_size", "units", F.when(total != 0, F.col("units") / total).cast("double").alias("size_share")
    )


def monthly_item_rank_changes(t: StoreTables) -> DataFrame:
    """Each item's monthly sales rank (gaps after ties) and its move against the previous month."""
    cells = (
        priced_lines(t.order_lines, t.menu_items)
        .where(F.col("created_at").isNotNull())
        .groupBy(month_start("created_at").alias("month_start"), "item_id")
        .agg(F.sum("quantity").alias("units"))
    )
    ranked = cells.withColumn(
        "sales_rank", F.rank().over(Window.partitionBy("month_start").orderBy(F.col("units").desc())).cast("int")
    )
    month_before = (
        Window.partitionBy("item_id").orderBy(F.year("month_start") * 12 + F.month("month_start")).rangeBetween(-1, -1)
    )
    return ranked.withColumn("previous_rank", F.max("sales_rank").over(month_before)).select(
        "month_start",
        "item_id",
        "units",
        "sales_rank",
        "previous_rank",
        (F.col("previous_rank") - F.col("sales_rank")).cast("int").alias("rank_change"),
    )


def _order_item_sets(t: StoreTables) -> DataFrame:
    """Distinct (order_id, item_id) of non-null orders whose item is on the menu."""
    menu_ids = t.menu_items.select("item_id").distinct()
    sold = t.order_lines.where(F.col("order_id").isNotNull()).select("order_id", "item_id").join(menu_ids, "item_id", "left_semi")
    return gather_orders(sold, t.order_lines).distinct()


def item_pair_association(t: StoreTables) -> DataFrame:
    """Support, confidence and lift of every co-occurring item pair (sets, not line counts)."""
    sets = _order_item_sets(t)
    n_orders = sets.agg(F.countDistinct("order_id").alias("N"))
    singles = sets.groupBy("item_id").agg(F.count(F.lit(1)).alias("cnt"))
    a, b = sets.alias("a"), sets.alias("b")
    together = (
        a.join(b, (F.col("a.order_id") == F.col("b.order_id")) & (F.col("a.item_id") < F.col("b.item_id")))
        .groupBy(F.col("a.item_id").alias("item_a"), F.col("b.item_id").alias("item_b"))
        .agg(F.count(F.lit(1)).alias("together"))
    )
    sa = singles.select(F.col("item_id").alias("item_a"), F.col("cnt").alias("cnt_a"))
    sb = singles.select(F.col("item_id").alias("item_b"), F.col("cnt").alias("cnt_b"))
    return (
        together.join(sa, "item_a")
        .join(sb, "item_b")
        .crossJoin(F.broadcast(n_orders))
        .select(
            "item_a",
            "item_b",
            "together",
            (F.col("together") / F.col("N")).cast("double").alias("support"),
            (F.col("together") / F.col("cnt_a")).cast("double").alias("confidence_a_b"),
            (F.col("together") / F.col("cnt_b")).cast("double").alias("confidence_b_a"),
            (
                F.col("together").cast("double") * F.col("N") / (F.col("cnt_a").cast("double") * F.col("cnt_b"))
            ).alias("lift"),
        )
    )


def frequent_itemsets(t: StoreTables, min_support: float = 0.01) -> DataFrame:
    """Every item set contained in at least ``min_support`` of the orders, any size.

    Orders with the same items are counted once, together.  Single items and pairs are counted
    directly; Spark ML's parallel FP-growth finds the sets of two and more.  It only gets items of
    frequent pairs, as every larger set consists of those.
    """
    from pyspark.ml.fpm import FPGrowth

    items = F.array_sort(F.collect_set("item_id")).alias("items")
    baskets = _order_item_sets(t).groupBy("order_id").agg(items).groupBy("items").agg(F.count(F.lit(1)).alias("orders"))
    baskets = baskets.localCheckpoint()
    n_orders = baskets.agg(F.sum("orders")).first()[0] or 0
    least = max(1, math.ceil(min_support * n_orders))

    def frequent(sets: DataFrame) -> DataFrame:
        return sets.groupBy("items").agg(F.sum("orders").alias("orders")).where(F.col("orders") >= least)

    found = frequent(baskets.select(F.explode("items").alias("item"), "orders").select(F.array("item").alias("items"), "orders"))
    pairs = frequent(
        baskets.select("items", "orders", F.explode("items").alias("a"))
        .select("a", "orders", F.explode(F.filter("items", lambda b: b > F.col("a"))).alias("b"))
        .select(F.array("a", "b").alias("items"), "orders")
    )
    paired = [r.item for r in pairs.select(F.explode("items").alias("item")).distinct().collect()]
    if paired:
        rest = baskets.select(F.filter("items", lambda i: i.isin(paired)).alias("items"), "orders").where(F.size("items") > 1)
        # FP-growth takes one row per order.  A frequent basket is dealt out before it is repeated.
        parts = F.sequence(F.lit(0).cast("long"), F.floor((F.col("orders") - 1) / PART_ORDERS))
        rest = rest.select("items", "orders", F.explode(parts).alias("part")).repartition("items", "part")
        last = F.least("orders", (F.col("part") + 1) * PART_ORDERS)
        rows = rest.select("items", F.explode(F.sequence(F.col("part") * PART_ORDERS + 1, last)).alias("order")).select("items")
        # Half an order less than needed, so that no rounding of the share can ask for one more.
        share = (least - 0.5) / rest.agg(F.sum(last - F.col("part") * PART_ORDERS)).first()[0]
        model = FPGrowth(itemsCol="items", minSupport=share, minConfidence=1.0).fit(rows)
        found = found.union(model.freqItemsets.where(F.size("items") > 1).select(F.array_sort("items"), "freq"))
    return found.select(
        "items",
        F.size("items").cast("int").alias("size"),
        F.col("orders").cast("long").alias("orders"),
        (F.col("orders") / F.lit(n_orders)).cast("double").alias("support"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each report returns; tests compare.
# ---------------------------------------------------------------------------
_PRICED_WITH = f"WITH {CLEAN_LINES_CTE}, {PRICED_LINES_CTE}"
_ITEM_SALES = """SELECT item_name, item_id, CAST(sum(quantity) AS BIGINT) AS quantity_sold,
  CAST(sum(revenue) AS DECIMAL(26,2)) AS revenue_contribution FROM priced"""

BEST_SELLERS_SQL = f"""{_PRICED_WITH}
{_ITEM_SALES} GROUP BY 1, 2 ORDER BY quantity_sold DESC, item_id, item_name LIMIT 5"""

TOP_DRINKS_SQL = f"""{_PRICED_WITH}
{_ITEM_SALES} WHERE item_cat IN ('Hot Drinks', 'Cold Drinks') GROUP BY 1, 2 ORDER BY quantity_sold DESC, item_id, item_name LIMIT 5"""

_REVIEW = """SELECT *, CASE WHEN quantity_sold < 5 THEN 'Removal'
    WHEN quantity_sold <= 10 AND revenue_contribution > 40 THEN 'Discount'
    WHEN quantity_sold BETWEEN 10 AND 15 THEN 'Discount' WHEN quantity_sold > 15 THEN 'Keep' END AS status_recommendation,
  CASE WHEN quantity_sold < 5 THEN 'Very Low Sales'
    WHEN quantity_sold <= 10 AND revenue_contribution > 40 THEN 'High Price Items'
    WHEN quantity_sold BETWEEN 10 AND 15 THEN 'Medium Sales' WHEN quantity_sold > 15 THEN 'High Sales' ELSE 'Unknown' END AS reason"""

MENU_REVIEW_SQL = f"""{_PRICED_WITH}, s AS ({_ITEM_SALES} GROUP BY 1, 2)
{_REVIEW} FROM s"""

MENU_REVIEW_WITH_UNSOLD_SQL = f"""{_PRICED_WITH}, s AS ({_ITEM_SALES} GROUP BY 1, 2),
u AS (SELECT * FROM s UNION ALL
      SELECT DISTINCT item_name, item_id, CAST(0 AS BIGINT), CAST(0 AS DECIMAL(26,2)) FROM menu_items m
      WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.item_name = m.item_name AND s.item_id = m.item_id))
{_REVIEW} FROM u"""

MARKETING_TIERS_SQL = f"""{_PRICED_WITH}
SELECT item_name, item_cat, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
  CASE WHEN sum(quantity) >= 30 THEN 'Top Seller - Focus Marketing'
       WHEN sum(quantity) >= 20 THEN 'Moderate Seller - Some Marketing'
       ELSE 'Low Seller - Little or No Marketing' END AS marketing_recommendation
FROM priced GROUP BY 1, 2"""

LOW_STOCK_SQL = """SELECT i.ing_id, g.ing_name, g.ing_weight, g.ing_meas AS measurement, CAST(sum(i.quantity) AS BIGINT) AS quantity_left
FROM inventory i JOIN ingredients g ON i.ing_id = g.ing_id GROUP BY 1, 2, 3, 4 HAVING sum(i.quantity) < 5"""

ITEM_COMBOS_SQL = """WITH l AS (SELECT o.order_id, o.item_id, m.item_name FROM order_lines o JOIN menu_items m ON o.item_id = m.item_id
                   WHERE o.order_id IS NOT NULL)
SELECT a.item_name || '->' || b.item_name AS item_chain, count(*) AS frequency, 2 AS chain_length
FROM l a JOIN l b ON a.order_id = b.order_id AND a.item_id < b.item_id GROUP BY 1
UNION ALL
SELECT a.item_name || '->' || b.item_name || '->' || c.item_name, count(*), 3
FROM l a JOIN l b ON a.order_id = b.order_id AND a.item_id < b.item_id
         JOIN l c ON b.order_id = c.order_id AND b.item_id < c.item_id GROUP BY 1"""

TOP_ITEM_BY_DAYPART_SQL = f"""WITH {CLEAN_LINES_CTE},
b AS (SELECT CASE WHEN hour(created_at) BETWEEN 5 AND 11 THEN 'Morning' WHEN hour(created_at) BETWEEN 12 AND 16 THEN 'Afternoon'
  WHEN hour(created_at) BETWEEN 17 AND 20 THEN 'Evening' END AS time_of_day, item_id FROM lines),
c AS (SELECT time_of_day, item_id, count(*) AS order_count FROM b WHERE time_of_day IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY time_of_day ORDER BY order_count DESC, item_id NULLS FIRST) AS rn FROM c),
m AS (SELECT item_id, min(item_name) AS item_name FROM menu_items GROUP BY 1)
SELECT r.time_of_day, r.item_id, coalesce(m.item_name, 'No Data') AS item_name, r.order_count
FROM r LEFT JOIN m ON r.item_id = m.item_id WHERE rn = 1"""

# Cost term of one recipe row, quantity * ing_price / ing_weight rounded half up to 4 places,
# in integer arithmetic (DuckDB divides decimals as doubles).
_TERM = """CASE WHEN r.quantity * CAST(g.ing_price * 100 AS HUGEINT) >= 0
  THEN (2 * r.quantity * CAST(g.ing_price * 100 AS HUGEINT) * 100 + g.ing_weight) // (2 * g.ing_weight)
  ELSE -((-2 * r.quantity * CAST(g.ing_price * 100 AS HUGEINT) * 100 + g.ing_weight) // (2 * g.ing_weight)) END"""

RECIPE_COSTS_CTE = f"""rc AS (SELECT r.recipe_id, count(*) AS ingredient_rows,
  bool_and(g.ing_id IS NOT NULL AND g.ing_price IS NOT NULL AND g.ing_weight <> 0) AS complete,
  sum(CASE WHEN g.ing_id IS NOT NULL AND g.ing_price IS NOT NULL AND g.ing_weight <> 0 THEN {_TERM} END) AS cost4
  FROM recipe r LEFT JOIN ingredients g ON r.ing_id = g.ing_id GROUP BY 1)"""

RECIPE_UNIT_COST_SQL = f"""WITH {RECIPE_COSTS_CTE}
SELECT recipe_id, ingredient_rows, complete, CASE WHEN complete THEN CAST(cost4 / 10000 AS DECIMAL(20,4)) END AS unit_cost,
  EXISTS (SELECT 1 FROM menu_items m WHERE m.sku = rc.recipe_id) AS on_menu FROM rc"""

ITEM_PROFIT_SQL = f"""{_PRICED_WITH}, {RECIPE_COSTS_CTE},
s AS (SELECT item_id, item_name, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(26,2)) AS revenue
      FROM priced GROUP BY 1, 2),
k AS (SELECT item_id, min(sku) AS sku FROM menu_items GROUP BY 1),
c AS (SELECT recipe_id AS sku, CASE WHEN complete THEN CAST(cost4 / 10000 AS DECIMAL(20,4)) END AS unit_cost FROM rc)
SELECT s.item_id, s.item_name, s.units, s.revenue, c.unit_cost,
  CAST(s.revenue - s.units * c.unit_cost AS DECIMAL(38,4)) AS profit
FROM s LEFT JOIN k USING (item_id) LEFT JOIN c USING (sku)"""

MENU_ENGINEERING_MATRIX_SQL = f"""WITH p AS ({ITEM_PROFIT_SQL}),
i AS (SELECT * FROM p WHERE unit_cost IS NOT NULL AND units > 0),
t AS (SELECT count(*) AS n, sum(units) AS su, sum(profit) AS sp FROM i),
f AS (SELECT i.item_id, i.item_name, i.units, CAST(i.profit AS DOUBLE) / i.units AS unit_margin,
  i.units >= 0.7 * (t.su / t.n) AS popularity_high,
  CAST(i.profit AS DOUBLE) / i.units >= CAST(t.sp AS DOUBLE) / t.su AS margin_high FROM i, t)
SELECT *, CASE WHEN popularity_high AND margin_high THEN 'Star' WHEN popularity_high THEN 'Plowhorse'
  WHEN margin_high THEN 'Puzzle' ELSE 'Dog' END AS quadrant FROM f"""

INGREDIENT_USAGE_SQL = f"""{_PRICED_WITH},
u AS (SELECT CAST(date_trunc('month', p.created_at) AS DATE) AS month_start, r.ing_id, sum(p.quantity * r.quantity) AS used
      FROM priced p JOIN recipe r ON r.recipe_id = p.sku WHERE p.created_at IS NOT NULL GROUP BY 1, 2)
SELECT u.month_start, u.ing_id, g.ing_name, CAST(u.used AS BIGINT) AS used,
  CASE WHEN g.ing_weight <> 0 THEN u.used / g.ing_weight END AS packs_used
FROM u LEFT JOIN ingredients g ON u.ing_id = g.ing_id"""

STOCK_DAYS_LEFT_SQL = f"""{_PRICED_WITH},
last AS (SELECT max(CAST(created_at AS DATE)) AS d FROM priced),
u AS (SELECT r.ing_id, sum(p.quantity * r.quantity) AS used FROM priced p JOIN recipe r ON r.recipe_id = p.sku, last
      WHERE CAST(p.created_at AS DATE) > last.d - 28 GROUP BY 1),
s AS (SELECT ing_id, sum(quantity) AS q FROM inventory GROUP BY 1),
x AS (SELECT g.ing_id, g.ing_name, CAST(coalesce(s.q, 0) AS BIGINT) AS stock_packs,
  CASE WHEN g.ing_weight <> 0 THEN coalesce(u.used, 0) / g.ing_weight / 28 END AS daily_use_packs
  FROM ingredients g LEFT JOIN s USING (ing_id) LEFT JOIN u USING (ing_id))
SELECT *, CASE WHEN daily_use_packs <> 0 THEN stock_packs / daily_use_packs END AS days_left FROM x"""

SIZE_MIX_BY_DRINK_SQL = f"""{_PRICED_WITH},
n AS (SELECT item_name FROM menu_items GROUP BY 1 HAVING count(DISTINCT item_size) >= 2),
c AS (SELECT item_name, item_size, CAST(sum(quantity) AS BIGINT) AS units FROM priced WHERE item_name IN (SELECT item_name FROM n)
      GROUP BY 1, 2)
SELECT *, CASE WHEN sum(units) OVER (PARTITION BY item_name) <> 0 THEN units / sum(units) OVER (PARTITION BY item_name) END AS size_share
FROM c"""

MONTHLY_ITEM_RANK_CHANGES_SQL = f"""{_PRICED_WITH},
c AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month_start, item_id, CAST(sum(quantity) AS BIGINT) AS units
      FROM priced WHERE created_at IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month_start ORDER BY units DESC) AS INTEGER) AS sales_rank FROM c)
SELECT a.month_start, a.item_id, a.units, a.sales_rank, b.sales_rank AS previous_rank,
  CAST(b.sales_rank - a.sales_rank AS INTEGER) AS rank_change
FROM r a LEFT JOIN r b ON b.item_id = a.item_id AND b.month_start = CAST(a.month_start - INTERVAL 1 MONTH AS DATE)"""

ITEM_PAIR_ASSOCIATION_SQL = """WITH s AS (SELECT DISTINCT order_id, item_id FROM order_lines
  WHERE order_id IS NOT NULL AND item_id IN (SELECT item_id FROM menu_items)),
n AS (SELECT count(DISTINCT order_id) AS n FROM s),
c AS (SELECT item_id, count(*) AS k FROM s GROUP BY 1),
p AS (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS together FROM s a JOIN s b
      ON a.order_id = b.order_id AND a.item_id < b.item_id GROUP BY 1, 2)
SELECT p.item_a, p.item_b, p.together, p.together / n.n AS support, p.together / ca.k AS confidence_a_b,
  p.together / cb.k AS confidence_b_a, p.together * n.n / (ca.k * cb.k) AS lift
FROM p JOIN c ca ON ca.item_id = p.item_a JOIN c cb ON cb.item_id = p.item_b, n"""

"""Personal offers: menu items a customer has not bought yet, by what similar baskets hold.

Customers who bought the same items get the same offers, so the work is done once per
distinct set of items.  Most customers share a small set; their number then only counts
as a weight, and the pairs that are built grow with the distinct sets, not the customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeops.sources.tables import StoreTables


def customer_item_offers(t: StoreTables, offers: int = 3) -> DataFrame:
    """The ``offers`` best-scored items not yet bought, per named customer.

    Two items are as similar as the number of customers who bought both, over the square
    root of the product of their buyers.  An item's score is the sum of its similarities
    to everything the customer bought.
    """
    names = t.menu_items.groupBy("item_id").agg(F.min("item_name").alias("item_name"))
    bought = (
        t.order_lines.where((F.col("quantity") > 0) & F.col("cust_name").isNotNull())
        .select("cust_name", "item_id")
        .join(names.select("item_id"), "item_id", "left_semi")
    )
    customers = bought.groupBy("cust_name").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    sets = customers.groupBy("items").agg(F.count(F.lit(1)).alias("customers"))

    # One row per ordered pair of items, an item with itself included: that pair counts its buyers.
    together = (
        sets.select("items", "customers", F.explode("items").alias("item_a"))
        .select("item_a", F.explode("items").alias("item_b"), "customers")
        .groupBy("item_a", "item_b")
        .agg(F.sum("customers").cast("double").alias("both"))
    )
    buyers = together.where(F.col("item_a") == F.col("item_b"))
    similar = (
        together.where(F.col("item_a") != F.col("item_b"))
        .join(buyers.select("item_a", F.col("both").alias("buyers_a")), "item_a")
        .join(buyers.select("item_b", F.col("both").alias("buyers_b")), "item_b")
        .select("item_a", "item_b", (F.col("both") / F.sqrt(F.col("buyers_a") * F.col("buyers_b"))).alias("similarity"))
    )
    scored = (
        sets.select("items", F.explode("items").alias("item_a"))
        .join(F.broadcast(similar), "item_a")  # at most one row per pair of menu items; the sets stay where they are
        .where(~F.array_contains("items", F.col("item_b")))
        .groupBy("items", F.col("item_b").alias("item_id"))
        .agg(F.round(F.sum("similarity"), 6).alias("score"))
        .where(F.col("score") > 0)
    )
    rank = F.row_number().over(Window.partitionBy("items").orderBy(F.col("score").desc(), "item_id"))
    best = scored.withColumn("rank", rank).where(F.col("rank") <= offers)
    return customers.join(best, "items").join(names, "item_id").select("cust_name", "rank", "item_id", "item_name", "score")


CUSTOMER_ITEM_OFFERS_SQL = """WITH names AS (SELECT item_id, min(item_name) AS item_name FROM menu_items GROUP BY 1),
bought AS (SELECT DISTINCT cust_name, item_id FROM order_lines
           WHERE quantity > 0 AND cust_name IS NOT NULL AND item_id IN (SELECT item_id FROM names)),
buyers AS (SELECT item_id, count(*) AS n FROM bought GROUP BY 1),
alike AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS similarity
  FROM bought a JOIN bought b ON a.cust_name = b.cust_name AND a.item_id <> b.item_id
  JOIN buyers x ON x.item_id = a.item_id JOIN buyers y ON y.item_id = b.item_id GROUP BY 1, 2),
scored AS (
  SELECT b.cust_name, s.item_b AS item_id, round(sum(s.similarity), 6) AS score
  FROM bought b JOIN alike s ON s.item_a = b.item_id
  WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.cust_name = b.cust_name AND o.item_id = s.item_b)
  GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY cust_name ORDER BY score DESC, item_id) AS INTEGER) AS rank
           FROM scored WHERE score > 0)
SELECT r.cust_name, r.rank, r.item_id, n.item_name, r.score FROM ranked r JOIN names n USING (item_id) WHERE r.rank <= 3"""

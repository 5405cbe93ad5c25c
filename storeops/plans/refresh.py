"""The recurring store refresh: deliveries into one checked line table, with daily sales kept current.

Below one root folder live three tables: ``lines`` (accepted lines, one per ``row_id``, typed,
which every report can read), ``quarantine`` (refused lines with the reason) and ``daily`` (sales
per date).  Each delivery appends to all three.  What it appends follows from the delivery
and from what is stored, so repeating a delivery, or the one that was stopped half way,
leaves the tables as if it had run once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from storeops.operators.cleaning import CLEAN_LINES_CTE
from storeops.operators.pricing import PRICED_LINES_CTE, priced_lines
from storeops.plans.quality import classify_order_lines, id_range, merge_order_lines, read_line_table
from storeops.schemas import ORDER_LINES
from storeops.streaming.ingest import BatchFolder, line_schema

QUARANTINE = StructType([*ORDER_LINES.fields, StructField("rejection", StringType())])
DAILY = StructType(
    [
        StructField("sale_date", DateType()),
        *[StructField(name, LongType()) for name in ("lines", "orders", "units")],
        StructField("revenue", DecimalType(26, 2)),
    ]
)


def _append(store: BatchFolder, rows: DataFrame) -> None:
    rows.write.parquet(store.new_attempt(max(store.committed(), default=0) + 1))


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """The refused lines with the first rule each one broke, once per ``row_id``."""
    found = BatchFolder(spark, f"{root}/quarantine", QUARANTINE).read(QUARANTINE.names)
    return spark.createDataFrame([], QUARANTINE) if found is None else found


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Priced lines, orders, units and revenue per sale date, as of the last delivery."""
    found = BatchFolder(spark, f"{root}/daily", DAILY).read([*DAILY.names, "batch_id"])
    if found is None:
        return spark.createDataFrame([], DAILY)
    latest = found.groupBy("sale_date").agg(F.max_by(F.struct(*DAILY.names[1:]), "batch_id").alias("day"))
    return latest.select("sale_date", "day.*").where(F.col("lines") > 0)


def take_delivery(spark: SparkSession, delivery: DataFrame, menu_items: DataFrame, root: str) -> DataFrame:
    """Check a delivery of raw lines, merge it into the tables below ``root``, and return the daily sales.

    Only the dates that the delivery's lines have, or had before a correction, are summed
    again; dates of earlier deliveries keep the menu prices of their day of delivery.
    """
    judged = classify_order_lines(delivery)
    merge_order_lines(spark, judged.where(F.col("rejection").isNull()).drop("rejection"), f"{root}/lines")

    refused = judged.where(F.col("rejection").isNotNull()).dropDuplicates(["row_id"])
    known = quarantined_lines(spark, root).select("row_id")
    _append(BatchFolder(spark, f"{root}/quarantine"), refused.join(known, "row_id", "left_anti").select(*QUARANTINE.names))

    store = BatchFolder(spark, f"{root}/lines", line_schema(spark))
    versions, added = store.read(["row_id", "created_at", "batch_id"]), F.col("batch_id") == max(store.committed())
    touched, earlier = versions.where(added), versions.where(~added & id_range(delivery))
    if not earlier.isEmpty():
        touched = touched.union(earlier.join(delivery.select("row_id"), "row_id", "left_semi"))
    dates = touched.select(F.to_date("created_at").alias("sale_date")).where(F.col("sale_date").isNotNull()).distinct()
    lines = read_line_table(spark, f"{root}/lines")
    sales = (
        priced_lines(lines.join(dates, F.to_date("created_at") == F.col("sale_date"), "left_semi"), menu_items)
        .groupBy(F.to_date("created_at").alias("sale_date"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("order_id").alias("orders"),
            F.sum("quantity").alias("units"),
            F.sum("revenue").cast("decimal(26,2)").alias("revenue"),
        )
    )
    # A date that lost its last priced line is written with 0 lines, which hides its earlier sums.
    current = dates.join(sales, "sale_date", "left").withColumn("lines", F.coalesce("lines", F.lit(0)))
    _append(BatchFolder(spark, f"{root}/daily"), current.select(*DAILY.names))
    return daily_sales(spark, root)


#: What the daily sales are once all of ``order_lines`` has been delivered (DuckDB dialect).
DAILY_SALES_SQL = f"""WITH {CLEAN_LINES_CTE}, {PRICED_LINES_CTE},
once AS (SELECT DISTINCT row_id, order_id, created_at, item_id, quantity, item_name, item_price, sku, revenue FROM priced
         WHERE quantity > 0 AND length(item_id) <= 10 AND (cust_name IS NULL OR length(cust_name) <= 50))
SELECT CAST(created_at AS DATE) AS sale_date, count(*) AS lines, count(DISTINCT order_id) AS orders,
  CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(26,2)) AS revenue
FROM once WHERE created_at IS NOT NULL GROUP BY 1"""

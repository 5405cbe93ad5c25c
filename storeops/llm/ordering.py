"""The place of each row in the order of a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from storeops.llm.storage import written


def numbered(rows: DataFrame, order: list[str], into: str = "place") -> DataFrame:
    """``rows`` with their position, from 0, when sorted by the columns ``order`` (nulls first).

    Tasks sort neighbouring ranges; then only the ranges' sizes are added up.  Rows that tie
    in ``order`` get neighbouring positions in any order.  The result is written, so the
    positions stay the same if an executor is lost.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    local = written(sorted_rows.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at")))
    part = F.shiftright("at", 33)
    sizes = local.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("start"))
    place = F.col("start") + F.col("at").bitwiseAND((1 << 33) - 1)
    return local.withColumn("part", part).join(starts, "part").select("row.*", place.alias(into))

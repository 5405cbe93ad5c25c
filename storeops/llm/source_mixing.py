"""Mix sources to target weights by repeating documents a Poisson number of times.

A source's rate is the size it shall have over the size it has.  Each document draws its
number of copies from a Poisson distribution with that mean, by inverting it at a number
in (0, 1) hashed from the document and a seed, so a rerun draws the same.  Copies are then
dealt to random partitions and sorted by a random key: read in file order, the result is
in random order throughout, and a large source needs no place of its own.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from storeops.llm.columns import setting_aside_others


def poisson_steps(rate: float) -> np.ndarray:
    """P(X <= k) for k = 0, 1, ... until the rest is below what a double can tell from 1."""
    if rate <= 0:
        return np.ones(1)
    k = np.arange(int(rate + 12 * math.sqrt(rate) + 40))
    logs = k * math.log(rate) - rate - np.concatenate([[0.0], np.cumsum(np.log(k[1:]))])
    return np.minimum(np.cumsum(np.exp(logs)), 1.0)


def target_rates(docs: DataFrame, weights: DataFrame | None = None, power: float = 0.5, epochs: float = 1.0) -> DataFrame:
    """``source``, its ``size`` in characters and its ``rate``: the mean copies of a document.

    ``weights`` (``source``, ``weight``) sets the shares; a source that it lacks gets none.
    Without it a source's share is in proportion to its size to the ``power``: 1 leaves the
    mix as it is, 0 makes all sources equal.  The result has ``epochs`` times the corpus's
    size.  A missing source is a source of its own.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow(F.col("size").cast("double"), power))
    else:
        given = weights.select(F.col("source").alias("_source"), "weight")
        weighted = sizes.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    whole = weighted.where("size > 0").agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    share = F.coalesce(F.col("weight"), F.lit(0.0)) / F.lit(float(whole.weight or 1.0))
    rate = F.when(F.col("size") > 0, share * F.lit(epochs * float(whole.size or 0)) / F.col("size")).otherwise(1.0)
    return weighted.select("source", "size", rate.alias("rate"))


@setting_aside_others("doc_id", "text", "source", "copy")
def mix(docs: DataFrame, rates: DataFrame, seed: int = 42) -> DataFrame:
    """``docs`` repeated at their source's rate, in random order, with the number of the ``copy``.

    Copies of a document are numbered from 1; a column ``copy`` of ``docs`` is replaced.
    Rows with equal ids draw the same number; a row without an id draws by its text.
    """

    @F.pandas_udf("array<double>")
    def steps(rate: pd.Series) -> pd.Series:
        return rate.map(poisson_steps)

    table = rates.select(F.col("source").alias("_source"), steps("rate").alias("_steps"))
    who = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), who), 11) + 0.5) / F.lit(float(1 << 53))
    times = F.size(F.filter("_steps", lambda step: step < draw))
    drawn = docs.join(table, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_times", times).where("_times > 0")
    repeated = drawn.withColumn("copy", F.explode(F.sequence(F.lit(1), "_times"))).drop("_source", "_steps", "_times")
    order = F.xxhash64(F.lit(seed + 1), who, "copy")
    return repeated.withColumn("_order", order).repartition("_order").sortWithinPartitions("_order").drop("_order")

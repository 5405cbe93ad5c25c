"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Vectors are laid out along a Hilbert curve and written as Parquet blocks of neighbours, each
with the least and greatest value of every dimension (its zone map).  Interval arithmetic on a
zone map bounds the score that any row of the block can have with an anchor, so a block is
read only where those bounds meet one of the anchors' score windows.  Anchors, themselves
neighbours on the curve, search in groups and keep just the best rows of each window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from storeops.llm.ordering import numbered
from storeops.llm.storage import written

#: Rows of a block, and anchors that search together.
BLOCK = 256
#: Parts into which the blocks of one group of anchors are dealt, to be read side by side.
PARTS = 8
#: Bits per dimension of the position on the curve.
BITS = 2
#: Scaled components beyond this count as this much, so that sums of products stay exact.
LARGEST = 1 << 24
ANY = (1 << 62) - 1


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> list[bytes]:
    """The position of each row of ``cells`` (whole numbers below 2**bits) on a Hilbert curve, as sortable bytes."""
    at = cells.astype(np.int64).T.copy()
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for axis in at:
            turned = (axis >> bit) & 1 == 1
            swap = np.where(turned, 0, (at[0] ^ axis) & low)
            at[0] ^= np.where(turned, low, swap)
            axis ^= swap
    at = np.bitwise_xor.accumulate(at, axis=0)
    flip = np.zeros_like(at[0])
    for bit in range(1, bits):
        flip ^= np.where((at[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    at ^= flip
    planes = np.concatenate([(at >> bit) & 1 for bit in reversed(range(bits))])
    return [row.tobytes() for row in np.packbits(planes.astype(np.uint8).T, axis=1)]


def scaled(vectors: DataFrame, vector: str, label: str, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and the components times ``scale``, rounded down, as ``vector``.

    Rows without an id, a label or a vector, and those with a null or non-finite component,
    take no part.  Shorter vectors count as filled up with zeros.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    rows = written(vectors.where(F.col("vec_id").isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.col(label).cast("string").alias("label"), whole.alias("vector")))
    most, size = rows.agg(F.max(F.array_max(F.transform("vector", F.abs))), F.max(F.size("vector"))).first()
    filled = F.concat("vector", F.array_repeat(F.lit(0), F.lit(size or 0) - F.size("vector")))

    @F.pandas_udf("binary")
    def curve(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            cells = (np.stack(part) / (most or 1) + 1) * (1 << BITS) / 2 if len(part) else np.zeros((0, 1))
            yield pd.Series(hilbert_keys(np.clip(np.floor(cells), 0, (1 << BITS) - 1)), dtype=object)

    return rows.select("vec_id", "label", filled.alias("vector")).withColumn("curve", curve("vector"))


def _blocks(rows: DataFrame) -> DataFrame:
    """Blocks of rows with neighbouring ``place``: their ``members`` and, per dimension, ``low`` and ``high``."""
    end = lambda name: F.expr(f"transform(sequence(1, size(members[0].vector)), i -> array_{name}(transform(members, m -> m.vector[i - 1])))")
    packed = rows.groupBy(F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.collect_list(F.struct("vec_id", "label", "vector", "windows")).alias("members"))
    return written(packed.withColumn("low", end("min")).withColumn("high", end("max")))


def _bound(name: str) -> Column:
    """The ``least`` or ``greatest`` score that a vector of one box can have with one of another."""
    return F.expr(f"""aggregate(arrays_zip(low, high, other_low, other_high), 0L, (sum, d) -> sum + {name}(
        CAST(d.low AS BIGINT) * d.other_low, CAST(d.low AS BIGINT) * d.other_high,
        CAST(d.high AS BIGINT) * d.other_low, CAST(d.high AS BIGINT) * d.other_high))""")


def _search(anchors: DataFrame, blocks: DataFrame, best: int, same_label: bool) -> DataFrame:
    """The ``best`` rows of each window of each anchor: ``anchor_id``, ``window``, ``vec_id``, ``score``.

    ``anchors`` are blocks whose members have ``windows`` (``id``, ``low``, ``high``).
    """
    zones = blocks.select("block", F.col("low").alias("other_low"), F.col("high").alias("other_high"))
    every = F.flatten(F.col("members.windows"))
    asked = anchors.select(F.col("block").alias("asked"), "low", "high", F.array_min(F.transform(every, lambda w: w["low"])).alias("from"),
                           F.array_max(F.transform(every, lambda w: w["high"])).alias("to"))
    # Every group of anchors looks at every zone map; only blocks that can hold an answer are read.
    reads = written(asked.join(zones, (_bound("greatest") >= F.col("from")) & (_bound("least") <= F.col("to"))).select(
        "asked", "block", (F.col("block") % PARTS).alias("part"), _bound("greatest").alias("reach")))
    first = reads.select("asked", "part").distinct().join(anchors.withColumnRenamed("block", "asked"), "asked").withColumn("reach", F.lit(None).cast("long"))
    names = ["asked", "part", "reach", "members", "low", "high"]
    dealt = first.select(names).union(reads.join(blocks, "block").select(names)).repartition("asked", "part").sortWithinPartitions(
        "asked", "part", F.col("reach").desc_nulls_first())
    schema = pa.schema([("anchor_id", pa.int64()), ("window", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = None
        for batch in batches:
            for k in range(batch.num_rows):
                members = batch.column("members")[k].values
                if not batch.column("reach")[k].is_valid:
                    if group:
                        yield group.found(schema)
                    group = _Anchors(members, best, same_label)
                else:
                    group.meet(members, *[np.array(batch.column(c)[k].values, dtype=np.float64) for c in ("low", "high")])
        if group:
            yield group.found(schema)

    spark, limit = blocks.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "32")  # a row is a whole block
    try:
        found = written(dealt.mapInArrow(run, "anchor_id long, window long, vec_id long, score long"))
    finally:
        spark.conf.set(limit, before)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _vectors(members: pa.StructArray) -> np.ndarray:
    return members.field("vector").flatten().to_numpy().reshape(len(members), -1).astype(np.float64)


class _Anchors:
    """A group of anchors and the best rows met so far for each of their windows."""

    def __init__(self, members: pa.StructArray, best: int, same_label: bool):
        windows = [(k, w["id"], w["low"], w["high"]) for k, own in enumerate(members.field("windows").to_pylist()) for w in own]
        self.of, self.window, self.low, self.high = np.array(windows, dtype=np.int64).reshape(-1, 4).T
        self.vectors, self.same_label = _vectors(members), same_label
        self.ids, self.labels = members.field("vec_id").to_numpy(), np.array(members.field("label").to_pylist(), dtype=object)
        self.scores = np.full((len(self.of), best), -ANY)
        self.rows = np.full((len(self.of), best), ANY)

    def meet(self, members: pa.StructArray, low: np.ndarray, high: np.ndarray) -> None:
        above, below = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        most, least = above @ high + below @ low, above @ low + below @ high
        wanted = np.maximum(self.low, self.scores[:, -1])
        open_windows = np.flatnonzero((most[self.of] >= wanted) & (least[self.of] <= self.high))
        if not len(open_windows):
            return
        of, ids = self.of[open_windows], members.field("vec_id").to_numpy()
        score = (self.vectors @ _vectors(members).T).astype(np.int64)[of]
        labels = np.array(members.field("label").to_pylist(), dtype=object)
        fits = (score >= wanted[open_windows, None]) & (score <= self.high[open_windows, None]) & (ids != self.ids[of, None])
        fits &= (labels == self.labels[of, None]) == self.same_label
        some = fits.any(axis=1)
        at, fits = open_windows[some], fits[some]
        scores = np.hstack([self.scores[at], np.where(fits, score[some], -ANY)])
        rows = np.hstack([self.rows[at], np.where(fits, ids, ANY)])
        order = np.lexsort((rows, -scores))[:, :self.scores.shape[1]]
        self.scores[at], self.rows[at] = np.take_along_axis(scores, order, 1), np.take_along_axis(rows, order, 1)

    def found(self, schema: pa.Schema) -> pa.RecordBatch:
        window, place = np.nonzero(self.scores > -ANY)
        columns = self.ids[self.of[window]], self.window[window], self.rows[window, place], self.scores[window, place]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)


def mine(vectors: DataFrame, anchors: Column, vector: str = "embedding", label: str = "label", positives: int = 5,
         negatives: int = 5, least: int = 80, most: int = 100, scale: int = 256) -> DataFrame:
    """The hard negatives of each anchor and positive.

    ``anchors`` says by ``vec_id`` and ``label`` which rows are anchors.  Scores are inner products of
    the components times ``scale``, rounded down.  An anchor's positives are the ``positives``
    best other rows of its label; of the rows with another label that score from ``least`` to
    ``most`` percent of a positive, the ``negatives`` best are returned.  Ties go to the
    smaller ``vec_id``.  An anchor without positives, or a positive without such rows, has no
    row in the result.  For rows that take no part, see :func:`scaled`.
    """
    rows = numbered(scaled(vectors, vector, label, scale), ["curve", "vec_id"])
    no_window = F.array().cast("array<struct<id: bigint, low: bigint, high: bigint>>")
    placed = written(rows.withColumn("windows", no_window))
    blocks = _blocks(placed)
    # Neighbours among the anchors search together.
    chosen = numbered(placed.where(anchors).drop("place", "windows"), ["curve", "vec_id"])
    window = lambda of, low, high: F.struct(of.cast("long").alias("id"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    everything = F.array(window(F.lit(0), F.lit(-ANY), F.lit(ANY)))
    near = _search(_blocks(chosen.withColumn("windows", everything)), blocks, positives, True)
    score = F.col("score")
    low = F.expr(f"({least} * score) DIV 100 + int(({least} * score) % 100 > 0)")
    high = F.expr(f"({most} * score) DIV 100 - int(({most} * score) % 100 < 0)")
    best = written(near.select("anchor_id", F.col("vec_id").alias("positive_id"), score.alias("positive_score"), window(F.col("vec_id"), low, high).alias("window")))
    windows = best.where("window.low <= window.high").groupBy("anchor_id").agg(F.collect_list("window").alias("windows"))
    found = _search(_blocks(chosen.join(windows, F.col("vec_id") == F.col("anchor_id"))), blocks, negatives, False)
    return found.select("anchor_id", F.col("window").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), score.alias("negative_score")).join(
        best.select("anchor_id", "positive_id", "positive_score").distinct(), ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

"""Predict a text's language by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Numbers in the model for each language.
BUCKETS = 1 << 15
LONGEST_GRAM = 3
#: Characters scored at once.
PART = 1 << 20
UNKNOWN = "und"


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """The buckets of all n-grams of 1 to ``LONGEST_GRAM`` characters of the lower-cased text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")
    for start in range(0, len(codes), PART):
        part = codes[start:start + PART + LONGEST_GRAM - 1]
        own, mixed = min(PART, len(codes) - start), np.zeros(len(part), dtype=np.uint32)
        for n in range(LONGEST_GRAM):
            mixed = (mixed[:len(part) - n] ^ part[n:]) * np.uint32(0x9E3779B1)
            yield (mixed[:own] >> np.uint32(17)).astype(np.intp)


def train(texts: DataFrame, smoothing: float = 0.5) -> tuple[list[str], np.ndarray]:
    """The languages and their log-probabilities: one row per bucket, the last for the prior.

    All rows of ``texts`` with a ``lang`` count.  Each task adds up its own rows, so what
    reaches the driver is ``BUCKETS`` numbers per language, however many texts there are.
    """
    schema = pa.schema([("lang", pa.string()), ("bucket", pa.int32()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                total = totals.setdefault(lang, np.zeros(BUCKETS + 1, dtype=np.int64))
                total[BUCKETS] += 1
                for buckets in gram_buckets(text.as_py()):
                    total[:BUCKETS] += np.bincount(buckets, minlength=BUCKETS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used, pa.int32()), pa.array(total[used])], schema=schema)

    known = texts.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    counted = known.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    counts = np.zeros((BUCKETS + 1, len(languages)))
    counts[counted["bucket"], counted["lang"].map(languages.index).to_numpy(dtype=int)] = counted["n"]
    grams, docs = counts[:-1] + smoothing, counts[-1:]
    return languages, np.log(np.concatenate([grams / grams.sum(axis=0), docs / max(1.0, docs.sum())])).astype(np.float32)


def predict(text: Column | str, model: tuple[list[str], np.ndarray]) -> Column:
    """A struct of the most probable ``lang`` and its posterior probability ``score``.

    ``und`` with score 0 for a null text, one without a letter, or a model without languages.
    """
    from pyspark.sql import SparkSession

    shared = SparkSession.active().sparkContext.broadcast(model)

    def one(text: str | None) -> tuple[str, float]:
        languages, logs = shared.value
        if not languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        score = logs[-1].astype(float)
        for buckets in gram_buckets(text):
            used, times = np.unique(buckets, return_counts=True) if len(buckets) > 4 * BUCKETS else (buckets, None)
            score += logs[used].sum(axis=0, dtype=float) if times is None else times @ logs[used].astype(float)
        best = int(score.argmax())
        return languages[best], float(1.0 / np.exp(score - score[best]).sum())

    @F.pandas_udf("lang string, score double")
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame([one(text) for text in part], columns=["lang", "score"])

    return of(text)

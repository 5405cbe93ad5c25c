"""Near-duplicate classes by SimHash, with deletion-variant signatures.

Fingerprints of 64 bits are linked when two bits or fewer differ.  Cut into two halves, one
half of such a pair differs by one bit at most, so blanking one bit (a wildcard) makes that
half equal.  Every half is indexed with each of its bits blanked in turn, 64 signatures for
each distinct fingerprint; fingerprints that share a signature are compared in full.

Where many fingerprints share a signature, comparing each pair would grow with the square
of their number.  Those fingerprints get the signatures of two blanked bits over the whole
fingerprint instead: equality alone proves a link there, so each only meets the smallest of
its group.  No link is lost either way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from storeops.llm.columns import setting_aside_others
from storeops.llm.components import components
from storeops.llm.storage import written

#: Fingerprints that share a signature are compared pair by pair up to this number.
PAIRWISE = 256
HALF = 32


def simhash(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The fingerprint of one text as a signed 64-bit number; 0 if it has no word."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if len(words) > shingle:
        shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle)]))
    else:
        shingles = [b" ".join(words)] if words else []
    hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in shingles], dtype=">u8")
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """SimHash of lower-cased word shingles (words: runs of anything but ASCII white space)."""

    @F.pandas_udf("long")
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([simhash(text, shingle) for text in part], dtype="int64")

    return of(text)


def links(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) of the distinct fingerprints ``fp`` that connect all within two bits.

    Every two fingerprints that differ by one or two bits are joined by a path of pairs.
    """
    blanked = F.expr(f"""transform(sequence(0, 63), i -> CASE WHEN i < {HALF}
        THEN (fp & 4294967295 & ~shiftleft(1L, i)) | shiftleft(CAST(i AS BIGINT), {HALF})
        ELSE (shiftrightunsigned(fp, {HALF}) & ~shiftleft(1L, i - {HALF})) | shiftleft(CAST(i AS BIGINT), {HALF}) END)""")
    signed = prints.select("fp", F.explode(blanked).alias("signature"))
    shared = written(signed.groupBy("signature").agg(
        F.count("*").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b")).where("n > 1"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2
    twos = shared.where("n = 2").select("a", "b")
    # A signature stands for two values of its half: those find its fingerprints by two rows each, not 64.
    halves = prints.select("fp", F.explode(F.expr(f"""array(fp & 4294967295,
        shiftrightunsigned(fp, {HALF}) | shiftleft(1L, {HALF}))""")).alias("half"))
    meant = shared.selectExpr("signature", "n", f"""explode(transform(array(0L, 1L), bit ->
        (signature & 4294967295) | shiftleft(bit, CAST(shiftright(signature, {HALF}) % {HALF} AS INT))
        | shiftleft(shiftright(signature, {HALF}) DIV {HALF}, {HALF}))) AS half""")
    some = halves.join(meant.where(f"n BETWEEN 3 AND {PAIRWISE}"), "half").select("signature", "fp")
    pairs = some.withColumnRenamed("fp", "a").join(some.withColumnRenamed("fp", "b"), "signature").where("a < b")
    crowded = halves.join(meant.where(f"n > {PAIRWISE}").select("half"), "half", "left_semi").select("fp").distinct()
    two_blanked = F.expr("""flatten(transform(sequence(0, 62), i -> transform(sequence(i + 1, 63), j ->
        struct(i * 64 + j AS bits, fp & ~(shiftleft(1L, i) | shiftleft(1L, j)) AS rest))))""")
    met = crowded.select("fp", F.explode(two_blanked).alias("key"))
    least = met.groupBy("key").agg(F.min("fp").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    stars = met.join(least, "key").where("a < fp").select("a", F.col("fp").alias("b"))
    return twos.union(pairs.select("a", "b")).where(near).union(stars).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``fp`` and ``component_id``.

    The component is the smallest ``doc_id`` reachable by links, the row's own included.
    Texts without a word (null and empty too) have fingerprint 0.
    """
    printed = written(docs.select("doc_id", fingerprint("text", shingle).alias("fp")))
    distinct = printed.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = components(links(distinct.select("fp")))
    grouped = distinct.join(roots.select(F.col("node").alias("fp"), "root"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = grouped.join(smallest, "root").select("fp", "component_id")
    return printed.join(classes, "fp").select("doc_id", "fp", "component_id")


@setting_aside_others("doc_id", "text")
def drop_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate class: that of its smallest ``doc_id``.

    Of rows that share this id one stays.  Rows without an id all stay.
    """
    keep = near_duplicates(docs, shingle).where("doc_id = component_id").select(F.col("doc_id").alias("_keep")).distinct()
    kept = docs.join(keep, F.col("doc_id") == F.col("_keep"), "left_semi").dropDuplicates(["doc_id"])
    return kept.union(docs.where("doc_id IS NULL"))

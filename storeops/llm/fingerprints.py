"""Document fingerprints by SimHash, and the search for close ones in permuted block tables.

Terms are pairs of neighbouring lower-cased words.  The 128 bits of a term's hash vote for
or against each bit of the fingerprint, with a weight that grows with the logarithm of the
term's frequency.  The share of equal bits tells the angle between two term vectors.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

BITS = 128
#: Bits by which the fingerprints of near copies differ at most.
NEAR = 11


def fingerprint(text: str) -> bytes:
    """16 bytes; all zero for a text without a word."""
    words = text.lower().encode("utf-8", "replace").split()
    terms = Counter(zip(words, words[1:])) if len(words) > 1 else Counter([tuple(words)] if words else [])
    votes, names = np.zeros(BITS), list(terms)
    weights = 1.0 + np.log(np.fromiter(terms.values(), dtype=float, count=len(names)))
    for start in range(0, len(names), 1 << 15):
        part = names[start:start + (1 << 15)]
        hashes = np.frombuffer(b"".join([xxhash.xxh3_128_digest(b" ".join(t)) for t in part]), dtype=np.uint8)
        bits = np.unpackbits(hashes).reshape(-1, BITS)
        own = weights[start:start + len(part)]
        votes += 2.0 * (own @ bits) - own.sum()
    return np.packbits(votes > 0).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """The estimated cosine of two texts' terms, 0 to 1; 1 for equal fingerprints."""
    apart = (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()
    return max(0.0, float(np.cos(np.pi * apart / BITS)))


def with_next(docs: DataFrame, edit, columns: str, schema: pa.Schema) -> DataFrame:
    """``edit(doc_id, text, next_text, carried)`` for each document and the next by descending id.

    After the last comes the first.  Documents are dealt to ranges between ids that exist,
    and the top one of each range is also sent to the range that ends right above it, so
    each task reads its documents in order and always finds the next.
    """
    spark = docs.sparkSession
    ordered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                          F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("_at"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tops = ordered.agg(F.percentile_approx("_at", [(i + 1) / ranges for i in range(ranges)], 10_000)).first()[0] or []
    tops = sorted(set(tops))
    limits = F.array(*[F.lit(t) for t in tops]) if tops else F.array(F.lit(0))
    own = F.size(F.filter(limits, lambda top: top < F.col("_at")))
    ahead = F.when(F.array_contains(limits, F.col("_at")), F.array(
        F.struct(own.alias("range"), F.lit(False).alias("ahead")),
        F.struct(((own + 1) % max(1, len(tops))).alias("range"), F.lit(True).alias("ahead")))).otherwise(
        F.array(F.struct(own.alias("range"), F.lit(False).alias("ahead"))))
    dealt = ordered.select("doc_id", "text", "_at", F.inline(ahead)).repartitionById(max(1, len(tops)), F.col("range"))
    dealt = dealt.sortWithinPartitions("range", "ahead", F.desc("_at"), F.xxhash64("text"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, carried = None, None
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                rows = []
                part = batch.slice(begin, 500)
                for doc_id, text, ahead in zip(*[part.column(c).to_pylist() for c in range(3)]):
                    if held is not None:
                        row, carried = edit(*held, text, carried)
                        rows.append(row)
                    held = None if ahead else (doc_id, text)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return dealt.select("doc_id", "text", "ahead").mapInArrow(walk, columns)


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """How far a fingerprint moves when a third of the text is replaced by the next document's.

    Per row: the text's length in code points, the SHA-256 of the edited text, both
    fingerprints (hexadecimal), and the likeness to the edited and to the next text.
    """
    import hashlib

    columns = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
               "near_edited double, near_next double")
    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *[(n, pa.string()) for n in (
        "edited_sha256", "fingerprint", "edited_fingerprint")], ("near_edited", pa.float64()), ("near_next", pa.float64())])

    def edit(doc_id: int, text: str, following: str, own: bytes | None) -> tuple[tuple, bytes]:
        own = own if own is not None else fingerprint(text)
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        changed, then = fingerprint(edited), fingerprint(following)
        row = (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), own.hex(), changed.hex(),
               likeness(own, changed), likeness(own, then))
        return row, then

    return with_next(docs, edit, columns, schema)


def _half(column: Column, first: int) -> Column:
    return F.conv(F.substring(column, first, 8), 16, 10).cast("long")


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """Pairs of ``query`` and ``found`` fingerprints that differ in ``radius`` bits or fewer.

    Both tables have a hexadecimal ``fingerprint``; equal ones count once.  There are four
    tables, each led by another block of 32 bits: one block differs by a quarter of the radius
    at most.  So each query looks up its own leading block and those with so many bits
    flipped, and compares all bits.  Up to 529 look-ups a table make this a search for few queries.
    """
    if not 0 <= radius < 12:
        raise ValueError("radius must be from 0 to 11")
    flips = [sum(1 << bit for bit in bits) for n in range(radius // 4 + 1) for bits in combinations(range(32), n)]
    blocks = lambda df, name: df.select(F.col("fingerprint").alias(name)).distinct().select(
        name, F.posexplode(F.array(*[_half(F.col(name), 1 + 8 * b) for b in range(4)])).alias("table", "block"))
    asked = blocks(queries, "query").select("query", "table", "block", F.explode(F.array(*[F.lit(f).cast("long") for f in flips])).alias("flip")).select(
        "query", "table", F.col("block").bitwiseXOR(F.col("flip")).alias("block"))
    apart = [F.bit_count(_half(F.col("query"), 1 + 8 * b).bitwiseXOR(_half(F.col("found"), 1 + 8 * b))) for b in range(4)]
    # A pair that meets in several tables counts in the first.
    first = F.array_position(F.array(*[a <= radius // 4 for a in apart]), F.lit(True)) - 1
    # Spark does not foresee how many rows the flips make, and would take them for small enough to broadcast.
    return asked.hint("merge").join(blocks(prints, "found"), ["table", "block"]).where(
        (sum(apart, F.lit(0)) <= radius) & (F.col("table") == first)).select("query", "found")

"""Remove every byte that lies in a passage which occurs elsewhere in the corpus.

1.  Each text is cut into overlapping segments around anchors: the anchor of a window is
    the short string in it with the smallest hash, so equal windows have equal anchors at
    equal places, and neighbouring windows mostly share theirs.
2.  Equal segments are counted, and those whose anchor occurs once are done: nothing in
    them repeats.  Of the others one copy each is gathered by anchor.
3.  There the shards' Burrows-Wheeler transforms are merged (``suffix_merge``); windows
    that occur twice are the passages to remove.
4.  Those go back to all texts that have the segment.

Texts are known by two hashes of their content, so repeated or missing ids do no harm.
An anchor with more than ``CROWD`` different segments around it is split: its windows are
counted by their own hashes, so that no task gathers them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from storeops.llm.columns import setting_aside_others
from storeops.llm.storage import written
from storeops.llm.suffix_merge import WORD, repeated_windows

ANCHOR = 24
CROWD = 16_000
#: Bytes of segments that are merged at once.
BATCH_BYTES = 6_000_000
KEY = ["text_a", "text_b"]
#: Stands for a missing doc_id.
NO_ID = (1 << 63) - 1
SEGMENTS = "row long, text_a long, text_b long, spot long, anchor long, digest long"
_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _text_key(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit("second"), text).alias("text_b")]


def segments_of(data: bytes, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, anchor place, number of windows and anchor hash of each segment of one text."""
    n = len(data)
    if n < size:
        return (np.empty(0, dtype=np.int64),) * 4
    eights = np.ndarray((n - 7,), dtype="<u8", buffer=data, strides=(1,)).copy()
    grams = n - ANCHOR + 1
    mixed = eights[:grams] * _FACTORS[0]
    mixed ^= mixed >> np.uint64(29)
    for k in (1, 2):
        mixed += eights[8 * k:8 * k + grams]
        mixed *= _FACTORS[k]
        mixed ^= mixed >> np.uint64(31)
    # The upper half orders the strings, the lower half is the place: the first of equals wins.
    least = (mixed & np.uint64(0xFFFFFFFF00000000)) | np.arange(grams, dtype=np.uint64)
    span, width = 1, size - ANCHOR + 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[:span - width], least[width - span:])
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    places = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return starts, places, np.diff(np.append(starts, len(least))), mixed[places].view(np.int64)


def spot_of(start: np.ndarray, place: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """A segment's first byte, its anchor's place and its number of windows in one number."""
    return (start << 32) | ((place - start) << 16) | windows


def _batch(columns: list, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _segments(texts: DataFrame, size: int) -> DataFrame:
    schema = pa.schema([("row", pa.int64()), ("text_a", pa.int64()), ("text_b", pa.int64()), ("spot", pa.int64()),
                        ("anchor", pa.int64()), ("digest", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                found, digests, rows = [], [], []
                for data in part.column("data"):
                    data = data.as_buffer()
                    starts, places, windows, anchors = segments_of(data, size)
                    view = memoryview(data)
                    digests += [xxhash.xxh3_64_intdigest(view[s:s + w + size - 1])
                                for s, w in zip(starts.tolist(), windows.tolist())]
                    found.append((spot_of(starts, places, windows), anchors))
                    rows.append(len(starts))
                columns = [np.concatenate(c) for c in zip(*found)]
                keys = [np.repeat(part.column(k).to_numpy(), rows) for k in ["row", *KEY]]
                yield _batch([*keys, *columns, np.array(digests, dtype=np.uint64).view(np.int64)], schema)

    return texts.mapInArrow(cut, SEGMENTS)


def _runs(segments: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows as maximal runs: segment, first byte, end."""
    order = np.lexsort((starts, segments))
    segments, starts = segments[order], starts[order]
    new = np.concatenate([[True], (segments[1:] != segments[:-1]) | (starts[1:] > starts[:-1] + size)])
    last = np.append(np.flatnonzero(new)[1:], len(new)) - 1
    return segments[new], starts[new], starts[last] + size


def _merged(gathered: DataFrame, size: int) -> DataFrame:
    """Repeated runs of the gathered segments; rows of one anchor are neighbours."""
    schema = pa.schema([("anchor", pa.int64()), ("digest", pa.int64()), ("begin", pa.int32()), ("end", pa.int32())])

    def solve(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        get = lambda name: table.column(name).to_numpy()
        lead, windows = get("lead").astype(np.int64), get("windows").astype(np.int64)
        segments, starts = repeated_windows(table.column("piece").to_pylist(), lead, windows, get("n").astype(float), size)
        if not len(segments):
            return _batch([[], [], [], []], schema)
        segments, begin, end = _runs(segments, starts, size)
        return _batch([get("anchor")[segments], get("digest")[segments], begin, end], schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_bytes, last = [], 0.0, None
        for batch in batches:
            anchors = batch.column("anchor").to_numpy()
            if not len(anchors):
                continue
            row_bytes, begin = batch.column("piece").nbytes / len(anchors), 0
            for cut in np.flatnonzero(np.concatenate([[anchors[0] != last], anchors[1:] != anchors[:-1]])).tolist():
                if held_bytes + (cut - begin) * row_bytes >= BATCH_BYTES:
                    yield solve([*held, batch.slice(begin, cut - begin)])
                    held, held_bytes, begin = [], 0.0, cut
            held.append(batch.slice(begin))
            held_bytes += (len(anchors) - begin) * row_bytes
            last = anchors[-1]
        if held:
            yield solve(held)

    return gathered.mapInArrow(merge, "anchor long, digest long, begin int, end int")


def _pieces(texts: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The wanted segments' bytes, padded so that their anchor starts a word."""
    schema = pa.schema([("anchor", pa.int64()), ("digest", pa.int64()), ("n", pa.int64()), ("lead", pa.int32()),
                        ("windows", pa.int32()), ("piece", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for data, parts in zip(batch.column("data"), batch.column("parts")):
                view = memoryview(data.as_buffer())
                for p, start, windows, piece in _cut_parts(view, parts.as_py(), size):
                    lead = -(p["spot"] >> 16 & 0xFFFF) % WORD
                    piece = bytes(lead) + piece
                    rows.append((p["anchor"], p["digest"], p["n"], lead, windows, piece + bytes(-len(piece) % WORD)))
                if len(rows) > 20_000:
                    yield _batch(list(zip(*rows)), schema)
                    rows = []
            if rows:
                yield _batch(list(zip(*rows)), schema)

    return _with_parts(texts, wanted).mapInArrow(cut, "anchor long, digest long, n long, lead int, windows int, piece binary")


def _cut_parts(view: memoryview, parts: list[dict], size: int) -> Iterator[tuple[dict, int, int, bytes]]:
    """Each part with its start, windows and bytes; parts of another text with the same id are left out."""
    for p in parts:
        start, windows = p["spot"] >> 32, p["spot"] & 0xFFFF
        piece = view[start:start + windows + size - 1].tobytes()
        if xxhash.xxh3_64_intdigest(piece) == p["digest"] % (1 << 64):
            yield p, start, windows, piece


def _with_parts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``data`` of the texts with wanted segments, and those as ``parts``."""
    by_text = wanted.groupBy("row").agg(F.collect_list(F.struct("spot", "anchor", "digest", "n")).alias("parts"))
    return texts.select("row", "data").join(by_text, "row").select("data", "parts")


def _counted_windows(texts: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """Repeated windows of segments too many to gather, counted by two hashes of each."""
    schema = pa.schema([("anchor", pa.int64()), ("digest", pa.int64()), ("n", pa.int64()), ("begin", pa.int32()),
                        ("hash_a", pa.int64()), ("hash_b", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, parts in zip(batch.column("data"), batch.column("parts")):
                view = memoryview(data.as_buffer())
                for p, start, windows, _ in _cut_parts(view, parts.as_py(), size):
                    hashes = np.frombuffer(b"".join([xxhash.xxh3_128_digest(view[at:at + size]) for at in range(
                        start, start + windows)]), dtype="<i8").reshape(-1, 2)
                    same = [np.full(len(hashes), p[k]) for k in ("anchor", "digest", "n")]
                    yield _batch([*same, np.arange(len(hashes)), hashes[:, 0].copy(), hashes[:, 1].copy()], schema)

    windows = _with_parts(texts, wanted).mapInArrow(
        cut, "anchor long, digest long, n long, begin int, hash_a long, hash_b long")
    again = windows.groupBy("hash_a", "hash_b").agg(F.sum("n").alias("times")).where("times > 1").drop("times")
    return windows.join(again, ["hash_a", "hash_b"]).select("anchor", "digest", "begin", (F.col("begin") + size).alias("end"))


def repeated_runs(docs: DataFrame, size: int = 200) -> DataFrame:
    """Per distinct text (``text_a``, ``text_b``): ``runs``, byte ranges that repeat.

    A range (``begin``, ``end``) is covered by strings of ``size`` bytes that also start at
    another place in the corpus, in the same text or another, copies of it included.  Ranges
    may overlap.  Texts without any are left out.
    """
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("row"), *_text_key(F.col("text")),
                        F.encode("text", "UTF-8").alias("data")).where(F.length("data") >= size)
    segments = written(_segments(texts, size), "segments")
    shared = segments.groupBy("anchor").agg(F.count("*").alias("total")).where("total > 1").drop("total")
    same = segments.groupBy("anchor", "digest").agg(
        F.count("*").alias("n"), F.min("row").alias("row"), F.min_by("spot", "row").alias("spot"))
    same = written(same.join(shared, "anchor"))
    kinds = same.groupBy("anchor").agg(F.count("*").alias("kinds")).where(F.col("kinds") > CROWD)
    crowds = written(kinds.drop("kinds"))
    gathered = _pieces(texts, same.join(crowds, "anchor", "left_anti"), size)
    repeats = _merged(gathered.repartition("anchor").sortWithinPartitions("anchor"), size)
    if not crowds.isEmpty():
        repeats = repeats.union(_counted_windows(texts, same.join(crowds, "anchor", "left_semi"), size))
    repeats = written(repeats)
    start = F.shiftright("spot", 32)
    return segments.drop("row").join(repeats, ["anchor", "digest"]).groupBy(*KEY).agg(F.collect_set(
        F.struct((start + F.col("begin")).alias("begin"), (start + F.col("end")).alias("end"))).alias("runs"))


def cut_runs(data: bytes, begins: np.ndarray, ends: np.ndarray) -> tuple[bytes, list[int], list[int]]:
    """What is left of ``data`` without the ranges, and the ranges as maximal runs."""
    order = np.argsort(begins, kind="stable")
    begins, reach = begins[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], begins[1:] > reach[:-1]])
    begins, ends = begins[new].tolist(), reach[np.append(np.flatnonzero(new)[1:], len(new)) - 1].tolist()
    return b"".join([data[a:b] for a, b in zip([0, *ends], [*begins, len(data)])]), begins, ends


def mark_repeats(docs: DataFrame, size: int = 200, into: str = "repeats") -> DataFrame:
    """``docs`` with a struct ``into``: ``kept`` (binary), and the removed runs' ``begins`` and ``ends``.

    ``size`` must be a multiple of eight.  A null text is an empty one.  The other columns
    stay as they are; ``into`` must not be among them.
    """
    runs = repeated_runs(docs, size).select(F.col("text_a").alias("_a"), F.col("text_b").alias("_b"), F.col("runs").alias("_runs"))
    key_a, key_b = (k for k in _text_key(F.col("text")))

    @F.pandas_udf("kept binary, begins array<int>, ends array<int>")
    def cut(texts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for text, begins, ends in texts:
            rows = []
            for t, b, e in zip(text, begins, ends):
                data = (t or "").encode("utf-8")
                rows.append((data, [], []) if b is None else cut_runs(data, np.asarray(b), np.asarray(e)))
            yield pd.DataFrame(rows, columns=["kept", "begins", "ends"])

    joined = docs.withColumns({"_key_a": key_a, "_key_b": key_b}).join(
        runs, (F.col("_key_a") == F.col("_a")) & (F.col("_key_b") == F.col("_b")), "left")
    return joined.withColumn(into, cut("text", "_runs.begin", "_runs.end")).drop("_key_a", "_key_b", "_a", "_b", "_runs")


@setting_aside_others("doc_id", "text")
def drop_repeats(docs: DataFrame, size: int = 200) -> DataFrame:
    """``docs`` without the repeated passages in ``text``.

    Bytes of characters that a cut has split go too.  A null text stays null.
    """

    @F.pandas_udf("string")
    def text_of(kept: pd.Series) -> pd.Series:
        return kept.map(lambda data: data.decode("utf-8", "ignore"))

    marked = mark_repeats(docs, size, "_repeats")
    text = F.when(F.col("text").isNotNull(), text_of("_repeats.kept"))
    return marked.withColumn("text", text).select(docs.columns)

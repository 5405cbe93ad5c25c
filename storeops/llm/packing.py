"""Pack tokenized documents into fixed windows with non-negative least squares.

Each task packs its own documents in blocks of bounded size, so nothing is shuffled and
no group of equal lengths meets in one place.  For a block, the lengths (less the windows
that long documents fill alone) form a histogram of ``BINS`` bins.  Every combination of
up to ``MOST_PARTS`` bins that fills a window is a column; non-negative least squares
finds how often to repeat each one to use the histogram up.  The rounded-down counts give
windows of whole documents.  What is left is packed greedily, cut where a window is full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from storeops.llm.tokens import WordTokenizer

BINS = 64
MOST_PARTS = 3
#: Tokens gathered before a block is packed.
BLOCK_TOKENS = 4_000_000
#: Sequence ids of one task start at its number times this.
IDS_PER_TASK = 1 << 36

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache
def fillings(bins: int = BINS, most_parts: int = MOST_PARTS) -> np.ndarray:
    """One column per combination of up to ``most_parts`` bin sizes that sum to ``bins``."""
    found = []

    def extend(parts: list[int], left: int) -> None:
        if left == 0:
            found.append(np.bincount(parts, minlength=bins + 1)[1:])
        elif len(parts) < most_parts:
            for size in range(parts[-1] if parts else 1, left + 1):
                extend([*parts, size], left - size)

    extend([], bins)
    return np.array(found, dtype=float).T


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |a x - b|, by the active-set method of Lawson and Hanson."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    for _ in range(3 * a.shape[1]):
        gain = a.T @ (b - a @ x)
        gain[active] = -np.inf
        best = int(gain.argmax())
        if gain[best] <= 1e-8 * max(1.0, np.abs(b).max()):
            break
        active[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (trial <= 1e-12)
            if not low.any():
                x = trial
                break
            step = (x[low] / np.maximum(x[low] - trial[low], 1e-300)).min()
            x = x + step * (trial - x)
            active &= x > 1e-12
            x[~active] = 0
    return x


def tokens(pieces: list[tuple[int, int, int]]) -> int:
    return sum(length for _, _, length in pieces)


def plan_block(lengths: list[int], window: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) pieces that hold every token exactly once.

    Each sequence is full, or has a power of two of tokens, so none needs padding.
    """
    sequences, rest = [], []
    members: list[list[tuple[int, int, int]]] = [[] for _ in range(BINS + 1)]
    for doc, length in enumerate(lengths):
        for start in range(0, length - window + 1, window):
            sequences.append([(doc, start, window)])
        if left := length % window:
            members[-(-left * BINS // window)].append((doc, length - left, left))
    histogram = np.array([len(m) for m in members[1:]], dtype=float)
    columns = fillings()
    usable = (columns <= histogram[:, None]).all(axis=0)
    mixed = []
    if usable.any():
        columns = columns[:, usable]
        for column, times in zip(columns.T, nonnegative_least_squares(columns, histogram)):
            sizes = np.repeat(np.arange(1, BINS + 1), column.astype(int))
            for _ in range(int(times + 1e-9)):
                if any(len(members[size]) < column[size - 1] for size in sizes):
                    break
                mixed.append([members[size].pop() for size in sizes])
    rest = [piece for group in members for piece in group]

    def take(most: int) -> list[tuple[int, int, int]]:
        taken = []
        while most and rest:
            doc, start, length = rest.pop()
            part = min(most, length)
            taken.append((doc, start, part))
            most -= part
            if part < length:
                rest.append((doc, start + part, length - part))
        return taken

    left = tokens(rest)
    while mixed:
        pieces = mixed.pop()
        gap = window - tokens(pieces)
        while left < gap and mixed:
            rest.extend(mixed[-1])
            left += tokens(mixed.pop())
        if left < gap:
            rest.extend(pieces)
            left += tokens(pieces)
        else:
            sequences.append(pieces + take(gap))
            left -= gap
    while left:
        size = window if left >= window else 1 << (left.bit_length() - 1)
        sequences.append(take(size))
        left -= size
    return sequences


def pack(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, folder: str | None = None) -> DataFrame:
    """Pieces of the documents' token ids, packed into sequences of at most ``window``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Each row is one
    document, repeated rows included; a null or empty text is the end id alone.  A piece
    has its ids (little-endian unsigned 32-bit), its place in the document and in its
    sequence.  An empty table gives no rows.
    """
    width = 4

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(tokenizer, folder)
        end = end_id.to_bytes(width, "little")
        task = TaskContext.get()
        next_id = (task.partitionId() if task else 0) * IDS_PER_TASK
        names, ids, gathered = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            rows: list[tuple] = []
            for sequence in plan_block([len(i) // width for i in ids], window):
                offset = 0
                for doc, start, length in sequence:
                    rows.append((names[doc], start, length, ids[doc][start * width:(start + length) * width],
                                 len(ids[doc]) // width, next_id, offset))
                    offset += length
                next_id += 1
                if len(rows) >= 5000:
                    yield batch(rows)
                    rows = []
            if rows:
                yield batch(rows)

        for arrived in batches:
            for begin in range(0, arrived.num_rows, 500):
                part = arrived.slice(begin, 500)
                for name, made in zip(part.column(0).to_pylist(), words.encode(part.column(1).to_pylist())):
                    names.append(name)
                    ids.append(made + end)
                    gathered += len(ids[-1]) // width
                    if gathered >= BLOCK_TOKENS:
                        yield from flush()
                        names, ids, gathered = [], [], 0
        if ids:
            yield from flush()

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return docs.select("doc_id", "text").mapInArrow(packed, PIECES)

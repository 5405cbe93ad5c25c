"""Write token sequences in training order to binary shards of fixed stride.

All tokens are cut into sequences of one length.  A keyed Feistel network permutes the
sequences' numbers: its domain is the next power of four, and numbers that fall outside
are sent through again (cycle-walking), so every sequence gets a slot of its own in a
random order that the key alone decides.  Shard s holds the slots from s times its size on;
a reader finds any slot by arithmetic and resumes anywhere.
"""

from __future__ import annotations

import posixpath
import uuid
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from storeops.llm.storage import written
from storeops.llm.tokens import WordTokenizer

ROUNDS = 6


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A slot below ``size`` for each number below it; another for each, as ``key`` decides."""
    half = np.uint64(max(1, (max(1, size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.Generator(np.random.Philox(key)).integers(0, 1 << 63, ROUNDS, dtype=np.uint64)
    slots = numbers.astype(np.uint64)
    todo = np.ones(len(slots), dtype=bool)
    while todo.any():
        left, right = slots[todo] >> half, slots[todo] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        slots[todo] = (left << half) | right
        todo[todo] = slots[todo] >= size
    return slots.astype(np.int64)


def _sequences(batches: Iterator[pa.RecordBatch], tokenizer: WordTokenizer, kind: str, length: int, end_id: int) -> Iterator[bytes]:
    """The task's sequences; the last is filled up with the end id."""
    end, rest = end_id.to_bytes(4, "little"), b""
    stride = length * np.dtype(kind).itemsize
    for batch in batches:
        for begin in range(0, batch.num_rows, 500):
            made = tokenizer.encode(batch.slice(begin, 500).column(0).to_pylist())
            data = rest + np.frombuffer(b"".join([part for ids in made for part in (ids, end)]), "<u4").astype(kind).tobytes()
            whole = len(data) - len(data) % stride
            yield from (data[i:i + stride] for i in range(0, whole, stride))
            rest = data[whole:]
    if rest:
        yield rest + np.full((stride - len(rest)) // np.dtype(kind).itemsize, end_id, dtype=kind).tobytes()


def write_shards(docs: DataFrame, folder: str, tokenizer: str, length: int = 2048, shard_sequences: int = 8192,
                 key: int = 42, end_id: int = 1, tokenizer_folder: str | None = None) -> DataFrame:
    """Write ``docs``' tokens to ``folder`` and tell where each sequence lies.

    ``folder`` must be one that all executors reach.  Ids are little-endian, unsigned, and
    16 bits wide if the vocabulary allows.  Per sequence: ``slot``, ``path``, ``start`` and
    ``length`` in bytes, and the ``crc32`` of its ids.  A null or empty text is the end id
    alone; an empty table writes nothing.  A shard gets its name when it is whole, so a
    repeated task does no harm.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(tokenizer, tokenizer_folder)
        kind, task, number = "<u2" if words.size <= 1 << 16 else "<u4", TaskContext.get().partitionId(), 0
        pack = zstandard.ZstdCompressor(level=1).compress
        found = _sequences(batches, words, kind, length, end_id)
        while held := [pack(ids) for ids in islice(found, 1000)]:
            yield pa.RecordBatch.from_pydict({"task": pa.array([task] * len(held), pa.int32()), "ids": pa.array(held, pa.binary()),
                                              "number": pa.array(range(number, number + len(held)), pa.int64())})
            number += len(held)

    sequences = written(docs.select("text").mapInArrow(cut, "task int, ids binary, number long"), "sequences")
    # One number for each task that read documents.
    total, first = 0, {}
    for task, n in sorted(tuple(r) for r in sequences.groupBy("task").count().collect()):
        first[task] = total
        total += n

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = np.array([first[task] for task in batch.column("task").to_pylist()], dtype=np.int64)
            slots = permute(offsets + batch.column("number").to_numpy(), total, key)
            yield pa.RecordBatch.from_arrays([pa.array(slots), batch.column("ids")], names=["slot", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out, slots, sums, stride, unpack = None, [], [], 0, zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for slot, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = unpack(packed)
                if out is None:
                    store.create_dir(root)
                    name = f"shard-{slot // shard_sequences:08d}.bin"
                    unfinished = posixpath.join(root, f"{name}.{uuid.uuid4().hex}")
                    out, stride = store.open_output_stream(unfinished), len(ids)
                out.write(ids)
                slots.append(slot)
                sums.append(zlib.crc32(ids))
        if out is not None:
            out.close()
            store.move(unfinished, posixpath.join(root, name))
            starts = [slot % shard_sequences * stride for slot in slots]
            yield pa.RecordBatch.from_arrays(
                [pa.array(slots, pa.int64()), pa.array([posixpath.join(folder, name)] * len(slots)), pa.array(starts, pa.int64()),
                 pa.array([stride] * len(slots), pa.int64()), pa.array(sums, pa.int64())], names=["slot", "path", "start", "length", "crc32"])

    shards = max(1, -(-total // shard_sequences))
    dealt = sequences.mapInArrow(place, "slot long, ids binary").repartitionById(shards, F.expr(f"int(slot DIV {shard_sequences})"))
    return dealt.sortWithinPartitions("slot").mapInArrow(write, "slot long, path string, start long, length long, crc32 long")

"""Near-duplicate classes by the Jaccard similarity of word shingles, with bottom-k sketches.

One hash function orders the shingles; a sketch keeps the ``SKETCH`` smallest values of a set.
Two similar sets share most of what they keep, so somewhere they keep the same two values in a
row.  Inverted lists of such neighbours lead to all similar pairs, and rarely bring together
texts that only have common phrases in common.  What the union of two sketches says about
their similarity drops most pairs; the others are confirmed on the full sets.

Copies count once.  In each list all sets first meet the smallest one only, which connects
tight groups in a number of steps that grows with their size, not its square.  Then only sets
that are still apart from the rest of their group are compared with it, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from storeops.llm.components import components
from storeops.llm.storage import written

SKETCH = 64
#: So many of the smallest values are listed, two by two.  Sets of which 80 % is shared have no two in common
#: with odds of about 1 in 3 billion; small sets, which are listed whole, always do.
LISTED = 33
#: Percent of the union's sketch that is shared at least where the sets are 80 % alike; the odds of less are 1 in 10 billion.
LIKELY = 40
#: Most sets on either side of one comparison of blocks.
BLOCK = 1024
#: Distinct words whose hashes a task remembers.
MOST_KEPT = 500_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < MOST_KEPT:
            self[word] = value
        return value


def shingles(text: str | None, size: int, hashes: dict[bytes, int]) -> np.ndarray:
    """The hashes (63 bits, ascending) of a text's distinct shingles of ``size`` words.

    Fewer words are one shingle; no word, none.  Words are runs of anything but ASCII white
    space, lower-cased from A to Z.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, dtype=np.int64)
    each = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        mixed = (mixed ^ each[i:len(each) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed >> np.uint64(1)).view(np.int64)


def _sets(docs: DataFrame, size: int, most: int | None) -> DataFrame:
    """Per row: ``doc_id``, ``n`` shingles, the set's ``key`` and its ``most`` smallest ``values``."""
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("key", pa.binary()), ("values", pa.list_(pa.int64()))])

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sets = [shingles(text, size, hashes) for text in part.column(1).to_pylist()]
                kept = [s[:most] for s in sets]
                offsets = np.concatenate([[0], np.cumsum([len(s) for s in kept])])
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(kept)))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(made, "doc_id long, n long, key binary, values array<long>")


def _grouped(sketches: DataFrame) -> DataFrame:
    """Pairs of a ``pivot`` and a ``node`` on one list; similar sets share a pivot or one is it."""
    neighbours = F.expr(f"transform(sequence(0, least(size(values), {LISTED}) - 2), i -> xxhash64(values[i], values[i + 1]))")
    listed = sketches.where("n > 1").select("node", F.explode(neighbours).alias("list"))
    pivots = listed.groupBy("list").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot < last").drop("last")
    return written(listed.join(pivots, "list").where("node > pivot").select("pivot", "node").distinct())


def _alike(shared, both, share: float):
    """Whether ``shared`` is ``share`` percent of the union or more; ``both`` is the sum of the two sets' sizes."""
    return (100 + share) * shared >= share * both


def _star_links(pairs: DataFrame, sketches: DataFrame, sets, least: int) -> DataFrame:
    """The pairs of a pivot and a node that are similar, as ``a`` and ``b``."""
    def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        of = lambda name: sets.select(F.col("node").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in sets.columns if c != "node"])
        shared = F.size(F.array_intersect("a_values", "b_values"))
        return pairs.join(of("a"), "a").join(of("b"), "b").withColumn("shared", shared)

    whole = F.when(F.col("n") > SKETCH, F.element_at("values", -1)).otherwise((1 << 63) - 1)
    near = compared(pairs.select(F.col("pivot").alias("a"), F.col("node").alias("b")), sketches.select("node", "values", whole.alias("whole")))
    # Up to the lesser of two sketches' last values both are complete, so the union is known there.
    seen = [F.size(F.filter(F.col(f"{x}_values"), lambda v: (v <= F.col("a_whole")) & (v <= F.col("b_whole")))) for x in "ab"]
    likely = written(near.where(_alike(F.col("shared"), seen[0] + seen[1], LIKELY)).select("a", "b"))
    full = sets(likely.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    return written(compared(likely, full).where(_alike(F.col("shared"), F.col("a_n") + F.col("b_n"), least)).select("a", "b"))


def _shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each of ``left`` has in common with each of ``right``; all are ascending."""
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    counts = np.zeros((len(left), len(right)), dtype=np.float32)
    for start in range(0, len(common), 1 << 13):
        part = common[start:start + (1 << 13)]
        found = []
        for side in (left, right):
            has = np.zeros((len(side), len(part)), dtype=np.float32)
            for row, values in zip(has, side):
                own = values[np.searchsorted(values, part[0]):np.searchsorted(values, part[-1], "right")]
                at = np.searchsorted(part, own)
                row[at[part[at] == own]] = 1
            found.append(has)
        counts += found[0] @ found[1].T
    return counts.astype(np.int64)


def _block_links(groups: DataFrame, roots: DataFrame, sketches: DataFrame, sets, least: int) -> DataFrame:
    """Links between sets of one group that ``roots`` has in different classes.

    Those outside a group's largest class meet the whole group.  Both sides are dealt to blocks.
    """
    named = groups.join(roots, "node", "left").select("pivot", "node", F.coalesce("root", "node").alias("root"))
    classes = named.groupBy("pivot", "root").agg(F.count("*").alias("n"))
    # The pivot has met all the others already.
    open_groups = classes.groupBy("pivot").agg(
        F.max_by("root", "n").alias("main"), F.sum("n").alias("all"), F.max("n").alias("most")).where("most < all")
    chunk = lambda count: F.pmod(F.xxhash64("node"), F.ceil(count / BLOCK))
    dealt = written(named.join(open_groups, "pivot"))
    minor, each = F.col("all") - F.col("most"), F.col("all")
    across = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(count / BLOCK) - 1))
    left = dealt.where("root != main").select("pivot", "node", "root", chunk(minor).alias("i"), across(each).alias("j"), F.lit(True).alias("is_left"))
    right = dealt.select("pivot", "node", "root", across(minor).alias("i"), chunk(each).alias("j"), F.lit(False).alias("is_left"))
    tasks = left.union(right)

    def walk(final: bool):
        names = ["a", "b"] if final else ["pivot", "node", "root", "i", "j", "is_left"]
        schema = pa.schema([(n, pa.bool_() if n == "is_left" else pa.int64()) for n in names])

        def compare(rows: list[tuple]) -> list[tuple]:
            sides = [[r for r in rows if r[5] is is_left] for is_left in (True, False)]
            if not all(sides):
                return []
            values = [[r[7] for r in side] for side in sides]
            shared = _shared_counts(*values)
            sizes = [np.array([r[6] for r in side]) for side in sides]
            apart = np.array([r[2] for r in sides[0]])[:, None] != np.array([r[2] for r in sides[1]])
            if final:
                found = _alike(shared, sizes[0][:, None] + sizes[1], least) & apart
                return [(sides[0][i][1], sides[1][j][1]) for i, j in _forest(found)]
            ends = [np.array([v[-1] if n > SKETCH else (1 << 63) - 1 for v, n in zip(vs, ns)]) for vs, ns in zip(values, sizes)]
            seen = np.array([np.searchsorted(v, np.minimum(end, ends[1]), "right") for v, end in zip(values[0], ends[0])])
            seen += np.array([np.searchsorted(v, np.minimum(end, ends[0]), "right") for v, end in zip(values[1], ends[1])]).T
            likely = _alike(shared, seen, LIKELY) & apart
            return [r[:6] for side, some in zip(sides, (likely.any(1), likely.any(0))) for r, keep in zip(side, some) if keep]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            task, rows, out = None, [], []
            for batch in batches:
                numbers = [batch.column(c).to_pylist() for c in range(7)]
                lists, offsets = batch.column(7).flatten().to_numpy(), batch.column(7).value_lengths().to_numpy().cumsum()
                for k, row in enumerate(zip(*numbers)):
                    now = (row[0], row[3], row[4])
                    if now != task:
                        out += compare(rows)
                        task, rows = now, []
                    rows.append((*row, lists[offsets[k - 1] if k else 0:offsets[k]]))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                    out = []
            out = compare(rows)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

        return run

    def together(tasks: DataFrame, sets: DataFrame) -> DataFrame:
        keys = ["pivot", "i", "j"]
        return tasks.join(sets, "node").select("pivot", "node", "root", "i", "j", "is_left", "n", "values").repartition(*keys).sortWithinPartitions(*keys)

    likely = written(together(tasks, sketches).mapInArrow(walk(False), "pivot long, node long, root long, i long, j long, is_left boolean"))
    return together(likely, sets(likely.select("node").distinct())).mapInArrow(walk(True), "a long, b long")


def _forest(found: np.ndarray) -> Iterator[tuple[int, int]]:
    """As few of the true cells as connect the same rows and columns."""
    rows, columns = found.shape
    root = list(range(rows + columns))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for i, j in zip(*(part.tolist() for part in np.nonzero(found))):
        a, b = top(i), top(rows + j)
        if a != b:
            root[a] = b
            yield i, j


def near_duplicates(docs: DataFrame, shingle: int = 5, least: int = 80) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Texts are linked when their sets of shingles are ``least`` percent alike or more (80 at
    least, for which the sketches are made); the component is the smallest ``doc_id`` reachable
    by links, the row's own included.  Texts without a word, null ones too, are linked with nothing.
    A row without an id takes the smallest id of its component, null if there is none.
    """
    if least < 80:
        raise ValueError("least must be 80 or more")
    marked = written(_sets(docs, shingle, SKETCH))
    rows, empty = marked.where("n > 0"), marked.where("n = 0")
    # Equal sets are one node.
    sketches = written(rows.groupBy("key").agg(
        F.min("doc_id").alias("first"), F.first("n").alias("n"), F.first("values").alias("values")).withColumn("node", F.monotonically_increasing_id()))

    def sets(nodes: DataFrame) -> DataFrame:
        """The full sets of some nodes, from the texts."""
        wanted = written(nodes.join(sketches.select("node", "key", "first"), "node"))
        texts = docs.select("doc_id", "text").join(wanted.select("first").distinct(), F.col("doc_id").eqNullSafe(F.col("first")), "left_semi")
        full = _sets(texts, shingle, None).select(F.col("doc_id").alias("of"), "key", "n", "values")
        met = full.join(wanted, (full["key"] == wanted["key"]) & F.col("of").eqNullSafe(F.col("first")))
        return written(met.select("node", "n", "values").dropDuplicates(["node"]))

    groups = _grouped(sketches)
    stars = _star_links(groups, sketches, sets, least)
    roots = components(stars).select("node", "root")
    rest = _block_links(groups, roots, sketches, sets, least)
    roots = components(written(stars.union(rest))).select("node", "root")
    classed = written(sketches.join(roots, "node", "left").select("key", "first", F.coalesce("root", "node").alias("root")))
    smallest = classed.groupBy("root").agg(F.min("first").alias("component_id"))
    found = rows.select("doc_id", "n", "key").join(classed.join(smallest, "root").select("key", "component_id"), "key")
    return found.select("doc_id", F.col("n").alias("n_shingles"), "component_id").union(
        empty.select("doc_id", "n", F.col("doc_id").alias("component_id")))

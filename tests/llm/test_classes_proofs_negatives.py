"""MinHash classes, dataset proofs and hard negatives against plain versions, on made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeops.llm import hard_negatives, merkle_manifest, minhash_dedup

DOCUMENTS = "doc_id long, text string, lang string, node string, values string, row string"


def _near_texts() -> list[str]:
    """Unrelated texts, copies, and edited copies of a few texts, one of them with many."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(rng.randint(2, 6)))
    texts = [" ".join(word() for _ in range(rng.randint(0, 120))) for _ in range(60)]
    line = " ".join(word() for _ in range(12))
    for base, copies, edits in ((texts[3], 5, 0.02), (" ".join(word() for _ in range(150)), 320, 0.06), (texts[9], 3, 0.0)):
        for _ in range(copies):
            texts.append(" ".join(word() if rng.random() < edits else w for w in base.split()))
    return [t + " " + line if i % 3 == 0 else t for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", "x", None, "y") for i, text in enumerate(_near_texts())]
    odd = [(None, "no id at all", None, "x", None, "y"), (None, "no id at all", None, "x", None, "y"), (1000, None, "fr", None, None, None),
           (1001, "", "fr", None, None, None), (1002, " \n\t", None, None, None, None), (1003, "One", "é", None, None, None),
           (1004, "one ", "é", None, None, None), (1005, "ab " * 30_000, "é", None, None, None), (1005, "ab " * 30_000, "é", None, None, None)]
    return spark.createDataFrame(rows + odd, DOCUMENTS).repartition(4).cache()


def _classes(rows: list[tuple], size: int) -> list[tuple]:
    """Every pair compared."""
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if root[i] != root[j] and a and b and 100 * len(a & b) >= 80 * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    ids = lambda i: [rows[j][0] for j, r in enumerate(root) if r == root[i] and rows[j][0] is not None]
    return [(row[0], len(sets[i]), min(ids(i), default=None)) for i, row in enumerate(rows)]


@pytest.mark.parametrize("size", [2, 5])
def test_minhash_classes_equal_comparing_every_pair(docs, size):
    got = [tuple(r) for r in minhash_dedup.near_duplicates(docs, size).collect()]
    want = _classes([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], size)
    assert sorted(got, key=str) == sorted(want, key=str)


def test_sets_that_stay_apart_are_compared_in_blocks(docs, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BLOCK", 16)
    got = [tuple(r) for r in minhash_dedup.near_duplicates(docs, 2).collect()]
    want = _classes([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], 2)
    assert sorted(got, key=str) == sorted(want, key=str)


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _root(hashes: list[str]) -> str:
    while len(hashes) > 1:
        hashes = [_sha("".join(hashes[i:i + 2])) for i in range(0, len(hashes), 2)]
    return hashes[0]


@pytest.mark.parametrize("levels", [10, 2])
def test_every_row_has_a_proof_up_to_the_root(docs, levels, monkeypatch):
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    leaves = docs.select("doc_id", "lang", "row", merkle_manifest.leaf_hash("doc_id", "text", "lang").alias("leaf"))
    root = merkle_manifest.folded(merkle_manifest.folded(F.col("row.leaf"), F.col("place"), F.col("siblings")), F.col("group_place"), F.col("group_siblings"))
    proved = merkle_manifest.prove(leaves, "lang", "doc_id", "leaf").withColumn("from_leaf", root).collect()

    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for r in docs.collect():
        groups.setdefault(r.lang, []).append((r.doc_id is not None, r.doc_id or 0, _sha(value(r.doc_id) + value(r.text) + value(r.lang))))
    tops = {lang: _root([leaf for *_, leaf in sorted(rows)]) for lang, rows in groups.items()}
    whole = _root([tops[lang] for lang in sorted(tops, key=lambda v: (v is not None, (v or "").encode()))])
    assert len(proved) == docs.count()
    assert {(r.row.lang, r.subroot) for r in proved} == set(tops.items())
    assert {r.root for r in proved} == {r.from_leaf for r in proved} == {whole}
    assert sorted(r.row.leaf for r in proved) == sorted(leaf for rows in groups.values() for *_, leaf in rows)


def test_successive_cells_of_the_curve_are_neighbours():
    for dimensions, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.stack([g.ravel() for g in np.meshgrid(*[np.arange(1 << bits)] * dimensions)], axis=1)
        order = sorted(range(len(cells)), key=hard_negatives.hilbert_keys(cells, bits).__getitem__)
        assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def _negatives(rows: list[tuple], every: int) -> list[tuple]:
    kept = [(i, label, np.floor(np.array(v, dtype=float) * 256).astype(int)) for i, v, label in rows
            if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for anchor, label, vector in kept:
        if anchor % every:
            continue
        scored = sorted((-int(vector @ v), i, other) for i, other, v in kept if i != anchor)
        for positive, i, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 80 * -positive <= 100 * -s[0] <= 100 * -positive][:5]
            found += [(anchor, i, rank, j, -positive, -score) for rank, (score, j, _) in enumerate(fits, 1)]
    return found


def test_hard_negatives_equal_scoring_every_row(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 16)
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 6)) / 3).round(1).astype(np.float32).tolist()  # rounded, so that scores tie
    rows = [(i, v, int(rng.integers(3))) for i, v in enumerate(vectors)]
    rows += [(i, vectors[0], i % 2) for i in range(300, 340)]  # copies
    rows += [(400, None, 1), (401, vectors[1], None), (402, [None, *vectors[1][1:]], 1), (403, [float("nan"), *vectors[1][1:]], 1),
             (404, [float("inf"), *vectors[1][1:]], 1), (405, [0.0] * 6, 2), (None, vectors[2], 1)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], "vec_id long, embedding array<float>, label int, rank string, block string")
    got = [tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") % 5 == 0).collect()]
    assert sorted(got) == sorted(_negatives(rows, 5)) and got


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    assert minhash_dedup.near_duplicates(none).collect() == []
    assert merkle_manifest.prove(none.withColumn("leaf", merkle_manifest.leaf_hash("doc_id")), "lang", "doc_id", "leaf").collect() == []
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine(vectors, F.col("vec_id") % 5 == 0).collect() == []

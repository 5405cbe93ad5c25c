"""The corpus pipeline over small made-up documents with odd rows and columns of any name."""

from __future__ import annotations

import random

import corpus_pipeline

ODD_COLUMNS = ["_measured", "_keep", "_a", "_source", "_order", "_times", "kept", "measured", "fp", "row.text"]


def _documents() -> list[tuple]:
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = text(60)
    rows = [(i, f"{text(80)} {shared if i % 10 == 0 else text(20)} {text(40)}", "en", f"s{i % 3}") for i in range(60)]
    return [*rows, (60, rows[5][1], "en", "s1"), (60, rows[5][1], "en", "s1"), (None, text(90), "en", None), (61, None, None, "s1"), (62, "", "en", "s1"), (63, "short", "en", "s1")]


def test_every_stage_keeps_columns_of_any_name(spark, scratch):
    names = ["doc_id", "text", "lang", "source", *ODD_COLUMNS]
    rows = [(*row, *[f"{c} of {row[0]}" for c in ODD_COLUMNS]) for row in _documents()]
    docs = spark.createDataFrame(rows, ", ".join(f"`{n}` {'long' if n == 'doc_id' else 'string'}" for n in names))
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    sizes = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == names
        found = docs.collect()
        assert all(row[c] == f"{c} of {row.doc_id}" for row in found for c in ODD_COLUMNS)
        sizes.append(len({row.doc_id for row in found}))
        docs = spark.createDataFrame(found, docs.schema)
    # The null, empty and short texts go, then the copy; the shared passage only shortens texts.
    assert sizes[:3] == [62, 61, 61]
    assert max(len(row.text) for row in found if row.doc_id is not None and row.doc_id % 10 == 0) < 1000
    assert corpus_pipeline.STAGES[-1][1](spark, docs, scratch).count() > 0


def test_no_documents_give_no_sequences(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []

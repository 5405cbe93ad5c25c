"""Whole queries over a small made-up corpus with null texts, repeated ids and texts without letters."""

from __future__ import annotations

import random
import zlib

import pytest

from storeops.llm import fingerprints, queries

WORDS = {"en": "the house stands near a river and people walk there", "de": "das haus steht am fluss und leute gehen dort spazieren"}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(WORDS[lang].split(), k=40)), lang) for i in range(120) for lang in [("en", "de")[i % 2]]]
    rows += [(50, rows[50][1], "en"), (50, "another text with the same id", "en"), (200, rows[50][1], "en"), (None, rows[3][1], "de"),
             (201, None, "en"), (202, "", "en"), (203, "½ ② 12 _", "en"), (204, "٣", None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    return folder, rows


def test_languages_of_a_whole_table(spark, corpus):
    folder, rows = corpus
    got = queries.predicted_languages(spark, folder).collect()
    key = lambda r: str(r)
    letters = lambda text: any(c.isalpha() for c in text or "")
    want = [(i, i is not None and zlib.crc32(str(i).encode()) % 3 == 1, lang if letters(text) else "und") for i, text, lang in rows]
    assert sorted([(r.doc_id, r.held_out, r.lang_pred) for r in got], key=key) == sorted(want, key=key)
    assert all(0 <= r.score <= 1 for r in got)


def test_fingerprints_of_a_whole_table(spark, corpus):
    folder, rows = corpus
    got = queries.document_fingerprints(spark, folder).collect()
    prints = [fingerprints.fingerprint(text or "") for _, text, _ in rows]
    apart = lambda a, b: (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()
    near = {p.hex(): sum(apart(p, q) <= fingerprints.NEAR for q in prints) for p in prints}
    want = [(i, len(text or ""), p.hex(), near[p.hex()] if i is not None and i % 50 == 0 else None) for (i, text, _), p in zip(rows, prints)]
    assert sorted([(r.doc_id, r.n_chars, r.fingerprint, r.n_near) for r in got], key=str) == sorted(want, key=str)

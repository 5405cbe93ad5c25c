"""The corpus operators against plain versions of what they compute, on small made-up texts."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeops.llm import (
    fingerprints, language_id, licence_scan, packing, page_text, quality_rules, repeated_passages, simhash_dedup,
    source_mixing, token_shards,
)

VOCABULARY = "word_bpe_49k.json"
COLUMNS = "doc_id long, text string, lang string, source string, copy string, n_words string"
ODD = [(None, "no id " * 30, "en", None, "x", "y"), (900, None, None, "a", None, None), (901, "", "en", "a", "x", "y"),
       (902, "word", "en", None, "x", "y"), (903, "ab" * 3000, "en", "b", "x", "y"), (904, "ab" * 3000, "en", "b", "x", "y"),
       (905, "same row", "en", "b", "x", "y"), (905, "same row", "en", "b", "x", "y")]


def _texts(n: int, seed: int = 5) -> list[str]:
    """Random words, with passages that several texts share."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefghé") for _ in range(rng.randint(1, 7)))
    shared = [" ".join(word() for _ in range(60)) for _ in range(4)]
    return [" ".join([word() for _ in range(rng.randint(0, 90))] + [rng.choice(shared)[rng.randint(0, 90):]] * rng.randint(0, 2))
            for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", f"s{i % 3}", "x", "y") for i, text in enumerate(_texts(120))]
    return spark.createDataFrame(rows + ODD, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.mark.parametrize(("size", "crowd"), [(64, 16_000), (200, 16_000), (64, 1)])
def test_repeated_bytes_are_those_of_repeated_strings(docs, size, crowd, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    rows = repeated_passages.mark_repeats(docs, size).collect()
    texts = [(r.text or "").encode() for r in rows]
    times = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    assert len(rows) == 128
    for row, text in zip(rows, texts):
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - size + 1):
            gone[i:i + size] |= times[text[i:i + size]] > 1
        assert bytes(row.repeats.kept) == bytes(np.frombuffer(text, np.uint8)[~gone])
        assert len(row.repeats.begins) == (np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum()


@pytest.mark.parametrize("pairwise", [256, 1])
def test_near_duplicate_classes_join_all_within_two_bits(spark, docs, pairwise, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "PAIRWISE", pairwise)
    rng = random.Random(3)
    prints = [0, -1] + [rng.getrandbits(63) for _ in range(60)]
    for _ in range(80):
        prints.append(rng.choice(prints) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)))
    found = {frozenset(r) for r in simhash_dedup.links(spark.createDataFrame([(p,) for p in set(prints)], "fp long")).collect()}

    def groups(pairs):
        root = {p: p for p in prints}
        for _ in prints:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    near = {frozenset((a, b)) for a in prints for b in prints if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    assert found <= near
    assert groups(found) == groups(near)


def test_near_duplicates_keep_one_of_each_class(docs, empty):
    classes = {r.doc_id: r.component_id for r in simhash_dedup.near_duplicates(docs).collect()}
    assert classes[904] == 903
    kept = [r.doc_id for r in simhash_dedup.drop_near_duplicates(docs).collect()]
    assert 904 not in kept and kept.count(905) == 1 and None in kept
    assert simhash_dedup.drop_near_duplicates(empty).count() == 0


def test_packing_is_a_round_trip_without_padding(docs, empty):
    from tokenizers import Tokenizer
    import os

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    rows = packing.pack(docs.where("doc_id IS NOT NULL AND doc_id != 905"), VOCABULARY, window=128).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for row in docs.where("doc_id IS NOT NULL AND doc_id != 905").collect():
        ids = np.frombuffer(b"".join(ids for _, ids in sorted(pieces[row.doc_id])), "<u4").tolist()
        assert ids == plain.encode(row.text or "", add_special_tokens=False).ids + [1]
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        total = sum(n for _, n in parts)
        assert total <= 128 and total.bit_count() == 1
    assert packing.pack(empty, VOCABULARY).count() == 0


def test_nonnegative_least_squares_solves_an_exact_mix():
    columns = packing.fillings(8, 3)
    times = np.zeros(columns.shape[1])
    times[[0, 3]] = 5, 2
    found = packing.nonnegative_least_squares(columns, columns @ times)
    assert (found >= 0).all() and np.allclose(columns @ found, columns @ times)


def test_measures_equal_plain_counts(docs):
    for row in quality_rules.measure(docs).collect():
        text, got = row.text or "", row.measured
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in (i, i + 1, i + 2)}
        assert (got.n_words, got.word_chars, got.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.n_words in ("y", None)


def test_binomial_bound_is_exact():
    for n, k, p in ((20, 3, 0.1), (50, 0, 0.02), (300, 9, 0.02), (40, 39, 0.9)):
        assert quality_rules.binomial_cdf(k, n, p) == pytest.approx(sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))


def test_quality_cutoffs_reject_bad_and_keep_good(spark):
    rng = random.Random(1)
    word = lambda end: "".join(rng.choice("abcdefgh") for _ in range(5)) + end
    texts = [" ".join(word("***" if i % 4 == 0 else "") for _ in range(60)) for i in range(1600)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 1600)], "doc_id long, quality int")
    measured = quality_rules.measure(docs)
    judged = quality_rules.judge(measured, quality_rules.fit_cutoffs(measured, labels)).select("doc_id", "kept").collect()
    assert {r.doc_id for r in judged if not r.kept} == set(range(0, 1600, 4))
    none = quality_rules.judge(measured, quality_rules.fit_cutoffs(measured, labels.where("false")))
    assert none.where("NOT kept").count() == 0


def test_mixing_hits_its_rates(spark, empty):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("abcd").alias("text"),
                                    F.when(F.col("id") < 5000, "big").alias("source"))
    rates = source_mixing.target_rates(docs, power=0.0)
    assert {r.source: round(r.rate, 3) for r in rates.collect()} == {"big": 0.6, None: 3.0}
    got = {r.source: r["count"] for r in source_mixing.mix(docs, rates).groupBy("source").count().collect()}
    assert abs(got["big"] - 3000) < 250 and abs(got[None] - 3000) < 250
    assert source_mixing.mix(empty, source_mixing.target_rates(empty)).count() == 0
    assert source_mixing.poisson_steps(2000.0)[2000] == pytest.approx(0.506, abs=0.001)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    make = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(20))
    rows = [(make("abcde") if i % 2 else make("defgh"), "x" if i % 2 else "y") for i in range(200)]
    model = language_id.train(spark.createDataFrame(rows[:100] + [(None, "x"), ("abc", None)], "text string, lang string"))
    asked = spark.createDataFrame(rows[100:] + [(None, "und"), ("12 !", "und"), ("", "und")], "text string, lang string")
    assert all(r.found.lang == r.lang and 0 <= r.found.score <= 1 for r in asked.select("lang", language_id.predict("text", model).alias("found")).collect())


def test_edited_fingerprints_take_the_next_document(docs, empty):
    known = docs.where("doc_id IS NOT NULL AND doc_id != 905")
    ordered = sorted(known.collect(), key=lambda r: -r.doc_id)
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(known).collect()}
    import hashlib

    for row, following in zip(ordered, ordered[1:] + ordered[:1]):
        text, third = row.text or "", len(row.text or "") // 3
        edited = text[:len(text) - third] + (following.text or "")[:third]
        assert got[row.doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[903].fingerprint == got[904].fingerprint
    assert fingerprints.edited_fingerprints(docs).count() == 128
    assert fingerprints.edited_fingerprints(empty).count() == 0


def test_block_tables_find_all_within_the_radius(spark):
    rng = random.Random(4)
    prints = [rng.getrandbits(128) for _ in range(20)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(128), n)) for p in prints for n in (1, 3, 4)]
    df = spark.createDataFrame([(f"{p:032x}",) for p in prints], "fingerprint string")
    got = {(r.query, r.found) for r in fingerprints.within_radius(df, df).collect()}
    assert got == {(f"{a:032x}", f"{b:032x}") for a in prints for b in prints if (a ^ b).bit_count() <= 3}


@pytest.mark.parametrize("radius", [7, 11])
def test_wide_searches_find_each_near_print_once(spark, radius):
    rng = random.Random(8)
    prints = [rng.getrandbits(128) for _ in range(10)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(128), n)) for p in prints for n in (2, 6, 7, 8, 11, 12)]
    df = spark.createDataFrame([(f"{p:032x}",) for p in prints], "fingerprint string")
    got = sorted((r.query, r.found) for r in fingerprints.within_radius(df.limit(10), df, radius).collect())
    assert got == sorted((f"{a:032x}", f"{b:032x}") for a in prints[:10] for b in prints if (a ^ b).bit_count() <= radius)


def test_shards_hold_every_sequence_at_its_slot(docs, empty, tmp_path):
    rows = token_shards.write_shards(docs, str(tmp_path), VOCABULARY, length=64, shard_sequences=20).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    for r in rows:
        assert r.start == r.slot % 20 * r.length
        with open(r.path, "rb") as shard:
            shard.seek(r.start)
            assert zlib.crc32(shard.read(r.length)) == r.crc32
    for size in (1, 2, 5, 1000):
        assert sorted(token_shards.permute(np.arange(size), size, 7)) == list(range(size))
    assert token_shards.write_shards(empty, str(tmp_path / "none"), VOCABULARY).count() == 0


def test_licence_notices_are_found_and_others_are_not(docs):
    notices = [(1000, "Some words.\nReleased under the MIT License."), (1001, "Licensed under CC BY-NC 4.0."),
               (1002, "The driver showed a license and permission to park."), (1003, None)]
    spark = docs.sparkSession
    asked = docs.select("doc_id", "text").union(spark.createDataFrame(notices, "doc_id long, text string"))
    got = {r.doc_id: r.licences for r in licence_scan.document_licences(asked).collect() if r.licences}
    assert got == {1000: ["MIT"], 1001: ["CC"]}


def test_wrapped_licence_notices_are_found(docs):
    gpl = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
           "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n")
    bsd = (" * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions\n"
           " * are met:\n")
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\n"
           "in the Software without restriction, including without limitation the rights\n")
    rows = [(1000, gpl), (1001, "Some words.\n" + bsd), (1002, mit), (1003, mit.replace(" ", "\n")), (1004, bsd + gpl + bsd),
            (1005, "Licensed under the MIT license.\nLicensed under the 3-clause BSD License.")]
    asked = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: (r.licences, r.n_notices) for r in licence_scan.document_licences(asked).collect() if r.licences}
    assert got == {1000: (["GPL"], 1), 1001: (["BSD"], 1), 1002: (["MIT"], 1), 1003: (["MIT"], 1), 1004: (["BSD", "GPL"], 3), 1005: (["BSD", "MIT"], 2)}


def test_main_text_leaves_out_all_but_the_article(spark):
    page = ("<html><head><title>t</title></head><body><nav><a>Menu</a></nav><div class='cookie notice'>We use</div>"
            "<div id=content><h1>A &amp;  B</h1><p>One <b>t</b>wo<br>three</p><form>Mail</form>"
            "<div class=\"comments\"><p>First!</p></div></div><footer>&copy; x</footer>")
    plain = "<body><article><p>Only &lt;this&gt;</article><aside>no</aside>"
    rows = [(1, "http://a.example/1", page), (2, "http://a.example/2", page.replace("three", "3")),
            (3, "http://b.example/", plain), (4, None, None), (5, "not a url", ""), (6, "http://a.example/3", plain)]
    got = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "A & B One two three", 2: "A & B One two 3", 3: "Only <this>", 4: "", 5: "", 6: "Only <this>"}


def _main_text(html: str) -> str:
    return page_text.main_text(page_text.blocks(html), page_text.article_path(page_text.infer_wrapper([page_text.blocks(html)])))


@pytest.mark.parametrize("html", [
    "<body><nav>Menu</nav><div class=content><p>short text</p><ul><li>a long list<li>of many words<li>and more</ul></div>",
    "<body><nav>Menu</nav><div class=intro>short text</div><div class=w-1/2><p>a long list<p>of many words<p>and more</div>",
    "<body><nav>Menu</nav><section id=a><p>short text</section><section id=b>a long list<p>of many words<p>and more</section>"])
def test_main_text_joins_the_parts_of_an_article(html):
    assert _main_text(html) == "short text a long list of many words and more"


@pytest.mark.parametrize("html", [
    "<body class=right-sidebar><div class=sidebar>Links</div><div>The text of the page</div>",
    "<body class='single has-comments'><article class='post comments-open'>The text of the page</article><div id=comments>First!</div>",
    "<body><div class=menu>Menu</div><div class='page with-sidebar'><p>The text of the page<div class=sidebar>Links</div></div>",
    "<body><div>The text of the page</div><div class=comments>A reply that is longer than the page's own text</div>"])
def test_names_that_describe_the_layout_hide_no_text(html):
    assert _main_text(html) == "The text of the page"


@pytest.mark.parametrize("html", [
    "<html><head><title>t</title><meta charset=utf-8><body><p>The text of the page",
    "<title>t</title><p>The text <svg viewBox='0 0 1 1'/>of the page<svg><text>x</text></svg>",
    "<body><p>The text <button>of the page", "<body><p>The text of the page<script>var a = '<p>no';"])
def test_elements_without_an_end_tag_hide_no_text(html):
    assert _main_text(html) == "The text of the page"


def test_each_layout_of_a_host_has_its_own_article(spark):
    old = "<body><div class=story><p>Old {0}<p>text {0}</div>"
    new = "<body><div class=text><p>New {0}<p>text {0}</div><div class=story>and {0}</div>"
    rows = [(i, f"http://a.example/{i}", (old if i < 40 else new).format(i)) for i in range(50)]
    got = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Old {i} text {i}" if i < 40 else f"New {i} text {i} and {i}" for i in range(50)}


def test_texts_that_all_pages_share_are_left_out(spark):
    page = "<body><article><h1>News</h1><p>Text of page {0}, told at length<div class=box7><p>Get our<p>letter</div><p>and its end {0}</article>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(9)] + [(9, "http://b.example/", page.format(9))]
    rows += [(i, "http://c.example/", page.format(0)) for i in range(10, 14)]
    got = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"News Text of page {n}, told at length {'Get our letter ' * (i > 8)}and its end {n}" for i in range(14) for n in [i if i < 10 else 0]}


def test_inline_elements_do_not_split_words(spark):
    html = "<body><article><p>H<ins>2</ins>O and <del>CO</del>2, <label>un</label>it<img src=x>s</p></article></body>"
    page = spark.createDataFrame([(1, "http://made-up.example/a", html)], "page_id long, url string, html string")
    assert page_text.extract(page).first().text == "H2O and CO2, units"


def test_only_whole_names_mark_menus_and_adverts(spark):
    for name in ("ad", "ad-slot-3", "relatedPosts", "site_nav", "x cookie-consent", "newsletter-signup", "SIDEBAR"):
        assert page_text.names_aside(name)
    for name in ("related-work", "share-prices", "social-policy", "menu-planning", "header-files", "adhoc", "content", ""):
        assert not page_text.names_aside(name)
    sections = "".join(f"<section class={name}><p>About {name}.</p></section>" for name in ("related-work", "share-prices", "social-policy"))
    html = f"<article><p>Start.</p>{sections}<div class='share-buttons'>Post this</div></article>"
    page = spark.createDataFrame([(1, "http://a.example/1", html)], "page_id long, url string, html string")
    assert page_text.extract(page).first().text == "Start. About related-work. About share-prices. About social-policy."


def test_texts_that_only_some_pages_share_stay(spark):
    page = "<body><article><h1>News</h1><p>Text of page {0}, told at length{1}</article>"
    rows = [(i, f"http://a.example/{i}", page.format(i, "<section class=by>Staff report</section>" if i < 5 else "")) for i in range(9)]
    got = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"News Text of page {i}, told at length{' Staff report' * (i < 5)}" for i in range(9)}

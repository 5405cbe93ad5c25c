"""Find licence notices with a classifier trained on the notices' own wording.

A sparse logistic regression over hashed words and word pairs tells the families and an
unknown class apart.  It learns from stretches of the notices below and, for the unknown
class, from a bounded sample of the corpus's own paragraphs.  Half the examples are held
out to calibrate how sure it must be.  A place counts only if the words it shares with a
notice of the predicted family confirm it.  Line breaks do not matter, as notices are often
wrapped.  All of it runs on Spark's SQL and ML functions.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

#: Notices by which works state their licence, by family.
NOTICES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Licensed under the 3-clause BSD License.",
    ],
    "CC": [
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Content is available under the Creative Commons Attribution-ShareAlike License.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Released under the GNU GPL version 2 or later.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
        "Licensed under the MIT license.",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ],
}
UNKNOWN = "unknown"
#: Documents whose paragraphs serve as examples of the unknown class, at most.
SAMPLED = 300
#: Share of a notice's word pairs that a place must have.
CONFIRMED = 0.8
FEATURES = 1 << 14


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?=\s|$)"), "")


def _pairs(words: str) -> Column:
    return F.expr(f"zip_with(slice({words}, 1, greatest(size({words}) - 1, 0)), slice({words}, 2, size({words})), (a, b) -> concat(a, ' ', b))")


def _features(df: DataFrame) -> DataFrame:
    """``df`` (with ``words``) and the hashed words and pairs in ``features``."""
    terms = df.withColumn("pairs", _pairs("words")).withColumn("terms", F.concat("words", "pairs"))
    return HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True).transform(terms)


def _notices(docs: DataFrame) -> DataFrame:
    rows = ", ".join(f"({number}, '{family}', '{text}')" for number, (family, text) in enumerate(
        (family, text) for family, texts in NOTICES.items() for text in texts))
    return docs.sparkSession.sql(f"SELECT * FROM VALUES {rows} AS notices(number, family, text)").withColumn("words", _words(F.col("text")))


def _paragraphs(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.explode(F.split("text", "\n")).alias("paragraph")).withColumn("words", _words(F.col("paragraph")))


def train(docs: DataFrame) -> tuple[LogisticRegressionModel, float]:
    """The classifier and the probability above which a family is believed.

    The unknown class is learned from up to ``SAMPLED`` documents, those with the smallest
    hashes, less the paragraphs that hold a whole notice.
    """
    notices = _notices(docs)
    stretches = notices.withColumn("skip", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - 4, F.lit(0))))).select(
        "family", F.expr("slice(words, skip + 1, 14)").alias("words")).union(notices.select("family", "words"))
    sample = docs.where("text IS NOT NULL").orderBy(F.xxhash64("doc_id")).limit(SAMPLED)
    others = _paragraphs(sample).where("size(words) > 0 AND NOT rlike(paragraph, '(?i)licen[cs]e|permission|redistribut')")
    families = F.array(*[F.lit(f) for f in [UNKNOWN, *NOTICES]])
    examples = _features(stretches.union(others.select(F.lit(UNKNOWN), "words"))).withColumn(
        "label", (F.array_position(families, F.col("family")) - 1).cast("double")).withColumn(
        "held_out", (F.col("family") == UNKNOWN) & (F.pmod(F.xxhash64("words"), F.lit(2)) == 0)).cache()
    model = LogisticRegression(regParam=0.001, maxIter=60, family="multinomial").fit(examples.where("NOT held_out"))
    sure = F.array_max(F.slice(vector_to_array("probability"), 2, len(NOTICES)))
    highest = model.transform(examples.where("held_out")).agg(F.max(sure)).first()[0] or 0.0
    examples.unpersist()
    return model, max(0.5, min(0.9, highest))


def _anchors(docs: DataFrame) -> list[tuple]:
    """(word, offset, length, family, pairs) of the words by which each notice is looked up.

    They are its longest words, as many as it takes for a text without any of them to lack
    too many of the notice's word pairs.
    """
    found = []
    for row in _notices(docs).withColumn("pairs", F.array_distinct(_pairs("words"))).collect():  # as many rows as there are notices
        chosen: set[str] = set()
        for word in sorted(set(row.words), key=lambda w: (-len(w), w)):
            if sum(chosen.isdisjoint(pair.split(" ")) for pair in row.pairs) < CONFIRMED * len(row.pairs):
                break
            chosen.add(word)
        found += [(word, offset, len(row.words), row.family, row.pairs) for offset, word in enumerate(row.words) if word in chosen]
    return found


def scan(docs: DataFrame, model: LogisticRegressionModel, least: float) -> DataFrame:
    """Places with a confirmed notice: ``doc_id``, ``row``, ``begin`` and ``end`` in words, ``family``, ``score``.

    One notice can be found at several places that overlap.
    """
    anchors = _anchors(docs)
    reach = 2 * max(length for _, _, length, _, _ in anchors) + 4
    known = F.broadcast(docs.sparkSession.createDataFrame(anchors, "word string, offset int, length int, notice string, known array<string>"))
    places = F.array_compact(F.transform("all", lambda word, at: F.when(word.isin(sorted({a[0] for a in anchors})), at)))
    around = F.transform(places, lambda at: F.struct(
        F.get("all", at).alias("word"), at.alias("at"), F.least(at, F.lit(reach)).alias("before"),
        F.slice("all", F.greatest(at - reach, F.lit(0)) + 1, F.lit(2 * reach)).alias("around")))
    # The outer form keeps Spark from looking for the places twice, to leave out documents without any.
    found = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), _words(F.col("text")).alias("all")).select(
        "doc_id", "row", F.inline_outer(around)).join(known, "word")
    # Words may be added to a notice, so its pairs are looked for a little beyond its length.
    part = lambda slack: (f"slice(around, greatest(before - offset - {slack}, 0) + 1, "
                          f"length + {slack} + least(before - offset, {slack}))")
    found = found.withColumn("words", F.expr(part("(4 + length div 4)"))).withColumn("near", _pairs("words")).where(
        F.size(F.array_intersect("near", "known")) >= CONFIRMED * F.size("known")).withColumn("words", F.expr(part("0")))
    families = F.array(*[F.lit(f) for f in [UNKNOWN, *NOTICES]])
    scored = model.transform(_features(found)).select(
        "doc_id", "row", (F.col("at") - F.col("offset")).alias("begin"), (F.col("at") - F.col("offset") + F.col("length") - 1).alias("end"),
        "notice", F.element_at(families, F.col("prediction").cast("int") + 1).alias("family"),
        F.array_max(vector_to_array("probability")).alias("score"))
    return scored.where((F.col("family") == F.col("notice")) & (F.col("score") >= least)).drop("notice")


def document_licences(docs: DataFrame) -> DataFrame:
    """Per ``doc_id``: the ``licences`` (families, sorted) its notices name, how many, and how sure.

    Null and empty texts have none.  Rows with the same id are taken together.
    """
    model, least = train(docs)
    apart = F.aggregate(
        F.array_sort(F.collect_set(F.struct("begin", "end"))), F.struct(F.lit(0).alias("n"), F.lit(-1 << 30).alias("end")),
        lambda seen, place: F.struct((seen.n + (place.begin > seen.end).cast("int")).alias("n"), F.greatest(seen.end, place.end).alias("end")),
        lambda seen: seen.n)
    notices = scan(docs, model, least).groupBy("doc_id", "row", "family").agg(apart.alias("n"), F.max("score").alias("score"))
    found = notices.groupBy(F.col("doc_id").alias("_id")).agg(
        F.array_sort(F.collect_set("family")).alias("licences"), F.sum("n").alias("n_notices"), F.min("score").alias("score"))
    return docs.select("doc_id").distinct().join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"), "score")

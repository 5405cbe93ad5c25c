"""Reject low-quality documents with cutoffs whose false rejections are proven rare.

Every document is measured with SQL functions.  A third of the labelled documents
proposes, for each stratum (language), a ladder of ever lower cutoffs: on a rung a document
is rejected if any measure exceeds a multiple of the largest value of a good document, or
on later rungs what all but a small share of the good documents have.  The other labelled
documents test the rungs from the highest cutoffs down: the exact
binomial probability of so few rejected good documents, were the true rate at the limit,
must stay below the error level.  The first rung that fails ends the test, so the rungs
need no correction among themselves; the strata share the error level (Bonferroni).  Of
the proven rungs the one that tells bad from good documents best is used.  A stratum with
too few labels to prove anything keeps all its documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from storeops.llm.columns import setting_aside_others
from storeops.llm.storage import written

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: The first rungs of the ladder: multiples of the largest value of a good document.
MARGINS = (2.0, 1.5)
#: The next rungs: shares of good documents above the cutoff.
RUNGS = (0.0, 0.0005, 0.001, 0.002, 0.005, 0.01)
MEASURES = ("symbols", "repeats", "copied_lines", "capitals", "exclamations", "long_words")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _repeat_words() -> Column:
    """Words in a three-word window that occurs twice or more in ``_words``.

    Windows are sorted by a hash with their position in the low bits; neighbours with one
    hash are compared word by word, and the positions found are merged.
    """
    return F.expr("""
        aggregate(
            transform(
                array(array_sort(array_distinct(flatten(filter(
                    zip_with(slice(_sorted, 1, greatest(size(_sorted) - 1, 0)), slice(_sorted, 2, size(_sorted)), (a, b) ->
                        if(shiftright(a, _bits) = shiftright(b, _bits)
                           AND _words[int(a & _mask)] = _words[int(b & _mask)]
                           AND _words[int(a & _mask) + 1] = _words[int(b & _mask) + 1]
                           AND _words[int(a & _mask) + 2] = _words[int(b & _mask) + 2],
                           array(a & _mask, b & _mask), NULL)),
                    pair -> pair IS NOT NULL))))),
                at -> aggregate(zip_with(at, slice(at, 2, size(at)), (p, q) -> least(3L, coalesce(q - p, 3L))),
                                0L, (total, n) -> total + n)),
            0L, (total, n) -> total + n)""")


def measure(docs: DataFrame, into: str = "measured") -> DataFrame:
    """``docs`` with a struct ``into`` of each text's counts and the measures made of them.

    Words are runs of anything but ASCII white space; a null text has none.  The other
    columns stay as they are, also where they share a name with a count.
    """
    kept = docs.columns
    inner = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"),
                        F.coalesce("text", F.lit("")).alias("_text"))
    words = inner.withColumn("_words", F.array_remove(F.split("_text", SPACE), ""))
    words = words.withColumn("_bits", F.expr("length(bin(size(_words)))")).withColumn(
        "_mask", F.expr("shiftleft(1L, _bits) - 1"))
    words = words.withColumn("_sorted", F.expr("""
        if(size(_words) < 4, array(), sort_array(transform(sequence(0, size(_words) - 3),
            i -> shiftleft(xxhash64(_words[i], _words[i + 1], _words[i + 2]), _bits) | i)))"""))
    text, lines = F.col("_text"), F.filter(F.split("_text", "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    counted = words.select(
        "_row", F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        _count_of(text, SYMBOLS).alias("n_symbols"),
        lines.alias("_lines"), _repeat_words().alias("n_repeat_words"),
        _count_of(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("_capitals"), _count_of(text, "!").alias("_exclamations"))
    counted = counted.withColumn("_n_lines", F.size("_lines")).withColumn(
        "n_dup_lines", (F.col("_n_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    per = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    measures = F.struct(
        *COUNTS, per("n_symbols", "n_words").alias("symbols"), per("n_repeat_words", "n_words").alias("repeats"),
        per("n_dup_lines", "_n_lines").alias("copied_lines"), per("_capitals", "word_chars").alias("capitals"),
        per("_exclamations", "n_words").alias("exclamations"), per("word_chars", "n_words").alias("long_words"))
    # A later filter on a measure must not be pushed below this: it would compute them all anew.
    return counted.select("_row", F.explode(F.array(measures)).alias(into)).select(
        *[F.col("_row").getField(c).alias(c) for c in kept], into)


def base_failed(measured: str = "measured") -> Column:
    """Under 50 words, or over half of them in repeated three-word windows."""
    m = F.col(measured)
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def binomial_cdf(k: int, n: int, p: float) -> float:
    """P(X <= k) for n trials of probability p, exact for any n (incomplete beta function)."""
    if k >= n:
        return 1.0
    a, b, x = n - k, k + 1, 1.0 - p
    if x > (a + 1) / (a + b + 2):
        return 1.0 - _beta(b, a, 1.0 - x)
    return _beta(a, b, x)


def _beta(a: float, b: float, x: float) -> float:
    """The regularised incomplete beta function by its continued fraction."""
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) / a
    tiny, c, d = 1e-300, 1.0, 1.0 - (a + b) * x / (a + 1)
    d = 1.0 / (d or tiny)
    value = d
    for m in range(1, 100_000):
        for term in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                     -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1.0 / ((1.0 + term * d) or tiny)
            c = (1.0 + term / c) or tiny
            value *= c * d
        if abs(c * d - 1.0) < 1e-14:
            break
    return front * value


def fit_cutoffs(measured: DataFrame, labels: DataFrame, limit: float = 0.02, error: float = 0.05,
                into: str = "measured") -> DataFrame:
    """One row per stratum with a proven cutoff: ``stratum`` and a column for each measure.

    ``measured`` needs ``doc_id``, ``lang`` and the struct ``into``; ``labels`` needs
    ``doc_id`` and ``quality`` (1 good, 0 bad; null is ignored).  With probability
    1 - ``error`` no stratum loses over ``limit`` of its good documents to the cutoffs.
    Documents that fail the base rules take no part.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("good")).where(
        F.col("good").isNotNull()).distinct()
    labelled = written(
        measured.where(~base_failed(into)).select(
            "doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), *[F.col(into)[m].alias(m) for m in MEASURES])
        .join(known, F.col("doc_id") == F.col("_id"))
        .withColumn("proposes", F.crc32(F.concat(F.lit("part "), F.col("doc_id").cast("string"))) % 3 == 0).drop("_id"))
    shares = F.array(*[F.lit(1.0 - q) for q in RUNGS])
    ladder = labelled.where("proposes AND good = 1").groupBy("stratum").agg(
        *[F.concat(F.array(*[F.max(m) * x for x in MARGINS]), F.percentile_approx(m, shares, 100_000)).alias(f"cut_{m}")
          for m in MEASURES])
    # Written, a few rows for each stratum have a known size: the labelled rows need no shuffle to meet them.
    ladder = written(ladder.select("stratum", F.posexplode(
        F.arrays_zip(*[F.col(f"cut_{m}").alias(m) for m in MEASURES])).alias("rung", "cut")))
    over = F.lit(False)
    for m in MEASURES:
        over = over | (F.col(m) > F.col("cut")[m])
    tally = lambda half, good: [
        F.count_if((F.col("proposes") == half) & (F.col("good") == good)).alias(f"n_{half}_{good}".lower()),
        F.count_if((F.col("proposes") == half) & (F.col("good") == good) & over).alias(f"over_{half}_{good}".lower())]
    tested = labelled.join(ladder, "stratum").groupBy("stratum", "rung", "cut").agg(
        *tally(False, 1), *tally(True, 1), *tally(True, 0)).orderBy("stratum", "rung")
    # A handful of numbers for each stratum that has labels.
    strata: dict[str, list] = {}
    for row in tested.collect():
        strata.setdefault(row.stratum, []).append(row)
    chosen = []
    for stratum, rungs in strata.items():
        best = None
        for row in rungs:
            if binomial_cdf(row.over_false_1, row.n_false_1, limit) > error / len(strata) or not row.n_false_1:
                break
            gain = row.over_true_0 / max(1, row.n_true_0) - row.over_true_1 / max(1, row.n_true_1)
            if best is None or gain > best[0] + 0.01:
                best = gain, row.cut
        if best:
            chosen.append((stratum, *[float(best[1][m]) for m in MEASURES]))
    return measured.sparkSession.createDataFrame(chosen, "stratum string, " + ", ".join(f"{m} double" for m in MEASURES))


@setting_aside_others("doc_id", "text", "lang")
def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the rules reject; the cutoffs come from the labelled ones.

    Texts are measured once and kept with their measures, as the cutoffs need them first.
    """
    measured = written(measure(docs))
    return judge(measured, fit_cutoffs(measured, labels)).where("kept").select(docs.columns)


def judge(measured: DataFrame, cutoffs: DataFrame, into: str = "measured", verdict: str = "kept") -> DataFrame:
    """``measured`` with a boolean ``verdict``: false if the base rules or a cutoff reject."""
    cuts = cutoffs.select(F.col("stratum").alias("_stratum"), F.struct(*MEASURES).alias("_cut"))
    over = F.lit(False)
    for m in MEASURES:
        over = over | F.coalesce(F.col(into)[m] > F.col("_cut")[m], F.lit(False))
    return (measured.join(cuts, F.coalesce("lang", F.lit("")) == F.col("_stratum"), "left")
            .withColumn(verdict, ~base_failed(into) & ~over).drop("_stratum", "_cut"))

"""The corpus operators applied to whole tables, with production parameters.

Each function takes the session and the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from storeops.llm import (
    fingerprints, language_id, licence_scan, minhash_dedup, packing, page_text, quality_rules, repeated_passages,
    simhash_dedup, source_mixing, token_shards,
)
from storeops.llm.storage import new_folder, written

VOCABULARY = "word_bpe_49k.json"


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def repeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document lies in 200-byte strings that occur elsewhere, and what stays."""
    marked = repeated_passages.mark_repeats(_documents(spark, base_dir).select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return marked.select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("repeats.kept")).alias("n_removed"),
        F.size("repeats.begins").cast("long").alias("n_spans"), F.sha2("repeats.kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus with its sources evened out: shares by the square root of their sizes."""
    docs = _documents(spark, base_dir)
    return source_mixing.mix(docs, source_mixing.target_rates(docs))


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its near-duplicate class."""
    classes = simhash_dedup.near_duplicates(_documents(spark, base_dir))
    return classes.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of 2048 tokens."""
    pieces = packing.pack(_documents(spark, base_dir), VOCABULARY)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's text measures and whether the quality rules keep it."""
    docs = _documents(spark, base_dir).select("doc_id", "text", "lang")
    measured = written(quality_rules.measure(docs).drop("text"))
    judged = quality_rules.judge(measured, quality_rules.fit_cutoffs(measured, spark.read.parquet(f"{base_dir}/labels.parquet")))
    return judged.select("doc_id", *[f"measured.{c}" for c in quality_rules.COUNTS],
                         quality_rules.base_failed().alias("base_failed"), "kept")


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's predicted language; a third of the documents take no part in training.

    A document without an id is not held out.
    """
    docs = _documents(spark, base_dir).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)).alias("held_out")
    model = language_id.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out, language_id.predict("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's fingerprint, how an edit moves it, and for every 50th id how many
    documents (itself included) have one within ``NEAR`` bits."""
    prints = written(fingerprints.edited_fingerprints(_documents(spark, base_dir)))
    asked = prints.where("doc_id % 50 = 0")
    times = prints.groupBy("fingerprint").agg(F.count("*").alias("times"))
    found = fingerprints.within_radius(asked, prints, fingerprints.NEAR).join(times, F.col("found") == F.col("fingerprint"))
    near = found.groupBy("query").agg(F.sum("times").alias("n_near"))
    return prints.join(near, (F.col("fingerprint") == F.col("query")) & (F.col("doc_id") % 50 == 0), "left").drop("query")


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of each web page."""
    return page_text.extract(spark.read.parquet(f"{base_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))


def training_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus as binary token shards in training order: where each sequence lies."""
    return token_shards.write_shards(_documents(spark, base_dir), new_folder(spark, "token-shards"), VOCABULARY)


def licence_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence families that each document's notices name."""
    return licence_scan.document_licences(_documents(spark, base_dir).select("doc_id", "text"))


def similar_document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of each document by its distinct word pairs, and whether it is the one to keep."""
    classes = minhash_dedup.near_duplicates(_documents(spark, base_dir), shingle=2)
    return classes.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))

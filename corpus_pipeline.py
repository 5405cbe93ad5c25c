"""From raw documents to packed training sequences, one stage after another.

Each stage takes the session, the documents that the stage before kept, and the folder of
the tables.  All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeops.llm import packing, quality_rules, repeated_passages, simhash_dedup, source_mixing
from storeops.llm.queries import VOCABULARY
from storeops.llm.storage import written


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules; cutoffs come from the labelled ones."""
    return quality_rules.keep_good(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return simhash_dedup.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once."""
    return repeated_passages.drop_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents repeated so that small sources count for more, in random order."""
    mixed = source_mixing.mix(docs, source_mixing.target_rates(docs))
    return mixed.select(*[f"`{name}`" for name in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids packed into training sequences."""
    return packing.pack(docs, VOCABULARY)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The packed sequences of ``documents.parquet``; stages in between are written as Parquet."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, base_dir)
        if number < len(STAGES):
            docs = written(docs, f"stage-{number}")
    return docs

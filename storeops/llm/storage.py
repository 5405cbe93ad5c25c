"""Where intermediate results live that must outlast a lost executor."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share, from ``spark.checkpoint.dir``.

    Where that is unset, a local session gets a new temporary folder; a cluster session
    raises, because its executors would each write to a disk of their own.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="storeops-llm-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder below the shared one that no other run uses."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str = "step") -> DataFrame:
    """``df`` as a Parquet table below the shared folder, so later stages never recompute it.

    Its shuffle files are dropped once the table is whole.  The table is read lazily, so it
    stays until the shared folder is cleared.
    """
    spark = df.sparkSession
    path, drop_shuffles = new_folder(spark, name), "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(drop_shuffles, "false")
    spark.conf.set(drop_shuffles, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(drop_shuffles, before)
    return spark.read.schema(df.schema).parquet(path)

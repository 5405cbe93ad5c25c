"""A SparkSession configured for the store reports.

Adaptive execution re-plans each stage from runtime sizes: it turns joins with a
small side into broadcast joins only after measuring that side, splits skewed
shuffle partitions (one hot item or customer can hold a large share of lines) and
coalesces tiny ones.  A cluster's own settings win: nothing here overrides a value
that is already set.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def get_session(master: str | None = None, app_name: str = "storeops", conf: dict | None = None) -> SparkSession:
    """Build or reuse a session with the store defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    return spark.conf.get("spark.checkpoint.dir", None)

"""Reading the nine raw store tables, and publishing them as typed catalog tables.

Every table is read with its declared schema (never inferred), so a column the
files lack or type differently is an error at read time instead of a silent
surprise in a report.  Reads are lazy: a report that needs two tables scans two,
and Catalyst prunes the columns it does not use down to the Parquet reader.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeops.schemas import PRICE_CHANGES, SCHEMAS, TABLE_NAMES


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of one raw table under ``base_dir``: ``<base_dir>/<name>.<fmt>``."""
    return os.path.join(base_dir, f"{name}.{fmt}")


def read_table(
    spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Read one raw table with its declared schema.

    ``fmt`` is any Spark file format (``parquet``, ``orc``, ``csv``, ``json``); CSV is
    read with a header row; note that CSV cannot keep empty text apart from a missing
    value, so raw exports that hold both (empty sale times, say) belong in Parquet, ORC
    or JSON.  ``options`` pass reader options through.  The schema always comes from
    :mod:`storeops.schemas`.
    """
    reader = spark.read.schema(SCHEMAS[name]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(table_path(base_dir, name, fmt))


@dataclass(frozen=True)
class StoreTables:
    """The nine raw tables as lazy DataFrames."""

    ingredients: DataFrame
    inventory: DataFrame
    menu_items: DataFrame
    order_lines: DataFrame
    recipe: DataFrame
    rota: DataFrame
    shift: DataFrame
    staff: DataFrame
    shift_log: DataFrame

    def items(self):
        return [(name, getattr(self, name)) for name in TABLE_NAMES]


def load_tables(spark: SparkSession, base_dir: str, fmt: str = "parquet", options: dict | None = None) -> StoreTables:
    """All nine raw tables of a store export folder, each with its declared schema."""
    return StoreTables(**{name: read_table(spark, base_dir, name, fmt, options) for name in TABLE_NAMES})


def read_price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The back office's price entries, with their declared schema."""
    return spark.read.schema(PRICE_CHANGES).parquet(table_path(base_dir, "price_changes"))


def catalog_tables(spark: SparkSession, database: str) -> StoreTables:
    """The nine tables as previously published to ``database`` by :func:`create_store_tables`."""
    return StoreTables(**{name: spark.table(f"{database}.{name}") for name in TABLE_NAMES})


def save_table(df: DataFrame, name: str, location: str | None = None, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as catalog table ``name`` (``db.table``), replacing earlier contents.

    Without ``location`` the table is managed by the catalog's warehouse.  With it, the
    table is external and its files live under ``<location>/<db>/<table>``, which is how
    a job publishes into a shared folder of its own choosing.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if location:
        db, table = name.split(".", 1)
        writer = writer.option("path", f"{location.rstrip('/')}/{db}/{table}")
    writer.saveAsTable(name)


def create_store_tables(
    spark: SparkSession, tables: StoreTables, database: str = "store", location: str | None = None
) -> DataFrame:
    """Publish the raw tables unchanged as typed tables of ``database`` and count their rows.

    The database is created when absent, and each table is written with
    ``saveAsTable`` in overwrite mode, so a rerun replaces earlier contents and
    leaves the same tables (``location`` as in :func:`save_table`).  Rows breaking declared constraints are kept: the
    catalog table is a faithful copy, and the quality job reports the breaks.

    Returns one row per table: ``table_name`` and ``row_count``, counted on the
    written table (one aggregate per table, all unioned into one small job).
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    counts = []
    for name, df in tables.items():
        save_table(df, f"{database}.{name}", location)
        counts.append(
            spark.table(f"{database}.{name}")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
        )
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


# Reference SQL (DuckDB): row count per raw table, as the publishing job reports it.
CREATE_STORE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in TABLE_NAMES
)

"""Data-quality jobs: declared-constraint checks, quarantine on load, and keyed merges.

The source schema declares keys, NOT NULL columns, four range checks and maximum text
lengths, but raw exports break them.  These jobs make the constraints visible and
enforceable without ever losing a row silently.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeops.operators.cleaning import CLEAN_LINES_CTE, clean_order_lines, drop_copies
from storeops.schemas import DECLARED, TABLE_NAMES
from storeops.sources.tables import StoreTables, save_table
from storeops.streaming.ingest import LINE_COLUMNS, BatchFolder, line_schema

_OPS = {">=": lambda c, b: c >= b, ">": lambda c, b: c > b}


def constraint_rules(table: str) -> list[tuple[str, str]]:
    """The declared (column, rule) pairs of one table, in a stable order."""
    spec = DECLARED[table]
    rules = [(spec["key"], "unique"), (spec["key"], "not_null")]
    rules += [(c, "not_null") for c in spec["not_null"]]
    rules += [(c, "range") for c, _, _ in spec["checks"]]
    rules += [(c, "max_length") for c in spec["max_length"]]
    return rules


def _violation_exprs(table: str) -> list[tuple[str, str, Column]]:
    spec = DECLARED[table]
    key = F.col(spec["key"])
    out = [
        (spec["key"], "unique", F.count(key) - F.countDistinct(key)),
        (spec["key"], "not_null", F.count_if(key.isNull())),
    ]
    out += [(c, "not_null", F.count_if(F.col(c).isNull())) for c in spec["not_null"]]
    out += [(c, "range", F.count_if(F.col(c).isNotNull() & ~_OPS[op](F.col(c), bound))) for c, op, bound in spec["checks"]]
    out += [(c, "max_length", F.count_if(F.char_length(F.col(c)) > n)) for c, n in spec["max_length"].items()]
    return out


def validate_store_tables(t: StoreTables) -> DataFrame:
    """Violations per declared (table, column, rule), zero counts included.

    One scan and one aggregate per table (all rules in a single pass; the distinct key
    count is a two-phase aggregate), unpivoted to rows and unioned into one result.
    Lengths count Unicode code points.
    """
    parts = []
    for table in TABLE_NAMES:
        exprs = _violation_exprs(table)
        agg = getattr(t, table).agg(*[e.cast("long").alias(f"v{i}") for i, (_, _, e) in enumerate(exprs)])
        rows = F.array(
            *[
                F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"v{i}").alias("violations"))
                for i, (col, rule, _) in enumerate(exprs)
            ]
        )
        parts.append(
            agg.select(F.lit(table).alias("table_name"), F.inline(rows))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "rule", "violations")


def write_validation_summary(spark: SparkSession, t: StoreTables, table: str, location: str | None = None) -> DataFrame:
    """Run :func:`validate_store_tables` and save it as catalog table ``table`` (replacing it)."""
    save_table(validate_store_tables(t), table, location)
    return spark.table(table)


#: Line constraints enforced on load, in the order they are tested; the first broken rule is the reason.
LINE_REJECTION_RULES = ("quantity_not_positive", "item_id_too_long", "cust_name_too_long")


def classify_order_lines(order_lines: DataFrame) -> DataFrame:
    """Raw order lines plus ``rejection``: NULL when accepted, else the first broken rule."""
    q = F.col("quantity")
    rejection = (
        F.when(q.isNull() | (q <= 0), LINE_REJECTION_RULES[0])
        .when(F.char_length("item_id") > DECLARED["order_lines"]["max_length"]["item_id"], LINE_REJECTION_RULES[1])
        .when(F.char_length("cust_name") > DECLARED["order_lines"]["max_length"]["cust_name"], LINE_REJECTION_RULES[2])
    )
    return order_lines.select("*", rejection.alias("rejection"))


def quarantine_order_lines(
    spark: SparkSession, order_lines: DataFrame, database: str, location: str | None = None
) -> DataFrame:
    """Load raw lines into ``<database>.accepted_order_lines`` and ``<database>.quarantined_order_lines``.

    The input is classified and written once, partitioned by outcome, so the split costs
    a single scan however large the delivery; the two tables are views over the two
    partitions, and together hold every input row exactly once per occurrence.
    Returns every classified row, read back from the written intake table.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    intake = f"{database}.order_line_intake"
    classified = classify_order_lines(order_lines).withColumn("accepted", F.col("rejection").isNull())
    # With a file open for each outcome, the rows need not be sorted by outcome first.
    writers = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(writers)
    spark.conf.set(writers, max(2, int(before)))
    try:
        save_table(classified, intake, location, partition_by=["accepted"])
    finally:
        spark.conf.set(writers, before)
    cols = "row_id, order_id, created_at, item_id, quantity, cust_name, in_or_out"
    spark.sql(f"CREATE OR REPLACE VIEW {database}.accepted_order_lines AS SELECT {cols} FROM {intake} WHERE accepted")
    spark.sql(
        f"CREATE OR REPLACE VIEW {database}.quarantined_order_lines AS "
        f"SELECT {cols}, rejection FROM {intake} WHERE NOT accepted"
    )
    return spark.table(intake).drop("accepted")


def read_line_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The merged line table: the last delivered row of each ``row_id``; None before any merge.

    A delivery has each ``row_id`` once, so only ids in the range of several deliveries are compared.
    """
    rows = BatchFolder(spark, root, line_schema(spark)).read([*LINE_COLUMNS, "batch_id"])
    if rows is None:
        return None
    ranges = rows.groupBy("batch_id").agg(F.min("row_id").alias("low"), F.max("row_id").alias("high")).where("low IS NOT NULL")
    shared, reached = F.lit(False), None
    for _, low, high in sorted(ranges.collect(), key=lambda r: r.low):
        if reached is not None and low <= reached:
            shared |= F.col("row_id").between(low, min(high, reached))
        reached = high if reached is None else max(high, reached)
    last = rows.where(shared).groupBy("row_id").agg(F.max_by(F.struct(*LINE_COLUMNS), "batch_id").alias("line"))
    return rows.where(~shared).select(*LINE_COLUMNS).union(last.select("line.*"))


def id_range(lines: DataFrame) -> Column:
    """Whether a ``row_id`` lies between the lowest and the highest of ``lines``; files outside that range need not be read."""
    low, high = lines.agg(F.min("row_id"), F.max("row_id")).first()
    return F.lit(False) if low is None else F.col("row_id").between(low, high)


def merge_order_lines(spark: SparkSession, delivery: DataFrame, root: str) -> DataFrame:
    """Upsert a raw delivery into the line table under ``root``, keyed by ``row_id``.

    A merge adds only the rows that are new or changed; reading takes the last row of each
    ``row_id``.  The rows count once Spark has committed them, so a stopped merge leaves the
    table as it was and can be repeated, and a delivery that changes nothing adds nothing.
    Copies within the delivery collapse to one row per ``row_id``.
    """
    incoming = drop_copies(clean_order_lines(delivery)).select(*LINE_COLUMNS)
    store = BatchFolder(spark, root)
    current = read_line_table(spark, root)
    number = max(store.committed(), default=0) + 1
    if current is not None:
        current = current.where(id_range(delivery))
    if current is not None and not current.isEmpty():
        old = current.select(*[F.col(c).alias(f"old_{c}") for c in LINE_COLUMNS])
        same = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in LINE_COLUMNS if c != "row_id"]
        incoming = incoming.join(old, [F.col("row_id") == F.col("old_row_id"), *same], "left_anti")
    incoming.write.parquet(store.new_attempt(number))
    return read_line_table(spark, root)


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's outputs, under the session's checkpoint folder.

    Where that is unset, a local session gets a temporary folder and a cluster session an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        import tempfile

        base = tempfile.mkdtemp(prefix="storeops-")
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each job returns; tests compare.
# ---------------------------------------------------------------------------
def _validation_sql() -> str:
    parts = []
    for table in TABLE_NAMES:
        spec = DECLARED[table]
        k = spec["key"]
        parts.append(f"SELECT '{table}', '{k}', 'unique', count({k}) - count(DISTINCT {k}) FROM {table}")
        parts.append(f"SELECT '{table}', '{k}', 'not_null', count(*) FILTER (WHERE {k} IS NULL) FROM {table}")
        for c in spec["not_null"]:
            parts.append(f"SELECT '{table}', '{c}', 'not_null', count(*) FILTER (WHERE {c} IS NULL) FROM {table}")
        for c, op, bound in spec["checks"]:
            parts.append(f"SELECT '{table}', '{c}', 'range', count(*) FILTER (WHERE NOT ({c} {op} {bound})) FROM {table}")
        for c, n in spec["max_length"].items():
            parts.append(f"SELECT '{table}', '{c}', 'max_length', count(*) FILTER (WHERE length({c}) > {n}) FROM {table}")
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT col0 AS table_name, col1 AS column_name, col2 AS rule, CAST(col3 AS BIGINT) AS violations FROM ({body}) AS v(col0, col1, col2, col3)"


VALIDATE_STORE_TABLES_SQL = _validation_sql()

QUARANTINE_ORDER_LINES_SQL = """SELECT *, CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity_not_positive'
  WHEN length(item_id) > 10 THEN 'item_id_too_long' WHEN length(cust_name) > 50 THEN 'cust_name_too_long' END AS rejection
FROM order_lines"""

MERGE_ORDER_LINES_SQL = f"WITH {CLEAN_LINES_CTE} SELECT DISTINCT * FROM lines"

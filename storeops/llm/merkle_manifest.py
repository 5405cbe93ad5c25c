"""A manifest that proves which rows a dataset holds: hash trees with a proof for every row.

Rows are the leaves of one binary tree per group; the groups' roots are the leaves of a last
tree, whose root stands for the whole dataset.  Changing, adding or dropping a row changes it.

Proofs come from pointer jumping.  At first every node knows the sibling it is hashed with on
the way to its parent.  In each round the node joins the ancestor it has reached and appends
that ancestor's siblings, which doubles the distance; after as many rounds as the height has
binary digits, each leaf has all siblings up to the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from storeops.llm.ordering import numbered
from storeops.llm.storage import written

#: Levels that are hashed within one row; 2 to this power is the most nodes gathered in it.
LEVELS = 10


def leaf_hash(*columns: Column | str) -> Column:
    """SHA-256 of a row's values: each its length in bytes, a colon and the value; ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, place: Column, siblings: Column) -> Column:
    """The root that follows from a leaf (hexadecimal), its place among the leaves and its siblings."""
    def up(state: Column, sibling: Column) -> Column:
        other, right = F.lower(F.hex(sibling)), state["at"] % 2 == 1
        pair = F.when(right, F.concat(other, state["hash"])).otherwise(F.concat(state["hash"], other))
        return F.struct(F.sha2(pair, 256).alias("hash"), F.shiftright(state["at"], 1).alias("at"))

    return F.aggregate(siblings, F.struct(leaf.alias("hash"), place.cast("long").alias("at")), up)["hash"]


def _hashed(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes below the roots with their ``siblings`` (one, empty where there is none), and the roots.

    ``leaves`` has ``tree``, ``at``, ``hash`` (binary) and ``height``, the levels above the leaves.
    """
    tallest, level = leaves.agg(F.max("height")).first()[0] or 0, 0
    nodes, roots, now = [], leaves.where("height = 0").select("tree", "hash"), leaves.where("height > 0")
    while level < tallest:
        packed = now.groupBy("tree", "height", F.shiftright("at", LEVELS).alias("pack")).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("at", "hash"))), lambda x: x["hash"]).alias("hashes"))
        built = written(packed.select("tree", "height", "pack", F.expr(f"""aggregate(
            sequence(1, least({LEVELS}, height - {level})), array(hashes), (levels, l) -> concat(levels, array(
                transform(sequence(0, (size(element_at(levels, -1)) - 1) DIV 2), i -> unhex(sha2(lower(concat(
                    hex(element_at(levels, -1)[2 * i]), coalesce(hex(get(element_at(levels, -1), 2 * i + 1)), ''))), 256))))))""").alias("levels")))
        each = built.select("tree", "height", "pack", F.posexplode("levels").alias("up", "hashes")).select(
            "tree", "height", "up", "hashes", F.posexplode("hashes").alias("i", "hash"), "pack")
        at = F.expr(f"shiftleft(pack, {LEVELS} - up) + i").alias("at")
        sibling = F.coalesce(F.get("hashes", F.col("i").bitwiseXOR(F.lit(1))), F.lit(b""))
        nodes.append(each.where(f"up < least({LEVELS}, height - {level})").select(
            "tree", (F.col("up") + level).alias("level"), at, F.array(sibling).alias("siblings")))
        roots = roots.union(each.where(f"up = height - {level}").select("tree", "hash"))
        now = each.where(f"up = {LEVELS} AND height > {level + LEVELS}").select("tree", at, "hash", "height")
        level += LEVELS
    below = leaves.sparkSession.createDataFrame([], "tree long, level int, at long, siblings array<binary>")
    for part in nodes:
        below = below.union(part)
    return below, roots


def _paths(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``row``, ``tree``, ``at``, ``hash``, ``height``) with the ``siblings`` up to their tree's ``root``."""
    below, roots = _hashed(leaves.select("tree", "at", "hash", "height"))
    first = below.where("level = 0").select("tree", "at", "siblings")
    own = leaves.join(first, ["tree", "at"], "left").select(
        F.struct("row", "hash").alias("leaf"), "tree", F.lit(0).alias("level"), "at", F.coalesce("siblings", F.array().cast("array<binary>")).alias("siblings"))
    nodes = written(own.union(below.where("level > 0").select(F.lit(None).alias("leaf"), "tree", "level", "at", "siblings")))
    tallest, reach = leaves.agg(F.max("height")).first()[0] or 0, 1
    while reach < tallest:
        # Later rounds only meet ancestors at multiples of the distance, so the others are done.
        ahead = nodes.where(f"level % {2 * reach} = {reach}").select(
            "tree", (F.col("level") - reach).alias("level"), F.col("at").alias("ancestor"), F.col("siblings").alias("further"))
        nodes = written(nodes.where(f"level % {2 * reach} = 0").withColumn("ancestor", F.shiftright("at", reach)).join(
            ahead, ["tree", "level", "ancestor"], "left").select(
            "leaf", "tree", "level", "at", F.when(F.col("further").isNull(), F.col("siblings")).otherwise(F.concat("siblings", "further")).alias("siblings")))
        reach *= 2
    return nodes.where("level = 0").join(roots.withColumnRenamed("hash", "root"), "tree").select("leaf.*", "tree", "at", "siblings", "root")


def _height(count: Column) -> Column:
    return F.length(F.regexp_replace(F.bin(count - 1), "^0$", ""))


def prove(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """A proof for every row that its ``leaf`` hash (hexadecimal) belongs to the dataset.

    Trees are built per value of ``group`` (null is one) over rows in ascending ``order``, and
    over the groups in ascending order; nulls come first.  Result: the row's own columns as the
    struct ``row``, its ``place`` and ``siblings`` (binary, upwards; empty where a node had
    none) in its group, that tree's ``subroot``, the same of the group as ``group_place`` and
    ``group_siblings``, and ``root``.  No rows give no rows.  Equal rows are leaves of their own.
    """
    slim = rows.select(F.struct("*").alias("row"), F.col(group).alias("g"), F.col(order).alias("o"), F.col(leaf).alias("h"))
    ranked = numbered(written(slim), ["g", "o", "h"])
    groups = numbered(ranked.groupBy("g").agg(F.min("place").alias("first"), F.count("*").alias("n")), ["g"], "tree")
    count = groups.count()
    placed = ranked.join(groups, ranked["g"].eqNullSafe(groups["g"])).select(
        "row", "tree", (F.col("place") - F.col("first")).alias("at"), F.unhex("h").alias("hash"), _height(F.col("n")).alias("height"))
    lower = written(_paths(written(placed)))
    tops = lower.groupBy("tree").agg(F.first("root").alias("hash"))
    upper = _paths(written(tops.select(F.lit(None).alias("row"), F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), "hash",
                                       _height(F.lit(count)).alias("height"))))
    above = upper.select(F.col("at").alias("group_place"), F.col("siblings").alias("group_siblings"), F.col("root").alias("top"))
    return lower.join(above, F.col("tree") == F.col("group_place")).select(
        "row", F.col("at").alias("place"), "siblings", F.lower(F.hex("root")).alias("subroot"), "group_place", "group_siblings",
        F.lower(F.hex("top")).alias("root"))

"""A Merkle manifest: digests that prove which rows a dataset held.

Every row is a leaf.  The leaves of a group stand in a fixed order, and runs
of eight nodes are hashed together, level by level, until one digest is left
for the group; the groups' digests are hashed together in the same way.  What
is stored are records from a digest to the digests it was made of.

A row is proved by going down from the root: the digits of its rank in base
eight say which child to follow at each level, and the other children are
kept.  With these siblings anyone can compute the root again from the row
alone, so a changed row shows.  Rows below the same node share the way down
to it, and no join has a key that more than a run of rows share.

Nulls and empty values are hashed apart from each other, a null group is a
group of its own, and rows may repeat: each copy is a leaf.  A value of any
length is hashed whole.  An empty table has no root and no proofs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.columns import free_name
from kestrel.operators.ranking import with_group_position

# Each digit of a rank holds this many bits, so a run has eight nodes.
DIGIT_BITS = 3
RUN = 1 << DIGIT_BITS


def row_digest(values: Sequence[Column]) -> Column:
    """Lower-case hex SHA-256 of values written one after another: ``-`` for a null, else bytes, ``:`` and text."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def _write_levels(nodes: DataFrame, path: str) -> DataFrame:
    """Hash the nodes (tree, rank, digest) of each tree together until one is left, and store every level.

    Returns (tree, height, digest), one row for each tree.
    """
    spark = nodes.sparkSession
    sizes = nodes.groupBy(F.col("tree").alias("_tree")).agg(F.count(F.lit(1)).alias("size"))
    nodes = nodes.join(sizes, F.col("tree").eqNullSafe(F.col("_tree"))).select("tree", "rank", "digest", "size")
    most, height, tops = sizes.agg(F.max("size")).head()[0] or 0, 0, []
    while True:
        tops.append(nodes.where("size = 1").select("tree", F.lit(height).alias("height"), "digest"))
        if most <= 1:
            break
        most, height = -(-most // RUN), height + 1
        runs = nodes.where("size > 1").groupBy("tree", F.shiftright("rank", DIGIT_BITS).alias("run")).agg(
            F.sort_array(F.collect_list(F.struct("rank", "digest"))).alias("members"), F.first("size").alias("size"))
        runs.select(
            "tree", F.col("run").alias("rank"), F.col("members.digest").alias("children"),
            F.sha2(F.array_join("members.digest", ""), 256).alias("digest"),
            F.ceil(F.col("size") / RUN).alias("size"),
        ).write.parquet(f"{path}/level={height}")
        nodes = spark.read.parquet(f"{path}/level={height}")
    found = tops[0]
    for top in tops[1:]:
        found = found.unionByName(top)
    found.write.parquet(f"{path}/tops")
    return spark.read.parquet(f"{path}/tops")


def write_manifest(rows: DataFrame, path: str, group: str, order: Sequence[str], leaf: str = "leaf") -> None:
    """Store the manifest of ``rows``, whose digests are in column ``leaf``, in the new folder ``path``.

    The leaves of each value of ``group`` are ordered by the columns ``order``,
    nulls first, and the groups by their value.  All columns of the rows are
    kept beside the leaves.
    """
    spark = rows.sparkSession
    # Ranking reads its input more than once, so the digests are computed into a table first.
    rows.select(F.col(f"`{group}`").cast("string").alias("tree"), F.col(f"`{leaf}`").alias("digest"),
                F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")).write.parquet(f"{path}/digests")
    digests = spark.read.parquet(f"{path}/digests")
    ranked = with_group_position(digests, ["tree"], [*[F.col(f"row.`{c}`").asc_nulls_first() for c in order], F.col("digest")], "rank")
    ranked.withColumn("rank", F.col("rank") - 1).write.parquet(f"{path}/leaves")
    tops = _write_levels(spark.read.parquet(f"{path}/leaves"), f"{path}/groups")
    named = tops.select(F.lit("").alias("root"), "tree", "digest")
    members = with_group_position(named, ["root"], [F.col("tree").asc_nulls_first()], "rank").select(
        F.struct("tree").alias("row"), F.col("root").alias("tree"), (F.col("rank") - 1).alias("rank"), "digest")
    members.write.parquet(f"{path}/members")
    _write_levels(spark.read.parquet(f"{path}/members"), f"{path}/root")


def _descend(path: str, tops: DataFrame, requests: DataFrame) -> DataFrame:
    """Go down from the trees' tops to the requested leaves, keeping the siblings of each step.

    ``tops`` has (tree, height, digest, siblings, above), ``requests`` has
    (tree, rank, row).  Returns (row, digest, siblings, above).
    """
    spark = tops.sparkSession
    start = tops.select("tree", F.lit(0).cast("long").alias("rank"), "height", "digest", "siblings", "above")
    alone = requests.join(start.where("height = 0").select(F.col("tree").alias("_tree"), "digest", "siblings", "above"),
                          F.col("tree").eqNullSafe(F.col("_tree"))).select("row", "digest", "siblings", "above")
    reached = None
    for level in range(tops.agg(F.max("height")).head()[0] or 0, 0, -1):
        fresh = start.where(F.col("height") == level).drop("height")
        reached = fresh if reached is None else reached.unionByName(fresh)
        # Equal runs of repeated rows have one record.
        records = spark.read.parquet(f"{path}/level={level}").groupBy("digest").agg(F.first("children").alias("children"))
        nodes = reached.join(records, "digest").select(
            F.col("tree").alias("_tree"), F.col("rank").alias("_rank"), "children", "siblings", "above")
        wanted = requests
        if level > 1:
            wanted = requests.select("tree", F.shiftright("rank", DIGIT_BITS * (level - 1)).alias("rank")).distinct()
        digit = (F.col("rank") % RUN).cast("int")
        step = F.struct(
            F.array_join(F.slice("children", F.lit(1), digit), "").alias("before"),
            F.array_join(F.slice("children", digit + 2, F.lit(RUN)), "").alias("after"))
        reached = wanted.join(
            nodes, F.col("tree").eqNullSafe(F.col("_tree")) & (F.shiftright("rank", DIGIT_BITS) == F.col("_rank"))
        ).select(*wanted.columns, F.get("children", digit).alias("digest"),
                 F.concat("siblings", F.array(step)).alias("siblings"), "above")
    return alone if reached is None else alone.unionByName(reached.select("row", "digest", "siblings", "above"))


def leaves(spark: SparkSession, path: str) -> DataFrame:
    """The stored leaves: (tree, rank, digest, row), where ``row`` has the columns that the manifest was made from."""
    return spark.read.parquet(f"{path}/leaves")


def prove(spark: SparkSession, path: str, requests: DataFrame | None = None) -> DataFrame:
    """Proofs for the requested leaves, or for all: their rows with ``group_digest``, ``root_digest`` and ``siblings``.

    ``requests`` are rows of ``leaves``.  The siblings run from the leaf's own
    level up to the root, each level with the digests before and after the
    followed node.  A name that the rows already use gets an underscore in front.
    """
    requests = leaves(spark, path) if requests is None else requests
    steps = "array<struct<before:string,after:string>>"
    top = spark.read.parquet(f"{path}/root/tops").select("tree", "height", "digest", F.array().cast(steps).alias("siblings"), F.col("digest").alias("above"))
    groups = _descend(f"{path}/root", top, spark.read.parquet(f"{path}/members").select("tree", "rank", "row"))
    # One row for each group, with its way down from the root.
    groups = groups.select(F.col("row.tree").alias("_tree"), "siblings", F.struct(
        F.col("digest").alias("group_digest"), F.col("above").alias("root_digest")).alias("above"))
    tops = spark.read.parquet(f"{path}/groups/tops").join(groups, F.col("tree").eqNullSafe(F.col("_tree"))).drop("_tree")
    found = _descend(f"{path}/groups", tops, requests.select("tree", "rank", "row"))
    taken = requests.schema["row"].dataType.names
    return found.select("row.*", F.col("above.group_digest").alias(free_name(taken, "group_digest")),
                        F.col("above.root_digest").alias(free_name(taken, "root_digest")),
                        F.reverse("siblings").alias(free_name(taken, "siblings")))


def siblings_digest(siblings: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings give; equal to the stored root if the leaf is unchanged."""
    return F.aggregate(siblings, leaf, lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))

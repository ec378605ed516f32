"""Positional rank over a total order, computed without a single-task window.

A window with no partition key moves every row to one task.  Here the rows
are range-partitioned by the sort (one shuffle), each row gets its index in
its partition, and a tiny table of per-partition row counts, one row per
partition, turns that into a global 1-based position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import checkpoint_dir


def with_position(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add column ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order on the rows (break ties with a key), or
    the positions of tied rows are arbitrary.  The sorted rows are
    checkpointed to the shared checkpoint folder, so the per-partition counts
    and the rows they number come from one and the same layout.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    tagged = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    # One row per partition: a bounded table, safe to order in one task.
    before = F.coalesce(
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    offsets = counts.select("_part", "_first", before.alias("_before"))
    pos = F.col("_before") + F.col("_mid") - F.col("_first") + 1
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .select(*[F.col(c) for c in df.columns], pos.alias(name))
    )


def with_running_total(df: DataFrame, order: list[Column], value: str, name: str, up_to: Column | None = None) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over the rows up to and including each, in ``order``.

    As in ``with_position``, rows are sorted over partitions and a small table
    says what comes before each partition.  With ``up_to``, a limit, rows that
    are wholly beyond it are left out, and partitions beyond it are not summed.
    """
    checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid")).checkpoint(eager=True)
    sums = tagged.groupBy("_part").agg(F.sum(value).alias("_sum"))
    # One row for each partition.
    before = F.coalesce(F.sum("_sum").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = tagged.join(F.broadcast(sums.select("_part", before.alias("_before"))), "_part")
    if up_to is not None:
        placed = placed.where(F.col("_before") < up_to)
    total = F.col("_before") + F.sum(value).over(Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0))
    summed = placed.select(*[F.col(c) for c in df.columns], total.alias(name))
    return summed if up_to is None else summed.where(F.col(name) - F.col(value) < up_to)


def with_group_position(df: DataFrame, keys: list[str], order: list[Column], name: str = "pos") -> DataFrame:
    """Add column ``name``: the 1-based position of each row within its key group, in ``order``.

    A window partitioned by the keys would sort a hot group in one task.
    Here the rows are range-partitioned by keys and order together (one
    shuffle, balanced even when one key holds a large share of the rows), so
    a hot group spans several partitions.  Per group and partition the rows
    are counted; that table has about one row per group plus one per
    partition, and its running sums give each piece's offset in its group.
    ``order`` must make the order within a group total.  Rows whose keys are
    null form one group, as in ``groupBy``.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    tagged = df.orderBy(*[F.col(k).asc_nulls_first() for k in keys], *order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint(eager=True)
    counts = tagged.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # The offsets table grows with the number of groups, so it carries no
    # broadcast hint: adaptive execution broadcasts it once its measured
    # size is below the broadcast threshold and shuffles both sides else.
    offsets = counts.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_part").alias("_k_part"), "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    cond = [tagged[k].eqNullSafe(offsets[f"_k_{k}"]) for k in keys] + [tagged["_part"] == offsets["_k_part"]]
    pos = F.col("_before") + F.col("_mid") - F.col("_first") + 1
    return tagged.join(offsets, cond).select(*[tagged[c] for c in df.columns], pos.alias(name))

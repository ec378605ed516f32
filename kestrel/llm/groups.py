"""Groups of rows inside Spark tasks, and connected components across them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import new_work_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows written to the shared work folder and read back, which cuts their lineage."""
    path = new_work_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups with the groups' offsets, from rows sorted by their first ``keys`` integer columns."""
    held: list[pa.RecordBatch] = []
    def split(table: pa.Table) -> np.ndarray:
        new = np.zeros(len(table) - 1, bool)
        for i in range(keys):
            column = table.column(i).to_numpy()
            new |= column[1:] != column[:-1]
        return np.concatenate([[0], np.flatnonzero(new) + 1, [len(table)]])
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        # Batches of one long group are put together only when it ends.
        if len(held) > 1 and all(held[0].column(i)[0] == batch.column(i)[batch.num_rows - 1] for i in range(keys)):
            continue
        table = pa.Table.from_batches(held)
        offsets = split(table)
        if len(offsets) > 2:
            yield table.slice(0, offsets[-2]), offsets[:-1]
        held = table.slice(offsets[-2]).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, split(table)


def reached(rows: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Label rows by the first row that reaches them over links; ``linked(i, others)`` tells which others row i links to.

    A row is compared only with rows not reached before, so a group of
    similar rows costs about one comparison for each.
    """
    root = np.arange(rows)
    unseen = np.arange(rows)
    while len(unseen):
        start, unseen = unseen[0], unseen[1:]
        waiting = [start]
        while waiting and len(unseen):
            hit = linked(waiting.pop(), unseen)
            root[unseen[hit]] = start
            waiting.extend(unseen[hit].tolist())
            unseen = unseen[~hit]
    return root


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): one row (id, component) per linked id, named by the smallest id.

    Stars are contracted in turn towards larger and smaller neighbours, which
    ends after a number of rounds that grows with the logarithm of the links.
    Each round is two grouped minima and joins, so an id with very many links
    is never gathered in one place.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003), F.sum(F.col("a") - F.col("b"))).first()
        if now == mark or not now[0]:
            break
        mark = now
        # Every neighbour larger than an id is linked to that id's smallest neighbour instead.
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Then each id and its smaller neighbours are linked to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        links = stored(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()

"""Approximate nearest neighbours by a permutation index over pivots.

Every vector is represented by the order of its nearest pivots.  Vectors are
posted in one inverted file per pivot with the pivot's place in their order.
A query walks the files of its own pivots, which adds up the footrule distance
(how far each pivot has moved between the two orders), and the vectors of the
least footrule are ranked again by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIVOTS = 256
PLACES = 64
# Share of the vectors, in footrule order, that is ranked again; on vectors
# with no cluster structure this finds about 96 % of the true neighbours.
SHARE = 0.35
VECTORS_PER_BLOCK = 20_000
QUERIES_PER_BLOCK = 1_000


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has a direction: of the usual length, not zero, with no null or non-finite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    sound = vectors.where(F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0))
    usual = sound.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sound.where(F.size(vector) == (usual["n"] if usual else 0))


def choose_pivots(vectors: DataFrame, key: str, vector: str, pivots: int) -> np.ndarray:
    """At most ``pivots`` distinct vectors, from a fixed sample of 16 times as many rows."""
    rows = vectors.select(key, vector).orderBy(F.xxhash64(key), key).limit(16 * pivots).collect()
    found = {tuple(r[1]): None for r in rows}
    chosen = np.array(list(found)[:pivots], np.float64)
    return chosen / np.linalg.norm(chosen, axis=1)[:, None] if len(chosen) else chosen


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1)[:, None]
    return scaled / np.linalg.norm(scaled, axis=1)[:, None]


def _orders(unit: np.ndarray, pivots: np.ndarray, places: int) -> np.ndarray:
    return np.argsort(-(unit @ pivots.T), axis=1, kind="stable")[:, :places].astype(np.int32)


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 pivots: np.ndarray, places: int, share: float, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its ``k`` nearest vectors of the block: (query id, ids, cosines)."""
    places = min(places, len(pivots))
    unit, query_unit = _unit(vectors), _unit(queries)
    orders = _orders(unit, pivots, places)
    # Inverted files: posted[starts[p]:starts[p + 1]] are the rows with pivot p in their order.
    by_pivot = np.argsort(orders, axis=None, kind="stable")
    posted, place = (by_pivot // places).astype(np.int32), (by_pivot % places).astype(np.int32)
    starts = np.searchsorted(orders.ravel()[by_pivot], np.arange(len(pivots) + 1))
    reranked = min(len(ids), max(int(np.ceil(share * len(ids))), 20 * k + 1))
    for query_id, direction, order in zip(query_ids, query_unit, _orders(query_unit, pivots, places)):
        # A pivot missing from a vector's order counts as standing just behind its last place.
        footrule = np.full(len(ids), int((places - np.arange(places)).sum()), np.int32)
        for at, pivot in enumerate(order):
            file = slice(starts[pivot], starts[pivot + 1])
            footrule[posted[file]] += np.abs(place[file] - at) - (places - at)
        last = np.partition(footrule, reranked - 1)[reranked - 1]
        near = np.flatnonzero((footrule <= last) & (ids != query_id))
        if not len(near):
            continue
        rough = unit[near] @ direction
        kth = np.partition(rough, len(rough) - k)[len(rough) - k] if len(rough) > k else -2.0
        near = near[rough >= kth - 1e-12]
        # Row-wise sums give equal vectors exactly equal cosines, so ties break by id.
        exact = (unit[near] * direction).sum(axis=1)
        best = np.lexsort((ids[near], -exact))[:k]
        yield int(query_id), ids[near][best], exact[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding",
            pivots: int = PIVOTS, places: int = PLACES, share: float = SHARE) -> DataFrame:
    """The ``k`` nearest vectors found for each query by cosine: query_id, rank from 1, vec_id, score.

    ``queries`` holds rows like those of ``vectors``; a query's own id is not
    among its results.  Vectors and queries are dealt into blocks of bounded
    size and every pair of blocks is one task, so neither side has to fit in
    memory.  Vectors that are null, zero, of another length or hold null or
    non-finite components take no part, nor do rows with a null id; an empty
    table gives no rows.  Of rows that repeat an id and vector one is found;
    ties go to the smaller id.
    """
    columns = [F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")]
    sound = usable(vectors.select(*columns).where(F.col("id").isNotNull()), "v")
    asked = usable(queries.select(*columns).where(F.col("id").isNotNull()), "v")
    chosen = choose_pivots(sound, "id", "v", pivots)
    blocks = max(1, -(-sound.count() // VECTORS_PER_BLOCK))
    query_blocks = max(1, -(-asked.count() // QUERIES_PER_BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    left = sound.select("id", "v", deal(blocks, 1).alias("block"), every(query_blocks).alias("query_block"))
    right = asked.select("id", "v", deal(query_blocks, 2).alias("query_block"), every(blocks).alias("block"))

    def work(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        held, asked = held.drop_duplicates("id"), asked.drop_duplicates("id")
        found = {"query_id": [], "vec_ids": [], "scores": []}
        if len(held) and len(asked):
            rows = search_block(held["id"].to_numpy(), np.stack(held["v"]), asked["id"].to_numpy(), np.stack(asked["v"]),
                                chosen, places, share, k)
            for query_id, ids, scores in rows:
                for name, value in zip(found, (query_id, ids.tolist(), scores.tolist())):
                    found[name].append(value)
        return pd.DataFrame(found)

    keys = ["block", "query_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        work, "query_id long, vec_ids array<long>, scores array<double>")
    # One short list per block and query; merging them keeps k.
    pairs = F.flatten(F.collect_list(F.arrays_zip(F.transform("scores", lambda s: -s).alias("far"), F.col("vec_ids").alias("vec_id"))))
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(pairs), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), F.col("col.vec_id").alias("vec_id"), (-F.col("col.far")).alias("score"))

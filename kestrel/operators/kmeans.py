"""k-means from given centroids: assignment, one update step, and iteration.

Centroids are k short vectors.  They travel inside the plan, so assignment is a projection with no join; an update step is one
aggregation whose map side emits at most k partial rows per task.  Only the
k new centroids come back to the driver between steps.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.space import NearestTarget, squared_distances
from kestrel.functions.vectors import COMPILED_CENTROIDS, nearest
from kestrel.operators.collect import sorted_lists, text_prefix_bucket

Centroids = list[list[float]]

# More centroids than this are put in boxes, and a point is compared with those
# near it only; fewer are compared faster in Spark's own code.  Results are the same.
SEARCHED_CENTROIDS = COMPILED_CENTROIDS


def assign(points: DataFrame, coords: Sequence[str], centroids: Sequence[Sequence[float]]) -> DataFrame:
    """Add ``cluster_id`` and ``dist`` (squared distance to the chosen centroid).

    Each point joins the centroid at the smallest squared Euclidean distance;
    an exact tie goes to the lowest cluster id.
    """
    if len(centroids) > SEARCHED_CENTROIDS:
        return _assign_by_search(points, coords, centroids)
    best = nearest([F.col(c) for c in coords], centroids)
    return points.withColumn("_best", best).select(
        *[F.col(c) for c in points.columns],
        F.col("_best.cluster_id").cast("int").alias("cluster_id"),
        F.col("_best.dist").alias("dist"),
    )


def _assign_by_search(points: DataFrame, coords: Sequence[str], centroids: Sequence[Sequence[float]]) -> DataFrame:
    search = NearestTarget(np.array(centroids, np.float64))
    schema = T.StructType([*points.schema.fields, T.StructField("cluster_id", T.IntegerType()), T.StructField("dist", T.DoubleType())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64) for c in coords])
            known = reduce(np.logical_and, [batch.column(c).is_valid().to_numpy(zero_copy_only=False) for c in coords])
            dist, best = search.find(places)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.int32()), pa.array(dist, mask=~known)], names=schema.names)

    return points.mapInArrow(work, schema)


def update(assigned: DataFrame, coords: Sequence[str], with_sse: bool = False) -> DataFrame:
    """New centroid per non-empty cluster: ``cluster_id``, mean per coordinate, ``n_points``.

    With ``with_sse``, also ``sse``: the sum of squared distances of the
    cluster's points to its new centroid, from the population variances
    (a numerically stable one-pass form).
    """
    aggs = [F.avg(c).alias(c) for c in coords] + [F.count(F.lit(1)).alias("n_points")]
    if with_sse:
        aggs.append(sum((F.var_pop(c) for c in coords), F.lit(0.0)).alias("_var"))
    out = assigned.groupBy("cluster_id").agg(*aggs)
    if with_sse:
        out = out.withColumn("sse", F.col("_var") * F.col("n_points")).drop("_var")
    return out


def step(points: DataFrame, coords: Sequence[str], centroids: Sequence[Sequence[float]]) -> DataFrame:
    """One assign-and-average step; an empty cluster gives no row."""
    return update(assign(points, coords, centroids), coords)


def members(assigned: DataFrame, id_col: str) -> DataFrame:
    """``(cluster_id, members)``: member ids sorted as text, duplicates kept.

    The list is materialised per cluster, from pieces split by id prefix and
    sorted in parallel; a membership table (the assigned rows themselves) is
    the form that scales without bound.
    """
    ids = F.col(id_col).cast("string")
    return sorted_lists(assigned, ["cluster_id"], ids, text_prefix_bucket(ids), "members")


def step_with_members(
    points: DataFrame, coords: Sequence[str], centroids: Sequence[Sequence[float]], id_col: str
) -> DataFrame:
    """One step with member lists: ``cluster_id``, mean per coordinate, ``n_points``, ``members``.

    One scan and one aggregation serve both: points are grouped by cluster
    and id prefix, each piece carrying its coordinate sums, count and sorted
    ids; the k final rows add the sums and join the pieces in prefix order.
    """
    assigned = assign(points, coords, centroids)
    ids = F.col(id_col).cast("string")
    pieces = assigned.groupBy("cluster_id", text_prefix_bucket(ids).alias("_bucket")).agg(
        *[F.sum(c).alias(c) for c in coords],
        F.count(F.lit(1)).alias("_n"),
        F.sort_array(F.collect_list(ids)).alias("_piece"),
    )
    merged = pieces.groupBy("cluster_id").agg(
        *[F.sum(c).alias(c) for c in coords],
        F.sum("_n").alias("_n"),
        F.sort_array(F.collect_list(F.struct("_bucket", "_piece"))).alias("_pieces"),
    )
    return merged.select(
        "cluster_id",
        *[(F.col(c) / F.col("_n")).alias(c) for c in coords],
        F.col("_n").cast("bigint").alias("n_points"),
        F.flatten(F.transform("_pieces", lambda p: p["_piece"])).alias("members"),
    )


@dataclass
class StepResult:
    """Centroids after one step, with the points assigned in it."""

    step: int
    centroids: Centroids
    n_points: list[int]
    sse: list[float]
    moved: float


def iterate(
    points: DataFrame,
    coords: Sequence[str],
    seeds: Sequence[Sequence[float]],
    max_steps: int = 100,
    tol: float | None = 1e-9,
    with_sse: bool = False,
) -> list[StepResult]:
    """Lloyd's iteration from ``seeds``.

    A step assigns every point to its nearest current centroid and moves each
    non-empty cluster to the mean of its points; an empty cluster keeps its
    centroid.  Stops after the first step in which no coordinate moves by
    more than ``tol``, or after ``max_steps``; ``tol=None`` runs all steps.
    The coordinate columns are persisted once, so each step is one scan of
    cached points, and a lost block is rebuilt from the short lineage.
    """
    k = len(seeds)
    pts = points.select(*coords).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        current = [[float(v) for v in c] for c in seeds]
        history: list[StepResult] = []
        for n in range(1, max_steps + 1):
            rows = update(assign(pts, coords, current), coords, with_sse).collect()
            new = [list(c) for c in current]
            counts = [0] * k
            sse = [0.0] * k
            for r in rows:
                i = r["cluster_id"]
                new[i] = [float(r[c]) for c in coords]
                counts[i] = int(r["n_points"])
                if with_sse:
                    sse[i] = float(r["sse"] or 0.0)
            moved = max(abs(a - b) for old, nw in zip(current, new) for a, b in zip(old, nw))
            history.append(StepResult(n, new, counts, sse, moved))
            current = new
            if tol is not None and moved <= tol:
                break
        return history
    finally:
        pts.unpersist()


def _set_totals(points: DataFrame, coords: Sequence[str], sets: Mapping[int, Centroids],
                measured: Mapping[int, Centroids] | None = None) -> dict[int, np.ndarray]:
    """For each set, one row per centroid: number of its points and the sum of each coordinate.

    With ``measured``, centroids of the same sets, the sum of squared distances
    of a cluster's points to these follows.  Each task adds up its own points,
    so what is shuffled does not grow with them.
    """
    names = ["n", *[f"sum_{i}" for i in range(len(coords))], *(["away"] if measured else [])]
    targets = {name: np.array(centroids, np.float64) for name, centroids in sets.items()}
    ends = {name: np.array(centroids, np.float64) for name, centroids in (measured or {}).items()}

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = {name: NearestTarget(t) for name, t in targets.items() if len(t) > SEARCHED_CENTROIDS}
        totals = {name: np.zeros((len(names), len(t))) for name, t in targets.items()}
        for batch in batches:
            places = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.float64) for c in batch.columns])
            for name, own in targets.items():
                best = searches[name].find(places)[1] if name in searches else np.argmin(squared_distances(own, places), axis=0)
                values = [None, *places.T]
                if measured:
                    values.append(np.square(places - ends[name][best]).sum(axis=1))
                totals[name] += [np.bincount(best, v, len(own)) for v in values]
        for name, held in totals.items():
            used = np.flatnonzero(held[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), name), pa.int32()), pa.array(used, pa.int32()), *map(pa.array, held[:, used])], names=["_set", "cluster_id", *names])

    schema = ", ".join(["_set int", "cluster_id int", *[f"{n} double" for n in names]])
    rows = points.select(*coords).mapInArrow(add_up, schema).groupBy("_set", "cluster_id").agg(*[F.sum(n).alias(n) for n in names]).collect()
    out = {name: np.zeros((len(t), len(names))) for name, t in targets.items()}
    for name, cluster, *values in rows:
        out[name][cluster] = values
    return out


def iterate_sets(
    points: DataFrame, coords: Sequence[str], sets: Mapping[int, Sequence[Sequence[float]]], max_steps: int = 100, tol: float = 1e-9,
) -> dict[int, StepResult]:
    """Lloyd's iteration from several sets of starting centroids at once; returns the last step of each.

    Every pass over the points is a step of all sets that still move, so the
    number of passes is that of the slowest set, not the sum of all, and one
    more for the distances to the final centroids.
    """
    pts = points.select(*coords).persist(StorageLevel.MEMORY_AND_DISK)
    current = {name: [[float(v) for v in c] for c in seeds] for name, seeds in sets.items()}
    started: dict[int, Centroids] = {}
    done: dict[int, StepResult] = {}
    try:
        for n in range(1, max_steps + 1):
            if not current:
                break
            for name, totals in _set_totals(pts, coords, current).items():
                before = started[name] = current[name]
                after = [(row[1:] / row[0]).tolist() if row[0] else centroid for row, centroid in zip(totals, before)]
                moved = max(abs(a - b) for x, y in zip(before, after) for a, b in zip(x, y))
                done[name] = StepResult(n, after, totals[:, 0].astype(int).tolist(), [], moved)
                current[name] = after
                if moved <= tol:
                    del current[name]
        for name, totals in _set_totals(pts, coords, started, {name: fit.centroids for name, fit in done.items()}).items():
            done[name].sse = totals[:, -1].tolist()
        return done
    finally:
        pts.unpersist()


def farthest_point_seeds(points: DataFrame, coords: Sequence[str], k: int = 2) -> Centroids:
    """Deterministic spread-out seeds: each next seed is the point farthest from those chosen.

    The first seed is the point farthest from the mean.  Each choice is one
    aggregation pass (``max_by`` over the distance to the nearest seed).
    """
    mean = points.agg(*[F.avg(c).alias(c) for c in coords]).first()
    anchor = [[float(mean[c]) for c in coords]]
    seeds: Centroids = []
    for _ in range(k):
        ref = seeds or anchor
        best = nearest([F.col(c) for c in coords], ref)["dist"]
        far = points.agg(F.max_by(F.struct(*coords), F.struct(best, *[F.col(c) for c in coords])).alias("p")).first()["p"]
        seeds.append([float(far[c]) for c in coords])
    return seeds


def quantile_seeds(points: DataFrame, coords: Sequence[str], k: int = 2) -> Centroids:
    """Seeds on the diagonal of per-coordinate quantiles: seed i sits at quantile (i + 0.5) / k.

    One aggregation pass; outliers do not move quantiles, so the seeds start
    inside the bulk of the data.  No points give no seeds.
    """
    qs = [(i + 0.5) / k for i in range(k)]
    row = points.agg(*[F.percentile_approx(c, qs, 10000).alias(c) for c in coords]).first()
    if any(row[c] is None for c in coords):
        return []
    return [[float(row[c][i]) for c in coords] for i in range(k)]


def fit(points: DataFrame, coords: Sequence[str], k: int = 2, max_steps: int = 500) -> tuple[Centroids, list[int]]:
    """Fit k clusters without given seeds, to a fixed point of Lloyd's step.

    Starts from quantile seeds (farthest-point seeds if that leaves a
    cluster empty) and iterates until a step moves no centroid by more than
    1e-12 of the data's scale, so assigning the points to the returned
    centroids gives the returned counts and each centroid is the mean of its
    points.  No points give no clusters.  An exact zero is not asked for: partial sums merge in no fixed
    order across tasks, so the last bits of a mean can differ between steps
    that assign the same points.  Centroids that still move after
    ``max_steps`` steps raise an error.
    """
    for seeding in (quantile_seeds, farthest_point_seeds):
        seeds = seeding(points, coords, k)
        if not seeds:
            return [], []
        tol = 1e-12 * max(1.0, max(abs(v) for c in seeds for v in c))
        history = iterate(points, coords, seeds, max_steps=max_steps, tol=tol)
        last = history[-1]
        if last.moved > tol:
            raise RuntimeError(f"centroids still moved after {max_steps} steps; allow more with max_steps")
        if all(n > 0 for n in last.n_points):
            break
    return last.centroids, last.n_points


def cluster_quality(points: DataFrame, coords: Sequence[str], centroids: Sequence[Sequence[float]]) -> DataFrame:
    """One step's clusters with their spread.

    ``(cluster_id, n_points, sse, seed_radius)``: ``sse`` is the sum of squared
    distances to the cluster mean (from population variances, one pass),
    ``seed_radius`` the largest distance to the seed the points were assigned to.
    """
    assigned = assign(points, coords, centroids)
    return assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        (sum((F.var_pop(c) for c in coords), F.lit(0.0)) * F.count(F.lit(1))).alias("sse"),
        F.sqrt(F.max("dist")).alias("seed_radius"),
    )

"""Nearest sites and nearest of many centroids against comparing everything."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.functions.space import Boxes, NearestTarget, nearest_of
from kestrel.functions.vectors import nearest
from kestrel.operators import spatial
from kestrel.operators.kmeans import assign, iterate_sets
from kestrel.operators.spatial import match_nearest
from kestrel.session import new_work_path


def places(kind: str, count: int, seed: int) -> np.ndarray:
    chance = np.random.default_rng(seed)
    if kind == "grid":
        return chance.integers(0, 12, (count, 2)).astype(float)
    if kind == "line":
        return np.column_stack([np.zeros(count), chance.random(count)])
    return np.concatenate([chance.normal(5, 1e-3, (count // 2, 2)), chance.normal(0, 1e3, (count - count // 2, 2))])


@pytest.mark.parametrize("kind", ["grid", "line", "clusters"])
def test_sites_match_all_pairs(spark, kind):
    points, sites = places(kind, 700, 1), places(kind, 400, 2)
    points[:200] = points[0]
    points[300], sites[0] = -0.0, 0.0
    rows = [(i, float(x), float(y), "clash") for i, (x, y) in enumerate(points)] + [(9999, None, 1.0, "no place")]
    given = spark.createDataFrame(rows, "id long, x double, y double, box string")
    found = match_nearest(given, spark.createDataFrame(sites.tolist() * 2, "x double, y double"), ["x", "y"], per_box=5).collect()
    assert len(found) == len(points)
    for r in found:
        away = ((points[r.id] - sites) ** 2)
        away = away[:, 0] + away[:, 1]
        assert r.dist == away.min() and (r.site_x, r.site_y) == min(map(tuple, sites[away == r.dist]))


def test_the_points_of_a_box_ask_together(spark, monkeypatch):
    points, sites = np.random.default_rng(7).random((60_000, 2)), np.random.default_rng(8).random((1_000, 2))
    stored = {}
    monkeypatch.setattr(spatial, "new_work_path", lambda spark, label: stored.setdefault(label, new_work_path(spark, label)))
    given = spark.createDataFrame(points.tolist(), "x double, y double")
    match_nearest(given, spark.createDataFrame(sites.tolist(), "x double, y double"), ["x", "y"], per_box=10)
    boxes = Boxes(sites, 10)
    own = boxes.of(points)
    held, away = boxes.of(sites), np.empty(len(points))
    for b in np.unique(own):
        away[own == b] = nearest_of(points[own == b], sites[held == b])[0]
    row, box = boxes.within(points, away)
    neighbours = {(own[r], b) for r, b in zip(row, box) if own[r] != b}
    # A few more where a task's rows end within a box.
    assert 0 < spark.read.parquet(stored["nearest"]).where("box is not null").count() <= 1.5 * len(neighbours)


def test_no_sites_and_no_points(spark):
    some, none = spark.createDataFrame([(1.0, 2.0)], "x double, y double"), spark.createDataFrame([], "x double, y double")
    assert match_nearest(some, none, ["x", "y"]).count() == match_nearest(none, some, ["x", "y"]).count() == 0


@pytest.mark.parametrize("kind", ["grid", "line", "clusters"])
def test_very_many_centroids_give_the_same_clusters(spark, kind):
    centroids, points = places(kind, 1500, 3).tolist(), places(kind, 500, 4).tolist()
    rows = [*points, [None, 1.0], [float("nan"), 1.0], [float("inf"), 0.0]]
    given = spark.createDataFrame(rows, "x double, y double").withColumn("cluster_note", F.lit("kept"))
    want = given.withColumn("best", nearest([F.col("x"), F.col("y")], centroids)).select("x", "y", "cluster_note", "best.cluster_id", "best.dist")
    assert sorted(map(str, assign(given, ["x", "y"], centroids).collect())) == sorted(map(str, want.collect()))


def test_most_centroids_are_skipped():
    search = NearestTarget(np.random.default_rng(5).random((10_000, 3)))
    points = np.random.default_rng(6).random((1_000, 3))
    dist, best = search.find(points)
    own = search.boxes.of(points)
    row, box = search.boxes.within(points, dist)
    compared = np.diff(search.starts)[own].sum() + np.diff(search.starts)[box].sum()
    assert compared < 0.05 * 10_000 * len(points)
    assert (dist == ((points - search.targets[best]) ** 2).sum(axis=1)).mean() > 0.9


def test_several_sets_with_very_many_centroids_iterate_together(spark):
    points = np.random.default_rng(9).integers(0, 100, (2_000, 2)).astype(float)
    sets = {k: (np.random.default_rng(k).random((k, 2)) * 100).tolist() for k in (1, 600, *range(30, 60))}
    begun = time.monotonic()
    got = iterate_sets(spark.createDataFrame(points.tolist(), "x double, y double"), ["x", "y"], sets, max_steps=8)
    # Each set's centroids were once written out in the code of every step.
    assert time.monotonic() - begun < 60
    for k, centroids in sets.items():
        centroids = np.array(centroids)
        for _ in range(got[k].step):
            best = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
            start, centroids = centroids, np.array([points[best == i].mean(axis=0) if (best == i).any() else c for i, c in enumerate(centroids)])
        assert got[k].n_points == np.bincount(best, minlength=k).tolist()
        assert np.allclose(got[k].centroids, centroids) and got[k].moved == pytest.approx(np.abs(start - centroids).max(), abs=1e-9)
        assert sum(got[k].sse) == pytest.approx(np.square(points - centroids[best]).sum())

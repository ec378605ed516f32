"""Nearest-centroid expressions over plain double columns.

The centroids travel inside the plan, so the assignment is a projection: no
join, no shuffle and no Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to so many centroids are constants of the generated code, about ten times
# as fast per row as an array that is walked.  More of them would make more code
# than the compiler takes.  Both forms give the same results.
COMPILED_CENTROIDS = 64


def squared_distance(coords: Sequence[Column], centroid: Sequence[Column]) -> Column:
    """Squared Euclidean distance, summed left to right, with no square root."""
    total = None
    for c, v in zip(coords, centroid):
        diff = c - v
        total = diff * diff if total is None else total + diff * diff
    return total


def nearest(coords: Sequence[Column], centroids: Sequence[Sequence[float]]) -> Column:
    """Struct ``(dist, cluster_id)`` of the centroid at the smallest squared Euclidean distance.

    ``centroids[i]`` is cluster ``i``.  The minimum is taken over
    ``(distance, index)`` pairs, so an exact tie goes to the lowest index.
    """
    if not centroids:
        raise ValueError("at least one centroid is needed")
    width = len(coords)
    for c in centroids:
        if len(c) != width:
            raise ValueError(f"point has {width} dimensions, centroid {len(c)}")
    if len(centroids) <= COMPILED_CENTROIDS:
        return F.array_min(F.array(*[
            F.struct(squared_distance(coords, [F.lit(float(v)) for v in c]).alias("dist"), F.lit(i).alias("cluster_id"))
            for i, c in enumerate(centroids)
        ]))
    # All coordinates in a row, as text that is cast once when the plan is optimised.
    flat = F.split(F.lit(",".join(repr(float(v)) for c in centroids for v in c)), ",").cast("array<double>")

    def candidate(i: Column) -> Column:
        centroid = [F.get(flat, i * width + j) for j in range(width)]
        return F.struct(squared_distance(coords, centroid).alias("dist"), i.alias("cluster_id"))

    return F.array_min(F.transform(F.sequence(F.lit(0), F.lit(len(centroids) - 1)), candidate))

"""Each point's nearest site, where there may be as many sites as points.

Space is cut into boxes of about equally many sites, found from a sample.  A
point is first compared with the sites of its own box; the distance found says
which other boxes can still hold a nearer one, usually few or none, and only
these are asked.  Points that lie on one another are searched for once.  The
result is exact: the sample decides where the cuts are, not what is compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.space import Boxes, nearest_of
from kestrel.session import new_work_path

SITES_PER_BOX = 1_000
# The cuts come from about so many sites of each box; 64 bytes for each thousand sites reach the driver.
SAMPLED_PER_BOX = 4
# A step's rows: questions (box, spots, limits) for sites of other boxes, and finds (spot, dist, site).
STEP_SCHEMA = "box long, spots array<double>, limits array<double>, spot array<double>, dist double, site array<double>"
STEP = pa.schema([("box", pa.int64()), ("spots", pa.list_(pa.float64())), ("limits", pa.list_(pa.float64())),
                  ("spot", pa.list_(pa.float64())), ("dist", pa.float64()), ("site", pa.list_(pa.float64()))])


def _vectors(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float64()))


def _questions(spots: np.ndarray, limits: np.ndarray, boxes: np.ndarray) -> pa.RecordBatch:
    """One row for each box that is asked, with its spots one after another."""
    order = np.argsort(boxes, kind="stable")
    asked, starts = np.unique(boxes[order], return_index=True)
    starts = np.append(starts, len(order))
    lists = lambda values, width: pa.ListArray.from_arrays(pa.array(starts * width, pa.int32()), pa.array(values.ravel()))
    return _step(len(asked), box=pa.array(asked), spots=lists(spots[order], spots.shape[1]), limits=lists(limits[order], 1))


def _step(rows: int, **columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(rows, f.type)) for f in STEP], schema=STEP)


def match_nearest(points: DataFrame, sites: DataFrame, axes: Sequence[str], per_box: int = SITES_PER_BOX) -> DataFrame:
    """All columns of ``points`` with ``site_<axis>`` for each axis and the squared distance ``dist``.

    Of sites at exactly the smallest distance the first in order of the axes
    is taken.  -0 equals 0.  Points and sites without all coordinates take no
    part, and without any site there are no rows.
    """
    spark, width = points.sparkSession, len(axes)
    place = F.array(*[F.col(a).cast("double") + F.lit(0.0) for a in axes])
    known = lambda rows: rows.dropna(subset=[*axes])
    path = new_work_path(spark, "sites")
    known(sites).select(place.alias("site")).distinct().write.parquet(path)
    placed = spark.read.parquet(path)
    total = placed.count()
    # Small sets are taken whole, and a site's place in the hash order is as good as chance.
    share = 1.0 if total <= 10_000 else SAMPLED_PER_BOX / per_box
    sample = placed.where(F.pmod(F.xxhash64("site"), F.lit(1 << 20)) < share * (1 << 20)).toArrow()["site"].combine_chunks()
    boxes = Boxes(sample.flatten().to_numpy().reshape(-1, width), max(1, round(per_box * share)))

    def box_sites(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column(0).flatten().to_numpy().reshape(-1, width)
            yield pa.RecordBatch.from_arrays([pa.array(boxes.of(held)), batch.column(0)], names=["box", "site"])

    def placed_spots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spots = batch.column(0).flatten().to_numpy().reshape(-1, width)
            yield pa.RecordBatch.from_arrays([pa.array(boxes.of(spots)), batch.column(0)], names=["box", "spot"])

    def first_questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spots = batch.column("spot").flatten().to_numpy().reshape(-1, width)
            yield _questions(spots, np.full(len(spots), np.inf), batch.column("box").to_numpy())

    def answers(batches: Iterator[pa.RecordBatch], ask_others: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                spots, limits, sites = (batch.column(c)[i].values.to_numpy() for c in ("spots", "limits", "sites"))
                spots, sites = spots.reshape(-1, width), sites.reshape(-1, width)
                for first in range(0, len(spots), 1_000):
                    some, limit = spots[first:first + 1_000], limits[first:first + 1_000]
                    away, at = nearest_of(some, sites)
                    near = away <= limit
                    yield _step(int(near.sum()), spot=_vectors(some[near]), dist=pa.array(away[near]), site=_vectors(sites[at[near]]))
                    if ask_others:
                        row, box = boxes.within(some, away)
                        other = box != batch.column("box")[i].as_py()
                        yield _questions(some[row[other]], away[row[other]], box[other])

    # A box's sites are about as many as its share of the sample promises.
    held = placed.mapInArrow(box_sites, "box long, site array<double>").groupBy("box").agg(
        F.flatten(F.sort_array(F.collect_list("site"))).alias("sites"))
    spots = known(points).select(place.alias("spot")).distinct()
    path = new_work_path(spark, "spots")
    spots.mapInArrow(placed_spots, "box long, spot array<double>").write.parquet(path)
    # Sorted by box, the spots of a box ask its sites together; a box with very many spots is spread over tasks.
    sorted_spots = spark.read.parquet(path).repartitionByRange("box", "spot").sortWithinPartitions("box")
    asked = sorted_spots.mapInArrow(first_questions, STEP_SCHEMA).select("box", "spots", "limits")
    path = new_work_path(spark, "nearest")
    asked.join(held, "box").mapInArrow(lambda batches: answers(batches, True), STEP_SCHEMA).write.parquet(path)
    first = spark.read.parquet(path)
    others = first.where("box is not null").select("box", "spots", "limits").join(held, "box").mapInArrow(
        lambda batches: answers(batches, False), STEP_SCHEMA)
    best = first.where("box is null").unionByName(others).groupBy("spot").agg(F.min(F.struct("dist", "site")).alias("best"))
    matched = known(points).withColumn("_spot", place).join(best, F.col("_spot") == F.col("spot"))
    return matched.select(*[F.col(f"`{c}`") for c in points.columns], *[F.get("best.site", i).alias(f"site_{a}") for i, a in enumerate(axes)],
                          F.col("best.dist").alias("dist"))

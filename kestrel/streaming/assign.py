"""Streaming assignment of points to fixed centroids, appended to a table.

Good lines go to one file sink and bad lines to a quarantine sink, each with
its own checkpoint; file sinks commit each batch exactly once, so a restart
neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators.kmeans import assign
from kestrel.sources.points import bad, good, judge_comma_points
from kestrel.streaming.aggregates import read_stream

POINT_LINES_SCHEMA = "layout string, file_path string, line_no bigint, line string"


def start_assignment(
    spark: SparkSession,
    source: str,
    centroids: Sequence[Sequence[float]],
    output: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the two append queries (assigned points, quarantined lines)."""
    lines = read_stream(spark, source, POINT_LINES_SCHEMA).where(F.col("layout") == "comma")
    judged = judge_comma_points(lines)
    points = assign(good(judged, "file_path", "line_no", "x", "y"), ["x", "y"], centroids)
    assigned = points.select("file_path", "line_no", "cluster_id", "dist")
    rejected = bad(judged, "file_path", "line_no", "line", "reason")
    queries = []
    for df, path, name in ((assigned, output, "assigned"), (rejected, quarantine, "quarantine")):
        w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{checkpoint}/{name}")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        queries.append(w.start(path))
    return queries


def appended(spark: SparkSession, output: str) -> DataFrame:
    """The rows committed so far to an append sink."""
    return spark.read.parquet(output)

"""Streaming reports over the line tables, run to completion.

Each query streams a table's files, stops, restarts from its checkpoint
(finding nothing new) and returns the published result, which equals the
batch report over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import retail as R
from kestrel.operators import wordcount as W
from kestrel.plans.clustering import COMMA_SEEDS
from kestrel.session import new_work_path
from kestrel.sources.transactions import parse_transactions
from kestrel.streaming.aggregates import current_result, start_running_aggregate
from kestrel.streaming.assign import appended, start_assignment
from kestrel.tables import table_path

LINES_SCHEMA = "file_path string, line_no bigint, line string"


def _run_twice(spark: SparkSession, start) -> None:
    """Run a query to the end of its input, then once more from its checkpoint."""
    for _ in range(2):
        queries = start()
        for q in queries if isinstance(queries, list) else [queries]:
            q.awaitTermination()
            if q.exception() is not None:
                raise RuntimeError(str(q.exception()))


def _running(spark: SparkSession, tables: str, table: str, build, keys, values, label: str) -> DataFrame:
    out = new_work_path(spark, f"{label}-out")
    ckpt = new_work_path(spark, f"{label}-checkpoint")
    src = table_path(tables, table)
    _run_twice(spark, lambda: start_running_aggregate(spark, src, LINES_SCHEMA, build, out, ckpt, keys=keys))
    return current_result(spark, out, keys, values)


def word_count_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Running token counts over ``text_lines`` read as a stream."""
    build = W.word_count
    return _running(spark, tables, "text_lines", build, ["word"], ["count"], "word-count-stream")


def category_sales_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Running category sales over ``txn_lines`` read as a stream."""
    def build(lines: DataFrame) -> DataFrame:
        return R.category_sales(R.valid(parse_transactions(lines)))

    return _running(spark, tables, "txn_lines", build, ["category"], ["total_sales"], "category-sales-stream")


def customer_totals_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Running total spent per customer over ``txn_lines`` read as a stream."""
    def build(lines: DataFrame) -> DataFrame:
        return R.customer_totals(R.valid(parse_transactions(lines)))

    return _running(spark, tables, "txn_lines", build, ["customer_id"], ["total_spent"], "customer-totals-stream")


def nearest_centroid_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Comma points read as a stream, assigned to (2,2), (8,3) and appended."""
    out = new_work_path(spark, "nearest-stream-out")
    quarantine = new_work_path(spark, "nearest-stream-quarantine")
    ckpt = new_work_path(spark, "nearest-stream-checkpoint")
    src = table_path(tables, "point_lines")
    _run_twice(spark, lambda: start_assignment(spark, src, COMMA_SEEDS, out, quarantine, ckpt))
    return appended(spark, out).select("file_path", "line_no", F.col("cluster_id").cast("int"), "dist")

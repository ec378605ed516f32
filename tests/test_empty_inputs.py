"""Every query runs on input tables that hold no rows."""

from __future__ import annotations

import inspect
import os

import pytest
from pyspark.sql import DataFrame

from kestrel.plans import clustering, datasets, jobs, namespace, retail, streams, text, transaction_table, warehouse
from tests.conftest import data_root

LINE_TABLES = ["txn_lines", "text_lines", "point_lines", "score_lines", "fs_entries", "path_manifest"]


def _queries():
    out = []
    for module in (retail, text, clustering, namespace, datasets, jobs, streams, transaction_table, warehouse):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            own = fn.__module__ == module.__name__ and not name.startswith("_")
            if own and returns_frame and list(sig.parameters) == ["spark", "tables"]:
                out.append(fn)
    return out


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    src = os.path.join(data_root(), "sf0.001")
    for t in LINE_TABLES:
        df = spark.read.parquet(f"{src}/{t}.parquet")
        spark.createDataFrame([], df.schema).write.parquet(f"{root}/{t}.parquet")
    spark.read.parquet(f"{src}/start_centroids.parquet").write.parquet(f"{root}/start_centroids.parquet")
    return root


QUERIES = _queries()


@pytest.mark.parametrize("query", QUERIES, ids=[f"{q.__module__.split('.')[-1]}.{q.__name__}" for q in QUERIES])
def test_query_runs_on_empty_tables(spark, empty_tables, query):
    assert query(spark, empty_tables).count() >= 0

"""The jobs that keep tables: loading again and in any order, segments, and the search index."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import retail as R
from kestrel.plans import transaction_table, warehouse
from kestrel.plans.clustering import scan_scores_csv
from kestrel.plans.retail import valid_transactions
from kestrel.sources.sinks import OutputExistsError


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


# Made-up transactions: 2 is sent again with a changed price and no customer.
JANUARY = "txn_id,date,customer_id,product_id,category,quantity,price\n1,2024-01-05,7,1,Books,2,10\n2,31/01/2024,7,1,Toys,1,5\n\nx9,2024-01-05,7,1,Books,2,10\n"
FEBRUARY = "2,2024-01-31T10:00,,1,Toys,1,6\r\n3,2024-02-30,8,1,Toys,1,5\r\n"


def test_loading_again_or_in_another_order_changes_nothing(spark, scratch):
    _write(f"{scratch}/a", "2024-01.csv", JANUARY)
    _write(f"{scratch}/b", "2024-02.csv", FEBRUARY)
    transaction_table.load_transactions(spark, f"{scratch}/a", f"{scratch}/one")
    once = _rows(transaction_table.load_transactions(spark, f"{scratch}/b", f"{scratch}/one"))
    assert [(r[0], str(r[1]), r[2], r[6]) for r in once] == [(1, "2024-01-05", 7, 10), (2, "2024-01-31", None, 6), (3, "None", 8, 5)]
    assert _rows(transaction_table.load_transactions(spark, f"{scratch}/b", f"{scratch}/one")) == once
    transaction_table.load_transactions(spark, f"{scratch}/b", f"{scratch}/two")
    assert _rows(transaction_table.load_transactions(spark, f"{scratch}/a", f"{scratch}/two")) == once
    rejected = spark.read.parquet(f"{scratch}/one/rejected/version=1")
    assert _rows(rejected) == [("2024-01.csv", 5, "x9,2024-01-05,7,1,Books,2,10")]
    assert {"month=2024-01", "month=none"} <= set(os.listdir(f"{scratch}/one/transactions/version=2"))


def test_unfinished_version_is_not_read(spark, scratch):
    _write(f"{scratch}/a", "2024-01.csv", JANUARY)
    first = _rows(transaction_table.load_transactions(spark, f"{scratch}/a", f"{scratch}/out"))
    os.makedirs(f"{scratch}/out/transactions/version=2")
    assert _rows(transaction_table.read_clean_transactions(spark, f"{scratch}/out").drop("month")) == first
    assert _rows(transaction_table.load_transactions(spark, f"{scratch}/a", f"{scratch}/out")) == first
    assert "version=3" in os.listdir(f"{scratch}/out/transactions")


def _files(folder: str) -> dict[str, float]:
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns for at, _, names in os.walk(folder) for name in names}


def test_a_load_leaves_untouched_months_alone(spark, scratch):
    # Made-up transactions in three months; later 2 comes again with a date in another month.
    _write(f"{scratch}/a", "1.csv", "1,2024-01-05,7,1,Books,2,10\n2,2024-02-05,7,1,Toys,1,5\n3,2024-03-05,7,1,Toys,1,5\n")
    _write(f"{scratch}/b", "2.csv", "2,2024-03-09,7,1,Toys,1,5\n4,2024-03-10,7,1,Toys,1,5\n")
    _write(f"{scratch}/b", "0.csv", "1,2024-05-05,7,1,Books,2,99\n")
    out = f"{scratch}/out"
    transaction_table.load_transactions(spark, f"{scratch}/a", out)
    before = _files(f"{out}/transactions")
    version = transaction_table.merge_transactions(transaction_table.read_input_lines(spark, f"{scratch}/b"), out)
    table = transaction_table.read_clean_transactions(spark, out)
    assert _rows(table.select("txn_id", "month", "price")) == [(1, "2024-01", 10), (2, "2024-03", 5), (3, "2024-03", 5), (4, "2024-03", 5)]
    # Only the month that gained rows was written again, and no older file changed.
    assert set(os.listdir(f"{out}/transactions/version={version}")) - {"_SUCCESS", "._SUCCESS.crc"} == {"month=2024-03"}
    assert before.items() <= _files(f"{out}/transactions").items()
    assert {os.path.basename(os.path.dirname(f)) for f in table.inputFiles()} == {"month=2024-01", "month=2024-03"}
    assert _rows(transaction_table.month_changes(spark, out, version)) == [("2024-02", 0, 1, 0), ("2024-03", 2, 0, 0)]
    again = transaction_table.merge_transactions(transaction_table.read_input_lines(spark, f"{scratch}/b"), out)
    assert _rows(transaction_table.month_changes(spark, out, again)) == []


def test_a_load_adds_to_the_lookup_what_it_changes(spark, scratch, monkeypatch):
    monkeypatch.setattr(transaction_table, "MOST_VERSIONS", 3)
    out, written = f"{scratch}/out", []
    # Made-up transactions: every load brings a new one and the first one again, later in another month.
    for load in range(1, 6):
        _write(f"{scratch}/{load}", f"{load}.csv", f"1,2024-0{load}-05,7,1,Books,2,{load}\n{load + 1},2024-01-05,7,1,Toys,1,5\n")
        version = transaction_table.merge_transactions(transaction_table.read_input_lines(spark, f"{scratch}/{load}"), out)
        written.append(spark.read.parquet(f"{out}/ids/version={version}").count())
    # The fourth load finds three versions and writes the lookup whole.
    assert written == [2, 2, 2, 5, 2]
    table = transaction_table.read_clean_transactions(spark, out)
    assert _rows(table.select("txn_id", "month", "price")) == [(1, "2024-05", 5), *[(i, "2024-01", 5) for i in range(2, 7)]]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_loading_folder_by_folder_adds_up(spark, request, which):
    tables = request.getfixturevalue(which)
    report = transaction_table.retail_update_job(spark, tables).toPandas()
    assert (report[["added", "removed", "updated"]].sum(axis=1) > 0).all() and not report.duplicated(["folder", "month"]).any()
    table = transaction_table.retail_load_job(spark, tables).select(F.date_format("txn_date", "yyyy-MM").alias("month")).toPandas()
    held = (report.added - report.removed).groupby(report.month.fillna("none")).sum()
    want = table.month.fillna("none").value_counts()
    assert held[held != 0].to_dict() == want.to_dict()


def test_a_sum_beyond_64_bits_is_a_large_one(spark):
    rows = [(1, 7, 2**31 - 1, 2**31 - 1)] * 3 + [(2, 8, None, 5), (3, 9, -3, 2)]
    txns = spark.createDataFrame(rows, "txn_id int, customer_id int, quantity int, price int")
    assert _rows(R.customer_activity(txns)) == [(7, 3, 2**63 - 1), (8, 1, 0), (9, 1, -6)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_segments_match_a_plain_iteration(spark, request, which):
    tables = request.getfixturevalue(which)
    got = warehouse.customer_segments_job(spark, tables).toPandas()
    want = R.customer_activity(valid_transactions(spark, tables)).toPandas().set_index("customer_id")
    assert len(got) == len(want)
    points = {c: (math.log10(r.txn_count), math.log10(max(r.total_spent, 1))) for c, r in want.iterrows()}
    centres, moved = warehouse.SEGMENT_SEEDS, 1.0
    while moved > 1e-9:
        away = {c: [sum((a - b) ** 2 for a, b in zip(p, centre)) for centre in centres] for c, p in points.items()}
        new = []
        for i in (0, 1):
            own = [points[c] for c, d in away.items() if (d[1] < d[0]) == bool(i)]
            new.append([sum(x) / len(own) for x in zip(*own)] if own else centres[i])
        moved = max(abs(a - b) for old, now in zip(centres, new) for a, b in zip(old, now))
        centres = new
    for r in got.itertuples():
        low, high = away[r.customer_id]
        assert r.segment == int(high < low) or abs(high - low) < 1e-6
        assert (r.txn_count, r.total_spent) == tuple(want.loc[r.customer_id])


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_group_counts_match_plain_iterations(spark, request, which):
    tables = request.getfixturevalue(which)
    points = scan_scores_csv(spark, tables).select("math", "science", "english").toPandas().to_numpy()
    got = warehouse.kmeans_choose_k_job(spark, tables).collect()
    assert [r.k for r in got] == list(range(1, 11))
    for r in got:
        centroids = np.array([[100 * (2 * i + 1) / (2 * r.k) + 0.0001] * 3 for i in range(r.k)])
        for _ in range(100):
            nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            moved = np.array([points[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centroids)])
            still, centroids = np.abs(moved - centroids).max() <= 1e-9, moved
            if still:
                break
        assert r.clusters == len(set(nearest)) and r.sse == pytest.approx(((points - centroids[nearest]) ** 2).sum())


def test_search_index(spark, scratch):
    _write(f"{scratch}/in/sub", "a.txt", "red red blue\r\n")
    _write(f"{scratch}/in", "b.txt", "blue\nRed")
    _write(f"{scratch}/in", "blank.txt", " \n")
    _write(f"{scratch}/in", "_hidden.txt", "red")
    got = _rows(warehouse.build_search_index(spark, f"{scratch}/in", f"{scratch}/out"))
    want = [("Red", "b.txt", 1, 1, math.log(3)), ("blue", "b.txt", 1, 2, math.log(1.5)),
            ("blue", "sub/a.txt", 1, 2, math.log(1.5)), ("red", "sub/a.txt", 2, 1, 2 * math.log(3))]
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert [r[4] for r in got] == pytest.approx([r[4] for r in want])
    with pytest.raises(OutputExistsError):
        warehouse.build_search_index(spark, f"{scratch}/in", f"{scratch}/out")

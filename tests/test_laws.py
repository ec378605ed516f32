"""Laws the results obey, for queries whose output is not fixed exactly."""

from __future__ import annotations

import pytest

import math

from pyspark.sql import functions as F

from kestrel.operators import kmeans as K
from kestrel.operators import namespace as N
from kestrel.operators import retail as R
from kestrel.plans import clustering, namespace, retail, text


def test_word_counts_sum_to_tokens(spark, sf001):
    total = text.word_count(spark, sf001).agg(F.sum("count")).first()[0]
    assert total == text.tokens(spark, sf001).count()
    per_file = text.word_count_per_file(spark, sf001).groupBy("word").agg(F.sum("count").alias("c"))
    diff = per_file.join(text.word_count(spark, sf001), "word").where(F.col("c") != F.col("count")).count()
    assert diff == 0


def test_customer_totals_sum_to_category_sales(spark, sf001):
    a = retail.customer_totals(spark, sf001).agg(F.sum("total_spent")).first()[0]
    b = retail.category_sales(spark, sf001).agg(F.sum("total_sales")).first()[0]
    assert a == b


def test_approximate_distincts_within_five_percent(spark, sf001):
    exact = text.word_count(spark, sf001).count()
    est = text.approx_distinct_words(spark, sf001).first()
    assert abs(est.distinct_words - exact) <= 0.05 * exact
    assert est.tokens == text.tokens(spark, sf001).count()
    cust = retail.valid_transactions(spark, sf001).where(F.col("customer_id").isNotNull()).select("customer_id").distinct().count()
    assert abs(retail.approx_distinct_customers(spark, sf001).first().customers - cust) <= 0.05 * cust


def test_spend_quantiles_rank_bounds(spark, sf001):
    vals = sorted(r.total_spent for r in retail.customer_totals(spark, sf001).collect() if r.total_spent is not None)
    n = len(vals)
    for r in retail.customer_spend_quantiles(spark, sf001).collect():
        lo = sum(v < r.value for v in vals)
        hi = sum(v <= r.value for v in vals)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def test_file_size_quantiles_rank_bounds(spark, sf001):
    listing = spark.read.parquet(f"{sf001}/fs_entries.parquet")
    lengths = sorted(r.length for r in N.files(listing).collect())
    n = len(lengths)
    got = namespace.file_size_quantiles(spark, sf001).collect()
    assert sorted(r.q for r in got) == [0.5, 0.9, 0.99, 0.999]
    for r in got:
        lo = sum(v < r.length for v in lengths)
        hi = sum(v <= r.length for v in lengths)
        assert lo - 0.005 * n <= r.q * n <= hi + 0.005 * n


def test_cluster_sizes_sum_to_points(spark, sf001):
    n = clustering.scan_scores_csv(spark, sf001).count()
    assert clustering.centroid_update(spark, sf001).agg(F.sum("n_points")).first()[0] == n
    per = {r.cluster_id: r["count"] for r in clustering.cluster_members_2d(spark, sf001).groupBy("cluster_id").count().collect()}
    step = {r.cluster_id: r.n_points for r in clustering.kmeans_step_scores_2d(spark, sf001).collect()}
    assert per == step


def test_trace_sse_never_rises(spark, sf001):
    rows = clustering.kmeans_iterate_trace(spark, sf001).collect()
    by_step = {}
    for r in rows:
        by_step[r.step] = by_step.get(r.step, 0.0) + r.sse
    steps = sorted(by_step)
    assert steps == list(range(1, 11))
    assert all(by_step[b] <= by_step[a] * (1 + 1e-9) for a, b in zip(steps, steps[1:]))


def test_iterate_stops_at_a_stable_point(spark, sf001):
    res = clustering.kmeans_iterate(spark, sf001).orderBy("cluster_id").collect()
    cents = [[r.x, r.y] for r in res]
    pts = clustering.scan_points_comma(spark, sf001).select("x", "y")
    again = {r.cluster_id: r for r in K.step(pts, ["x", "y"], cents).collect()}
    for r in res:
        assert math.isclose(again[r.cluster_id].x, r.x, abs_tol=1e-9)
    assert sum(r.n_points for r in res) == pts.count()


def test_unseeded_fit_is_a_fixed_point(spark, sf001):
    res = clustering.kmeans_fit_unseeded(spark, sf001).orderBy("cluster_id").collect()
    assert len(res) == 2 and all(r.n_points > 0 for r in res)
    pts = clustering.scan_points_comma(spark, sf001).select("x", "y")
    again = {r.cluster_id: r for r in K.step(pts, ["x", "y"], [[r.x, r.y] for r in res]).collect()}
    for r in res:
        a = again[r.cluster_id]
        assert a.n_points == r.n_points
        assert math.isclose(a.x, r.x, rel_tol=1e-6, abs_tol=1e-9) and math.isclose(a.y, r.y, rel_tol=1e-6, abs_tol=1e-9)


def test_centroid_sets_cover_every_set(spark, sf001):
    got = clustering.kmeans_centroid_sets(spark, sf001)
    sets = {r.centroid_set for r in got.select("centroid_set").distinct().collect()}
    assert sets == {"grid9_2d", "corners4_2d", "bands4_3d"}
    n2 = clustering.scan_points_comma(spark, sf001).count()
    sums = {r.centroid_set: r.n for r in got.groupBy("centroid_set").agg(F.sum("n_points").alias("n")).collect()}
    assert sums["grid9_2d"] == n2 and sums["corners4_2d"] == n2


def test_storage_usage_children_sum_to_total(spark, sf001):
    rows = namespace.storage_usage(spark, sf001).collect()
    total = [r.bytes for r in rows if r.child is None]
    assert len(total) == 1 and sum(r.bytes for r in rows if r.child is not None) == total[0]


def test_results_survive_repartitioning(spark, sf001):
    from kestrel.operators import wordcount as W

    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    a = {(r.word, r["count"]) for r in W.word_count(lines).collect()}
    b = {(r.word, r["count"]) for r in W.word_count(lines.repartition(13)).collect()}
    assert a == b


def test_customer_bags_equal_a_brute_force_grouping(spark, sf001, odd):
    for tables in (sf001, odd):
        valid = retail.valid_transactions(spark, tables).select("customer_id", "txn_id", "quantity", "price").collect()
        want = {}
        for r in valid:
            total = None if r.quantity is None or r.price is None else r.quantity * r.price
            want.setdefault(r.customer_id, []).append((r.txn_id, total))
        for k in want:
            want[k].sort(key=lambda e: (e[0], e[1] is not None, e[1] if e[1] is not None else 0))
        got = {r.customer_id: (r.n_rows, [(b.txn_id, b.total) for b in r.bag]) for r in retail.customer_bags(spark, tables).collect()}
        assert set(got) == set(want)
        for k, v in want.items():
            assert got[k] == (len(v), v)


def test_bag_chunks_concatenate_to_the_whole_bags(spark, sf001, odd):
    from kestrel.plans.retail import _valid

    for tables in (sf001, odd):
        whole = {r.customer_id: [(b.txn_id, b.total) for b in r.bag] for r in retail.customer_bags(spark, tables).collect()}
        chunks = R.customer_bag_chunks(_valid(spark, tables), 500).collect()
        got: dict = {}
        numbers: dict = {}
        for r in sorted(chunks, key=lambda r: (r.customer_id is None, r.customer_id or 0, r.chunk)):
            assert r.n_rows == len(r.bag)
            got.setdefault(r.customer_id, []).extend((b.txn_id, b.total) for b in r.bag)
            numbers.setdefault(r.customer_id, []).append((r.chunk, r.n_rows))
        assert got == whole
        for k, parts in numbers.items():
            assert [c for c, _ in parts] == list(range(len(parts)))
            assert all(n == 500 for _, n in parts[:-1]) and 1 <= parts[-1][1] <= 500


def test_group_positions_are_exact_for_a_hot_group(spark):
    from kestrel.operators.ranking import with_group_position

    # A made-up table: key 1 holds most rows, key null a few, ties broken by v.
    rows = [(1, i) for i in range(3000)] + [(None, i) for i in range(7)] + [(2, 5), (2, 1)]
    df = spark.createDataFrame(rows, "k int, v int").repartition(5)
    got = {(r.k, r.v): r.pos for r in with_group_position(df, ["k"], [F.col("v")], "pos").collect()}
    want = {}
    for k in (1, None, 2):
        for i, v in enumerate(sorted(v for kk, v in rows if kk == k), start=1):
            want[(k, v)] = i
    assert got == want


def _lloyd(points, seeds, steps):
    """Plain Python Lloyd steps: per step, centroids, counts and squared error to the new centroids."""
    cur = [list(s) for s in seeds]
    out = []
    for _ in range(steps):
        groups = [[] for _ in cur]
        for p in points:
            best, best_d = 0, None
            for i, c in enumerate(cur):
                d = sum((a - b) * (a - b) for a, b in zip(p, c))
                if best_d is None or d < best_d:
                    best, best_d = i, d
            groups[best].append(p)
        cur = [[sum(col) / len(g) for col in zip(*g)] if g else c for g, c in zip(groups, cur)]
        sse = [sum(sum((a - b) * (a - b) for a, b in zip(p, c)) for p in g) for g, c in zip(groups, cur)]
        out.append(([list(c) for c in cur], [len(g) for g in groups], sse))
    return out


def test_trace_equals_a_brute_force_lloyd(spark, sf001):
    pts = [(r.x, r.y) for r in clustering.scan_points_comma(spark, sf001).collect()]
    seeds = clustering.seed_set(spark, sf001, "grid9_2d")
    want = _lloyd(pts, seeds, 10)
    got = clustering.kmeans_iterate_trace(spark, sf001).collect()
    assert len(got) == 10 * len(seeds)
    for r in got:
        cents, counts, sse = want[r.step - 1]
        assert r.n_points == counts[r.cluster_id]
        assert math.isclose(r.x, cents[r.cluster_id][0], rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.y, cents[r.cluster_id][1], rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.sse, sse[r.cluster_id], rel_tol=1e-6, abs_tol=1e-6)


def test_text_output_prints_brute_force_means(spark, sf001):
    from decimal import ROUND_HALF_UP, Decimal

    pts = [(r.math, r.science, r.english) for r in clustering.scan_scores_csv(spark, sf001).collect()]
    cents, counts, _ = _lloyd(pts, clustering.SCORES_3D_SEEDS, 1)[0]

    def two(v):
        return str(Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))

    want = {i: f"{i}\tCentroid=({','.join(two(v) for v in c)})" for i, (c, n) in enumerate(zip(cents, counts)) if n}
    got = {r.cluster_id: r.line for r in clustering.kmeans_text_output(spark, sf001).collect()}
    assert got == want


def test_unseeded_fit_stops_over_many_partitions(spark, sf001):
    pts = clustering.scan_points_comma(spark, sf001).select("x", "y").repartition(13)
    cents, counts = K.fit(pts, ["x", "y"], 2, max_steps=200)
    again = {r.cluster_id: r for r in K.step(pts, ["x", "y"], cents).collect()}
    assert [again[i].n_points for i in range(2)] == counts
    for i, c in enumerate(cents):
        assert math.isclose(again[i].x, c[0], rel_tol=1e-6) and math.isclose(again[i].y, c[1], rel_tol=1e-6)


def test_any_number_of_centroids_and_seed_sets(spark):
    points = spark.range(200).selectExpr("cast(id * 50 as double) as x", "0.0D as y")
    found = K.assign(points, ["x", "y"], [[float(i), 0.0] for i in range(10_000)]).collect()
    assert all(r.cluster_id == r.x and r.dist == 0 for r in found)
    sets = {f"set{i}": [[float(i), 0.0], [5000.0 + i, 0.0]] for i in range(100)}
    sizes = clustering._sets_step(points, ["x", "y"], sets).groupBy("centroid_set").sum("n_points").collect()
    assert len(sizes) == 100 and {r[1] for r in sizes} == {200}


def test_member_lists_agree_with_the_assignment(spark, sf001):
    pts = clustering.scan_scores_csv(spark, sf001)
    assigned = K.assign(pts, clustering.SCORE3, clustering.SCORES_3D_SEEDS)
    want: dict = {}
    for r in assigned.select("cluster_id", "id").collect():
        want.setdefault(r.cluster_id, []).append(r.id)
    lists = {r.cluster_id: list(r.members) for r in K.members(assigned, "id").collect()}
    step = {r.cluster_id: list(r.members)
            for r in K.step_with_members(pts, clustering.SCORE3, clustering.SCORES_3D_SEEDS, "id").collect()}
    assert lists == step == {k: sorted(v) for k, v in want.items()}


def test_seedings_start_inside_and_at_the_edges(spark):
    # A made-up cloud: two tight groups and one far point.
    rows = [(0.0 + i * 0.01, 0.0) for i in range(50)] + [(10.0 + i * 0.01, 0.0) for i in range(50)] + [(100.0, 0.0)]
    pts = spark.createDataFrame(rows, "x double, y double")
    far = K.farthest_point_seeds(pts, ["x", "y"], 2)
    assert far[0] == [100.0, 0.0] and far[1] == [0.0, 0.0]
    q = K.quantile_seeds(pts, ["x", "y"], 2)
    assert 0.0 <= q[0][0] <= 0.5 and 10.0 <= q[1][0] <= 10.5


def test_an_unfinished_fit_is_an_error(spark):
    from kestrel.operators.kmeans import fit

    points = spark.range(200).selectExpr("cast(id * id as double) as x")
    with pytest.raises(RuntimeError, match="still moved"):
        fit(points, ["x"], k=2, max_steps=1)


def test_huge_sums_do_not_stop_a_report(spark):
    most = 2**31 - 1
    rows = [(i, "a", 1, most, most) for i in range(4)] + [(9, "b", 2, 3, 5)]
    txns = spark.createDataFrame(rows, "txn_id int, category string, customer_id int, quantity int, price int")
    assert {tuple(r) for r in R.category_sales(txns).collect()} == {("a", None), ("b", 15)}
    means = R.reports_from_bases(R.report_bases(txns))["customer_avg_spending"]
    assert {tuple(r) for r in means.collect()} == {(1, float(most**2)), (2, 15.0)}

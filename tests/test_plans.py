"""Physical-plan checks: built-in expressions only, one shuffle where one suffices."""

from __future__ import annotations

from kestrel.plans import clustering, namespace, retail, text


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark, sf001):
    for q in (retail.category_sales, text.word_count, clustering.nearest_centroid, namespace.directory_sizes):
        p = plan(q(spark, sf001))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_word_count_and_kmeans_step_shuffle_once(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for q in (text.word_count, clustering.kmeans_step_points_comma, retail.category_sales):
            assert plan(q(spark, sf001)).count("Exchange hashpartitioning") == 1
        assert "Exchange" not in plan(clustering.nearest_centroid(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_scans_read_only_needed_columns(spark, sf001):
    p = plan(retail.category_sales(spark, sf001))
    assert "ReadSchema: struct<line:string>" in p
    p = plan(namespace.file_glob(spark, sf001))
    assert "accessed" not in p and "owner" not in p


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_line_parsers_stay_compact(spark, sf001):
    # A field used in several places must not copy its whole parse into each
    # use: a parse tree that grows with every use outgrows generated code.
    for q, bound in ((clustering.scan_scores_csv, 24), (clustering.scan_points_comma, 16),
                     (clustering.scan_scores_space, 16), (retail.category_sales, 16)):
        p = optimized(q(spark, sf001))
        assert p.count("regexp_") + p.count("RLIKE") <= bound, q.__name__


def test_members_step_scans_its_input_once(spark, sf001):
    from kestrel.plans import jobs
    from kestrel.sources import points as PT

    preset = jobs.PRESETS["scores_3d"]
    lines = spark.read.parquet(f"{sf001}/score_lines.parquet").where("layout = 'csv3'")
    pts = PT.good(preset.judge(lines), "id", *preset.coords)
    assert plan(jobs.kmeans_step_lines(preset, pts)).count("FileScan") == 1


def test_each_line_is_split_once(spark, sf001):
    # Filters on parsed fields stay above the parse instead of splitting the
    # line again below it.
    for q in (clustering.scan_points_comma, clustering.scan_scores_csv, retail.valid_transactions, retail.category_sales):
        assert optimized(q(spark, sf001)).count("split(") == 1, q.__name__


def large_manifest_plan(spark, tables) -> list[str]:
    """The plan of the manifest check where no side is small enough to broadcast."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return plan(namespace.manifest_check(spark, tables)).splitlines()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_manifest_check_does_not_sort_the_listing(spark, sf001):
    joins = [line for line in large_manifest_plan(spark, sf001) if "LeftSemi" in line]
    assert joins and all("ShuffledHashJoin" in line for line in joins)


def test_manifest_folds_ancestors_before_they_are_shuffled(spark, sf001):
    lines = large_manifest_plan(spark, sf001)
    at = next(i for i, line in enumerate(lines) if "Generate explode" in line)
    above = [line for line in lines[:at] if "HashAggregate" in line or "Exchange" in line]
    assert "HashAggregate" in above[-1]

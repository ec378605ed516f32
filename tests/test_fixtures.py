"""Golden cases on small hand-made inputs: ties, nulls, bad rows and exact text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kestrel.operators import kmeans as K
from kestrel.operators import retail as R
from kestrel.operators import wordcount as W
from kestrel.plans import jobs as J
from kestrel.sources import points as PT
from kestrel.sources import scores as SC
from kestrel.sources.sinks import delimited_line, tuple_line
from kestrel.sources.transactions import field_errors, parse_transactions


def lines_df(spark, lines, file_path="f"):
    return spark.createDataFrame([(file_path, i + 1, s) for i, s in enumerate(lines)], "file_path string, line_no bigint, line string")


def test_word_count_keeps_case_punctuation_and_odd_spaces(spark):
    df = lines_df(spark, ["to be or not to be", "  To\tbe,  ", "", "a\u000bb c d\fto"])
    got = {(r.word, r["count"]) for r in W.word_count(df).collect()}
    assert got == {("To", 1), ("a\u000bb", 1), ("be", 2), ("be,", 1), ("c d", 1), ("not", 1), ("or", 1), ("to", 3)}


def test_tokens_positions_and_blank_lines(spark):
    df = lines_df(spark, [" a  b", "", "\f\r"])
    got = [(r.line_no, r.pos, r.word) for r in W.tokens(df).orderBy("line_no", "pos").collect()]
    assert got == [(1, 1, "a"), (1, 2, "b")]


def test_word_count_totals_in_one_pass(spark):
    df = lines_df(spark, ["a b", "", "a", "   "])
    r = W.totals(df).first()
    assert (r.lines, r.blank_lines, r.tokens, r.distinct_words) == (4, 2, 3, 2)


def test_comma_points_step_tie_goes_to_cluster_zero(spark):
    df = lines_df(spark, ["1,1", "3, 2.5", "5,2.5", "8,3,extra", "9,4"])
    pts = PT.good(PT.judge_comma_points(df), "x", "y")
    got = sorted((r.cluster_id, r.x, r.y, r.n_points) for r in K.step(pts, ["x", "y"], [[2, 2], [8, 3]]).collect())
    assert got == [(0, 3.0, 2.0, 3), (1, 8.5, 3.5, 2)]


@pytest.mark.parametrize("line,reason", [("", "too_few_fields"), ("x,y", "not_a_number"), ("1", "too_few_fields"),
                                         ("1,", "too_few_fields"), ("NaN,2", "not_a_number"), ("1e400,1", "not_a_number"),
                                         (",5", "not_a_number")])
def test_bad_comma_lines(spark, line, reason):
    r = PT.judge_comma_points(lines_df(spark, [line])).first()
    assert r.reason == reason


def test_comma_numbers_accept_blanks_sign_and_exponent(spark):
    r = PT.judge_comma_points(lines_df(spark, ["\t+2.5e1 , -3."])).first()
    assert (r.x, r.y, r.reason) == (25.0, -3.0, None)


def test_space_points(spark):
    df = lines_df(spark, ["1 1", "  3\t3", "5 5", "8 9 extra", "9 8"])
    pts = PT.good(PT.judge_space_points(df), "x", "y")
    got = sorted((r.cluster_id, r.x, r.y, r.n_points) for r in K.step(pts, ["x", "y"], [[2, 2], [8, 8]]).collect())
    assert got == [(0, 3.0, 3.0, 3), (1, 8.5, 8.5, 2)]
    bad = PT.judge_space_points(lines_df(spark, ["", "1,2", "1", "1\u000b2 3"])).collect()
    assert [r.reason for r in bad] == ["too_few_fields", "too_few_fields", "too_few_fields", "not_a_number"]


def test_scores_2d_text_output(spark):
    df = lines_df(spark, ["s1 20 30", "s2\t30  32.5", "s3 55 57.5", "s4 80 90", "s4 90 85"])
    pts = PT.good(SC.judge_ws2_scores(df), "student", "score1", "score2")
    lines = sorted(r.line for r in J.kmeans_step_lines(J.PRESETS["scores_2d"], pts).collect())
    assert lines == ["0\tCentroid=(35.0,40.0) Students=s1 s2 s3 ", "1\tCentroid=(85.0,87.5) Students=s4 s4 "]
    bad = SC.judge_ws2_scores(lines_df(spark, ["", " s1 20 30", "s1 20"])).collect()
    assert all(r.reason is not None for r in bad)


def test_scores_3d_text_output_and_header_rule(spark):
    df = lines_df(spark, ["ID,Math,Science,English", "1,30,20,50", "\t2,35,30,45 ", "", "10,55,55,64.5",
                          "ID7,1,1,1", "3,80,90,70", "4,90.25,85,88"])
    judged = SC.judge_csv3_scores(df)
    assert judged.count() == 5
    pts = PT.good(judged, "id", "math", "science", "english")
    lines = sorted(r.line for r in J.kmeans_step_lines(J.PRESETS["scores_3d"], pts).collect())
    assert lines == ["0\tCentroid=(40.00,35.00,53.17) Members=[1, 10, 2]",
                     "1\tCentroid=(85.13,87.50,79.00) Members=[3, 4]"]
    bad = SC.judge_csv3_scores(lines_df(spark, ["id,math,science,english", "5,1,2"])).collect()
    assert [r.reason for r in bad] == ["not_a_number", "too_few_fields"]


def test_iteration_keeps_empty_cluster(spark):
    pts = spark.createDataFrame([(0.0, 0.0), (1.0, 0.0), (2.0, 0.0), (10.0, 0.0), (11.0, 0.0)], "x double, y double")
    hist = K.iterate(pts, ["x", "y"], [[0, 0], [1, 0], [100, 100]], max_steps=3, tol=None)
    assert [h.centroids for h in hist] == [
        [[0.0, 0.0], [6.0, 0.0], [100.0, 100.0]],
        [[1.0, 0.0], [10.5, 0.0], [100.0, 100.0]],
        [[1.0, 0.0], [10.5, 0.0], [100.0, 100.0]],
    ]
    assert hist[-1].n_points == [3, 2, 0]


TXN_LINES = ["txn_id,date,customer_id,product_id,category,quantity,price",
             "1,2024-01-01,10,100,Books,2,15", "2,2024-01-01,10,101,Games,1,60",
             "3,2024-01-02,11,100,Books,3,10.99", "4,2024-01-02,11,102,Games,,20",
             "5,2024-01-03,12,103,Toys,x,5", "6,2024-01-03,,104,,1,7",
             "0,2024-01-04,13,100,Books,9,9", "-1,2024-01-04,13,100,Books,9,9\r"]


def test_retail_reports(spark):
    valid = R.valid(parse_transactions(lines_df(spark, TXN_LINES)))
    sales = R.category_sales(valid)
    ranked = [(r.category, r.total_sales, r["rank"]) for r in R.categories_ranked(sales).orderBy("rank").collect()]
    assert ranked == [("Books", 60, 1), ("Games", 60, 2), (None, 7, 3), ("Toys", None, 4)]
    assert [tuple(r) for r in R.top_categories(sales).collect()] == [("Books", 60)]
    counts = {r.category: r.txn_count for r in R.category_txn_count(valid).collect()}
    assert counts == {None: 1, "Books": 2, "Games": 2, "Toys": 1}
    avg = {r.customer_id: r.avg_spending for r in R.customer_avg_spending(valid).collect()}
    assert avg == {None: 7.0, 10: 45.0, 11: 30.0, 12: None}
    cust = [(r.customer_id, r.total_spent, r["rank"]) for r in R.customers_ranked(R.customer_totals(valid)).orderBy("rank").collect()]
    assert cust == [(10, 90, 1), (11, 30, 2), (None, 7, 3), (12, None, 4)]
    stored = sorted(r.line for r in sales.select(delimited_line([F.col("category"), F.col("total_sales")]).alias("line")).collect())
    assert stored == sorted(["Books,60", "Games,60", ",7", "Toys,"])
    tuples = sorted(r.line for r in sales.select(tuple_line([F.col("category"), F.col("total_sales")]).alias("line")).collect())
    assert "(,7)" in tuples and "(Toys,)" in tuples


def test_integer_fields_truncate_and_reject(spark):
    df = lines_df(spark, ["1,d,+5,-0,c,2147483648,-2.5", "x,d,$5,N/A,c,007,12.99"])
    rows = parse_transactions(df).orderBy("line_no").collect()
    assert (rows[0].txn_id, rows[0].customer_id, rows[0].product_id, rows[0].quantity, rows[0].price) == (1, 5, 0, None, -2)
    assert (rows[1].txn_id, rows[1].quantity, rows[1].price) == (None, 7, 12)
    errs = sorted((r.line_no, r.field, r.value) for r in field_errors(df).collect())
    assert errs == [(1, "quantity", "2147483648"), (2, "customer_id", "$5"), (2, "product_id", "N/A"), (2, "txn_id", "x")]


def test_customer_bags_sorted_with_null_totals_first(spark):
    valid = R.valid(parse_transactions(lines_df(spark, ["2,d,1,1,c,,1", "2,d,1,1,c,1,1", "1,d,1,1,c,2,3", "2,d,1,1,c,1,1"])))
    r = R.customer_bags(valid).first()
    assert r.n_rows == 4
    assert [(b.txn_id, b.total) for b in r.bag] == [(1, 6), (2, None), (2, 1), (2, 1)]


def test_load_delimited_with_a_declared_schema(spark):
    from kestrel.sources.delimited import load_delimited

    df = lines_df(spark, ["a|1.9|-2.5e1|x", "|99999999999|NaN", "b|7|3\r"])
    got = [tuple(r) for r in load_delimited(df, "s string, n bigint, d double, i int", "|").collect()]
    assert got == [("a", 1, -25.0, None), (None, 99999999999, None, None), ("b", 7, 3.0, None)]


def test_key_value_and_delimited_writers(spark, scratch):
    from kestrel.sources.sinks import OutputExistsError, read_key_values, read_lines, write_delimited, write_key_values

    df = spark.createDataFrame([("b", 2), ("a", None), (None, 3)], "k string, v int")
    write_key_values(df, "k", "v", f"{scratch}/kv")
    kv = sorted((r.key, r.value) for r in read_key_values(spark, f"{scratch}/kv").collect())
    # A null key or value is written without its tab, so the line reads back as a key alone.
    assert kv == [("3", None), ("a", None), ("b", "2")]
    write_delimited(df, f"{scratch}/d", sep=";")
    assert sorted(r.line for r in read_lines(spark, f"{scratch}/d").collect()) == [";3", "a;", "b;2"]
    with pytest.raises(OutputExistsError):
        write_delimited(df, f"{scratch}/d")


def test_report_bases_give_the_same_reports(spark):
    valid = R.valid(parse_transactions(lines_df(spark, TXN_LINES)))
    bases = R.reports_from_bases(R.report_bases(valid))
    for name, direct in (("category_sales", R.category_sales(valid)), ("category_txn_count", R.category_txn_count(valid)),
                         ("customer_avg_spending", R.customer_avg_spending(valid)),
                         ("customer_totals", R.customer_totals(valid))):
        assert sorted(map(tuple, bases[name].collect()), key=repr) == sorted(map(tuple, direct.collect()), key=repr), name

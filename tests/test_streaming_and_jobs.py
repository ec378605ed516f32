"""Streams resume from their checkpoints; jobs refuse existing output and fail strictly."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kestrel.operators import wordcount as W
from kestrel.plans import jobs as J
from kestrel.sources.sinks import OutputExistsError, delimited_line
from kestrel.streaming.aggregates import current_result, start_running_aggregate
from kestrel.tables import table_path


def test_running_word_count_resumes_without_loss_or_double_count(spark, sf001, scratch):
    lines = spark.read.parquet(table_path(sf001, "text_lines"))
    src = os.path.join(scratch, "src")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    first, second = lines.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(f"{src}/part=1")
    schema = "file_path string, line_no bigint, line string"
    start_running_aggregate(spark, f"{src}/part=1", schema, W.word_count, out, ckpt).awaitTermination()
    # Restart from the same checkpoint after new input arrives.
    second.write.mode("append").parquet(f"{src}/part=1")
    start_running_aggregate(spark, f"{src}/part=1", schema, W.word_count, out, ckpt).awaitTermination()
    start_running_aggregate(spark, f"{src}/part=1", schema, W.word_count, out, ckpt).awaitTermination()
    got = {(r.word, r["count"]) for r in current_result(spark, out, ["word"], ["count"]).collect()}
    want = {(r.word, r["count"]) for r in W.word_count(lines).collect()}
    assert got == want


def test_result_comes_from_the_last_snapshot_and_later_changes(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, name) for name in ("src", "out", "ckpt"))
    schema = "file_path string, line_no bigint, line string"
    lines = [("f", i, f"w{i % 3} w{i}") for i in range(10)]

    def arrive(part):
        spark.createDataFrame(part, schema).repartition(len(part), "line_no").write.mode("append").parquet(src)
        start_running_aggregate(spark, src, schema, W.word_count, out, ckpt, files_per_batch=1, keys=["word"], snapshot_every=2).awaitTermination()

    arrive(lines[:3])
    arrive(lines[3:])
    result = current_result(spark, out, ["word"], ["count"])
    want = W.word_count(spark.createDataFrame(lines, schema))
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, want.collect()))
    # The stream stopped in between, and the newest snapshot replaces every batch up to its own.
    snapshots = [int(name.removeprefix("version=")) for name in os.listdir(f"{out}/_snapshots")]
    batches = [int(name.removeprefix("batch_id=")) for name in os.listdir(out) if name.startswith("batch_id=")]
    assert len(snapshots) > 2 and max(batches) - max(snapshots) < 2
    # A snapshot that was not finished is not read.
    os.makedirs(f"{out}/_snapshots/version={max(batches) + 1}")
    assert current_result(spark, out, ["word"], ["count"]).count() == want.count()


def test_jobs_refuse_existing_output(spark, sf0001, scratch):
    with pytest.raises(OutputExistsError):
        J.run_word_count(spark, table_path(sf0001, "text_lines"), scratch, table=True)


def test_strict_kmeans_fails_on_bad_line_and_quarantine_keeps_it(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "pts.txt"), "w") as fh:
        fh.write("1,1\n9,4\nnot,a point\n")
    with pytest.raises(Exception, match="bad line"):
        J.run_kmeans(spark, "points_comma", src, os.path.join(scratch, "o1"), strict=True)
    res = J.run_kmeans(spark, "points_comma", src, os.path.join(scratch, "o2"), quarantine_path=os.path.join(scratch, "q"))
    assert sorted((r.cluster_id, r.n_points) for r in res.collect()) == [(0, 1), (1, 1)]
    q = spark.read.parquet(os.path.join(scratch, "q")).collect()
    assert [(r.file_path, r.line_no, r.reason) for r in q] == [("pts.txt", 3, "not_a_number")]
    out = sorted(r.value for r in spark.read.text(os.path.join(scratch, "o2")).collect())
    assert out == ["0\t1.0,1.0", "1\t9.0,4.0"]


def test_command_line_exit_status(spark, sf0001, scratch):
    out = os.path.join(scratch, "wc")
    assert J.main(["wordcount", table_path(sf0001, "text_lines"), out, "--table"]) == 0
    assert J.main(["wordcount", table_path(sf0001, "text_lines"), out, "--table"]) == 1
    words = [r.value.split("\t")[0] for r in spark.read.text(out).collect()]
    assert words == sorted(words)


def test_numbered_lines_of_a_folder(spark, scratch):
    from kestrel.sources.files import heads, inventory, numbered_lines, tails

    root = os.path.join(scratch, "tree")
    os.makedirs(os.path.join(root, "sub dir"))
    os.makedirs(os.path.join(root, "_hidden"))
    with open(os.path.join(root, "a b%c+d.txt"), "wb") as fh:
        fh.write(b"l1\nl2\r\nl3\rx\nl4\nl5\nl6")
    with open(os.path.join(root, "sub dir", "k[1].log"), "wb") as fh:
        fh.write(b"z\n")
    with open(os.path.join(root, "cr.txt"), "wb") as fh:
        fh.write(b"p\r\nq\r")
    with open(os.path.join(root, "_hidden", "x"), "wb") as fh:
        fh.write(b"q\n")
    with open(os.path.join(root, "_y=1"), "wb") as fh:
        fh.write(b"q\n")
    open(os.path.join(root, "empty"), "wb").close()
    got = sorted((r.path, r.line_no, r.line) for r in numbered_lines(spark, root).collect())
    assert got == [("a b%c+d.txt", 1, "l1"), ("a b%c+d.txt", 2, "l2"), ("a b%c+d.txt", 3, "l3\rx"),
                   ("a b%c+d.txt", 4, "l4"), ("a b%c+d.txt", 5, "l5"), ("a b%c+d.txt", 6, "l6"),
                   ("cr.txt", 1, "p"), ("cr.txt", 2, "q\r"), ("sub dir/k[1].log", 1, "z")]
    assert heads(spark, root, 5).count() == 8
    assert {r.path: r.length for r in inventory(spark, root, "*.txt").collect()} == {"a b%c+d.txt": 20, "cr.txt": 5}
    assert {r.path: bytes(r.tail) for r in tails(spark, root, 4).collect()} == {
        "a b%c+d.txt": b"5\nl6", "sub dir/k[1].log": b"z\n", "cr.txt": b"\r\nq\r"}


def test_line_numbers_are_exact_across_many_splits(spark, scratch):
    from kestrel.sources.files import heads, numbered_lines

    root = os.path.join(scratch, "big")
    os.makedirs(root)
    expected = []
    for f in range(3):
        lines = [f"file{f} line {i} " + "x" * (i % 37) for i in range(1, 4001)]
        with open(os.path.join(root, f"f{f}.txt"), "w") as fh:
            fh.write("\n".join(lines) + "\n")
        expected += [(f"f{f}.txt", i, s) for i, s in enumerate(lines, start=1)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = numbered_lines(spark, root)
        got = sorted((r.path, r.line_no, r.line) for r in df.collect())
        assert got == sorted(expected)
        first = sorted((r.path, r.line_no) for r in heads(spark, root, 2).collect())
        assert first == [("f0.txt", 1), ("f0.txt", 2), ("f1.txt", 1), ("f1.txt", 2), ("f2.txt", 1), ("f2.txt", 2)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_numbered_lines_survive_a_change_of_input_splits(spark, scratch):
    from kestrel.sources.files import numbered_lines

    root = os.path.join(scratch, "resplit")
    os.makedirs(root)
    for f in range(3):
        with open(os.path.join(root, f"f{f}.txt"), "w") as fh:
            fh.writelines(f"line {i}\n" for i in range(1, 4001))
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    old = {n: spark.conf.get(n) for n in names}
    try:
        for size in ("8192", "3000"):
            spark.conf.set(names[1], "16")
            spark.conf.set(names[0], size)
            df = numbered_lines(spark, root)
            spark.conf.set(names[0], "5000")
            spark.conf.set("spark.sql.leafNodeDefaultParallelism", "40")
            got = df.collect()
            assert len(got) == 12000 and all(r.line == f"line {r.line_no}" for r in got)
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
        for n, v in old.items():
            spark.conf.set(n, v)


def test_usage_below_an_empty_folder_is_zero(spark):
    from kestrel.operators.namespace import usage_by_child

    listing = spark.createDataFrame([("/other/a", "file", 5)], "path string, kind string, length long")
    assert [(r.child, r.bytes) for r in usage_by_child(listing, "/user/hadoop").collect()] == [(None, 0)]
    assert {(r.child, r.bytes) for r in usage_by_child(listing, "/other").collect()} == {(None, 5), ("/other/a", 5)}


def test_retail_job_over_a_folder_reads_visible_files_once(spark, scratch):
    # Made-up transaction files: a CR LF file, a file without a final LF and
    # a hidden file that must not be read.
    src = os.path.join(scratch, "txns")
    os.makedirs(os.path.join(src, "2024-01"))
    header = "txn_id,date,customer_id,product_id,category,quantity,price"
    with open(os.path.join(src, "2024-01", "a.csv"), "wb") as fh:
        fh.write(f"{header}\r\n1,2024-01-02,7,1,Books,2,30\r\n2,2024-01-03,8,1,Toys,1,5\r\n".encode())
    with open(os.path.join(src, "b.csv"), "wb") as fh:
        fh.write(b"3,2024-01-04,7,2,Books,1,12.99\n4,2024-01-05,9,3,Toys,x,5")
    with open(os.path.join(src, "_hidden.csv"), "wb") as fh:
        fh.write(b"5,2024-01-06,7,2,Books,100,100\n")
    out = os.path.join(scratch, "reports")
    sales = J.run_retail_reports(spark, src, out)
    assert sorted((r.category, r.total_sales) for r in sales.collect()) == [("Books", 72), ("Toys", 5)]
    stored = sorted(r.value for r in spark.read.text(os.path.join(out, "category_count")).collect())
    assert stored == ["Books,2", "Toys,2"]
    plan = J.read_input_lines(spark, src, numbered=False)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_retail_job_stores_the_five_reports(spark, request, scratch, which):
    from kestrel.plans import retail as P

    tables = request.getfixturevalue(which)
    out = os.path.join(scratch, "retail")
    J.run_retail_reports(spark, table_path(tables, "txn_lines"), out, table=True)

    def stored(name):
        return sorted(r.value for r in spark.read.text(os.path.join(out, name)).collect())

    def lines(df):
        return sorted(r.line for r in df.select(delimited_line([F.col(c) for c in df.columns]).alias("line")).collect())

    assert stored("category_sales") == lines(P.category_sales(spark, tables))
    assert stored("top_category") == lines(P.top_category(spark, tables))
    assert stored("category_count") == lines(P.category_txn_count(spark, tables))
    assert stored("customers_ranked") == lines(P.customers_ranked(spark, tables))
    got = {r.value.rsplit(",", 1)[0]: r.value.rsplit(",", 1)[1] for r in spark.read.text(os.path.join(out, "avg_spending")).collect()}
    want = {"" if r.customer_id is None else str(r.customer_id): r.avg_spending for r in P.customer_avg_spending(spark, tables).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert (got[k] == "" and v is None) or abs(float(got[k]) - v) <= 1e-9 * max(1.0, abs(v))


@pytest.mark.parametrize("seek", [True, False], ids=["seek", "whole-file"])
def test_tails_read_only_the_last_bytes(spark, scratch, monkeypatch, seek):
    from kestrel.sources import files as FS
    from kestrel.sources.files import tails

    if not seek:
        monkeypatch.setattr(FS, "_opens", lambda uri: False)

    # Made-up files: a long one with multi-byte text and a space in its name,
    # a short one, an empty one and two hidden ones.
    root = os.path.join(scratch, "tree")
    os.makedirs(os.path.join(root, "sub dir"))
    long_body = ("é" * 1500 + "end\n").encode("utf-8")
    files = {"sub dir/a b.txt": long_body, "short.txt": b"hi\r\n", "empty.txt": b"", "_x.txt": b"no", ".y": b"no"}
    for rel, body in files.items():
        with open(os.path.join(root, rel), "wb") as fh:
            fh.write(body)
    df = tails(spark, root, 1024)
    got = {r.path: bytes(r.tail) for r in df.collect()}
    assert got == {"sub dir/a b.txt": long_body[-1024:], "short.txt": b"hi\r\n"}
    if seek:
        assert "content" not in df._jdf.queryExecution().executedPlan().toString()


def test_visible_lines_under_a_root_with_blanks_and_accents(spark, scratch):
    from kestrel.sources.files import visible_lines

    # Made-up files below a root whose name needs percent-encoding.
    root = os.path.join(scratch, "my dir é")
    os.makedirs(os.path.join(root, "sub"))
    os.makedirs(os.path.join(root, "_skip"))
    for rel, body in {"a b.txt": b"x y\n", "sub/c.txt": b"z\r\nw", "_skip/d.txt": b"no\n", "sub/.e": b"no\n"}.items():
        with open(os.path.join(root, rel), "wb") as fh:
            fh.write(body)
    got = sorted((r.path, r.line) for r in visible_lines(spark, root).collect())
    assert got == [("a b.txt", "x y"), ("sub/c.txt", "w"), ("sub/c.txt", "z\r")]
    from kestrel.sources.files import numbered_lines

    numbered = sorted((r.path, r.line_no, r.line) for r in numbered_lines(spark, root).collect())
    assert numbered == [("a b.txt", 1, "x y"), ("sub/c.txt", 1, "z"), ("sub/c.txt", 2, "w")]


@pytest.mark.parametrize("seek", [True, False], ids=["seek", "numbered"])
def test_heads_of_a_tree(spark, scratch, monkeypatch, seek):
    from kestrel.sources import files as FS

    if not seek:
        monkeypatch.setattr(FS, "_opens", lambda uri: False)
    # Made-up files: CR LF lines, a line longer than one read, no final LF,
    # fewer lines than asked for, an empty file and a hidden one.
    root = os.path.join(scratch, "tree")
    os.makedirs(os.path.join(root, "d"))
    long_line = "é" * 70000
    files = {
        "crlf.txt": b"a\r\nb\r\nc\r\nd\r\ne\r\nf\r\n",
        "d/long.txt": (long_line + "\n2\n3").encode("utf-8"),
        "open.txt": b"x\r",
        "empty.txt": b"",
        "_h.txt": b"no\n",
    }
    for rel, body in files.items():
        with open(os.path.join(root, rel), "wb") as fh:
            fh.write(body)
    got = sorted((r.path, r.line_no, r.line) for r in FS.heads(spark, root, 5).collect())
    assert got == sorted([
        ("crlf.txt", 1, "a"), ("crlf.txt", 2, "b"), ("crlf.txt", 3, "c"), ("crlf.txt", 4, "d"), ("crlf.txt", 5, "e"),
        ("d/long.txt", 1, long_line), ("d/long.txt", 2, "2"), ("d/long.txt", 3, "3"),
        ("open.txt", 1, "x\r"),
    ])


def test_streaming_assignment_appends_each_good_line_once(spark, sf001, scratch):
    from kestrel.plans import clustering as C
    from kestrel.streaming.assign import appended, start_assignment

    lines = spark.read.parquet(table_path(sf001, "point_lines"))
    src = os.path.join(scratch, "src")
    out, bad, ckpt = (os.path.join(scratch, n) for n in ("out", "bad", "ckpt"))
    first, second = lines.randomSplit([0.5, 0.5], seed=11)
    first.write.parquet(src)
    for q in start_assignment(spark, src, C.COMMA_SEEDS, out, bad, ckpt):
        q.awaitTermination()
    second.write.mode("append").parquet(src)
    for _ in range(2):
        for q in start_assignment(spark, src, C.COMMA_SEEDS, out, bad, ckpt):
            q.awaitTermination()
    got = [(r.file_path, r.line_no, r.cluster_id) for r in appended(spark, out).collect()]
    want = {(r.file_path, r.line_no, r.cluster_id) for r in C.nearest_centroid(spark, sf001).collect()}
    assert len(got) == len(set(got)) and set(got) == want
    n_bad = C.check_point_lines(spark, sf001).where("layout = 'comma'").count()
    assert appended(spark, bad).count() == n_bad


@pytest.mark.parametrize("seek", [True, False], ids=["seek", "numbered"])
def test_last_lines_of_a_tree(spark, scratch, monkeypatch, seek):
    from kestrel.sources import files as FS

    if not seek:
        monkeypatch.setattr(FS, "_opens", lambda uri: False)
    # Made-up files: CR LF lines, a last line without LF that keeps its CR,
    # a line longer than one read, a single blank line and a hidden file.
    root = os.path.join(scratch, "tree")
    os.makedirs(os.path.join(root, "d"))
    long_line = "é" * 70000
    files = {
        "crlf.txt": b"a\r\nb\r\nc\r\nd\r\ne\r\nf\r\ng\r\n",
        "d/long.txt": ("1\n" + long_line + "\nend\r").encode("utf-8"),
        "blank.txt": b"\n",
        "_h.txt": b"no\n",
    }
    for rel, body in files.items():
        with open(os.path.join(root, rel), "wb") as fh:
            fh.write(body)
    got = sorted((r.path, r.from_end, r.line) for r in FS.tail_lines(spark, root, 5).collect())
    assert got == sorted([
        ("crlf.txt", 5, "c"), ("crlf.txt", 4, "d"), ("crlf.txt", 3, "e"), ("crlf.txt", 2, "f"), ("crlf.txt", 1, "g"),
        ("d/long.txt", 3, "1"), ("d/long.txt", 2, long_line), ("d/long.txt", 1, "end\r"),
        ("blank.txt", 1, ""),
    ])


def test_folder_readers_keep_odd_file_names(spark, scratch):
    from kestrel.sources import files as FS

    # Made-up files whose names need care in URIs, globs and decoding.
    root = os.path.join(scratch, "names")
    names = ["a#b.txt", "c?d.txt", "e%20f.txt", "g h[1].txt", "ü+x.txt", "sub dir/k*l.txt"]
    for n in names:
        p = os.path.join(root, n)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "wb") as fh:
            fh.write(f"line of {n}\nsecond\n".encode())
    for reader in (FS.visible_lines, FS.numbered_lines, FS.heads, FS.tails, FS.tail_lines, FS.inventory):
        assert sorted({r.path for r in reader(spark, root).collect()}) == sorted(names), reader.__name__
    firsts = {r.path: r.line for r in FS.heads(spark, root, 1).collect()}
    assert firsts == {n: f"line of {n}" for n in names}


def test_kmeans_job_takes_its_own_seeds(spark, scratch):
    # Made-up points; the last line is bad.
    spark.createDataFrame([("1 1",), ("1 3",), ("9 9",), ("x",)], "line string").coalesce(1).write.text(f"{scratch}/in")
    assert J.main(["kmeans", "points_space", f"{scratch}/in", f"{scratch}/out", "--seeds", "0,0;5,50;10,10"]) == 0
    assert {r.value for r in spark.read.text(f"{scratch}/out").collect()} == {"0\t(1.0,2.0)", "2\t(9.0,9.0)"}
    with pytest.raises(ValueError, match="seeds of 2 numbers"):
        J.run_kmeans(spark, "points_space", f"{scratch}/in", f"{scratch}/none", seeds=[[1.0, 2.0, 3.0]])

"""Whole batch jobs: read an input location, compute, write an output folder.

Each job refuses an output folder that already exists.  Run from the shell::

    python -m kestrel.plans.jobs wordcount IN OUT
    python -m kestrel.plans.jobs kmeans points_comma IN OUT [--seeds "2,2;8,3"] [--strict] [--quarantine Q]
    python -m kestrel.plans.jobs retail IN OUT

``IN`` is a folder of text files, or a parquet line table (``--table``).
The exit status is 0 on success and 1 on failure.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.formatting import fixed2, plain_double
from kestrel.operators import kmeans as K
from kestrel.operators import retail as R
from kestrel.operators import wordcount as W
from kestrel.plans import clustering as C
from kestrel.plans.text import read_word_counts, store_word_counts
from kestrel.session import checkpoint_dir, new_work_path, path_exists
from kestrel.sources import points as PT
from kestrel.sources import scores as SC
from kestrel.sources.files import numbered_lines, visible_lines
from kestrel.sources.sinks import OutputExistsError, delimited_line, write_delimited, write_lines
from kestrel.sources.transactions import parse_transactions
from kestrel.tables import read_table


def _refuse_existing(spark: SparkSession, path: str) -> None:
    if path_exists(spark, path):
        raise OutputExistsError(f"output folder already exists: {path}")


def read_input_lines(
    spark: SparkSession, path: str, table: bool = False, layout: str | None = None, numbered: bool = True
) -> DataFrame:
    """Input lines as ``(file_path, line_no, line)``.

    A folder of text files is read with exact line numbers, or, when the job
    needs none (``numbered=False``), in a single scan with a null
    ``line_no``.  A parquet line table is read as it is, optionally keeping
    one ``layout``.
    """
    if table:
        df = spark.read.parquet(path)
        if layout is not None:
            df = df.where(F.col("layout") == layout)
        return df.select("file_path", "line_no", "line")
    if not numbered:
        return visible_lines(spark, path).select(
            F.col("path").alias("file_path"), F.lit(None).cast("bigint").alias("line_no"), "line"
        )
    return numbered_lines(spark, path).select(F.col("path").alias("file_path"), "line_no", "line")


# ---------------------------------------------------------------------------
# Word count


def run_word_count(spark: SparkSession, input_path: str, output_path: str, table: bool = False) -> DataFrame:
    """Count tokens of the input lines and store ``word<TAB>count`` lines in word order."""
    _refuse_existing(spark, output_path)
    counts = W.word_count(read_input_lines(spark, input_path, table, numbered=False))
    store_word_counts(counts, output_path)
    return read_word_counts(spark, output_path)


def word_count_job(spark: SparkSession, tables: str) -> DataFrame:
    """The word-count job over ``text_lines``, written to a fresh folder and read back."""
    from kestrel.tables import table_path

    return run_word_count(spark, table_path(tables, "text_lines"), new_work_path(spark, "wordcount"), table=True)


# ---------------------------------------------------------------------------
# Retail script


def run_retail_reports(spark: SparkSession, input_path: str, output_path: str, table: bool = False) -> DataFrame:
    """Load, keep valid rows, store category totals and the four other reports.

    Reports are stored as comma-delimited lines with no header or quoting
    (null prints empty) in sub-folders of ``output_path``:
    ``category_sales``, ``top_category``, ``avg_spending``,
    ``category_count`` and ``customers_ranked``.  One scan and one
    aggregation (grouping sets by category and by customer) yield every
    figure; that small result is checkpointed and the five reports are cut
    from it, so the input is read once and never cached.
    """
    _refuse_existing(spark, output_path)
    checkpoint_dir(spark)
    lines = read_input_lines(spark, input_path, table, numbered=False)
    valid = R.valid(parse_transactions(lines)).select("txn_id", "customer_id", "category", "quantity", "price")
    bases = R.reports_from_bases(R.report_bases(valid).checkpoint(eager=True))
    sales = bases["category_sales"]
    reports = {
        "category_sales": sales,
        "top_category": R.top_categories(sales, 1),
        "avg_spending": bases["customer_avg_spending"],
        "category_count": bases["category_txn_count"],
        "customers_ranked": R.customers_ranked(bases["customer_totals"]),
    }
    for name, df in reports.items():
        write_delimited(df, f"{output_path}/{name}")
    return sales


def retail_reports_job(spark: SparkSession, tables: str) -> DataFrame:
    """The retail report script over ``txn_lines``, stored in a fresh folder; returns the category totals."""
    from kestrel.tables import table_path

    return run_retail_reports(spark, table_path(tables, "txn_lines"), new_work_path(spark, "retail"), table=True)


def delimited_store(spark: SparkSession, tables: str) -> DataFrame:
    """Store category totals as ``category,total`` lines in a new folder; return the stored lines."""
    from kestrel.plans.retail import category_sales
    from kestrel.sources.sinks import read_lines

    out = new_work_path(spark, "category-sales")
    sales = category_sales(spark, tables)
    write_lines(sales.select(delimited_line([F.col("category"), F.col("total_sales")]).alias("line")), out)
    return read_lines(spark, out)


def dump_tuples(spark: SparkSession, tables: str) -> DataFrame:
    """Category totals printed as ``(category,total)`` tuples."""
    from kestrel.plans.retail import category_sales
    from kestrel.sources.sinks import tuple_line

    return category_sales(spark, tables).select(tuple_line([F.col("category"), F.col("total_sales")]).alias("line"))


# ---------------------------------------------------------------------------
# One-step k-means jobs


@dataclass(frozen=True)
class KMeansPreset:
    """Parser, seeds and printed layout of one k-means job."""

    layout: str
    judge: Callable[[DataFrame], DataFrame]
    coords: list[str]
    seeds: list[list[float]]
    id_col: str | None
    text: Callable[[list[Column], Column | None], Column]


def _text_comma(c: list[Column], members: Column | None) -> Column:
    return F.concat_ws(",", *[plain_double(x) for x in c])


def _text_space(c: list[Column], members: Column | None) -> Column:
    return F.concat(F.lit("("), F.concat_ws(",", *[plain_double(x) for x in c]), F.lit(")"))


def _text_students(c: list[Column], members: Column | None) -> Column:
    names = F.concat(F.array_join(members, " "), F.lit(" "))
    return F.concat(F.lit("Centroid=("), F.concat_ws(",", *[plain_double(x) for x in c]), F.lit(") Students="), names)


def _text_members(c: list[Column], members: Column | None) -> Column:
    return F.concat(
        F.lit("Centroid=("), F.concat_ws(",", *[fixed2(x) for x in c]), F.lit(") Members=["),
        F.array_join(members, ", "), F.lit("]"),
    )


PRESETS = {
    "points_comma": KMeansPreset("comma", PT.judge_comma_points, C.XY, C.COMMA_SEEDS, None, _text_comma),
    "points_space": KMeansPreset("space", PT.judge_space_points, C.XY, C.SPACE_SEEDS, None, _text_space),
    "scores_2d": KMeansPreset("ws2", SC.judge_ws2_scores, C.SCORE2, C.SCORES_2D_SEEDS, "student", _text_students),
    "scores_3d": KMeansPreset("csv3", SC.judge_csv3_scores, C.SCORE3, C.SCORES_3D_SEEDS, "id", _text_members),
}


class BadLineError(ValueError):
    """A strict run met a line it cannot parse."""


def kmeans_step_lines(preset: KMeansPreset, points: DataFrame) -> DataFrame:
    """One step with the printed line: ``cluster_id``, coordinates, ``n_points``, ``line``.

    Where the layout prints member lists, the centroids and the lists come
    from one aggregation over one scan.
    """
    members = None
    if preset.id_col:
        res = K.step_with_members(points, preset.coords, preset.seeds, preset.id_col)
        members = F.col("members")
    else:
        res = K.step(points, preset.coords, preset.seeds)
    text = preset.text([F.col(c) for c in preset.coords], members)
    line = F.concat(F.col("cluster_id").cast("string"), F.lit("\t"), text)
    return res.select("cluster_id", *preset.coords, "n_points", line.alias("line"))


def run_kmeans(
    spark: SparkSession,
    preset_name: str,
    input_path: str,
    output_path: str,
    strict: bool = False,
    quarantine_path: str | None = None,
    table: bool = False,
    seeds: list[list[float]] | None = None,
) -> DataFrame:
    """One assign-and-average step, written as ``cluster_id<TAB>text`` lines.

    Points join the nearest of ``seeds``, any number of vectors as long as
    the points, cluster 0 first; without them the preset's own seeds are used.
    Lines of a folder are numbered only where bad ones are to be reported.

    In strict mode the first bad line fails the job (raised inside the scan,
    so no extra pass is made); otherwise bad lines are left out and, with a
    ``quarantine_path``, written there with file, line number and reason.
    Returns the typed result: ``cluster_id``, coordinate means, ``n_points``.
    """
    preset = PRESETS[preset_name]
    if seeds is not None:
        if not seeds or any(len(s) != len(preset.coords) for s in seeds):
            raise ValueError(f"{preset_name} needs seeds of {len(preset.coords)} numbers each")
        preset = replace(preset, seeds=seeds)
    _refuse_existing(spark, output_path)
    checkpoint_dir(spark)
    lines = read_input_lines(spark, input_path, table, preset.layout if table else None, strict or quarantine_path is not None)
    judged = preset.judge(lines)
    if strict:
        fail = F.raise_error(F.concat(
            F.lit("bad line "), F.col("file_path"), F.lit(":"), F.col("line_no").cast("string"),
            F.lit(" ("), F.col("reason"), F.lit(")"),
        ))
        judged = judged.withColumn("reason", F.when(F.col("reason").isNotNull(), fail).otherwise(F.col("reason")))
    elif quarantine_path is not None:
        _refuse_existing(spark, quarantine_path)
        PT.bad(judged, "file_path", "line_no", "line", "reason").write.parquet(quarantine_path)
    cols = [preset.id_col] if preset.id_col else []
    points = PT.good(judged, *cols, *preset.coords)
    result = kmeans_step_lines(preset, points).checkpoint(eager=True)
    write_lines(result.orderBy("cluster_id").select("line"), output_path)
    return result.select("cluster_id", *preset.coords, "n_points")


def _kmeans_query(preset_name: str, table_name: str):
    def query(spark: SparkSession, tables: str) -> DataFrame:
        from kestrel.tables import table_path

        out = new_work_path(spark, f"kmeans-{preset_name}")
        quarantine = new_work_path(spark, f"quarantine-{preset_name}")
        return run_kmeans(spark, preset_name, table_path(tables, table_name), out, False, quarantine, table=True)

    query.__name__ = f"kmeans_{preset_name}"
    query.__doc__ = f"The one-step k-means job '{preset_name}' over ``{table_name}``, non-strict, bad lines quarantined."
    return query


def kmeans_own_seeds(spark: SparkSession, tables: str) -> DataFrame:
    """The blank-separated points clustered once from the seed set ``grid9_2d`` in place of the built-in seeds."""
    from kestrel.tables import table_path

    return run_kmeans(
        spark, "points_space", table_path(tables, "point_lines"), new_work_path(spark, "kmeans-own-seeds"),
        quarantine_path=new_work_path(spark, "quarantine-own-seeds"), table=True, seeds=C.seed_set(spark, tables, "grid9_2d"),
    )


kmeans_points_comma = _kmeans_query("points_comma", "point_lines")
kmeans_points_space = _kmeans_query("points_space", "point_lines")
kmeans_scores_2d = _kmeans_query("scores_2d", "score_lines")
kmeans_scores_3d = _kmeans_query("scores_3d", "score_lines")


def kmeans_printed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The printed lines of all four one-step jobs: ``job``, ``cluster_id``, ``line``.

    Centroids print as the JVM prints doubles ('3.0', '1.0E7'), or with two
    decimals for the 3-D sheets; member lists are sorted as text.
    """
    parts = []
    for name, preset in PRESETS.items():
        table = "point_lines" if preset.layout in ("comma", "space") else "score_lines"
        lines = read_table(spark, tables, table).where(F.col("layout") == preset.layout)
        cols = [preset.id_col] if preset.id_col else []
        points = PT.good(preset.judge(lines), *cols, *preset.coords)
        parts.append(kmeans_step_lines(preset, points).select(F.lit(name).alias("job"), "cluster_id", "line"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Command line


def parse_seeds(text: str) -> list[list[float]]:
    """Seeds written as ``x,y;x,y``."""
    return [[float(v) for v in seed.split(",")] for seed in text.split(";")]


def main(argv: list[str] | None = None) -> int:
    """Command line: run one job and return its exit status."""
    parser = argparse.ArgumentParser(prog="python -m kestrel.plans.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    wc = sub.add_parser("wordcount")
    km = sub.add_parser("kmeans")
    km.add_argument("preset", choices=sorted(PRESETS))
    km.add_argument("--strict", action="store_true")
    km.add_argument("--quarantine")
    km.add_argument("--seeds", type=parse_seeds, help="own seeds, such as '2,2;8,3'")
    rt = sub.add_parser("retail")
    for p in (wc, km, rt):
        p.add_argument("input")
        p.add_argument("output")
        p.add_argument("--table", action="store_true", help="input is a parquet line table")
    args = parser.parse_args(argv)
    from kestrel.session import get_session

    spark = get_session()
    try:
        if args.job == "wordcount":
            run_word_count(spark, args.input, args.output, args.table)
        elif args.job == "kmeans":
            run_kmeans(spark, args.preset, args.input, args.output, args.strict, args.quarantine, args.table, args.seeds)
        else:
            run_retail_reports(spark, args.input, args.output, args.table)
    except Exception as exc:  # the exit status reports any failure
        print(f"{args.job} failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())

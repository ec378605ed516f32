"""Jobs that keep their results for later use: segments, categories, numbers of groups and a search index.

Each takes an input location (a folder of text files, or a parquet line
table with ``table``) and an output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import kmeans as K
from kestrel.operators import retail as R
from kestrel.operators import wordcount as W
from kestrel.plans import clustering as C
from kestrel.plans.jobs import read_input_lines
from kestrel.session import new_work_path, path_exists
from kestrel.sources import points as PT
from kestrel.sources import scores as SC
from kestrel.sources.files import inventory, visible_lines
from kestrel.sources.sinks import OutputExistsError
from kestrel.sources.transactions import parse_transactions
from kestrel.tables import table_path


# Starting centres of low and high spenders: log10 of transactions, log10 of money spent.
SEGMENT_SEEDS = [[1.0, 3.0], [2.0, 5.0]]
SEGMENT_STEPS = 1000


def segment_customers(spark: SparkSession, input_path: str, output_path: str, table: bool = False) -> DataFrame:
    """Split customers into low (0) and high (1) spenders by how often and how much they buy.

    Writes ``customers`` (customer_id, txn_count, total_spent, segment) and
    ``segments`` (segment, final centre on both logarithms, customers) below a
    new output folder, and returns the customers.  Raises an error if the
    centres still move after ``SEGMENT_STEPS`` steps.
    """
    if path_exists(spark, output_path):
        raise OutputExistsError(f"output folder already exists: {output_path}")
    activity = new_work_path(spark, "customer-activity")
    R.customer_activity(R.valid(parse_transactions(read_input_lines(spark, input_path, table, numbered=False)))).write.parquet(activity)
    axes = ["log_count", "log_spent"]
    points = spark.read.parquet(activity).withColumns({
        "log_count": F.log10("txn_count"), "log_spent": F.log10(F.greatest("total_spent", F.lit(1)))})
    history = K.iterate(points, axes, SEGMENT_SEEDS, max_steps=SEGMENT_STEPS)
    last = history[-1]
    if last.moved > 1e-9:
        raise RuntimeError(f"segment centres still moved after {SEGMENT_STEPS} steps")
    # The last step assigned customers to the centres it started from.
    start = history[-2].centroids if len(history) > 1 else SEGMENT_SEEDS
    segmented = K.assign(points, axes, start).withColumnRenamed("cluster_id", "segment")
    segmented.select("customer_id", "txn_count", "total_spent", "segment").write.parquet(f"{output_path}/customers")
    centres = [(i, *centre, n) for i, (centre, n) in enumerate(zip(last.centroids, last.n_points))]
    spark.createDataFrame(centres, "segment int, log_count double, log_spent double, customers bigint").coalesce(1) \
        .write.parquet(f"{output_path}/segments")
    return spark.read.parquet(f"{output_path}/customers")


def customer_segments_job(spark: SparkSession, tables: str) -> DataFrame:
    """Low and high spenders among the customers of ``txn_lines``."""
    return segment_customers(spark, table_path(tables, "txn_lines"), new_work_path(spark, "segments"), table=True)


def clean_up_categories(spark: SparkSession, input_path: str, output_path: str, table: bool = False) -> DataFrame:
    """Bring different spellings of a category together, so that 'Books', 'books' and 'Books ' count as one.

    Writes ``spellings`` (spelling, category, txn_count) and ``sales``
    (category, category_sales) below a new output folder, and returns both as
    one row for each spelling.
    """
    if path_exists(spark, output_path):
        raise OutputExistsError(f"output folder already exists: {output_path}")
    work = new_work_path(spark, "category-spellings")
    R.category_spellings(R.valid(parse_transactions(read_input_lines(spark, input_path, table, numbered=False)))).write.parquet(work)
    found = spark.read.parquet(work)
    found.select("spelling", "category", "txn_count").write.parquet(f"{output_path}/spellings")
    found.select("category", "category_sales").distinct().write.parquet(f"{output_path}/sales")
    return found


def category_cleanup_job(spark: SparkSession, tables: str) -> DataFrame:
    """Spellings of the categories in ``txn_lines`` and the sales of each category."""
    return clean_up_categories(spark, table_path(tables, "txn_lines"), new_work_path(spark, "categories"), table=True)


def compare_group_counts(spark: SparkSession, input_path: str, output_path: str, table: bool = False) -> DataFrame:
    """Cluster students into one to ten groups and say how well each number of groups fits.

    Returns ``(k, clusters, sse)``: groups that have students, and the sum of
    squared distances to their centroids.  Writes the final ``groups`` (k,
    cluster_id, math, science, english, n_points) below a new output folder.
    """
    if path_exists(spark, output_path):
        raise OutputExistsError(f"output folder already exists: {output_path}")
    lines = read_input_lines(spark, input_path, table, layout="csv3" if table else None, numbered=False)
    points = PT.good(SC.judge_csv3_scores(lines), *C.SCORE3)
    fits = K.iterate_sets(points, C.SCORE3, {k: C.diagonal_seeds(k) for k in C.GROUP_COUNTS})
    groups = [(k, i, *centroid, n) for k, fit in fits.items() for i, (centroid, n) in enumerate(zip(fit.centroids, fit.n_points))]
    spark.createDataFrame(groups, "k int, cluster_id int, math double, science double, english double, n_points bigint") \
        .coalesce(1).write.parquet(f"{output_path}/groups")
    rows = [(k, sum(n > 0 for n in fit.n_points), sum(fit.sse)) for k, fit in sorted(fits.items())]
    return spark.createDataFrame(rows, "k int, clusters int, sse double")


def kmeans_choose_k_job(spark: SparkSession, tables: str) -> DataFrame:
    """How well one to ten groups fit the students of the three-score sheets."""
    return compare_group_counts(spark, table_path(tables, "score_lines"), new_work_path(spark, "group-counts"), table=True)


def build_search_index(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Index the visible files of a folder tree by word: ``(word, path, count, files, weight)``.

    ``files`` is the number of files that hold the word, and ``weight`` its
    count times the logarithm of all files over those, 0 for a word that
    every file has.  The index is stored in word order, so a filter on
    ``word`` reads only the parts of the files that can hold it.
    """
    if path_exists(spark, output_path):
        raise OutputExistsError(f"output folder already exists: {output_path}")
    total = inventory(spark, input_path).count()
    counts = W.word_count_per_key(visible_lines(spark, input_path), "path")
    holders = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    weight = F.col("count") * F.log(F.lit(float(total)) / F.col("files"))
    index = counts.join(holders, "word").select("word", "path", "count", "files", weight.alias("weight"))
    index.orderBy("word", "path").write.parquet(output_path)
    return spark.read.parquet(output_path)

"""The stored table of clean transactions, kept up to date load by load.

The table holds each transaction once, by its last copy, divided by month.
A load changes only what it touches: a lookup from transaction id to month,
divided into ranges of ids, says which months hold the transactions that came
in again, and only these months and the new ones are written anew.  All other
months stay as the files they are.

Every load writes below ``version=N`` in four folders and commits in one step
by writing the last of them:

``rejected``      lines that could not be used
``changes``       the transactions that the load added or replaced
``transactions``  the touched months, whole
``ids``           what the load adds to the touched ranges of the lookup
``state``         which versions hold each month and range now

Readers follow the newest finished state, so they never see half a load, and
a load that broke off leaves nothing behind that is read.  One load runs at a
time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import retail as R
from kestrel.plans.jobs import read_input_lines
from kestrel.session import new_work_path, versions
from kestrel.sources.transactions import TXN_FIELDS, parse_transactions
from kestrel.tables import table_path

# The month of transactions without a date.
NO_MONTH = "none"
# Ids are looked up in ranges of about a million, so new ids touch few ranges.
RANGE_BITS = 20
# A range of the lookup is written whole again once this many loads have added to it.
MOST_VERSIONS = 32

TABLE_SCHEMA = ("txn_id int, txn_date date, customer_id int, product_id int, category string, quantity int, price int, "
                "file_path string, line_no bigint")
# What a folder holds, and the column that divides it.
PARTS = {"transactions": (TABLE_SCHEMA, "month", "string"),
         "ids": ("txn_id int, old_month string, old_file string, old_line bigint", "id_range", "int")}

# The part, the month or range, and a version that holds rows of it: one for a month, several for a range.
State = set[tuple[str, str, int]]


def current_state(spark: SparkSession, output_path: str) -> State:
    """The versions that hold each month and each range of ids; empty before the first load."""
    finished = [n for n, done in versions(spark, f"{output_path}/state").items() if done]
    if not finished:
        return set()
    return {(r.part, r.value, r.version) for r in spark.read.parquet(f"{output_path}/state/version={max(finished)}").collect()}


def _read_part(spark: SparkSession, output_path: str, state: State, part: str, values: Iterable[str] | None = None) -> DataFrame:
    """The current rows of one part, for all or the given months or ranges."""
    schema, column, kind = PARTS[part]
    wanted = None if values is None else set(values)
    paths = [f"{output_path}/{part}/version={version}/{column}={value}" for held, value, version in sorted(state)
             if held == part and (wanted is None or value in wanted)]
    schema = f"{schema}, {column} {kind}"
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{output_path}/{part}").parquet(*paths).drop("version")


def _write_part(rows: DataFrame, output_path: str, part: str, version: int) -> list[str]:
    """Write touched months or ranges under a new version; returns those that hold rows now."""
    schema, column, kind = PARTS[part]
    path = f"{output_path}/{part}/version={version}"
    # Few files for each value, and several tasks for a large one.
    rows.hint("rebalance", F.col(column)).write.partitionBy(column).parquet(path)
    written = rows.sparkSession.read.schema(f"{schema}, {column} {kind}").parquet(path)
    return [str(r[0]) for r in written.select(column).distinct().collect()]


def _latest(ids: DataFrame) -> DataFrame:
    """One row for each id of the lookup: its last copy, which is the one in the table."""
    last = F.max(F.struct("old_file", "old_line", "old_month", "id_range")).alias("_last")
    return ids.groupBy("txn_id").agg(last).select("txn_id", "_last.*")


def read_clean_transactions(spark: SparkSession, output_path: str) -> DataFrame | None:
    """The stored transactions with their ``month``, as of the newest finished load; None before the first."""
    state = current_state(spark, output_path)
    if not state and not any(versions(spark, f"{output_path}/state").values()):
        return None
    return _read_part(spark, output_path, state, "transactions")


def merge_transactions(lines: DataFrame, output_path: str) -> int:
    """Load lines ``(file_path, line_no, line)`` into the table below ``output_path``; returns the load's version.

    A transaction replaces the stored one if its file path, then its line
    number, is greater, so lines can come again or in any order with the same
    result.  Lines without a positive id, other than blank and header lines,
    are set aside.
    """
    spark = lines.sparkSession
    version = max([n for part in (*PARTS, "rejected", "changes", "state") for n in versions(spark, f"{output_path}/{part}")] + [0]) + 1
    txns = parse_transactions(lines, keep=("file_path", "line_no", "line"))
    ignored = (F.trim(F.regexp_replace("line", r"\s", " ")) == "") | F.col("line").startswith(",".join(TXN_FIELDS))
    rejected = txns.where(~F.coalesce(F.col("txn_id") > 0, F.lit(False)) & ~ignored)
    rejected.select("file_path", "line_no", "line").write.parquet(f"{output_path}/rejected/version={version}")

    incoming = new_work_path(spark, "incoming")
    R.clean(R.valid(txns)).withColumns({
        "month": F.coalesce(F.date_format("txn_date", "yyyy-MM"), F.lit(NO_MONTH)), "id_range": F.shiftright("txn_id", RANGE_BITS),
    }).write.parquet(incoming)
    rows = spark.read.parquet(incoming)
    state = current_state(spark, output_path)
    # Months and ranges are few: a range is a million ids.
    ranges = {str(r[0]) for r in rows.select("id_range").distinct().collect()}
    known = _latest(_read_part(spark, output_path, state, "ids", ranges)).drop("id_range")
    later = F.struct("file_path", "line_no") > F.struct(F.col("old_file").alias("file_path"), F.col("old_line").alias("line_no"))
    changes_path = f"{output_path}/changes/version={version}"
    rows.join(known, "txn_id", "left").where(F.col("old_month").isNull() | later).write.parquet(changes_path)
    changes = spark.read.parquet(changes_path)

    months = {r[0] for r in changes.select(F.explode(F.array("month", "old_month"))).distinct().collect()} - {None}
    ranges = {str(r[0]) for r in changes.select("id_range").distinct().collect()}
    replaced = changes.select("txn_id")
    table = _read_part(spark, output_path, state, "transactions", months).join(replaced, "txn_id", "left_anti")
    # Most loads only add to the lookup, so that what is written grows with the load and not with the table.
    held = Counter(value for part, value, _ in state if part == "ids")
    crowded = {value for value in ranges if held[value] >= MOST_VERSIONS}
    ids = changes.select("txn_id", F.col("month").alias("old_month"), F.col("file_path").alias("old_file"), F.col("line_no").alias("old_line"), "id_range")
    if crowded:
        ids = _latest(ids.unionByName(_read_part(spark, output_path, state, "ids", crowded)))
    now = {(part, value, at) for part, value, at in state if value not in (months if part == "transactions" else crowded)}
    for part, rows in (("transactions", table.unionByName(changes.select(table.columns))), ("ids", ids)):
        now |= {(part, value, version) for value in _write_part(rows, output_path, part, version)}
    spark.createDataFrame(sorted(now), "part string, value string, version int").coalesce(1) \
        .write.parquet(f"{output_path}/state/version={version}")
    return version


def month_changes(spark: SparkSession, output_path: str, version: int) -> DataFrame:
    """``(month, added, removed, updated)`` for each month that a load changed; a null month has no date.

    A transaction that moved to another month is removed from the old one and
    added to the new one.
    """
    changes = spark.read.parquet(f"{output_path}/changes/version={version}")
    stayed = F.coalesce(F.col("month") == F.col("old_month"), F.lit(False))
    steps = F.array(
        F.struct(F.col("month"), F.when(stayed, "updated").otherwise("added").alias("step")),
        F.struct(F.when(~stayed, F.col("old_month")).alias("month"), F.lit("removed").alias("step")))
    count = lambda step: F.count_if(F.col("step") == step).alias(step)
    found = changes.select(F.inline(steps)).where("month is not null").groupBy("month").agg(*map(count, ("added", "removed", "updated")))
    return found.withColumn("month", F.nullif("month", F.lit(NO_MONTH)))


def load_transactions(spark: SparkSession, input_path: str, output_path: str, table: bool = False) -> DataFrame:
    """Load all transaction lines of the input in one go and return the table."""
    merge_transactions(read_input_lines(spark, input_path, table), output_path)
    return read_clean_transactions(spark, output_path).drop("month")


def update_transactions(spark: SparkSession, input_path: str, output_path: str, table: bool = False) -> DataFrame:
    """Load the input folder by folder, in the order of their names, and report what each load changed.

    Returns ``(folder, month, added, removed, updated)``; ``folder`` is the
    files' path up to its last '/'.
    """
    lines = read_input_lines(spark, input_path, table)
    folder = F.regexp_extract("file_path", r"\A(?s:.*/)?", 0)
    reports = []
    for name in sorted(r[0] for r in lines.select(folder).distinct().collect()):
        # The prefix lets the scan skip other folders' rows.
        version = merge_transactions(lines.where(F.col("file_path").startswith(name) & (folder == name)), output_path)
        reports.append(month_changes(spark, output_path, version).select(F.lit(name).alias("folder"), "*"))
    found = spark.createDataFrame([], "folder string, month string, added bigint, removed bigint, updated bigint")
    for report in reports:
        found = found.unionByName(report)
    return found


def retail_load_job(spark: SparkSession, tables: str) -> DataFrame:
    """The clean transaction table loaded from ``txn_lines`` into a fresh folder."""
    return load_transactions(spark, table_path(tables, "txn_lines"), new_work_path(spark, "transactions"), table=True)


def retail_update_job(spark: SparkSession, tables: str) -> DataFrame:
    """What each folder of ``txn_lines`` changes in the clean transaction table, loaded one after another."""
    return update_transactions(spark, table_path(tables, "txn_lines"), new_work_path(spark, "transactions"), table=True)

"""Creating, replacing, appending to and copying text datasets.

Each query writes the lines of ``text_lines`` into fresh folders under the
session's shared checkpoint folder and returns what a later read finds:
``(line, copies)``, one row per distinct stored line.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.paths import name
from kestrel.session import list_data_files, new_work_path
from kestrel.sources.sinks import copy_lines, data_folder, read_lines, write_lines
from kestrel.tables import read_table


def line_copies(lines: DataFrame) -> DataFrame:
    """``(line, copies)`` per distinct line."""
    return lines.groupBy("line").agg(F.count(F.lit(1)).alias("copies"))


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "text_lines")


def overwrite_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Fill a folder with earlier lines, overwrite it with all text lines, read it."""
    path = new_work_path(spark, "overwrite")
    src = _lines(spark, tables)
    stale = src.select(F.concat(F.lit(f"stale-{uuid.uuid4().hex}:"), F.col("line_no").cast("string")).alias("line"))
    write_lines(stale, path, "overwrite")
    write_lines(src.select("line"), path, "overwrite")
    return line_copies(read_lines(spark, path))


def append_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Write all text lines to a new folder, append them again, read it."""
    path = new_work_path(spark, "append")
    src = _lines(spark, tables).select("line")
    write_lines(src, path, "errorifexists")
    write_lines(src, path, "append")
    return line_copies(read_lines(spark, path))


def copy_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Store the text lines, copy the dataset to a folder of another name, read the copy."""
    src_path = new_work_path(spark, "source")
    dst_path = new_work_path(spark, "copy")
    write_lines(_lines(spark, tables).select("line"), src_path, "errorifexists")
    copy_lines(spark, src_path, dst_path)
    return line_copies(read_lines(spark, dst_path))


def write_append_read(spark: SparkSession, tables: str) -> DataFrame:
    """Create a dataset from the 'notes' files, read it, append the rest, list and read again."""
    path = new_work_path(spark, "notes")
    src = _lines(spark, tables)
    is_notes = name(F.col("file_path")).startswith("notes")
    write_lines(src.where(is_notes).select("line"), path, "overwrite")
    first_read = read_lines(spark, path).count()
    write_lines(src.where(~is_notes).select("line"), path, "append")
    files = list_data_files(spark, data_folder(spark, path))
    if first_read and not files:
        raise RuntimeError(f"no data files listed in {path}")
    return line_copies(read_lines(spark, path))


# DuckDB statement: every query above stores all text lines once (twice for
# appending), and reading drops one final CR.
_STORED = "regexp_replace(line, '\\r$', '')"
LINE_COPIES_SQL = f"SELECT {_STORED} AS line, COUNT(*) AS copies FROM text_lines GROUP BY 1"
APPEND_LINES_SQL = f"SELECT {_STORED} AS line, 2 * COUNT(*) AS copies FROM text_lines GROUP BY 1"

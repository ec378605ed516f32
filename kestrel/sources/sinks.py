"""Plain and delimited text datasets: writing lines and reading them back.

A text dataset is a folder of part files.  Writing never edits a file in
place: ``append`` adds new part files, and the default refuses a folder that
already exists.  Reading splits at LF only and removes one CR before it, so
CR LF files read as their lines.

A dataset that is to be replaced over time is written with ``overwrite`` from
the start.  It carries a mark and keeps each state as ``version=N`` inside the
folder; ``read_lines`` follows the newest finished one.  Any process can
replace such a dataset, readers see the old lines or the new ones and never a
mixture, and a folder without the mark is refused, as its files belong to
someone else.  Older versions are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import drop_final_cr
from kestrel.session import create_file, path_exists, versions


class OutputExistsError(RuntimeError):
    """The target folder of a write that must create it already exists."""


# The file that marks a folder as a dataset that may be replaced.
MARK = "_replaceable"


def data_folder(spark: SparkSession, path: str) -> str:
    """Where a dataset's part files lie now: in its newest finished version, if it has any."""
    finished = [n for n, done in versions(spark, path).items() if done] if path_exists(spark, f"{path}/{MARK}") else []
    return f"{path}/version={max(finished)}" if finished else path


def write_lines(df: DataFrame, path: str, mode: str = "errorifexists", line_col: str | None = None) -> None:
    """Write one line per row of a single string column.

    ``mode`` is ``errorifexists`` (refuse an existing folder), ``append``
    (add part files) or ``overwrite`` (create a replaceable dataset, or
    replace its lines).
    """
    spark, target = df.sparkSession, path
    exists = path_exists(spark, path)
    if mode in ("error", "errorifexists") and exists:
        raise OutputExistsError(f"output folder already exists: {path}")
    if mode == "append":
        target = data_folder(spark, path)
    if mode == "overwrite":
        if exists and not path_exists(spark, f"{path}/{MARK}"):
            raise OutputExistsError(f"refusing to replace a folder that was not written to be replaced: {path}")
        create_file(spark, f"{path}/{MARK}")
        target, mode = f"{path}/version={max(versions(spark, path), default=0) + 1}", "errorifexists"
    df.select(F.col(line_col or df.columns[0]).alias("value")).write.mode(mode).option("lineSep", "\n").text(target)


def read_lines(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Lines of the text files under ``path`` as column ``line``."""
    reader = spark.read.option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.text(data_folder(spark, path)).select(drop_final_cr(F.col("value")).alias("line"))


def key_value_line(key: Column, value: Column) -> Column:
    """``key<TAB>value``; a null key or value is left out with its tab, as text job output does."""
    return F.concat_ws("\t", key.cast("string"), value.cast("string"))


def read_key_values(spark: SparkSession, path: str) -> DataFrame:
    """Split each stored line at its first tab into ``key`` and ``value`` text."""
    lines = read_lines(spark, path)
    has_tab = F.instr(F.col("line"), "\t") > 0
    key = F.when(has_tab, F.substring_index(F.col("line"), "\t", 1)).otherwise(F.col("line"))
    value = F.when(has_tab, F.expr("substr(line, instr(line, '\t') + 1)"))
    return lines.select(key.alias("key"), value.alias("value"))


def delimited_line(cols: Sequence[Column], sep: str = ",") -> Column:
    """Fields joined by ``sep`` with no quoting; a null field prints empty.

    ``concat_ws`` alone would skip nulls and shift the later fields, so each
    field is coalesced to the empty string first.
    """
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def tuple_line(cols: Sequence[Column]) -> Column:
    """A relation row printed as a parenthesised tuple, such as ``(Books,60)``."""
    return F.concat(F.lit("("), delimited_line(cols), F.lit(")"))


def copy_lines(spark: SparkSession, src: str, dst: str) -> None:
    """Copy the lines of a text dataset into a new folder; the source is not touched."""
    write_lines(spark.read.option("lineSep", "\n").text(data_folder(spark, src)), dst, "errorifexists", "value")


def write_key_values(df: DataFrame, key: str, value: str, path: str, ordered: bool = True) -> None:
    """Store ``key<TAB>value`` lines in a new folder, in ascending key order if ``ordered``.

    Ordering is a range-partitioned sort, so part files follow one another
    in key order.
    """
    src = df.orderBy(key) if ordered else df
    write_lines(src.select(key_value_line(F.col(key), F.col(value)).alias("line")), path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Store every column as delimited lines: no header, no quoting, null as empty."""
    write_lines(df.select(delimited_line([F.col(c) for c in df.columns], sep).alias("line")), path, mode)

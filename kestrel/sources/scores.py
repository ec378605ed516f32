"""Student score sheets.

``ws2`` sheets hold ``name score1 score2`` separated by whitespace runs;
``csv3`` sheets hold ``id,math,science,english`` and start with a header.
A csv3 line that is empty or starts with ``ID`` once trimmed is skipped: it
is neither a point nor a bad line.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import WHITESPACE_CLASS, split_dropping_trailing_empty, trim_control
from kestrel.sources.points import _judge

# Prefix of csv3 lines skipped as headers; case-sensitive, so an id such as
# 'ID7' is skipped too, while a lower-case 'id,math,...' header is judged.
HEADER_PREFIX = "ID"


def is_skipped_line(line: Column, prefix: str = HEADER_PREFIX) -> Column:
    """True for a csv3 line that is empty or starts with ``prefix`` once trimmed.

    One match: after the leading characters up to U+0020, either the prefix
    or the end of the line follows.
    """
    return line.rlike(r"\A[\x00-\x20]*+(?:" + re.escape(prefix) + r"|\z)")


def skip_header_lines(lines: DataFrame, line_col: str = "line", prefix: str = HEADER_PREFIX) -> DataFrame:
    """Keep csv3 lines that are not skipped, replacing the line by its trimmed text."""
    return lines.where(~is_skipped_line(F.col(line_col), prefix)).withColumn(line_col, trim_control(F.col(line_col)))


def csv3_fields(line: Column) -> Column:
    """Fields of a csv3 line: trimmed, split at every comma, trailing empty fields dropped.

    Trimming and cutting the trailing commas are one replacement: the
    leading run of characters up to U+0020, and the trailing commas together
    with the characters up to U+0020 after them.
    """
    return F.split(F.regexp_replace(line, r"\A[\x00-\x20]++|,*+[\x00-\x20]*+\z", ""), ",", -1)


def judge_ws2_scores(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """All rows with ``student``, ``score1``, ``score2`` and ``reason``.

    A leading whitespace run yields an empty first field, so the name and
    scores shift and such a line is usually bad.
    """
    fields = split_dropping_trailing_empty(F.col(line_col), WHITESPACE_CLASS, runs=True)
    return _judge(lines, fields, ["student", "score1", "score2"], 1)


def judge_csv3_scores(lines: DataFrame, line_col: str = "line", prefix: str = HEADER_PREFIX) -> DataFrame:
    """Non-skipped rows with ``id``, ``math``, ``science``, ``english`` and ``reason``."""
    kept = lines.where(~is_skipped_line(F.col(line_col), prefix))
    return _judge(kept, csv3_fields(F.col(line_col)), ["id", "math", "science", "english"], 1)

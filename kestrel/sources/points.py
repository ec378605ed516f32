"""2-D point lines: comma-separated ('x,y') and blank-separated ('x y').

Each parser splits a ``line`` column into fields and judges it: a good line
gives typed ``x`` and ``y``; a bad line gets a reason, ``too_few_fields`` or
``not_a_number``.  ``judge_*`` returns every row with its verdict, so one
scan can feed both the points and the list of rejected lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.numbers import finite_double
from kestrel.functions.text import TOKEN_SEPARATORS, split_dropping_trailing_empty, tokens

TOO_FEW_FIELDS = "too_few_fields"
NOT_A_NUMBER = "not_a_number"


def _judge(lines: DataFrame, fields: Column, names: list[str], numeric_from: int) -> DataFrame:
    """``lines`` with typed fields and a reason column (null for a good line).

    The split and the typed values are two projections, so each field is
    split and parsed once per row: Catalyst does not merge a projection into
    one that uses a costly column of it several times.  The verdict comes
    out of a one-element ``inline``: a filter on its columns (keeping the
    good or the bad lines) stays above the generator, where a filter on a
    projected column would be pushed below it and parse every field again.
    """
    keep = [F.col(c) for c in lines.columns]
    split = lines.select(*keep, fields.alias("_fields"))
    values = []
    for i, name in enumerate(names):
        raw = F.get(F.col("_fields"), i)
        values.append(raw.alias(name) if i < numeric_from else finite_double(raw).alias(name))
    typed = split.select(*keep, F.size("_fields").alias("_n_fields"), *values)
    bad_number = F.lit(False)
    for name in names[numeric_from:]:
        bad_number = bad_number | F.col(name).isNull()
    reason = (
        F.when(F.col("_n_fields") < len(names), F.lit(TOO_FEW_FIELDS))
        .when(bad_number, F.lit(NOT_A_NUMBER))
    )
    verdict = F.struct(*[F.col(n) for n in names], reason.alias("reason"))
    return typed.select(*keep, F.inline(F.array(verdict)))


def comma_fields(line: Column) -> Column:
    """Fields of a comma line, trailing empty fields dropped."""
    return split_dropping_trailing_empty(line, ",")


def judge_comma_points(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """All rows with ``x``, ``y`` and ``reason``; input columns are kept."""
    return _judge(lines, comma_fields(F.col(line_col)), ["x", "y"], 0)


def judge_space_points(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """All rows with ``x``, ``y`` and ``reason``; input columns are kept."""
    return _judge(lines, tokens(F.col(line_col)), ["x", "y"], 0)


def good(judged: DataFrame, *cols: str) -> DataFrame:
    """Rows judged good, projected to ``cols``."""
    return judged.where(F.col("reason").isNull()).select(*cols)


def bad(judged: DataFrame, *cols: str) -> DataFrame:
    """Rows judged bad, projected to ``cols`` (``reason`` included if named)."""
    return judged.where(F.col("reason").isNotNull()).select(*cols)


__all__ = [
    "TOKEN_SEPARATORS", "judge_comma_points", "judge_space_points", "good", "bad",
    "TOO_FEW_FIELDS", "NOT_A_NUMBER", "comma_fields",
]

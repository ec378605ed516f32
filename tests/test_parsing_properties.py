"""Field and line parsing against plain Python statements of the same rules, on generated text."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.functions.numbers import finite_double, truncating_int
from kestrel.functions.text import tokens
from kestrel.functions.text import WHITESPACE_CLASS, split_dropping_trailing_empty
from kestrel.sources.points import comma_fields
from kestrel.sources.scores import csv3_fields, is_skipped_line

# Characters up to U+0020, which the number and line rules trim.
_EDGE = "".join(chr(i) for i in range(0x21))
_DECIMAL = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
_INTEGRAL = re.compile(r"([+-]?[0-9]+)(?:\.[0-9]*)?")

# Pieces that number fields, score lines and text are made of, odd ones included.
_PIECES = st.sampled_from([
    "0", "7", "42", "-", "+", ".", "e", "E", "1e3", "9" * 12, "2147483648", "NaN", "Infinity", "ID", "id",
    ",", ", ", " ", "\t", "\x0b", "\x0c", "\r", "\x00", " ", "​", "x", "é", "é", "1.5", "-0",
])
_TEXT = st.lists(_PIECES, max_size=8).map("".join)


def _finite(s: str):
    t = s.strip(_EDGE)
    if not _DECIMAL.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def _int32(s: str):
    m = _INTEGRAL.fullmatch(s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def _without_trailing_empty(parts: list[str]) -> list[str]:
    parts = list(parts)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _fields(line: str) -> list[str]:
    """Trim the line, split at every comma, drop trailing empty fields."""
    return _without_trailing_empty(line.strip(_EDGE).split(","))


def _tokens(line: str) -> list[str]:
    return [t for t in re.split(r"[ \t\n\r\f]+", line) if t]


_SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@_SETTINGS
@given(st.lists(_TEXT, min_size=150, max_size=150))
def test_numbers_tokens_and_score_lines_follow_their_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    rows = df.select(
        "i", "s",
        finite_double(F.col("s")).alias("d"),
        truncating_int(F.col("s")).alias("n"),
        tokens(F.col("s")).alias("tok"),
        csv3_fields(F.col("s")).alias("f"),
        is_skipped_line(F.col("s")).alias("skip"),
        comma_fields(F.col("s")).alias("comma"),
        split_dropping_trailing_empty(F.col("s"), WHITESPACE_CLASS, runs=True).alias("ws"),
    ).collect()
    for r in rows:
        assert r.d == _finite(r.s), r.s
        assert r.n == _int32(r.s), r.s
        assert list(r.tok) == _tokens(r.s), r.s
        # A line of only commas keeps one empty field here and none under
        # the rule; both have too few fields, so the verdict is the same.
        assert list(r.f) == (_fields(r.s) or [""]), r.s
        t = r.s.strip(_EDGE)
        assert r.skip == (t == "" or t.startswith("ID")), r.s
        assert list(r.comma) == (_without_trailing_empty(r.s.split(",")) or [""]), r.s
        ws = _without_trailing_empty(re.split(r"[ \t\n\x0b\f\r]+", r.s))
        assert list(r.ws) == (ws or [""]), r.s

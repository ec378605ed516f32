"""Path expressions for slash-separated absolute paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parent(path: Column) -> Column:
    """Parent directory of an absolute path; '/' for a top-level entry."""
    p = F.regexp_extract(path, r"\A(.*)/[^/]*\z", 1)
    return F.when(p == "", F.lit("/")).otherwise(p)


def name(path: Column) -> Column:
    """Last component of a path."""
    return F.regexp_extract(path, r"([^/]*)\z", 1)


def proper_ancestors(path: Column) -> Column:
    """Array of all proper ancestor directories, '/' included.

    '/a/b/c' gives ['/', '/a', '/a/b']; '/' itself has none.
    """
    parts = F.split(path, "/", -1)
    n = F.size(parts)
    prefixes = F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.array_join(F.slice(parts, 1, i), "/"),
    )
    with_root = F.transform(prefixes, lambda p: F.when(p == "", F.lit("/")).otherwise(p))
    return F.when((path == "/") | (n < 2), F.array().cast("array<string>")).otherwise(with_root)


def strip_trailing_slashes(path: Column) -> Column:
    """Remove trailing '/' characters, leaving '/' itself (and '//') as '/'."""
    s = F.regexp_replace(path, r"/+\z", "")
    return F.when((s == "") & path.startswith("/"), F.lit("/")).otherwise(s)


def under(path: Column, root: str) -> Column:
    """True for paths strictly below ``root`` ('/a' is not below '/ab')."""
    prefix = root.rstrip("/") + "/"
    return path.startswith(prefix) & (F.length(path) > len(prefix))

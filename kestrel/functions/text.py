"""Text expressions: tokenising, trimming and line clean-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators for word counting and blank-separated points: space, tab,
# LF, CR and form feed.  Vertical tab, no-break and zero-width spaces are not
# separators and stay inside tokens.
TOKEN_SEPARATORS = r"[ \t\n\r\f]+"

# Field separators for blank-separated score sheets: the classic whitespace
# class, which adds vertical tab to the token separators.
WHITESPACE_CLASS = r"[ \t\n\u000B\f\r]"

# Control characters and space (U+0000 to U+0020), removed at both ends of a
# field or line before it is judged.
_EDGE_CONTROL = r"\A[\x00-\x20]++|[\x00-\x20]++\z"


def tokens(line: Column) -> Column:
    """Array of tokens of a line: maximal runs of non-separator characters.

    Case, punctuation and Unicode form are kept; a blank line gives an empty
    array.  Splitting with a run pattern only leaves empty strings at the
    edges, and ``array_remove`` drops exactly those.
    """
    return F.array_remove(F.split(line, TOKEN_SEPARATORS, -1), "")


def trim_control(s: Column) -> Column:
    """Remove characters up to U+0020 from both ends (``trim`` keeps tabs)."""
    return F.regexp_replace(s, _EDGE_CONTROL, "")


def drop_final_cr(s: Column) -> Column:
    """Drop one carriage return at the very end, as left by CR LF files."""
    return F.regexp_replace(s, r"\r\z", "")


def split_dropping_trailing_empty(s: Column, sep_class: str, runs: bool = False) -> Column:
    """Split at every separator and drop trailing empty fields.

    ``sep_class`` is one character or character class.  With ``runs`` a run
    of separators splits once, so only a leading run gives an empty field.
    This is the classic ``String.split`` rule: ``'1,'`` has one field and
    ``',5'`` has two, the first one empty.  Trailing empty fields are exactly
    the trailing separators, so those are cut before splitting.
    """
    sep = sep_class + "+" if runs else sep_class
    return F.split(F.regexp_replace(s, sep_class + r"++\z", ""), sep, -1)

"""Strict text-to-number conversions, evaluated on the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An integer field of the retail sheets: optional sign, digits, optional point
# and fraction, with the signed whole part captured in group 1.  The
# fraction is dropped toward zero.
_INTEGRAL_WHOLE = r"\A([+-]?[0-9]+)(?:\.[0-9]*)?\z"

# A finite decimal (optional sign, digits with an optional point and
# fraction, or a point and fraction alone, optional exponent), captured in
# group 1, with any characters up to U+0020 around it, so that one regex
# pass both trims and checks a field.
_PADDED_DECIMAL = (
    r"\A[\x00-\x20]*+([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\x00-\x20]*+\z"
)


def finite_double(field: Column) -> Column:
    """Double value of a field, or null unless it is a finite decimal.

    Characters up to U+0020 around the field are ignored.  NaN, Infinity,
    empty text and anything else give null, as does an exponent so large that
    the value overflows.  The field is matched once; a field that does not
    match extracts as empty text, which casts to null.
    """
    d = F.regexp_extract(field, _PADDED_DECIMAL, 1).try_cast("double")
    return F.when(F.abs(d) < float("inf"), d)


def truncating_integer(field: Column, dtype: str | T.DataType = "int") -> Column:
    """Integer of a field (32-bit by default), or null.

    Accepts an optional sign, digits and an optional fraction, which is
    dropped toward zero ('12.99' gives 12, '-2.5' gives -2).  A value outside
    the type's range, an empty field and any other text give null.  One
    match both checks the field and captures its whole part; a field that
    does not match extracts as empty text, which casts to null.
    """
    return F.regexp_extract(field, _INTEGRAL_WHOLE, 1).try_cast(dtype)


def truncating_int(field: Column) -> Column:
    """32-bit integer of a field, or null (see ``truncating_integer``)."""
    return truncating_integer(field, "int")

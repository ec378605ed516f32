"""Delimited text loaded with a declared schema.

Fields are split at every separator with no quoting; later fields are
ignored and missing ones are null.  Each field converts by its declared
type and becomes null when it does not: text keeps its exact characters (an
empty field is null), integers accept a sign, digits and a fraction that is
dropped toward zero and must fit the type, and doubles must be finite
decimals.  Loading never fails on a bad field.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.numbers import finite_double, truncating_integer
from kestrel.functions.text import drop_final_cr


def _convert(field: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.when(field != "", field)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return truncating_integer(field, dtype)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return finite_double(field).cast(dtype)
    return field.try_cast(dtype)


def load_delimited(
    lines: DataFrame,
    schema: T.StructType | str,
    sep: str = ",",
    line_col: str = "line",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One typed row per input line, repeats kept; ``keep`` columns are carried in front.

    A final carriage return is dropped before splitting.
    """
    if isinstance(schema, str):
        schema = T.DataType.fromDDL(schema)
    parts = F.split(drop_final_cr(F.col(line_col)), re.escape(sep), -1)
    # The split leaves through a one-element ``inline``, so it runs once per
    # row however many fields are taken from it: a filter on a loaded field
    # (such as a positive id) stays above the generator instead of being
    # pushed down to split the line again.  ``get`` gives null past the last
    # field.
    raw = lines.select(*keep, F.inline(F.array(F.struct(parts.alias("_f")))))
    return raw.select(*keep, *[_convert(F.get(F.col("_f"), i), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])

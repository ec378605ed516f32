"""Retail transaction lines: the declared seven-column schema.

Lines are ``txn_id,date,customer_id,product_id,category,quantity,price`` with
no quoting.  Loading never fails: a field that does not convert becomes null,
so header and blank lines load as rows with a null ``txn_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.numbers import truncating_int
from kestrel.sources.delimited import load_delimited
from kestrel.functions.text import drop_final_cr

# Field names in file order.
TXN_FIELDS = ["txn_id", "date", "customer_id", "product_id", "category", "quantity", "price"]

# Fields loaded as 32-bit integers; the others are kept as text.
INT_FIELDS = ["txn_id", "customer_id", "product_id", "quantity", "price"]

TXN_SCHEMA = (
    "txn_id int, date string, customer_id int, product_id int, "
    "category string, quantity int, price int"
)


def parse_transactions(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("file_path", "line_no")) -> DataFrame:
    """One typed row per input line, repeats kept.

    ``keep`` columns (such as the file and line number) are carried in front.
    """
    return load_delimited(lines, TXN_SCHEMA, ",", line_col, keep)


def field_errors(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("file_path", "line_no")) -> DataFrame:
    """Integer fields whose non-empty text converted to null.

    One row per line and failing field: the ``keep`` columns, ``field`` and
    ``value``.  Empty and missing fields are not errors.
    """
    # Leaving through a one-element inline, each line is split once and not once for every field.
    once = F.array(F.struct(F.split(drop_final_cr(F.col(line_col)), ",", -1).alias("_parts")))
    fields = [F.get("_parts", i) for i in range(len(TXN_FIELDS))]
    checks = F.array(*[
        F.struct(F.lit(name).alias("field"), fields[i].alias("value"))
        for i, name in enumerate(TXN_FIELDS)
        if name in INT_FIELDS
    ])
    exploded = lines.select(*keep, F.inline(once)).select(*keep, F.inline(checks))
    return exploded.where((F.col("value") != "") & truncating_int(F.col("value")).isNull())

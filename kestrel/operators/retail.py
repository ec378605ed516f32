"""Retail reports over typed transactions (see ``sources.transactions``).

Valid rows have a positive ``txn_id``.  The line total is ``quantity *
price`` in 64-bit integers, so it never overflows; a null factor gives a
null total, which sums and means skip.  Categories group by their exact
text and a null key forms one group, as ``groupBy`` does.  Every report
aggregates map-side first, so a customer holding a large share of all rows
adds one partial row per task to the shuffle, not its rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kestrel.operators.collect import high_bits_bucket, sorted_lists
from kestrel.operators.ranking import with_group_position, with_position


def valid(txns: DataFrame) -> DataFrame:
    """Rows with ``txn_id > 0``; null, zero and negative ids (headers, blanks) go."""
    return txns.where(F.col("txn_id") > 0)


def line_total():
    """``quantity * price`` as bigint; exact for any two 32-bit factors."""
    return F.col("quantity").cast("bigint") * F.col("price").cast("bigint")


def total_of(line_totals: Column) -> Column:
    """Sum of the non-null line totals as bigint, null if there are none.

    Added up in decimals, so one huge group cannot stop a report; a sum that
    does not fit 64 bits is null.
    """
    return F.sum(line_totals.cast("decimal(20,0)")).try_cast("bigint")


def category_line_totals(valid_txns: DataFrame) -> DataFrame:
    """``(txn_id, category, total_sale)`` per valid row."""
    return valid_txns.select("txn_id", "category", line_total().alias("total_sale"))


def customer_line_totals(valid_txns: DataFrame) -> DataFrame:
    """``(customer_id, total)`` per valid row."""
    return valid_txns.select("customer_id", line_total().alias("total"))


def category_sales(valid_txns: DataFrame) -> DataFrame:
    """``(category, total_sales)``: sum of non-null totals, null if none."""
    return valid_txns.groupBy("category").agg(total_of(line_total()).alias("total_sales"))


def category_txn_count(valid_txns: DataFrame) -> DataFrame:
    """``(category, txn_count)``: valid rows per category, repeats counted."""
    return valid_txns.groupBy("category").agg(F.count(F.lit(1)).alias("txn_count"))


def customer_totals(valid_txns: DataFrame) -> DataFrame:
    """``(customer_id, total_spent)``."""
    return valid_txns.groupBy("customer_id").agg(total_of(line_total()).alias("total_spent"))


def customer_avg_spending(valid_txns: DataFrame) -> DataFrame:
    """``(customer_id, avg_spending)``: mean of non-null totals, null if none."""
    return valid_txns.groupBy("customer_id").agg(F.avg(line_total()).alias("avg_spending"))


def report_bases(valid_txns: DataFrame) -> DataFrame:
    """Per category and per customer, every figure the five reports need, from one aggregation.

    Grouping sets ``(category)`` and ``(customer_id)`` run as one scan and
    one shuffle: ``_by`` is 'category' or 'customer', the key columns are
    ``category`` and ``customer_id`` (the other one null), and ``_sum``
    (sum of non-null totals), ``_priced`` (rows with a total) and ``_rows``
    (all rows) are the partial-aggregated figures.
    """
    rows = valid_txns.select("category", "customer_id", line_total().alias("_total"))
    out = rows.groupingSets([["category"], ["customer_id"]], "category", "customer_id").agg(
        F.grouping_id().alias("_gid"),
        F.sum(F.col("_total").cast("decimal(20,0)")).alias("_sum"),
        F.count("_total").alias("_priced"),
        F.count(F.lit(1)).alias("_rows"),
    )
    by = F.when(F.col("_gid") == 1, F.lit("category")).otherwise(F.lit("customer"))
    return out.select(by.alias("_by"), "category", "customer_id", "_sum", "_priced", "_rows")


def reports_from_bases(bases: DataFrame) -> dict[str, DataFrame]:
    """The category sales, category counts, mean spending and customer totals held by ``report_bases``."""
    cat = bases.where(F.col("_by") == "category")
    cust = bases.where(F.col("_by") == "customer")
    mean = F.when(F.col("_priced") > 0, F.col("_sum").cast("double") / F.col("_priced"))
    return {
        "category_sales": cat.select("category", F.col("_sum").try_cast("bigint").alias("total_sales")),
        "category_txn_count": cat.select("category", F.col("_rows").alias("txn_count")),
        "customer_avg_spending": cust.select("customer_id", mean.alias("avg_spending")),
        "customer_totals": cust.select("customer_id", F.col("_sum").try_cast("bigint").alias("total_spent")),
    }


def customer_bags(valid_txns: DataFrame) -> DataFrame:
    """``(customer_id, n_rows, bag)`` with one ``(txn_id, total)`` per row.

    The bag is the result itself, so it is materialised; elements are sorted
    by txn_id then total, null totals first.  Pieces of each bag, split by
    ranges of txn_id, are sorted in parallel and concatenated in order, so a
    customer holding a large share of the rows is not sorted in one task.
    """
    element = F.struct(F.col("txn_id"), line_total().alias("total"))
    return sorted_lists(valid_txns, ["customer_id"], element, high_bits_bucket(F.col("txn_id")), "bag", "n_rows") \
        .select("customer_id", "n_rows", "bag")


def customer_bag_chunks(valid_txns: DataFrame, chunk_rows: int = 10_000) -> DataFrame:
    """``customer_bags`` cut into numbered chunks of at most ``chunk_rows`` elements.

    ``(customer_id, chunk, n_rows, bag)``: chunk 0 holds a customer's first
    ``chunk_rows`` elements in bag order (txn_id, then total with nulls
    first), chunk 1 the next ones, and so on; concatenating a customer's
    chunks in order gives its whole bag.  No row grows with a customer's
    share of the data, so a hot customer's bag neither lands in one task
    nor in one value.
    """
    if chunk_rows < 1:
        raise ValueError("chunk_rows must be at least 1")
    rows = valid_txns.select("customer_id", "txn_id", line_total().alias("total"))
    placed = with_group_position(
        rows, ["customer_id"], [F.col("txn_id").asc_nulls_first(), F.col("total").asc_nulls_first()], "_pos"
    )
    chunk = F.floor((F.col("_pos") - 1) / chunk_rows).cast("bigint")
    return placed.groupBy("customer_id", chunk.alias("chunk")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sort_array(F.collect_list(F.struct("txn_id", "total"))).alias("bag"),
    )


def categories_ranked(sales: DataFrame) -> DataFrame:
    """Category sales with ``rank`` by total descending (nulls last), then category."""
    order = [F.col("total_sales").desc_nulls_last(), F.col("category").asc_nulls_first()]
    return with_position(sales, order, "rank").withColumn("rank", F.col("rank").cast("int"))


def top_categories(sales: DataFrame, n: int = 1) -> DataFrame:
    """The first ``n`` categories of the ranking; one row on a tie for n=1."""
    order = [F.col("total_sales").desc_nulls_last(), F.col("category").asc_nulls_first()]
    return sales.orderBy(*order).limit(n)


def customers_ranked(totals: DataFrame) -> DataFrame:
    """Customer totals with ``rank`` by total descending (nulls last), then id."""
    order = [F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc_nulls_first()]
    return with_position(totals, order, "rank")


def resent(txns: DataFrame) -> DataFrame:
    """Transaction ids found in more than one source file.

    ``(txn_id, n_files, n_rows, first_file)``: re-sent transactions and
    re-delivered files are counted by every report each time they arrive;
    this shows where.  Needs ``file_path`` on the rows.
    """
    per_id = txns.groupBy("txn_id").agg(
        F.count_distinct("file_path").alias("n_files"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("file_path").alias("first_file"),
    )
    return per_id.where(F.col("n_files") > 1)


# An ISO date with a real month; other layouts give no month.
ISO_DATE = r"\A[0-9]{4}-(0[1-9]|1[0-2])-[0-9]{2}\z"


def monthly_category_sales(valid_txns: DataFrame) -> DataFrame:
    """``(month, category, total_sales, txn_count)``; month is 'yyyy-MM', null for other date layouts."""
    month = F.when(F.col("date").rlike(ISO_DATE), F.substring("date", 1, 7))
    return valid_txns.groupBy(month.alias("month"), "category").agg(
        total_of(line_total()).alias("total_sales"), F.count(F.lit(1)).alias("txn_count")
    )


def last_copies(valid_txns: DataFrame, columns: tuple[str, ...] = ("category", "quantity", "price")) -> DataFrame:
    """Each transaction once, as ``txn_id`` and the ``columns`` of its last copy.

    The last copy is the one with the greatest ``file_path``, then the
    greatest ``line_no``; its nulls are kept, not filled from earlier copies.
    """
    last = F.max_by(F.struct(*columns), F.struct("file_path", "line_no"))
    return valid_txns.groupBy("txn_id").agg(last.alias("_last")).select("txn_id", "_last.*")


def calendar_date(text: Column) -> Column:
    """A real date written 'yyyy-MM-dd', alone or before a 'T', or 'dd/MM/yyyy'; null for any other text."""
    day_first = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2))
    iso = F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(T|\z)"), F.substring(text, 1, 10))
    return F.when(text.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), day_first).otherwise(iso).try_cast("date")


CLEAN_COLUMNS = ("txn_date", "customer_id", "product_id", "category", "quantity", "price", "file_path", "line_no")


def clean(valid_txns: DataFrame) -> DataFrame:
    """Each transaction once with all fields of its last copy, the date as a date (see ``calendar_date``)."""
    return last_copies(valid_txns.withColumn("txn_date", calendar_date(F.col("date"))), CLEAN_COLUMNS)


def customer_cohorts(clean_txns: DataFrame) -> DataFrame:
    """``(cohort, months_since, customers)``: customers by month of first purchase, and how many buy in each later month.

    A customer's purchases shrink to their distinct months before they meet,
    so the busiest customer is as small as any other.
    """
    month = F.year("txn_date") * 12 + F.month("txn_date") - 1
    dated = clean_txns.where("customer_id is not null and txn_date is not null")
    active = dated.groupBy("customer_id").agg(F.collect_set(month).alias("_months"))
    since = active.select(F.array_min("_months").alias("_first"), F.explode("_months").alias("_month"))
    counts = since.groupBy("_first", (F.col("_month") - F.col("_first")).alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
    cohort = F.format_string("%04d-%02d", F.floor(F.col("_first") / 12), F.col("_first") % 12 + 1)
    return counts.select(cohort.alias("cohort"), "months_since", "customers")


def customer_activity(valid_txns: DataFrame) -> DataFrame:
    """``(customer_id, txn_count, total_spent)`` of every known customer; without any line total, 0 spent.

    A sum that does not fit 64 bits counts as the largest number that does.
    """
    total = F.coalesce(F.sum(line_total().cast("decimal(20,0)")), F.lit(0))
    held = F.greatest(F.least(total, F.lit(2**63 - 1)), F.lit(-(2**63 - 1)))
    return valid_txns.where("customer_id is not null").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txn_count"), held.cast("bigint").alias("total_spent"))


def top_products(valid_txns: DataFrame, n: int = 10) -> DataFrame:
    """``(category, rank, product_id, total_sales)``: the ``n`` best-selling products of each category.

    Ranked by sales (nulls last), then by lower ``product_id``; rows without
    a product are left out.  Each task passes on its own best ``n`` only, so
    a category with very many products is not sorted in one task.
    """
    sales = valid_txns.where("product_id is not null").groupBy("category", "product_id").agg(
        total_of(line_total()).alias("total_sales"))
    best_first = Window.partitionBy("category").orderBy(F.col("total_sales").desc_nulls_last(), "product_id")
    return sales.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= n).select(
        "category", "rank", "product_id", "total_sales")


def category_pairs(valid_txns: DataFrame) -> DataFrame:
    """``(category_a, category_b, customers, customers_a, customers_b)``: customers who buy from both and from each.

    Customers with the same set of categories are counted together before
    the sets are taken apart into pairs.
    """
    bought = valid_txns.where("customer_id is not null and category is not null")
    sets = bought.groupBy("customer_id").agg(F.array_sort(F.collect_set("category")).alias("_set")).groupBy("_set").agg(
        F.count(F.lit(1)).alias("_n"))
    # A category paired with itself counts its own customers.
    pairs = sets.select("_n", F.posexplode("_set").alias("_at", "category_a"), "_set").select(
        "_n", "category_a", F.explode(F.expr("slice(_set, _at + 1, size(_set))")).alias("category_b"))
    counts = pairs.groupBy("category_a", "category_b").agg(F.sum("_n").alias("customers"))
    each = counts.where("category_a = category_b")
    return (
        counts.where("category_a <> category_b")
        .join(each.select("category_a", F.col("customers").alias("customers_a")), "category_a")
        .join(each.select("category_b", F.col("customers").alias("customers_b")), "category_b")
        .select("category_a", "category_b", "customers", "customers_a", "customers_b")
    )


@F.pandas_udf(StringType())
def plain_spelling(texts: pd.Series) -> pd.Series:
    """A text in lower case and composed form, without blanks and control characters at its ends; null if nothing is left."""
    edge = "".join(map(chr, range(0x21)))
    return texts.map(lambda t: unicodedata.normalize("NFC", t.lower()).strip(edge) or None, na_action="ignore")


def category_spellings(valid_txns: DataFrame) -> DataFrame:
    """``(spelling, category, txn_count, category_sales)``: which category each spelling belongs to, and the category's sales.

    A category goes by its most frequent spelling.  Rows shrink to one for
    each spelling before spellings are compared, so Python sees few of them.
    """
    spellings = valid_txns.groupBy(F.col("category").alias("spelling")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum(line_total().cast("decimal(20,0)")).alias("_sales"))
    alike = Window.partitionBy("_plain")
    usual = F.min_by("spelling", F.struct(-F.col("txn_count"), F.col("spelling"))).over(alike)
    return spellings.withColumn("_plain", plain_spelling("spelling")).select(
        "spelling", F.when(F.col("_plain").isNotNull(), usual).alias("category"), "txn_count",
        F.sum("_sales").over(alike).try_cast("bigint").alias("category_sales"))

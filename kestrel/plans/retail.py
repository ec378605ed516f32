"""Retail reports over the transaction lines table ``txn_lines``.

Load with the declared seven-column schema, keep rows with a positive id,
and report sales per category, spending per customer and their rankings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import retail as R
from kestrel.sources.transactions import field_errors, parse_transactions
from kestrel.tables import read_table


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "txn_lines")


def scan_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """Every line loaded with the declared schema; bad fields are null."""
    return parse_transactions(_lines(spark, tables))


def valid_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """Loaded rows with a positive ``txn_id``."""
    return R.valid(scan_transactions(spark, tables))


def _valid(spark: SparkSession, tables: str) -> DataFrame:
    return valid_transactions(spark, tables).select("txn_id", "customer_id", "category", "quantity", "price")


def txn_line_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per valid row: ``(txn_id, category, total_sale)``."""
    return R.category_line_totals(_valid(spark, tables))


def customer_line_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per valid row: ``(customer_id, total)``."""
    return R.customer_line_totals(_valid(spark, tables))


def customer_bags(spark: SparkSession, tables: str) -> DataFrame:
    """One bag of (txn_id, total) per customer, sorted, with its row count."""
    return R.customer_bags(_valid(spark, tables))


# Most elements in one chunk of a customer's bag.
BAG_CHUNK_ROWS = 10_000


def customer_bag_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """Each customer's bag of (txn_id, total) in numbered chunks of at most ``BAG_CHUNK_ROWS``."""
    return R.customer_bag_chunks(_valid(spark, tables), BAG_CHUNK_ROWS)


def category_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Sum of line totals per category over valid rows."""
    return R.category_sales(_valid(spark, tables))


def customer_avg_spending(spark: SparkSession, tables: str) -> DataFrame:
    """Mean line total per customer over valid rows."""
    return R.customer_avg_spending(_valid(spark, tables))


def category_txn_count(spark: SparkSession, tables: str) -> DataFrame:
    """Valid rows per category."""
    return R.category_txn_count(_valid(spark, tables))


def customer_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Sum of line totals per customer over valid rows."""
    return R.customer_totals(_valid(spark, tables))


def categories_ranked(spark: SparkSession, tables: str) -> DataFrame:
    """Category sales with their 1-based rank, highest first."""
    return R.categories_ranked(category_sales(spark, tables))


def top_category(spark: SparkSession, tables: str) -> DataFrame:
    """The single best-selling category; one row even on a tie."""
    return R.top_categories(category_sales(spark, tables), 1)


def customers_ranked(spark: SparkSession, tables: str) -> DataFrame:
    """Customer totals with their 1-based rank, highest first, every customer included."""
    return R.customers_ranked(customer_totals(spark, tables))


def check_txn_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Integer fields whose text was set to null on load, with the text."""
    return field_errors(_lines(spark, tables))


def approx_distinct_customers(spark: SparkSession, tables: str) -> DataFrame:
    """HyperLogLog++ estimate (1% relative standard error) of distinct customers."""
    return _valid(spark, tables).agg(
        F.approx_count_distinct("customer_id", rsd=0.01).cast("double").alias("customers")
    )


def resent_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """Valid transaction ids that arrived in more than one file."""
    return R.resent(valid_transactions(spark, tables).select("file_path", "txn_id"))


def monthly_category_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Sales and row counts per transaction month and category."""
    valid = valid_transactions(spark, tables).select("date", "category", "quantity", "price")
    return R.monthly_category_sales(valid)


def category_sales_once(spark: SparkSession, tables: str) -> DataFrame:
    """Total sales per category, counting a re-sent or re-delivered transaction once, by its last copy."""
    return R.category_sales(R.last_copies(valid_transactions(spark, tables)))


def category_top_products(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best-selling products of every category."""
    return R.top_products(valid_transactions(spark, tables))


def category_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Shared customers for every pair of categories."""
    return R.category_pairs(_valid(spark, tables))


def customer_cohorts(spark: SparkSession, tables: str) -> DataFrame:
    """By month of first purchase, how many customers buy in each later month."""
    return R.customer_cohorts(R.clean(valid_transactions(spark, tables)))


# Quantiles asked of per-customer totals.
SPEND_QUANTILES = [0.5, 0.9, 0.99]


def customer_spend_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate quantiles of ``total_spent`` (rank error at most 1/10000)."""
    totals = customer_totals(spark, tables).where(F.col("total_spent").isNotNull())
    qs = F.array(*[F.lit(q) for q in SPEND_QUANTILES])
    est = totals.agg(F.percentile_approx("total_spent", qs, 10000).alias("v"))
    return est.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))))


# ---------------------------------------------------------------------------
# DuckDB statements for the same results, over the table ``txn_lines``.

def _int_sql(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+(\\.[0-9]*)?') "
        f"THEN TRY_CAST(regexp_extract({x}, '^[+-]?[0-9]+') AS INTEGER) END"
    )


def _text_sql(x: str) -> str:
    return f"CASE WHEN {x} <> '' THEN {x} END"


SCAN_TRANSACTIONS_SQL = f"""
WITH raw AS (
  SELECT file_path, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM txn_lines
)
SELECT file_path, line_no,
  {_int_sql('f[1]')} AS txn_id, {_text_sql('f[2]')} AS date,
  {_int_sql('f[3]')} AS customer_id, {_int_sql('f[4]')} AS product_id,
  {_text_sql('f[5]')} AS category, {_int_sql('f[6]')} AS quantity, {_int_sql('f[7]')} AS price
FROM raw
"""

_VALID_CTE = f"WITH scanned AS ({SCAN_TRANSACTIONS_SQL}), valid AS (SELECT * FROM scanned WHERE txn_id > 0)"
_TOTAL_SQL = "CAST(quantity AS BIGINT) * CAST(price AS BIGINT)"

VALID_TRANSACTIONS_SQL = f"{_VALID_CTE} SELECT * FROM valid"
TXN_LINE_TOTALS_SQL = f"{_VALID_CTE} SELECT txn_id, category, {_TOTAL_SQL} AS total_sale FROM valid"
CUSTOMER_LINE_TOTALS_SQL = f"{_VALID_CTE} SELECT customer_id, {_TOTAL_SQL} AS total FROM valid"
CATEGORY_SALES_SQL = (
    f"{_VALID_CTE} SELECT category, CAST(SUM({_TOTAL_SQL}) AS BIGINT) AS total_sales FROM valid GROUP BY category"
)
CATEGORY_TXN_COUNT_SQL = f"{_VALID_CTE} SELECT category, COUNT(*) AS txn_count FROM valid GROUP BY category"
CUSTOMER_TOTALS_SQL = (
    f"{_VALID_CTE} SELECT customer_id, CAST(SUM({_TOTAL_SQL}) AS BIGINT) AS total_spent FROM valid GROUP BY customer_id"
)
CUSTOMER_AVG_SPENDING_SQL = (
    f"{_VALID_CTE} SELECT customer_id, AVG({_TOTAL_SQL}) AS avg_spending FROM valid GROUP BY customer_id"
)
CATEGORIES_RANKED_SQL = f"""
WITH s AS ({CATEGORY_SALES_SQL})
SELECT category, total_sales,
  CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, category ASC NULLS FIRST) AS INTEGER) AS rank
FROM s
"""
TOP_CATEGORY_SQL = f"SELECT category, total_sales FROM ({CATEGORIES_RANKED_SQL}) WHERE rank = 1"
CUSTOMERS_RANKED_SQL = f"""
WITH s AS ({CUSTOMER_TOTALS_SQL})
SELECT customer_id, total_spent,
  row_number() OVER (ORDER BY total_spent DESC NULLS LAST, customer_id ASC NULLS FIRST) AS rank
FROM s
"""
CHECK_TXN_FIELDS_SQL = f"""
WITH raw AS (
  SELECT file_path, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM txn_lines
), cells AS (
  SELECT file_path, line_no, 'txn_id' AS field, f[1] AS value FROM raw
  UNION ALL SELECT file_path, line_no, 'customer_id', f[3] FROM raw
  UNION ALL SELECT file_path, line_no, 'product_id', f[4] FROM raw
  UNION ALL SELECT file_path, line_no, 'quantity', f[6] FROM raw
  UNION ALL SELECT file_path, line_no, 'price', f[7] FROM raw
)
SELECT file_path, line_no, field, value FROM cells
WHERE value <> '' AND ({_int_sql('value')}) IS NULL
"""
DELIMITED_STORE_SQL = f"""
SELECT COALESCE(category, '') || ',' || COALESCE(CAST(total_sales AS VARCHAR), '') AS line
FROM ({CATEGORY_SALES_SQL})
"""
DUMP_TUPLES_SQL = f"""
SELECT '(' || COALESCE(category, '') || ',' || COALESCE(CAST(total_sales AS VARCHAR), '') || ')' AS line
FROM ({CATEGORY_SALES_SQL})
"""
RESENT_TRANSACTIONS_SQL = f"""
{_VALID_CTE}
SELECT txn_id, COUNT(DISTINCT file_path) AS n_files, COUNT(*) AS n_rows, MIN(file_path) AS first_file
FROM valid GROUP BY txn_id HAVING COUNT(DISTINCT file_path) > 1
"""
MONTHLY_CATEGORY_SALES_SQL = f"""
{_VALID_CTE}
SELECT CASE WHEN regexp_full_match(date, '[0-9]{{4}}-(0[1-9]|1[0-2])-[0-9]{{2}}') THEN substr(date, 1, 7) END AS month,
  category, CAST(SUM({_TOTAL_SQL}) AS BIGINT) AS total_sales, COUNT(*) AS txn_count
FROM valid GROUP BY 1, 2
"""
CATEGORY_SALES_ONCE_SQL = f"""
{_VALID_CTE}, copies AS (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY file_path DESC NULLS LAST, line_no DESC NULLS LAST) AS back FROM valid
)
SELECT category, CAST(SUM({_TOTAL_SQL}) AS BIGINT) AS total_sales FROM copies WHERE back = 1 GROUP BY category
"""
CATEGORY_TOP_PRODUCTS_SQL = f"""
{_VALID_CTE}, sold AS (
  SELECT category, product_id, CAST(SUM({_TOTAL_SQL}) AS BIGINT) AS total_sales
  FROM valid WHERE product_id IS NOT NULL GROUP BY category, product_id
)
SELECT category,
  CAST(row_number() OVER (PARTITION BY category ORDER BY total_sales DESC NULLS LAST, product_id) AS INTEGER) AS rank,
  product_id, total_sales
FROM sold QUALIFY rank <= 10
"""
CATEGORY_PAIRS_SQL = f"""
{_VALID_CTE}, bought AS (
  SELECT DISTINCT customer_id, category FROM valid WHERE customer_id IS NOT NULL AND category IS NOT NULL
), each AS (SELECT category, COUNT(*) AS n FROM bought GROUP BY category)
SELECT a.category AS category_a, b.category AS category_b, COUNT(*) AS customers,
  ANY_VALUE(na.n) AS customers_a, ANY_VALUE(nb.n) AS customers_b
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.category < b.category
JOIN each na ON na.category = a.category JOIN each nb ON nb.category = b.category
GROUP BY a.category, b.category
"""
CLEAN_TRANSACTIONS_SQL = f"""
{_VALID_CTE}, last AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY file_path DESC, line_no DESC) = 1
)
SELECT txn_id,
  CASE WHEN regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T|$)') THEN TRY_CAST(date[:10] AS DATE)
       WHEN regexp_full_match(date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS txn_date,
  customer_id, product_id, category, quantity, price, file_path, line_no
FROM last
"""
CUSTOMER_COHORTS_SQL = f"""
WITH active AS (
  SELECT DISTINCT customer_id, date_trunc('month', txn_date) AS month FROM ({CLEAN_TRANSACTIONS_SQL})
  WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL
), since AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS first FROM active)
SELECT strftime(first, '%Y-%m') AS cohort, CAST(date_diff('month', first, month) AS INTEGER) AS months_since, COUNT(*) AS customers
FROM since GROUP BY 1, 2
"""
CATEGORY_CLEANUP_SQL = f"""
{_VALID_CTE}, spellings AS (
  SELECT category AS spelling, COUNT(*) AS txn_count, SUM({_TOTAL_SQL}) AS sales,
    NULLIF(regexp_replace(nfc_normalize(lower(category)), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '') AS plain
  FROM valid GROUP BY category
)
SELECT spelling, CASE WHEN plain IS NOT NULL THEN first(spelling) OVER (PARTITION BY plain ORDER BY txn_count DESC, spelling) END AS category,
  txn_count, CAST(SUM(sales) OVER (PARTITION BY plain) AS BIGINT) AS category_sales
FROM spellings
"""

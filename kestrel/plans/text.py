"""Word counting over the text lines table ``text_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import wordcount as W
from kestrel.session import new_work_path
from kestrel.sources.sinks import read_key_values, read_lines, write_key_values
from kestrel.tables import read_table


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "text_lines")


def tokens(spark: SparkSession, tables: str) -> DataFrame:
    """One row per token occurrence with its 1-based position in the line."""
    return W.tokens(_lines(spark, tables))


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each distinct token."""
    return W.word_count(_lines(spark, tables))


def word_count_sorted(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts with their position in ascending code-point order."""
    return W.sorted_positions(word_count(spark, tables))


def top_words(spark: SparkSession, tables: str) -> DataFrame:
    """The 100 most frequent tokens, ties by word."""
    return W.top_words(word_count(spark, tables), 100)


def word_count_totals(spark: SparkSession, tables: str) -> DataFrame:
    """One row: lines, blank lines, tokens and distinct tokens."""
    return W.totals(_lines(spark, tables))


def word_count_per_file(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts per source file."""
    return W.word_count_per_key(_lines(spark, tables), "file_path")


def approx_distinct_words(spark: SparkSession, tables: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct tokens, with the exact token count."""
    return W.approx_distinct(_lines(spark, tables))


def frequent_words_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens making up at least 0.1% of all occurrences, with their counts."""
    return W.frequent(_lines(spark, tables), 0.001)


def store_word_counts(counts: DataFrame, path: str) -> None:
    """Write ``word<TAB>count`` lines in ascending word order into a new folder."""
    write_key_values(counts, "word", "count", path, ordered=True)


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """A stored ``word<TAB>count`` output as typed ``(word, count)``."""
    kv = read_key_values(spark, path)
    return kv.select(F.col("key").alias("word"), F.col("value").cast("bigint").alias("count"))


def key_value_store(spark: SparkSession, tables: str) -> DataFrame:
    """Store word counts as key/value lines in a fresh folder; return the stored lines."""
    out = new_work_path(spark, "word-counts")
    store_word_counts(word_count(spark, tables), out)
    return read_lines(spark, out)


def read_job_output(spark: SparkSession, tables: str) -> DataFrame:
    """Store word counts, then read the stored output back as typed columns."""
    out = new_work_path(spark, "word-counts")
    store_word_counts(word_count(spark, tables), out)
    return read_word_counts(spark, out)


def word_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Which word follows which, how often, and how much more often than by chance."""
    return W.word_pairs(read_table(spark, tables, "text_lines"))


# ---------------------------------------------------------------------------
# DuckDB statements over ``text_lines``.

_TOKENS_CTE = r"""WITH t AS (
  SELECT file_path, line_no, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM text_lines
)"""

TOKENS_SQL = _TOKENS_CTE + """
SELECT file_path, line_no, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS word FROM t
"""
WORD_COUNT_SQL = _TOKENS_CTE + """
SELECT word, COUNT(*) AS count FROM (SELECT unnest(toks) AS word FROM t) GROUP BY word
"""
WORD_COUNT_SORTED_SQL = f"""
SELECT word, count, row_number() OVER (ORDER BY word) AS pos FROM ({WORD_COUNT_SQL})
"""
TOP_WORDS_SQL = f"""
SELECT word, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT word, count, row_number() OVER (ORDER BY count DESC, word ASC) AS rank FROM ({WORD_COUNT_SQL})
) WHERE rank <= 100
"""
WORD_COUNT_TOTALS_SQL = _TOKENS_CTE + f"""
SELECT COUNT(*) AS lines, COUNT(*) FILTER (WHERE len(toks) = 0) AS blank_lines,
  CAST(SUM(len(toks)) AS BIGINT) AS tokens, (SELECT COUNT(*) FROM ({WORD_COUNT_SQL})) AS distinct_words
FROM t
"""
WORD_COUNT_PER_FILE_SQL = _TOKENS_CTE + """
SELECT file_path, word, COUNT(*) AS count FROM (SELECT file_path, unnest(toks) AS word FROM t)
GROUP BY file_path, word
"""
FREQUENT_WORDS_SQL = f"""
WITH c AS ({WORD_COUNT_SQL})
SELECT word, count AS est_count FROM c WHERE count >= (SELECT SUM(count) FROM c) * 0.001
"""
KEY_VALUE_STORE_SQL = f"""
SELECT word || chr(9) || CAST(count AS VARCHAR) AS line FROM ({WORD_COUNT_SQL})
"""
WORD_PAIRS_SQL = _TOKENS_CTE + """, pairs AS (
  SELECT word, next_word, COUNT(*) AS count
  FROM (SELECT unnest(toks[1:len(toks) - 1]) AS word, unnest(toks[2:]) AS next_word FROM t WHERE len(toks) > 1) GROUP BY ALL
)
SELECT word, next_word, count, count * SUM(count) OVER ()
  / (SUM(count) OVER (PARTITION BY word) * CAST(SUM(count) OVER (PARTITION BY next_word) AS DOUBLE)) AS lift
FROM pairs
"""

"""Word counting over a ``line`` column.

A token is a maximal run of characters other than space, tab, LF, CR and
form feed, kept exactly (case, punctuation, Unicode form).  Counts aggregate
map-side first, so a frequent word adds one partial count per task to the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.text import tokens as token_array
from kestrel.operators.ranking import with_position
from kestrel.session import new_work_path


def tokens(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("file_path", "line_no")) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, ``pos`` (1-based) and ``word``."""
    exploded = lines.select(*keep, F.posexplode(token_array(F.col(line_col))).alias("_p", "word"))
    return exploded.select(*keep, (F.col("_p") + 1).cast("int").alias("pos"), "word")


def words(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One ``word`` row per token occurrence, with the ``keep`` columns."""
    return lines.select(*keep, F.explode(token_array(F.col(line_col))).alias("word"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(word, count)`` per distinct token."""
    return words(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_per_key(lines: DataFrame, key: str, line_col: str = "line") -> DataFrame:
    """``(key, word, count)``, for instance token counts per file."""
    return words(lines, line_col, (key,)).groupBy(key, "word").agg(F.count(F.lit(1)).alias("count"))


def sorted_positions(counts: DataFrame) -> DataFrame:
    """Word counts with ``pos``, the 1-based place in ascending code-point order."""
    return with_position(counts, [F.col("word").asc()], "pos")


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words, ties by word, with ``rank``.

    The limit is planned as a per-task top-n followed by one merge of at most
    ``n`` rows per task.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    # At most n rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select("word", "count", rank.cast("int").alias("rank"))


def totals(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row: ``lines``, ``blank_lines``, ``tokens``, ``distinct_words``.

    One pass: ``posexplode_outer`` gives one row per token, and one row with
    a null word for a blank line, so each line has exactly one row at
    position 0 or with no position.  A grouped count per word (the null
    group folded map-side like any frequent word) then sums to the four
    figures.
    """
    rows = lines.select(F.posexplode_outer(token_array(F.col(line_col))).alias("_p", "word"))
    per_word = rows.groupBy("word").agg(
        F.count("word").alias("n"),
        F.count(F.when(F.col("_p").isNull() | (F.col("_p") == 0), 1)).alias("lines"),
        F.count(F.when(F.col("_p").isNull(), 1)).alias("blank"),
    )
    word = F.col("word").isNotNull()
    return per_word.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("blank"), F.lit(0)).cast("bigint").alias("blank_lines"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tokens"),
        F.count(F.when(word, 1)).cast("bigint").alias("distinct_words"),
    )


def approx_distinct(lines: DataFrame, line_col: str = "line", rsd: float = 0.01) -> DataFrame:
    """One row: HyperLogLog++ estimate of distinct tokens and the exact token count."""
    return words(lines, line_col).agg(
        F.approx_count_distinct("word", rsd=rsd).cast("double").alias("distinct_words"),
        F.count(F.lit(1)).alias("tokens"),
    )


def frequent(lines: DataFrame, support: float = 0.001, line_col: str = "line") -> DataFrame:
    """Tokens making up at least ``support`` of all occurrences, with counts.

    The total comes from a scalar subquery over the lines (a scan with no
    shuffle); the counts are exact, so no qualifying token is missed and none
    below the bar is kept.
    """
    total = lines.select(F.sum(F.size(token_array(F.col(line_col)))).alias("n")).scalar()
    counts = word_count(lines, line_col)
    return counts.where(F.col("count") >= total * F.lit(support)).select(
        "word", F.col("count").alias("est_count")
    )


def word_pairs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(word, next_word, count, lift)`` for every two tokens that follow each other in a line.

    ``lift`` says how much more often than by chance: the pair's count times
    the number of all pairs, over the pairs with this word first times those
    with this next word second.  The pairs are counted in one pass over the
    lines and kept, since three sums are taken from the counts.
    """
    words = token_array(F.col(line_col))
    pairs = lines.select(words.alias("_words")).select(F.inline(F.arrays_zip(
        F.expr("slice(_words, 1, greatest(size(_words) - 1, 0))").alias("word"), F.expr("slice(_words, 2, size(_words))").alias("next_word"))))
    path = new_work_path(lines.sparkSession, "word-pairs")
    pairs.groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("count")).write.parquet(path)
    counts = lines.sparkSession.read.parquet(path)
    first = counts.groupBy("word").agg(F.sum("count").alias("_first"))
    second = counts.groupBy("next_word").agg(F.sum("count").alias("_second"))
    total = counts.agg(F.sum("count")).head()[0] or 0
    lift = F.col("count") * F.lit(float(total)) / (F.col("_first").cast("double") * F.col("_second"))
    return counts.join(first, "word").join(second, "next_word").select("word", "next_word", "count", lift.alias("lift"))

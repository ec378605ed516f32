"""Pack tokenised documents into training sequences as a cutting-stock problem.

Documents are cut into pieces of few different lengths.  How often each
length occurs is all that the solver needs: a linear program over packing
patterns, whose columns are generated by a knapsack dynamic program that
prices them with the program's dual values.  The rounded patterns are then
dealt out to the pieces by their rank within their length, as one join.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.operators.ranking import with_group_position
from kestrel.session import new_work_path

SEQUENCE_TOKENS = 2048
# Rests of documents are cut at a multiple of this length, which leaves few distinct lengths.
GRAIN = 64
END_ID = 1
CACHED_WORDS = 1_000_000

# A word of ASCII letters with closing punctuation: its parts can go to the
# tokenizer's model as they are, as normalising only lower-cases them.
PLAIN = re.compile(r"([A-Za-z]+)([.,!?;:]*)")


class WordTokens(dict):
    """Token ids of words as little-endian bytes; a word is tokenised when it is first looked up."""

    def __init__(self, tokenizer: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if m := PLAIN.fullmatch(word):
            found = [t.id for part in m.groups() if part for t in self.model.tokenize(part.lower())]
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = struct.pack(f"<{len(found)}I", *found)
        return ids

    def text(self, text: str | None) -> bytes:
        """Ids of a whole text; the tokenizer never joins characters across a blank or line end."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_tokens(tokenizer: str) -> WordTokens:
    """One table of words for all tasks that a Python worker runs."""
    return WordTokens(tokenizer)


def cut(tokens: int, sequence: int = SEQUENCE_TOKENS, grain: int = GRAIN) -> list[tuple[int, int]]:
    """Pieces (start, length) of a document: whole sequences, a multiple of the grain, and what is left."""
    whole, rest = divmod(tokens, sequence)
    pieces = [(i * sequence, sequence) for i in range(whole)]
    for length in (rest - rest % grain, rest % grain):
        if length:
            pieces.append((pieces[-1][0] + pieces[-1][1] if pieces else 0, length))
    return pieces


def tokenized_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                     sequence: int = SEQUENCE_TOKENS, grain: int = GRAIN) -> DataFrame:
    """One row per piece of each document: key, start, length, checksum of its ids, and the document's tokens."""
    kind = dict(docs.dtypes)[key]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_tokens(tokenizer)
        for batch in batches:
            rows, out = [], [[], [], [], []]
            for row, value in enumerate(batch.column(1)):
                ids = ids_of.text(value.as_py()) + END_ID.to_bytes(4, "little")
                for start, length in cut(len(ids) // 4, sequence, grain):
                    rows.append(row)
                    for held, x in zip(out, (start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), len(ids) // 4)):
                        held.append(x)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *[pa.array(x, pa.int64()) for x in out]],
                names=[key, "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(key, text).mapInArrow(work, f"`{key}` {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def padded(fill: int, sequence: int) -> int:
    """Length of a sequence of ``fill`` tokens in training: a power of two stays, others are padded in full."""
    return fill if fill & (fill - 1) == 0 else sequence


def _price(lengths: np.ndarray, worth: np.ndarray, sequence: int, costs: np.ndarray) -> tuple[float, np.ndarray]:
    """The pattern whose pieces are worth most beyond its cost, by dynamic programming over the exact fill."""
    best, last = np.full(sequence + 1, -np.inf), np.zeros(sequence + 1, np.int64)
    best[0] = 0.0
    order = np.argsort(lengths)
    sizes, values = lengths[order], worth[order]
    fits = np.searchsorted(sizes, np.arange(sequence + 1), side="right")
    for fill in range(1, sequence + 1):
        if fits[fill]:
            options = best[fill - sizes[:fits[fill]]] + values[:fits[fill]]
            last[fill] = at = int(options.argmax())
            best[fill] = options[at]
    gains = best - costs
    fill = int(gains[1:].argmax()) + 1
    gain, pattern = gains[fill], np.zeros(len(lengths), np.int64)
    while fill:
        pattern[order[last[fill]]] += 1
        fill -= sizes[last[fill]]
    return float(gain), pattern


def solve(demand: dict[int, int], sequence: int = SEQUENCE_TOKENS, most_columns: int = 2000) -> list[tuple[dict[int, int], int]]:
    """Patterns ({length: pieces}, sequences) that hold exactly the demanded pieces.

    Column generation ends when no pattern can lower the padded total, or at
    ``most_columns``; every step is a valid packing, so ending early costs
    padding only.  Patterns are rounded down and the few pieces left over are
    packed longest first.
    """
    demand = {n: count for n, count in demand.items() if count > 0}
    if not demand:
        return []
    lengths = np.array(sorted(demand), np.int64)
    wanted = np.array([demand[n] for n in lengths], np.float64)
    costs = np.array([padded(f, sequence) for f in range(sequence + 1)], np.float64)
    basis = np.diag(sequence // lengths).astype(np.float64)
    cost = costs[np.diag(basis).astype(np.int64) * lengths]
    for _ in range(most_columns):
        inverse = np.linalg.inv(basis)
        gain, pattern = _price(lengths, cost @ inverse, sequence, costs)
        if gain <= 1e-6 * sequence:
            break
        amounts, enters = inverse @ wanted, inverse @ pattern
        steps = np.where(enters > 1e-9, amounts / np.where(enters > 1e-9, enters, 1), np.inf)
        leaves = int(steps.argmin())
        basis[:, leaves], cost[leaves] = pattern, costs[pattern @ lengths]
    amounts = np.floor(np.maximum(np.linalg.solve(basis, wanted), 0) + 1e-6).astype(np.int64)
    left, patterns = wanted.astype(np.int64), []
    for amount, pattern in zip(amounts, basis.T.astype(np.int64)):
        amount = min([amount, *(left[pattern > 0] // pattern[pattern > 0])])
        if amount > 0:
            patterns.append(({int(n): int(c) for n, c in zip(lengths, pattern) if c}, int(amount)))
            left -= amount * pattern
    rest = [int(n) for n, c in zip(lengths[::-1], left[::-1]) for _ in range(c)]
    bins: list[list[int]] = []
    free: list[int] = []
    for n in rest:
        at = next((i for i, room in enumerate(free) if room >= n), None)
        if at is None:
            bins.append([])
            free.append(sequence)
            at = len(bins) - 1
        bins[at].append(n)
        free[at] -= n
    return patterns + [(dict(Counter(b)), 1) for b in bins]


def deal(patterns: list[tuple[dict[int, int], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, last rank, pieces a sequence, first sequence, offset)."""
    used: Counter = Counter()
    rows, sequence = [], 0
    for pattern, times in patterns:
        offset = 0
        for length in sorted(pattern, reverse=True):
            pieces = pattern[length]
            rows.append((length, used[length], used[length] + pieces * times - 1, pieces, sequence, offset))
            used[length] += pieces * times
            offset += pieces * length
        sequence += times
    return rows


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", sequence: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its place: the columns of ``tokenized_pieces``, sequence_id and offset.

    ``tokenizer`` is the content of a tokenizers JSON file.  Each document is
    its ids followed by the end id, so a null or empty text is one token;
    repeated rows and null keys are packed like any other row, and an empty
    table gives no rows.  Only the counts of the lengths, at most one per
    grain and multiple of the grain, reach the driver.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "pieces")
    tokenized_pieces(docs, tokenizer, key, text, sequence).write.parquet(path)
    pieces = spark.read.parquet(path)
    demand = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = spark.createDataFrame(
        deal(solve(demand, sequence)), "_length long, _first long, _last long, _pieces long, _sequence long, _offset long")
    ranked = with_group_position(pieces, ["length"], [F.col(key), F.col("start"), F.col("ids_crc32")], "_rank")
    at = F.col("_rank") - 1
    within = at - F.col("_first")
    # The table of places is bounded by the number of lengths, not by the data.
    return ranked.join(F.broadcast(places), (F.col("length") == F.col("_length")) & at.between(F.col("_first"), F.col("_last"))).select(
        *pieces.columns,
        (F.col("_sequence") + F.floor(within / F.col("_pieces"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + within % F.col("_pieces") * F.col("length")).cast("long").alias("offset"),
    )

"""Find benchmark passages in documents by latent semantic retrieval, also when they were reworded.

Benchmark passages are cut into pieces of at most 32 words, which become
TF-IDF vectors with document frequencies counted over the whole corpus.  A
randomised singular value decomposition, summed up over Spark partitions,
gives the latent space they span.  Every stretch of every document is
projected into it, and a piece is a candidate where the stretch points its way
(the cosine) and holds enough of it (the length along it).  A candidate's
passage counts if its words recur in order: most of them, or fewer together
with its answer.

A few words, or common ones only, recur by chance: a find counts if words as
rare as those found would hardly meet in any document of a corpus of this size.
So a passage of one word is never reported.  Texts of any length are searched
whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.columns import text_buffer, text_runs
from kestrel.llm.words import word_hashes

# A stretch is three blocks long and starts at each block, so it covers any piece whole.
BLOCK_WORDS = 16
STRETCH_BLOCKS = 3
STRETCH_WORDS = BLOCK_WORDS * STRETCH_BLOCKS
PIECE_WORDS = STRETCH_WORDS - BLOCK_WORDS
RANK = 512
LEAST_COSINE = 0.2
# How much of a piece's own length a stretch must show in the latent space, and
# the share of its words that must then be there.
LEAST_LENGTH = 0.35
LEAST_WORDS_HELD = 0.4
# Share of a benchmark passage's words that must recur in order, and the lower
# share that is enough if its answer recurs too.
LEAST_SHARE = 0.7
LEAST_SHARE_WITH_ANSWER = 0.5
# The words found must be so rare that at most this many documents would hold them all by chance.
BY_CHANCE = 0.01
# A benchmark without answers takes each passage's last words for one.
ANSWER_WORDS = 5
# Larger benchmarks are searched in parts of about this many words, so what goes to every task is bounded.
PART_WORDS = 64_000
TABLE_BITS = 20
# Text projected at a time, as the projections of its words are far larger.
RUN_BYTES = 1 << 17
CHECKED_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes of the benchmark's words, with a table from hash slots to places for quick misses."""

    words: np.ndarray

    def places(self, words: np.ndarray) -> np.ndarray:
        """Place of each word, -1 for words the benchmark does not have."""
        table = np.zeros(1 << TABLE_BITS, bool)
        table[self.words >> np.uint64(64 - TABLE_BITS)] = True
        out = np.full(len(words), -1, np.int64)
        likely = np.flatnonzero(table[words >> np.uint64(64 - TABLE_BITS)])
        at = np.minimum(np.searchsorted(self.words, words[likely]), len(self.words) - 1)
        hit = self.words[at] == words[likely]
        out[likely[hit]] = at[hit]
        return out


def document_frequencies(docs: DataFrame, vocabulary: Vocabulary, text: str) -> tuple[np.ndarray, int]:
    """In how many texts each word of the vocabulary occurs, and how many texts there are."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows = np.zeros(len(vocabulary.words) + 1, np.int64), 0
        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            for a, b in text_runs(offsets, 1 << 22):
                words, _, ends = word_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                place = vocabulary.places(words)
                row = np.repeat(np.arange(b - a), np.diff(ends))
                pairs = np.unique(row[place >= 0] * len(vocabulary.words) + place[place >= 0])
                counts[:-1] += np.bincount(pairs % len(vocabulary.words), minlength=len(vocabulary.words))
            rows += batch.num_rows
        counts[-1] = rows
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["place", "n"])

    counts = np.zeros(len(vocabulary.words) + 1, np.int64)
    for r in docs.select(text).mapInArrow(work, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        counts[r["place"]] = r["n"]
    return counts[:-1], int(counts[-1])


def pieces(ends: np.ndarray) -> list[tuple[int, int]]:
    """Where the pieces of passages start and end, from the passages' own ends: as equal as possible, and short enough."""
    found = []
    for start, end in zip(ends.tolist(), ends[1:].tolist()):
        cuts = np.linspace(start, end, -(-(end - start) // PIECE_WORDS) + 1).astype(int).tolist()
        found += zip(cuts, cuts[1:])
    return found


def latent_space(passages: DataFrame, vocabulary: Vocabulary, weights: np.ndarray, text: str, rank: int, rounds: int = 3) -> np.ndarray:
    """Leading right singular vectors (one row per word) of the unit TF-IDF vectors of the passages' pieces.

    Randomised subspace iteration: each round adds up, over all partitions,
    every piece's vector times its projection on the current subspace.
    """
    basis = np.random.default_rng(11).standard_normal((len(weights), min(rank, len(weights)) + 10)).astype(np.float32)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(basis.shape, np.float32)
        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            words, _, ends = word_hashes(data, offsets)
            place = vocabulary.places(words)
            for a, b in pieces(ends):
                at, times = np.unique(place[a:b], return_counts=True)
                vector = times * weights[at]
                if norm := np.linalg.norm(vector):
                    total[at] += np.outer(vector / norm, (vector / norm) @ basis[at]).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["total"])

    for _ in range(rounds):
        # One matrix of words by rank from each of a few partitions.
        parts = passages.select(text).coalesce(8).mapInArrow(work, "total binary").collect()
        total = sum(np.frombuffer(p["total"], np.float32).reshape(basis.shape).astype(np.float64) for p in parts)
        last, basis = basis, np.linalg.qr(total)[0].astype(np.float32)
    size, turn = np.linalg.eigh(last.T.astype(np.float64) @ total)
    return (last @ turn[:, np.argsort(-size)[:rank]]).astype(np.float32)


def common_in_order(passage: np.ndarray, words: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit per word of the passage."""
    bits: dict[int, int] = {}
    for i, w in enumerate(passage.tolist()):
        bits[w] = bits.get(w, 0) | 1 << i
    full = row = (1 << len(passage)) - 1
    for w in words.tolist():
        if m := bits.get(w, 0):
            row = (row + (row & m) | row & ~m) & full
    return len(passage) - row.bit_count()


def _has_answer(words: np.ndarray, answer: np.ndarray) -> bool:
    return len(answer) > 0 and common_in_order(answer, words) == len(answer)


@dataclass(frozen=True)
class LatentSearch:
    """Pieces of passages in the latent space, ready to be compared with stretches of text."""

    vocabulary: Vocabulary
    # The latent vector of each word, with a row of zeros for unknown words, and of each piece.
    words: np.ndarray
    pieces: np.ndarray
    # Words of each piece as places in the vocabulary.
    places: list[np.ndarray]

    def members(self) -> np.ndarray:
        """Which words each piece holds, with a last column for unknown words."""
        held = np.zeros((len(self.places), len(self.vocabulary.words) + 1), bool)
        for row, places in enumerate(self.places):
            held[row, places] = True
        return held

    def candidates(self, members: np.ndarray, words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """Stretches and the pieces they may hold: (row, first word, piece, cosine)."""
        counts = -(-np.diff(ends) // BLOCK_WORDS)
        row = np.repeat(np.arange(len(counts)), counts)
        if not len(row):
            return
        first = ends[row] + (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * BLOCK_WORDS
        places = self.vocabulary.places(words)
        padded = np.append(places, np.full(STRETCH_WORDS, -1))
        # Word by word over all blocks at once; the last row stands for unknown words.
        blocks = np.zeros((len(first) + STRETCH_BLOCKS - 1, self.words.shape[1]), np.float32)
        for step in range(BLOCK_WORDS):
            at = first + step
            blocks[:len(first)] += self.words[np.where(at < ends[row + 1], padded[at], -1)]
        sums = blocks[:len(first)].copy()
        for step in range(1, STRETCH_BLOCKS):
            same = np.append(row[step:] == row[:-step], np.zeros(min(step, len(row)), bool))[:len(row)]
            sums += blocks[step:step + len(first)] * same[:, None]
        along = sums @ self.pieces.T
        lengths = np.linalg.norm(self.pieces, axis=1)
        near, piece = np.nonzero((along > 0) & (along >= LEAST_LENGTH * lengths ** 2)
                                 & (along >= LEAST_COSINE * lengths * np.linalg.norm(sums, axis=1)[:, None]))
        needed = LEAST_WORDS_HELD * np.array([len(p) for p in self.places])
        for a in range(0, len(near), CHECKED_AT_ONCE):
            i, j = near[a:a + CHECKED_AT_ONCE], piece[a:a + CHECKED_AT_ONCE]
            at = first[i][:, None] + np.arange(STRETCH_WORDS)
            found = (members[j[:, None], padded[at]] & (at < ends[row[i] + 1][:, None])).sum(axis=1)
            for x in np.flatnonzero(found >= needed[j]):
                cosine = along[i[x], j[x]] / lengths[j[x]] / np.linalg.norm(sums[i[x]])
                yield int(row[i[x]]), int(first[i[x]]), int(j[x]), float(cosine)


def best_stretch(passage: np.ndarray, words: np.ndarray) -> tuple[float, np.ndarray]:
    """The largest share of a passage that recurs in order within half as many words more than it has, and those words."""
    size = len(passage) + len(passage) // 2
    best, where = 0.0, words[:0]
    # A longer stretch holds at least as much, so most candidates end here.
    if common_in_order(passage, words) >= LEAST_SHARE_WITH_ANSWER * len(passage):
        for start in range(0, max(1, len(words) - size + len(passage) // 4), max(1, len(passage) // 4)):
            share = common_in_order(passage, words[start:start + size]) / len(passage)
            if share > best:
                best, where = share, words[start:start + size]
    return best, where


def _search_part(docs: DataFrame, part: DataFrame, key: str, text: str, item: str, passage: str, answer: str | None) -> DataFrame:
    # Benchmarks and documents are compared without letter case, accented letters included.
    part = part.withColumns({c: F.lower(c) for c in (passage, answer) if c})
    docs = docs.select(key, F.lower(text).alias(text))
    rows = part.toArrow()
    data, offsets = text_buffer(rows[passage].combine_chunks())
    words, _, ends = word_hashes(data, offsets)
    items = [words[a:b] for a, b in zip(ends, ends[1:])]
    if answer:
        data, offsets = text_buffer(rows[answer].combine_chunks())
        held, _, stops = word_hashes(data, offsets)
        answers = [held[a:b] for a, b in zip(stops, stops[1:])]
    else:
        answers = [w[-ANSWER_WORDS:] for w in items]
    item_ids = np.array(rows[item].to_pylist(), np.int64)
    vocabulary = Vocabulary(np.unique(words))
    seen, total = document_frequencies(docs, vocabulary, text)
    weights = np.log((total + 1) / (seen + 1)).astype(np.float32) + np.float32(1e-3)
    rarity = np.add.reduceat(weights[np.searchsorted(vocabulary.words, words)], ends[:-1])
    least_rarity = np.log((total + 1) / BY_CHANCE)
    spans = pieces(ends)
    owner = np.searchsorted(ends, [a for a, _ in spans], side="right") - 1
    scaled = latent_space(part, vocabulary, weights, passage, min(RANK, len(spans))) * weights[:, None]
    places = [np.searchsorted(vocabulary.words, words[a:b]) for a, b in spans]
    search = LatentSearch(vocabulary, np.vstack([scaled, np.zeros((1, scaled.shape[1]), np.float32)]), np.stack([scaled[p].sum(axis=0) for p in places]), places)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = search.members()
        for batch in batches:
            found: dict[tuple[int, int], tuple] = {}
            data, offsets = text_buffer(batch.column(1))
            for a, b in text_runs(offsets, RUN_BYTES):
                near, _, stops = word_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                for row, first, piece, cosine in search.candidates(members, near, stops):
                    which = owner[piece]
                    passage = items[which]
                    start = first - (spans[piece][0] - ends[which]) - len(passage) // 4 - BLOCK_WORDS
                    stop = start + len(passage) + len(passage) // 2 + STRETCH_WORDS + BLOCK_WORDS
                    share, held = best_stretch(passage, near[max(start, stops[row]):min(stop, stops[row + 1])])
                    if share < LEAST_SHARE_WITH_ANSWER or share * rarity[which] <= least_rarity:
                        continue
                    if share < LEAST_SHARE and not _has_answer(held, answers[which]):
                        continue
                    at = (a + row, int(which))
                    if at not in found or found[at][0] < share:
                        found[at] = (share, cosine, int(first - stops[row]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([r for r, _ in found], pa.int64())), pa.array(item_ids[[w for _, w in found]], pa.int64()),
                 *[pa.array([f[i] for f in found.values()], kind) for i, kind in enumerate((pa.float64(), pa.float64(), pa.int64()))]],
                names=["id", "item_id", "share", "cosine", "word"])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(work, "id long, item_id long, share double, cosine double, word long")


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
               passage: str = "text", answer: str | None = None) -> DataFrame:
    """Benchmark passages found in documents: (id, item_id, share, cosine, word).

    ``share`` is the part of the passage's words that recurs in order and
    ``word`` where the best matching window starts.  Documents are only
    scanned, never shuffled.  Null or blank texts and passages match nothing,
    repeated rows are reported each time, repeated benchmark passages once
    for each id, and passages with a null id are left out.
    """
    columns = [item, passage, *([answer] if answer else [])]
    size = F.size(F.array_remove(F.split(passage, r"[\x20\x09-\x0D]+"), ""))
    wanted = benchmark.select(*columns).where(F.col(item).isNotNull() & F.col(passage).isNotNull() & (size > 0))
    parts = -(-(wanted.agg(F.sum(size)).head()[0] or 0) // PART_WORDS)
    out = docs.sparkSession.createDataFrame([], "id long, item_id long, share double, cosine double, word long")
    for part in range(parts):
        held = wanted.where(F.pmod(F.xxhash64(item), F.lit(parts)) == part)
        if held.head(1):
            out = out.union(_search_part(docs, held, key, text, item, passage, answer))
    return out

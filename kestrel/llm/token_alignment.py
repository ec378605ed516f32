"""How the tokens of two tokenizers line up over the same texts.

Both tokenizers spell out a text's bytes.  Wherever a token of each ends at
the same byte the text is cut, and the tokens between two cuts form a group:
the smallest stretch that both write in whole tokens.  Every token of one side
is linked with every token of the other side in its group, and a link counts
by how many documents of the corpus hold it.

Equal texts are brought together by their whole text, so each distinct text is
tokenised and aligned once; its links count once for each document that has
it, and its measures are joined back to those documents.  Texts are worked on
in blocks: a block counts its pairs of ids before the shuffle and asks for the
corpus-wide count of each pair once, however often it holds it.

A null or empty text, and one that a tokenizer does not give back byte for
byte, has no tokens: its numbers are zero and its digest is empty.  A very
long text is aligned whole, in a block of its own.  An empty table gives no
rows, and repeated rows are rows of their own.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm.columns import text_buffer, text_runs
from kestrel.session import new_work_path

BLOCK_BYTES = 1 << 20
# Words that are tokenised at a time, as what tokenizers return is much larger than the ids.
WORDS_AT_ONCE = 5_000

# Neither tokenizer joins characters across a single blank between two others,
# so a block's distinct words can be tokenised and aligned one by one.
WORD_BREAK = re.compile(r"(?<=[^ ]) (?=[^ ])")

# How byte-level vocabularies split text before they join bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_WORD = 1_000

MEASURES = ("n_a", "n_b", "n_groups", "n_links")
BLOCK_SCHEMA = ("block binary, texts array<binary>, digests array<string>, " + ", ".join(f"{m} array<long>" for m in MEASURES)
                + ", words binary, word_ends array<long>, pairs array<long>, documents array<long>, links binary, link_times binary, link_ends binary")
ID_BITS = 32
ID = (1 << ID_BITS) - 1


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, one range after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def pack(values: np.ndarray, kind: type) -> bytes:
    """Numbers in little space, as blocks are stored and shuffled."""
    return zstandard.compress(values.astype(kind).tobytes(), 1)


def unpack(value: pa.BinaryScalar, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(value.as_py()), kind)


class Side:
    """A tokenizer that encodes a blank and each word, and the bytes of its tokens."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes]) -> None:
        self.encode = encode
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def tokens(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words' tokens, and the word of each."""
        ids, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for first in range(0, len(words), WORDS_AT_ONCE):
            found = self.encode(words[first:first + WORDS_AT_ONCE])
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.int64, int(sizes[-1].sum())))
        return np.concatenate(ids), np.repeat(np.arange(len(words)), np.concatenate(sizes))

    def spells(self, ids: np.ndarray, word: np.ndarray, spelling: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Which words the tokens give back byte for byte."""
        same = np.bincount(word, self.sizes[ids], len(sizes)) == sizes
        ids = ids[same[word]]
        written = self.data[ranges(self.starts[ids], self.sizes[ids])]
        same[np.repeat(np.arange(len(sizes)), np.where(same, sizes, 0))[written != spelling[np.repeat(same, sizes)]]] = False
        return same


@lru_cache(maxsize=1)
def long_word_tokenizer(byte_level: str) -> Tokenizer:
    """The tokenizer as its own library runs it, which takes any run of letters or blanks."""
    found = Tokenizer.from_str(byte_level)
    found.encode_special_tokens = True
    return found


@lru_cache(maxsize=1)
def sides(byte_level: str, pieces: bytes) -> tuple[Side, Side]:
    """Both tokenizers, loaded once by each Python worker."""
    content, letters = json.loads(byte_level), byte_letters()
    special = {added["content"] for added in content["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in special}
    # Several times faster than the tokenizer's own library, but its patterns fail on very long runs of white space.
    fast = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    slow = lambda word: long_word_tokenizer(byte_level).encode(word, add_special_tokens=False).ids
    a_tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        a_tokens[i] = token
    b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
    b_tokens = [bytes([int(p[1:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                for i, p in enumerate(map(b.id_to_piece, range(b.get_piece_size())))]
    return (Side(lambda words: [fast(f" {w}") if len(w) < LONG_WORD else slow(f" {w}") for w in words], a_tokens),
            Side(lambda words: b.encode(words, num_threads=1), b_tokens))


@dataclass(frozen=True)
class Words:
    """Aligned words: whether both sides spell them, their measures and printed groups, and their linked pairs of ids."""

    spelt: np.ndarray
    measures: np.ndarray
    printed: list[bytes]
    pairs: np.ndarray
    times: np.ndarray
    link_ends: np.ndarray


def align_words(a: Side, b: Side, words: list[str]) -> Words:
    """Align each word, with the blank before it, on its own."""
    count = len(words)
    sizes = np.fromiter((len(w.encode()) + 1 for w in words), np.int64, count)
    spelling = np.frombuffer((" " + " ".join(words)).encode(), np.uint8)
    tokens = [side.tokens(words) for side in (a, b)]
    spelt = np.logical_and(*[side.spells(*of, spelling, sizes) for side, of in zip((a, b), tokens)])
    (a_ids, a_word), (b_ids, b_word) = [(ids[spelt[word]], word[spelt[word]]) for ids, word in tokens]
    a_ends, b_ends = np.cumsum(a.sizes[a_ids]), np.cumsum(b.sizes[b_ids])
    cuts = a_ends[np.isin(a_ends, b_ends, assume_unique=True)]
    a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
    word = a_word[np.searchsorted(a_ends, cuts)]
    links = np.bincount(a_group, minlength=len(cuts)) * np.bincount(b_group, minlength=len(cuts))
    measures = np.column_stack([np.bincount(of, minlength=count) for of in (a_word, b_word, word)]
                               + [np.bincount(word, links, count).astype(np.int64)])

    # Equal ids of a group count together, so a long run of one token makes few pairs.
    a_keys, a_times = np.unique(a_group << ID_BITS | a_ids, return_counts=True)
    b_keys, b_times = np.unique(b_group << ID_BITS | b_ids, return_counts=True)
    b_starts, group = np.searchsorted(b_keys >> ID_BITS, np.arange(len(cuts) + 1)), a_keys >> ID_BITS
    partners = b_starts[group + 1] - b_starts[group]
    other = ranges(b_starts[group], partners)
    link_ends = np.searchsorted(np.repeat(word[group], partners), np.arange(count + 1))
    return Words(spelt, measures, print_groups(a_ids, b_ids, a_group, b_group, np.searchsorted(word, np.arange(count + 1))),
                 np.repeat(a_keys & ID, partners) << ID_BITS | b_keys[other] & ID, np.repeat(a_times, partners) * b_times[other], link_ends)


@lru_cache(maxsize=2)
def decimals(bits: int) -> np.ndarray:
    """ASCII digits of all numbers with so many bits, one row each, with room for one more letter."""
    return np.arange(1 << bits).astype("S11").view(np.uint8).reshape(-1, 11)[:, :len(str(1 << bits)) + 1].copy()


def distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in ascending order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def print_groups(a_ids: np.ndarray, b_ids: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, word_ends: np.ndarray) -> list[bytes]:
    """Each word's groups as ``a,a|b,b;`` with decimal ids."""
    groups = np.concatenate([a_group, b_group])
    order = np.argsort(groups, kind="stable")
    ids, groups, of_b = np.concatenate([a_ids, b_ids])[order], groups[order], order >= len(a_ids)
    last = np.append(groups[1:] != groups[:-1], True)[:len(ids)]
    turns = np.append(of_b[1:] != of_b[:-1], True)[:len(ids)]
    letters = decimals(int(ids.max(initial=0)).bit_length())[ids]
    lengths = np.count_nonzero(letters, axis=1)
    letters[np.arange(len(ids)), lengths] = np.where(last, ord(";"), np.where(turns, ord("|"), ord(",")))
    printed = letters[letters != 0].tobytes()
    ends = np.concatenate([[0], np.cumsum(lengths + 1)])[np.searchsorted(groups, word_ends)].tolist()
    return [printed[start:end] for start, end in zip(ends, ends[1:])]


class Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        n = self[word] = len(self)
        return n


def align_block(a: Side, b: Side, texts: list[str], keys: list[bytes], copies: np.ndarray) -> dict[str, object]:
    """One row of the table of blocks: the texts' measures, their words, and the words' pairs of ids."""
    numbers = Numbers()
    words = [np.fromiter(map(numbers.__getitem__, WORD_BREAK.split(text)), np.int32) for text in texts]
    found = align_words(a, b, [*numbers])
    words = [w if found.spelt[w].all() else w[:0] for w in words]
    ends = np.cumsum([0, *map(len, words)])
    flat = np.concatenate(words)
    sums = np.vstack([np.zeros((1, len(MEASURES)), np.int64), np.cumsum(found.measures[flat], axis=0)])
    per_text = sums[ends[1:]] - sums[ends[:-1]]
    digests = [hashlib.sha256(b"".join([found.printed[i] for i in w.tolist()])[:-1]).hexdigest() if len(w) else "" for w in words]

    pairs, place = np.unique(found.pairs, return_inverse=True)
    # A document counts once for a pair, in however many of its words it stands.
    text, word = np.divmod(distinct(np.repeat(np.arange(len(texts)), np.diff(ends)) * len(numbers) + flat), len(numbers))
    lengths = np.diff(found.link_ends)[word]
    held = np.repeat(text, lengths) * len(pairs) + place[ranges(found.link_ends[word], lengths)]
    documents = np.zeros(len(pairs), np.int64)
    if len(held):
        text, pair = np.divmod(distinct(held), len(pairs))
        np.add.at(documents, pair, copies[text])
    return {
        "block": keys[0], "texts": keys, "digests": digests, **{m: per_text[:, i] for i, m in enumerate(MEASURES)},
        "words": pack(flat, np.int32), "word_ends": ends, "pairs": pairs, "documents": documents,
        # Places among the block's pairs and links, which are far fewer than 2**31.
        "links": pack(place, np.int32), "link_times": pack(found.times, np.int64), "link_ends": pack(found.link_ends, np.int32),
    }


def align(docs: DataFrame, byte_level: str, pieces: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, sizes of both sides and their groups, and how common its links are.

    ``byte_level`` is the content of a byte-level tokenizer's file, with ids in
    the order of its merges, and ``pieces`` that of a SentencePiece model that
    puts a blank first; both encode a blank and the text.  Ids of the first
    are side a, of the second side b.  ``n_best`` counts the links whose pair is in as many documents as
    any pair of its a id, ``count_sum`` adds up the documents of all links.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    texts = rows.where("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies")).select(
        "text", F.unhex(F.sha2("text", 256)).alias("digest"), "copies")

    def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = sides(byte_level, pieces)
        for batch in batches:
            _, offsets = text_buffer(batch.column(0))
            for first, last in text_runs(offsets, BLOCK_BYTES):
                part = batch.slice(first, last - first)
                row = align_block(a, b, part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2).to_numpy())
                yield pa.RecordBatch.from_pydict({name: pa.array([value]) for name, value in row.items()})

    path = new_work_path(spark, "token-alignment")
    texts.mapInArrow(blocks_of, BLOCK_SCHEMA).write.parquet(path)
    blocks = spark.read.parquet(path)
    held = blocks.select("block", F.explode(F.arrays_zip("pairs", "documents")).alias("of"))
    totals = held.groupBy(F.col("of.pairs").alias("pair")).agg(F.sum("of.documents").alias("total"))
    # The pairs of one a id are at most the ids of the other side.
    a_id = Window.partitionBy(F.shiftright("pair", 32))
    totals = totals.withColumn("best", F.col("total") == F.max("total").over(a_id))
    answers = held.select("block", F.col("of.pairs").alias("pair")).join(totals, "pair").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("pair", "total", "best"))).alias("found"))
    answers = answers.select("block", F.col("found.total").alias("totals"), F.col("found.best").alias("best"))

    def measures_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                value = lambda name: batch.column(name)[row]
                numbers = lambda name: value(name).values.to_numpy(zero_copy_only=False).astype(np.int64)
                links, link_ends, words = (unpack(value(name), np.int32) for name in ("links", "link_ends", "words"))
                times = unpack(value("link_times"), np.int64)
                ends, columns = numbers("word_ends"), []
                for known in ("best", "totals"):
                    counted = np.zeros(len(links), np.int64)
                    if len(links):
                        counted = numbers(known)[links] * times
                    of_word = np.diff(np.concatenate([[0], np.cumsum(counted)])[link_ends])
                    columns.append(pa.array(np.diff(np.concatenate([[0], np.cumsum(of_word[words])])[ends])))
                yield pa.RecordBatch.from_arrays(
                    [value("texts").values, *[value(m).values for m in MEASURES], *columns, value("digests").values],
                    names=["digest", *MEASURES, "n_best", "count_sum", "groups_sha256"])

    measured = blocks.drop("pairs", "documents").join(answers, "block", "left").mapInArrow(
        measures_of, "digest binary, " + ", ".join(f"{m} long" for m in (*MEASURES, "n_best", "count_sum")) + ", groups_sha256 string")
    found = rows.select("key", F.unhex(F.sha2("text", 256)).alias("digest")).join(measured, "digest", "left")
    return found.select(F.col("key").alias(key), *[F.coalesce(m, F.lit(0).cast("long")).alias(m) for m in (*MEASURES, "n_best", "count_sum")],
                        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))

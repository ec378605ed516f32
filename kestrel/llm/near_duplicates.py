"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

A document is the set of its word shingles; its signature holds the lowest 16
bits' worth of one minimum hash per position.  The signature is split into
chunks.  Two signatures that differ in no more places than the threshold have,
by the pigeonhole principle, a chunk that differs in at most one place, so
posting every chunk once per left-out place brings every such pair together.
Documents joined that way are then compared on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.columns import binary_array, text_buffer, text_runs
from kestrel.llm.groups import components, reached, stored, whole_groups
from kestrel.llm.words import mix, shingles, word_hashes

# 32 places in 8 chunks of 4 with one error allowed in each: all pairs that
# differ in at most 8 * 2 - 1 places meet.  Sets with a similarity of 0.8
# differ in 6.4 places on average and in more than 15 once in 10,000 cases.
PLACES = 32
CHUNK = 4
FARTHEST = PLACES // CHUNK * 2 - 1
# Sets apart the two halves of a set's digest.
SECOND_HALF = 0x5851F42D4C957F2D
_rng = np.random.default_rng(7)
FACTORS = _rng.integers(1, 2**63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Larger groups are compared block by block, each pair of blocks in its own task group.
MEMBERS_PER_BLOCK = 8_192
SHINGLES_PER_BLOCK = 4_000_000


def shingle_sets(batch: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    data, offsets = text_buffer(batch)
    for a, b in text_runs(offsets, 1 << 23):
        part = offsets[a:b + 1] - offsets[a]
        words, _, ends = word_hashes(data[offsets[a]:offsets[b]], part)
        for first, last in zip(ends, ends[1:]):
            yield np.unique(shingles(words[first:last], size))


def signature(held: np.ndarray) -> np.ndarray:
    """16 bits of the smallest hash of a set in each place."""
    lowest = np.empty(PLACES, np.uint64)
    for place, factor in enumerate(FACTORS):
        lowest[place] = (held * factor).min()
    return (mix(lowest) >> np.uint64(48)).astype(np.uint16)


def sketches(docs: DataFrame, size: int, key: str, text: str) -> DataFrame:
    """Per document its id, set size, a 128-bit digest of the set, and the signature (null for an empty set)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, signatures = [], [], []
            for held in shingle_sets(batch.column(1), size):
                counts.append(len(held))
                digests.append(np.array([mix(held).sum(), mix(held ^ np.uint64(SECOND_HALF)).sum()], np.uint64).tobytes() if len(held) else None)
                signatures.append(signature(held).tobytes() if len(held) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
                names=["id", "n", "digest", "signature"])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(work, "id long, n long, digest binary, signature binary")


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature the keys of all its chunks with one place left out."""
    keys = []
    for chunk in range(0, PLACES, CHUNK):
        for left_out in range(CHUNK):
            h = np.full(len(signatures), chunk * CHUNK + left_out + 1, np.uint64)
            for place in range(CHUNK):
                if place != left_out:
                    h = h * np.uint64(65599 * 2 + 1) ^ mix(signatures[:, chunk + place].astype(np.uint64) + np.uint64(place << 16))
            keys.append(mix(h).view(np.int64))
    return np.stack(keys, axis=1)


def _post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            held = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, PLACES)
            keys = chunk_keys(held)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel()), pa.array(np.repeat(batch.column(0).to_numpy(), keys.shape[1]))], names=["key", "id"])


def in_blocks(members: DataFrame, blocks: F.Column) -> DataFrame:
    """Rows of ``members`` once for each pair of blocks of their group they belong to, as columns x and y."""
    own = F.pmod(F.xxhash64("id"), blocks)
    return members.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).withColumns(
        {"x": F.least("_own", "_other"), "y": F.greatest("_own", "_other")}).drop("_own", "_other")


def _near_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect all members of a bucket whose signatures lie within the threshold."""
    for table, ends in whole_groups(batches, 3):
        ids = table.column(3).to_numpy()
        held = np.frombuffer(b"".join(table.column(4).to_pylist()), np.uint16).reshape(-1, PLACES)
        head = np.repeat(ends[:-1], np.diff(ends))
        near = (held != held[head]).sum(axis=1) <= FARTHEST
        root = head.copy()
        # Only groups with members far from the first one need a closer look.
        for group in np.unique(np.searchsorted(ends, np.flatnonzero(~near), side="right") - 1):
            a, b = ends[group], ends[group + 1]
            part = held[a:b]
            root[a:b] = a + reached(b - a, lambda i, others: (part[others] != part[i]).sum(axis=1) <= FARTHEST)
        link = root != np.arange(len(ids))
        yield pa.RecordBatch.from_arrays([pa.array(ids[link]), pa.array(ids[root[link]])], names=["a", "b"])


def set_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all rows whose sets have at least that percentage of their union in common."""
    sizes = np.array([len(s) for s in sets], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(flat.max() + 1, np.uint8)
    rows: dict = {"of": None}

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        # The shingles of rows not reached yet lie together; they are gathered anew once half are gone.
        if rows["of"] is None or len(others) * 2 < len(rows["of"]):
            rows["of"] = others
            rows["flat"] = np.concatenate([flat[starts[r]:starts[r + 1]] for r in others])
            rows["starts"] = np.concatenate([[0], np.cumsum(sizes[others])])[:-1]
        marked[flat[starts[i]:starts[i + 1]]] = 1
        common = np.add.reduceat(marked[rows["flat"]], rows["starts"], dtype=np.int64)
        marked[flat[starts[i]:starts[i + 1]]] = 0
        common = common[np.searchsorted(rows["of"], others)]
        return 100 * common >= percent * (sizes[i] + sizes[others] - common)

    root = reached(len(ids), linked)
    link = root != np.arange(len(ids))
    return ids[link], ids[root[link]]


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    Returns (id, n_shingles, component_id, kept) for every row: the number of
    distinct shingles of ``size`` words, the smallest id reachable over pairs
    with at least ``percent`` % of their joint shingles in common, and whether
    that is the row itself.  A text of fewer words is one shingle; a null,
    empty or blank text has none and is linked with nothing.  Documents with
    equal sets are compared once.  A row with a null id stands alone with a
    null component and is kept; rows that repeat an id get the same answer.
    """
    all_docs = stored(sketches(docs, size, key, text), "sketches")
    classes = stored(all_docs.where("id is not null and n > 0").groupBy("digest").agg(
        F.min("id").alias("id"), F.min("signature").alias("signature"), F.max("n").alias("n")), "classes")

    posted = classes.select("id", "signature").mapInArrow(_post, "key long, id long")
    buckets = posted.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    members = posted.join(buckets, "key").join(classes.select("id", "signature"), "id")
    blocks = F.ceil(F.col("members") / MEMBERS_PER_BLOCK)
    near = in_blocks(members, blocks).select("key", "x", "y", "id", "signature").repartition("key", "x", "y").sortWithinPartitions(
        "key", "x", "y", "id").mapInArrow(_near_signatures, "a long, b long")
    clusters = stored(components(near), "clusters")

    weights = clusters.join(classes.select("id", "n"), "id").groupBy("component").agg(F.ceil(F.sum("n") / SHINGLES_PER_BLOCK).alias("blocks"))
    wanted = clusters.join(weights, "component")
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("_text")).join(wanted, "id")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [s.tobytes() for s in shingle_sets(batch.column(3), size)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(held, pa.binary())], names=["component", "blocks", "id", "held"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, ends in whole_groups(batches, 3):
            ids = table.column(3).to_numpy()
            held = [np.frombuffer(s.as_py(), np.uint64) for s in table.column(4)]
            found = [set_links(ids[a:b], held[a:b], percent) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*found)], names=["a", "b"])

    links = in_blocks(texts.select("component", "blocks", "id", "_text").mapInArrow(
        sets, "component long, blocks long, id long, held binary"), F.col("blocks")).select("component", "x", "y", "id", "held").repartition(
        "component", "x", "y").sortWithinPartitions("component", "x", "y", "id").mapInArrow(compare, "a long, b long")
    found = components(links).withColumnRenamed("component", "least")

    joined = classes.join(found, "id", "left").select("digest", F.coalesce("least", "id").alias("least"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("least", "id"))
    return all_docs.join(joined, "digest", "left").select(
        "id", F.col("n").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))

"""The language of a text, by the nearest of several typical profiles of each language.

A text's profile is a vector of its letter pairs and triples, weighted by how
rare each is in the training texts and scaled to unit length.  The profiles of
a language's sample are clustered, so that chat, prose and lists of one
language can each have a centroid of their own.  A text takes the language of
the centroid at the smallest angle; if it is farther from it than nearly all
texts of the sample are, it is marked as unlike anything learnt.

Letters are those of Unicode, in lower case; everything else only separates
words.  A null text and one without letters are of no language (``und``), and
so is every text if there was nothing to learn from.  Texts are read whole,
however long.  Repeated rows are each labelled, and each counts in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
HASH_BITS = 14
SLOTS = 1 << HASH_BITS
# The profiles of a language are clustered from at most this many of its texts.
SAMPLE_ROWS = 500
CENTROIDS = 4
STEPS = 12
# A cluster with a smaller share of the sample is no typical profile but an odd or mislabelled text.
LEAST_SHARE = 0.05
# A text is unlike its language if it is farther from the centroid than all but this share of the sample.
OUTLIERS = 0.005


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it is no letter."""
    points = map(chr, range(0x110000))
    return np.fromiter((ord(c.lower()[0]) if c.isalpha() else 0 for c in points), np.uint32, 0x110000)


def ngram_counts(text: str | None) -> np.ndarray:
    """How often each slot's letter pairs and triples occur; word edges count as a letter."""
    found = letters()[np.frombuffer((text or "").encode("utf-32-le"), np.uint32)]
    found = np.concatenate([np.zeros(1, np.uint32), found, np.zeros(1, np.uint32)])
    found = found[np.concatenate([[True], (found[1:] != 0) | (found[:-1] != 0)])]
    if len(found) < 3:
        return np.zeros(SLOTS, np.int64)
    pairs = (found[:-1] * np.uint32(0x9E3779B1)) ^ found[1:]
    triples = (pairs[:-1] * np.uint32(0x85EBCA77)) ^ found[2:]
    keys = np.concatenate([pairs * np.uint32(0xC2B2AE3D), triples * np.uint32(0x27D4EB2F)])
    return np.bincount((keys ^ (keys >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - HASH_BITS), minlength=SLOTS)


def profile(counts: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots that occur and their weights, of unit length together."""
    used = np.flatnonzero(counts)
    weights = np.log1p(counts[used]) * rarity[used]
    return used, weights / max(np.sqrt((weights ** 2).sum()), 1e-12)


def cluster(profiles: np.ndarray, size: int = CENTROIDS, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit-length rows by angle, and for each the similarity that nearly all its rows reach.

    The first centroid is the row nearest to the mean, each further one the
    row farthest from those chosen.  Small clusters are left out at the end.
    """
    chosen = [int(np.argmax(profiles @ profiles.mean(axis=0)))]
    while len(chosen) < min(size, len(profiles)):
        chosen.append(int(np.argmin((profiles @ profiles[chosen].T).max(axis=1))))
    centroids = profiles[chosen]
    for _ in range(steps):
        nearest = np.argmax(profiles @ centroids.T, axis=1)
        sums = np.stack([profiles[nearest == i].sum(axis=0) if (nearest == i).any() else c for i, c in enumerate(centroids)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    members = np.bincount(np.argmax(profiles @ centroids.T, axis=1), minlength=len(centroids))
    centroids = centroids[members >= min(LEAST_SHARE * len(profiles), members.max())]
    return centroids, np.full(len(centroids), np.quantile((profiles @ centroids.T).max(axis=1), OUTLIERS))


@dataclass(frozen=True)
class Model:
    """Centroids (one column each), the language of each and the similarity that its texts reach."""

    languages: list[str]
    rarity: np.ndarray
    centroids: np.ndarray
    least: np.ndarray

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, similarity to its nearest centroid (0 to 1), and whether the text is like that language's."""
        used, weights = profile(ngram_counts(text), self.rarity)
        if not len(used) or not self.languages:
            return UNKNOWN, 0.0, False
        similar = weights @ self.centroids[used]
        best = int(np.argmax(similar))
        return self.languages[best], float(np.clip(similar[best], 0, 1)), bool(similar[best] >= self.least[best])


def _rarity(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of every slot, from all texts."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                held += ngram_counts(text.as_py()) > 0
                rows += 1
        slots = np.append(np.flatnonzero(held), -1)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(np.append(held[slots[:-1]], rows))], names=["slot", "texts"])

    # One row for each slot, however many texts there are.
    found = texts.mapInArrow(work, "slot long, texts long").groupBy("slot").agg(F.sum("texts").alias("texts")).toArrow()
    totals = dict(zip(found["slot"].to_pylist(), found["texts"].to_pylist()))
    rows = totals.pop(-1, 0)
    held = np.zeros(SLOTS)
    held[list(totals)] = list(totals.values())
    return np.log((1 + rows) / (1 + held)) + 0.1


def train(docs: DataFrame, use: Column, key: str = "doc_id", text: str = "text", label: str = "lang", rows: int = SAMPLE_ROWS) -> Model:
    """Learn from the rows for which ``use`` holds and whose text and label are not null.

    How rare n-grams are is counted over all of these rows.  Each language's
    centroids come from at most ``rows`` of them, chosen by a hash of the id.
    """
    known = docs.where(use & F.col(f"`{label}`").isNotNull() & F.col(f"`{text}`").isNotNull()).select(
        F.col(f"`{label}`").cast("string").alias("label"), F.col(f"`{text}`").alias("text"), F.xxhash64(F.col(f"`{key}`")).alias("order"))
    rarity = _rarity(known.select("text"))
    # A hash below the language's share leaves about twice the rows needed, so no task ranks a whole language.
    sizes = known.groupBy(F.col("label").alias("_label")).agg(F.count(F.lit(1)).alias("size"))
    # Languages are few: the model holds far more for each than its size.
    near = known.join(F.broadcast(sizes), F.col("label") == F.col("_label")).where(
        F.pmod("order", F.lit(1 << 32)) * F.col("size") < float(2 * rows + 20) * (1 << 32))
    ranked = near.withColumn("place", F.row_number().over(Window.partitionBy("label").orderBy("order", "text")))

    def work(keys: tuple, table: pa.Table) -> pa.Table:
        found = []
        for value in table.column("text"):
            used, weights = profile(ngram_counts(value.as_py()), rarity)
            if len(used):
                found.append(np.zeros(SLOTS, np.float32))
                found[-1][used] = weights
        centroids, least = cluster(np.stack(found)) if found else (np.zeros((0, SLOTS), np.float32), np.zeros(0))
        return pa.table({
            "label": pa.array([keys[0].as_py()] * len(least), pa.string()), "place": pa.array(range(len(least)), pa.int32()),
            "centroid": pa.array([c.astype(np.float32).tobytes() for c in centroids], pa.binary()), "least": pa.array(least, pa.float64())})

    learnt = ranked.where(F.col("place") <= rows).groupBy("label").applyInArrow(
        work, "label string, place int, centroid binary, least double").orderBy("label", "place").toArrow()
    centroids = [np.frombuffer(c, np.float32) for c in learnt["centroid"].to_pylist()]
    return Model(learnt["label"].to_pylist(), rarity, np.column_stack(centroids) if centroids else np.zeros((SLOTS, 0), np.float32),
                 np.array(learnt["least"].to_pylist()))


def identify(docs: DataFrame, model: Model, text: str = "text", name: str = "language") -> DataFrame:
    """Add the language of every row's text, its similarity and whether the text is like that language's.

    The columns are ``name``, ``name_score`` and ``name_known``; columns
    already called so, in any letter case, are replaced.  Rows are labelled
    where they are read, with no shuffle.
    """
    added = [T.StructField(name, T.StringType()), T.StructField(f"{name}_score", T.DoubleType()), T.StructField(f"{name}_known", T.BooleanType())]
    kept = [f for f in docs.schema.fields if f.name.lower() not in {a.name.lower() for a in added} or f.name == text]
    at = [f.name for f in kept].index(text)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.identify(value.as_py()) for value in batch.column(at)]
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *[a.name for a in added]])

    return docs.select(*[F.col(f"`{f.name}`") for f in kept]).mapInArrow(work, T.StructType([*kept, *added]))

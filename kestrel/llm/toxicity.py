"""Toxicity scores from a linear classifier over character n-grams.

An n-gram's presence in a text counts with its naive Bayes log-count ratio
(how much likelier it is in toxic text), times a weight that a regularised
logistic regression learns on those scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.columns import text_buffer

ORDERS = (4, 5)
HASH_BITS = 20
# The classifier is fitted on at most this many labelled documents.
SAMPLE_ROWS = 5_000
# An n-gram counts from this many documents of the sample on.
LEAST_DOCUMENTS = 3
SMOOTHING = 1.0
PENALTY = 30.0
STEPS = 60
LEARNING_RATE = 0.1

LOWER = np.arange(256, dtype=np.uint32)
LOWER[ord("A"):ord("Z") + 1] += 32


def ngram_slots(text: np.ndarray) -> np.ndarray:
    """Hash slots of all n-grams of a text's UTF-8 bytes, A-Z lower-cased, with repeats."""
    letters, found = LOWER[text], [np.zeros(0, np.uint32)]
    for n in ORDERS:
        if len(letters) >= n:
            h = np.full(len(letters) - n + 1, n * 0x01000193, np.uint32)
            for j in range(n):
                h = (h ^ letters[j:len(letters) - n + 1 + j]) * np.uint32(0x01000193)
            h ^= h >> np.uint32(15)
            found.append((h * np.uint32(0x85EBCA6B)) >> np.uint32(32 - HASH_BITS))
    return np.concatenate(found)


@dataclass(frozen=True)
class Model:
    """Weight of each n-gram slot and the intercept, in log-odds."""

    weights: np.ndarray
    intercept: float

    def log_odds(self, text: np.ndarray) -> float:
        slots = ngram_slots(text)
        return float(self.weights[np.unique(slots[self.weights[slots] != 0])].sum()) + self.intercept


def fit(texts: list[np.ndarray], toxic: np.ndarray) -> Model:
    """Fit the classifier on texts in UTF-8 and their 0/1 labels.

    A text is hashed once to count its n-grams and once more to keep those
    that count, since the texts are much smaller than their n-grams.  With labels of one kind only, or none, every text gets about that kind's
    share: there is nothing to tell texts apart by.
    """
    size, toxic = 1 << HASH_BITS, toxic.astype(np.float64)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1) if len(toxic) else 1e-6
    intercept = float(np.log(share / (1 - share)))
    if not 0 < toxic.sum() < len(toxic):
        return Model(np.zeros(size, np.float32), intercept)
    bad, all_rows = np.zeros(size), np.zeros(size)
    for text, is_toxic in zip(texts, toxic):
        slots = np.unique(ngram_slots(text))
        all_rows[slots] += 1
        bad[slots] += is_toxic
    ratio = np.log((bad + SMOOTHING) / (toxic.sum() + 2 * SMOOTHING))
    ratio -= np.log((all_rows - bad + SMOOTHING) / (len(toxic) - toxic.sum() + 2 * SMOOTHING))
    ratio[all_rows < LEAST_DOCUMENTS] = 0
    used = np.flatnonzero(ratio)
    known, rank = ratio != 0, np.zeros(size, np.int32)
    rank[used] = np.arange(len(used))
    ratio = ratio[used]
    # Runs of texts with about a million n-grams keep each step's memory small.
    runs, held, rows = [], [], []
    for row, text in enumerate(texts):
        slots = np.unique(ngram_slots(text))
        held.append(rank[slots[known[slots]]])
        rows.append(row)
        if sum(map(len, held)) >= 1 << 20 or row == len(texts) - 1:
            runs.append((np.concatenate(held), np.array(rows), np.array([len(h) for h in held])))
            held, rows = [], []
    # Adaptive gradient steps: each weight's step shrinks with the gradients it has seen.
    weights, seen, seen_intercept = np.zeros(len(used)), np.full(len(used), 1e-8), 1e-8
    for _ in range(STEPS):
        scaled, odds = weights * ratio, np.full(len(toxic), intercept)
        for slots, rows, sizes in runs:
            odds += np.bincount(np.repeat(rows, sizes), scaled[slots], len(toxic))
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic
        slope = PENALTY * weights
        for slots, rows, sizes in runs:
            slope += ratio * np.bincount(slots, np.repeat(error[rows], sizes), len(used))
        seen += slope ** 2
        seen_intercept += error.sum() ** 2
        weights -= LEARNING_RATE * slope / np.sqrt(seen)
        intercept -= LEARNING_RATE * error.sum() / np.sqrt(seen_intercept)
    out = np.zeros(size, np.float32)
    out[used] = weights * ratio
    return Model(out, float(intercept))


def train(docs: DataFrame, labels: DataFrame, use: Column, key: str = "doc_id", text: str = "text",
          label: str = "toxic", rows: int = SAMPLE_ROWS) -> Model:
    """Fit on the texts of at most ``rows`` labelled ids for which ``use`` holds, chosen by a hash of the id.

    Ids or labels that are null are left out; of an id labelled more than
    once the larger label counts.
    """
    chosen = labels.where(use & F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(
        F.max(label).cast("int").alias("_label")).orderBy(F.xxhash64(key), key).limit(rows)

    # The sample is bounded, so its ids are broadcast and one task fits on its texts; only the weights leave it.
    sample = docs.select(key, text).join(F.broadcast(chosen), key).select(key, text, "_label").repartition(1).sortWithinPartitions(key, text)
    found = sample.mapInArrow(_fit_rows, "weights binary, intercept double").first()
    # Without any row there may be no task either.
    return Model(np.frombuffer(found.weights, np.float32), found.intercept) if found else fit([], np.zeros(0))


def _fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model of all rows (id, text, label) of a task, as one row."""
    texts, toxic = [], []
    for batch in batches:
        data, offsets = text_buffer(batch.column(1))
        texts += [data[a:b] for a, b in zip(offsets, offsets[1:])]
        toxic += batch.column(2).to_pylist()
    model = fit(texts, np.array(toxic, np.float64))
    yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "intercept": [model.intercept]})


def score(docs: DataFrame, model: Model, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add column ``name``, the chance that a text is toxic, to every row; a null text counts as empty.

    Rows are scored where they are read, with no shuffle.  A column already
    called ``name`` is replaced.
    """
    kept = [f for f in docs.schema.fields if f.name != name]
    at = [f.name for f in kept].index(text)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(at))
            odds = np.array([model.log_odds(data[a:b]) for a, b in zip(offsets, offsets[1:])], np.float64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(odds, -700, 700))))], names=[*batch.schema.names, name])

    return docs.select(*[F.col(f"`{f.name}`") for f in kept]).mapInArrow(work, T.StructType([*kept, T.StructField(name, T.DoubleType())]))

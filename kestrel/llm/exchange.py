"""Questions and answers between blocks of rows and partitions of keys, as arrays.

A join of every word or byte string of a corpus with its corpus-wide count
would shuffle one row per occurrence.  Here a block of documents asks for each
of its distinct keys once: the keys travel as arrays to the partition that
owns them, and the answers travel back to the block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kestrel.llm.groups import whole_groups

# A message goes to a block or partition; tag says what its arrays hold.
MESSAGE = "target long, tag long, source long, ids array<long>, a binary, b binary, c binary, d binary"
_ARROW = pa.schema([("target", pa.int64()), ("tag", pa.int64()), ("source", pa.int64()), ("ids", pa.list_(pa.int64())),
                    *[(x, pa.binary()) for x in "abcd"]])
# Answers leave a task in batches of about this size, as a binary column holds 2 GB at most.
BATCH_BYTES = 1 << 26
Message = tuple[int, int, int, "list | None", *tuple["bytes | None", ...]]


def message(target: int, tag: int, source: int, *arrays: np.ndarray, ids: list | None = None) -> dict:
    held = {x: a.tobytes() for x, a in zip("abcd", arrays)}
    return {"target": int(target), "tag": tag, "source": int(source), "ids": ids, **held}


def batch_of(messages: Iterable[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(list(messages), _ARROW)


def bounded(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """The rows in lists of about ``BATCH_BYTES``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row.values() if isinstance(x, bytes))
        if size >= BATCH_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def partitions(spark: SparkSession) -> int:
    """Number of key partitions: the session's shuffle partitions, which are set for the size of the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def delivered(messages: DataFrame, work: Callable[[int, list[dict]], Iterable], schema: str = MESSAGE,
              to_batch: Callable[[Iterable], pa.RecordBatch] = batch_of) -> DataFrame:
    """Bring all messages of a target together, in order of tag and source, and return what ``work(target, messages)`` makes of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, ends in whole_groups(batches, 1):
            for a, b in zip(ends, ends[1:]):
                held = table.slice(a, b - a)
                found = work(held.column(0)[0].as_py(), held.to_pylist())
                for rows in bounded(found) if to_batch is batch_of else [found]:
                    yield to_batch(rows)

    return messages.repartition("target").sortWithinPartitions("target", "tag", "source").mapInArrow(run, schema)


def parts(keys: np.ndarray, owners: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts keys by owner, and each owner's offsets in that order."""
    order = np.argsort(owners, kind="stable")
    return order, np.searchsorted(owners[order], np.arange(count + 1))

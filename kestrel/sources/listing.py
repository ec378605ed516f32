"""A complete listing of a folder tree: folders, empty files and hidden files too.

Spark's own readers pass over names that start with '_' or '.', and list
folders only for the files in them.  Here the tree is walked level by level:
each level's folders are dealt out over tasks, each task lists its own, and
the folders found are the next level.  The driver sees only how many there
are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import new_work_path
from kestrel.sources.files import qualified_root
from kestrel.sources.filesystem import locate

# Folders that one task lists.
FOLDERS_PER_TASK = 50
ROWS_PER_BATCH = 10_000


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """``(path, kind, length, modified)`` of everything below ``root``, with paths relative to it.

    ``kind`` is ``file`` or ``dir``; a folder's length is 0.  Each folder is
    listed once, and what was found is kept in the shared work folder, so the
    listing does not change while it is used.
    """
    start = qualified_root(spark, root)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = locate(start)
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                found = system.get_file_info(pafs.FileSelector(f"{base}/{folder}".rstrip("/")))
                for first in range(0, len(found), ROWS_PER_BATCH):
                    part = found[first:first + ROWS_PER_BATCH]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([f"{folder}/{f.base_name}".lstrip("/") for f in part], pa.string()),
                        pa.array(["dir" if f.type == pafs.FileType.Directory else "file" for f in part], pa.string()),
                        pa.array([f.size or 0 for f in part], pa.int64()),
                        pa.array([f.mtime_ns // 1000 for f in part], pa.int64()),
                    ], names=["path", "kind", "length", "micros"])

    stored, level = new_work_path(spark, "listing"), 0
    folders, count = spark.createDataFrame([("",)], "path string"), 1
    while count:
        dealt = folders.repartition(-(-count // FOLDERS_PER_TASK), "path")
        dealt.mapInArrow(work, "path string, kind string, length long, micros long").write.parquet(f"{stored}/level={level}")
        folders = spark.read.parquet(f"{stored}/level={level}").where("kind = 'dir'").select("path")
        count, level = folders.count(), level + 1
    return spark.read.parquet(stored).select("path", "kind", "length", F.timestamp_micros("micros").alias("modified"))

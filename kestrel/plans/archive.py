"""Many small files kept in few large archives, each of which can still be read on its own.

Files are packed into tar archives of about equal size, by month of their
modification time, so the number of archives follows the bytes stored.  An
index says for each file which archive holds it and from which byte on, so one
file is restored by reading its own bytes and no others.  Any tar program can
unpack an archive as a whole.

An archive folder holds ``archives/month=yyyy-MM/*.tar``, the ``index`` and
``left_out``, the files that were not archived and why.  The index is written
last; archives that it does not name are left over from tasks that were
started again, and are never read.
"""

from __future__ import annotations

import hashlib
import tarfile
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import new_work_path, path_exists
from kestrel.sources.files import qualified_root, visible
from kestrel.sources.filesystem import locate
from kestrel.sources.listing import list_tree
from kestrel.sources.sinks import OutputExistsError

ARCHIVE_BYTES = 128 << 20
# Room that a file takes beside its content, for its header and padding.
ENTRY_BYTES = 1 << 10
CHUNK_BYTES = 1 << 20

INDEX_SCHEMA = "path string, month string, modified timestamp, bytes long, md5 string, archive string, start long"


class Digested:
    """A file that is read to its end while the MD5 of its bytes is taken."""

    def __init__(self, source: BinaryIO) -> None:
        self.source, self.md5 = source, hashlib.md5(usedforsecurity=False)

    def read(self, size: int) -> bytes:
        part = self.source.read(size)
        self.md5.update(part)
        return part


def _balanced(rows: DataFrame, size: Column, room: int, *by: str) -> DataFrame:
    """Deal rows out over as many tasks as their sizes fill; Spark itself would judge them by their few bytes here."""
    total = rows.agg(F.sum(size)).head()[0] or 0
    return rows.repartition(-(-total // room) or 1, *by)


def archive_files(spark: SparkSession, source: str, archive: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Pack all visible, non-empty files below ``source`` into the new folder ``archive``; returns the index.

    The source is only read.  A file that changes while it is archived is an
    error.  A file larger than ``archive_bytes`` gets an archive of its own
    or one with few others, and is copied in pieces.
    """
    if path_exists(spark, archive):
        raise OutputExistsError(f"output folder already exists: {archive}")
    root, target = qualified_root(spark, source), qualified_root(spark, archive)
    files = list_tree(spark, source).where("kind = 'file'")
    reason = F.when(~visible(F.col("path")), "hidden").when(F.col("length") == 0, "empty")
    files.withColumn("reason", reason).where("reason is not null").select("path", "length", "modified", "reason") \
        .write.parquet(f"{archive}/left_out")

    room = F.col("length") + ENTRY_BYTES
    month = F.date_format(F.to_utc_timestamp("modified", F.current_timezone()), "yyyy-MM")
    chosen = files.where(reason.isNull()).select("path", "length", F.unix_micros("modified").alias("micros"), month.alias("month"))
    months = chosen.groupBy("month").agg(F.ceil(F.sum(room) / archive_bytes).alias("archives"))
    dealt = chosen.join(months, "month").withColumn("number", F.pmod(F.xxhash64("path"), "archives"))

    def write(keys: tuple, table: pa.Table) -> pa.Table:
        name = f"archives/month={keys[0].as_py()}/{keys[1].as_py()}-{uuid.uuid4().hex}.tar"
        (system, base), (to_system, to_base) = locate(root), locate(target)
        to_system.create_dir(f"{to_base}/{name}".rpartition("/")[0], recursive=True)
        digests, starts = [], []
        with to_system.open_output_stream(f"{to_base}/{name}") as out, tarfile.open(
                fileobj=out, mode="w|", format=tarfile.PAX_FORMAT, bufsize=CHUNK_BYTES) as tar:
            for row in table.select(["path", "length", "micros"]).to_pylist():
                entry = tarfile.TarInfo(row["path"])
                entry.size, entry.mtime = row["length"], row["micros"] / 1e6
                with system.open_input_stream(f"{base}/{row['path']}") as file:
                    content = Digested(file)
                    tar.addfile(entry, content)
                    if file.read(1):
                        raise OSError(f"changed while it was archived: {row['path']}")
                digests.append(content.md5.hexdigest())
                # Contents are padded to whole blocks.
                starts.append(tar.offset - -(-row["length"] // tarfile.BLOCKSIZE) * tarfile.BLOCKSIZE)
        return pa.table({
            "path": table["path"], "month": table["month"], "modified": table["micros"].cast(pa.timestamp("us", "UTC")),
            "bytes": table["length"], "md5": pa.array(digests), "archive": pa.array([name] * len(table)), "start": pa.array(starts, pa.int64())})

    _balanced(dealt, room, archive_bytes, "month", "number").groupBy("month", "number").applyInArrow(write, INDEX_SCHEMA) \
        .write.parquet(f"{archive}/index")
    return read_index(spark, archive)


def read_index(spark: SparkSession, archive: str) -> DataFrame:
    """What an archive holds: path, month, modification time, bytes, MD5, and where the content lies."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{archive}/index")


def restore_files(spark: SparkSession, archive: str, target: str, chosen: Column | None = None) -> DataFrame:
    """Write archived files below the new folder ``target``; returns ``(path, month, bytes, md5)`` of what was written.

    ``chosen`` is a condition on the index, such as some paths or a month.
    Only the chosen files' own bytes are read.  A content that differs from
    what was archived is an error.
    """
    if path_exists(spark, target):
        raise OutputExistsError(f"output folder already exists: {target}")
    held, root = qualified_root(spark, archive), qualified_root(spark, target)
    index = read_index(spark, archive)
    index = index if chosen is None else index.where(chosen)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (system, base), (to_system, to_base) = locate(held), locate(root)
        for batch in batches:
            for row in batch.to_pylist():
                path = f"{to_base}/{row['path']}"
                to_system.create_dir(path.rpartition("/")[0], recursive=True)
                # Two tasks may restore the same file at once, so it gets its name when it is whole.
                part, digest, left = f"{path}.{uuid.uuid4().hex}", hashlib.md5(usedforsecurity=False), row["bytes"]
                with system.open_input_file(f"{base}/{row['archive']}") as file, to_system.open_output_stream(part) as out:
                    file.seek(row["start"])
                    while left and (piece := file.read(min(left, CHUNK_BYTES))):
                        digest.update(piece)
                        out.write(piece)
                        left -= len(piece)
                if left or digest.hexdigest() != row["md5"]:
                    raise OSError(f"archived content is damaged: {row['path']} in {row['archive']}")
                to_system.move(part, path)
            yield batch.select(["path", "month", "bytes", "md5"])

    report = new_work_path(spark, "restored")
    _balanced(index, F.col("bytes") + ENTRY_BYTES, ARCHIVE_BYTES, "path").mapInArrow(
        write, "path string, month string, bytes long, md5 string").write.parquet(report)
    return spark.read.parquet(report)

"""Folder trees of files read as tables.

Spark lists the tree (in parallel above a few dozen paths) and skips names
starting with '_' or '.'; the same rule is applied again to every part of
the relative path so that no hidden folder slips through.  Paths in results
are relative to the given root.

Whole lines come from Spark's text reader.  Heads and tails need only a few
bytes of each file, so after a listing that reads no contents each task
opens its own files with pyarrow and reads just those bytes; where pyarrow
cannot reach the file system they fall back to Spark's readers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.text import drop_final_cr
from kestrel.session import checkpoint_dir
from kestrel.sources.filesystem import open_file


def qualified_root(spark: SparkSession, root: str) -> str:
    """The root folder as its file system spells it (``file:/...``), no trailing '/'."""
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(root)
    return p.getFileSystem(hconf).makeQualified(p).toString().rstrip("/")


def _relative(full: Column, qroot: str) -> Column:
    return F.substring(full, len(qroot) + 2, 1 << 30)


def _decoded(uri: Column) -> Column:
    """Percent-decode a file URI; a literal '+' stays a '+'."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def visible(rel: Column) -> Column:
    """No part of the relative path starts with '_' or '.'."""
    return ~rel.rlike(r"(\A|/)[_.]")


def visible_lines(spark: SparkSession, root: str) -> DataFrame:
    """``(path, line)`` for every line of every visible file below ``root``, in one scan.

    Lines are split at LF and keep any CR before it; for consumers that
    treat CR as a separator or drop it (tokenising, delimited parsing) and
    need no line numbers, this streams the input, where ``numbered_lines``
    stores a copy of it to count from.
    """
    qroot = qualified_root(spark, root)
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
    # '_', '.' and '/' are never percent-encoded, so visibility is judged on
    # the encoded name; the decoding is left to consumers of ``path`` and is
    # pruned away when no one reads it.
    jvm = spark.sparkContext._jvm
    encoded_root = jvm.org.apache.hadoop.fs.Path(qroot).toUri().toString().rstrip("/")
    encoded = _relative(F.col("_metadata.file_path"), encoded_root)
    rel = _relative(_decoded(F.col("_metadata.file_path")), qroot)
    return raw.where(visible(encoded)).select(rel.alias("path"), F.col("value").alias("line"))


def numbered_lines(spark: SparkSession, root: str) -> DataFrame:
    """``(path, line_no, line)`` for every line of every visible file below ``root``.

    Lines end at LF; a CR just before the LF is removed; a last line without
    LF counts (and keeps a final CR, since no LF follows it).  Line numbers
    are exact without ordering a whole file in one task: each split's rows
    keep their read order, so a row's place in its split comes from its
    ``monotonically_increasing_id``, and a small table of per-split row
    counts gives each split's offset in its file.  The lines are checkpointed
    with these tags, so counts and numbers come from one reading: a second
    scan can be split differently when executors join or leave.
    """
    checkpoint_dir(spark)
    qroot = qualified_root(spark, root)
    raw = (
        spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
        .select(
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_blk"),
            F.col("_metadata.file_size").alias("_size"),
            F.monotonically_increasing_id().alias("_mid"),
            F.col("value"),
        )
        .checkpoint(eager=True)
    )
    blocks = raw.groupBy("_file", "_blk", "_size").agg(
        F.min("_mid").alias("_first"),
        F.count(F.lit(1)).alias("_n"),
        # Bytes the split's lines take if each ends with an LF.
        F.sum(F.octet_length("value") + 1).alias("_bytes"),
    )
    # One row per split; the windows run over the splits of one file.  The
    # path is decoded here, once per split, and hidden files drop out before
    # the join.
    file_w = Window.partitionBy("_file")
    earlier = file_w.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "_file", "_blk", "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(file_w).alias("_lines"),
        (F.sum("_bytes").over(file_w) == F.col("_size")).alias("_ends_lf"),
        _relative(_decoded(F.col("_file")), qroot).alias("path"),
    ).where(visible(F.col("path")))
    # The offsets hold one row per split; adaptive execution picks the join by
    # their measured size.
    numbered = raw.join(offsets, ["_file", "_blk"])
    line_no = F.col("_before") + F.col("_mid") - F.col("_first") + 1
    unterminated_last = (line_no == F.col("_lines")) & ~F.col("_ends_lf")
    line = F.when(unterminated_last, F.col("value")).otherwise(drop_final_cr(F.col("value")))
    return numbered.select("path", line_no.alias("line_no"), line.alias("line"))


def binary_files(spark: SparkSession, root: str, glob: str | None = None, keep_uri: bool = False) -> DataFrame:
    """The ``binaryFile`` listing of the visible, non-empty files below ``root``.

    Columns ``path`` (relative), ``modificationTime``, ``length`` and
    ``content``; ``content`` is only read when selected.  ``glob`` (such as
    ``*.log``) keeps files whose name matches it.  With ``keep_uri`` the
    file's full name is kept as ``_uri``.
    """
    qroot = qualified_root(spark, root)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(root)
    if keep_uri:
        df = df.withColumn("_uri", F.col("path"))
    return df.withColumn("path", _relative(F.col("path"), qroot)).where(visible(F.col("path")) & (F.col("length") > 0))


def inventory(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """``(path, length, modified)`` of each visible data file, optionally matching ``glob``; contents are not read."""
    return binary_files(spark, root, glob).select("path", "length", F.col("modificationTime").alias("modified"))


def heads(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` lines of every visible file: ``(path, line_no, line)``.

    Lines follow ``numbered_lines``.  The listing is distributed and reads
    no contents; each task then reads its files from the start only until
    it has ``n`` lines, so the work grows with the number of files, not
    their size.  Where pyarrow cannot open the files, every line is
    numbered and the first ``n`` kept instead.
    """
    listing = binary_files(spark, root, keep_uri=True).select("_uri", "path", "length")
    probe = listing.select("_uri").limit(1).collect()
    if probe and not _opens(probe[0][0]):
        lines = numbered_lines(spark, root)
        return lines.where(F.col("line_no") <= n).select("path", F.col("line_no").cast("int"), "line")
    return listing.mapInPandas(_head_reader(n), "path string, line_no int, line string")


# Bytes read at a time while looking for the first lines of a file.
_HEAD_CHUNK = 1 << 16


def _first_lines(fh, n: int) -> list[bytes]:
    """The first ``n`` lines of an open file as bytes, LF removed, a CR before it removed.

    Only the new chunk is searched for LF, so a very long line costs one
    pass over its bytes.
    """
    lines: list[bytes] = []
    pending: list[bytes] = []
    while len(lines) < n:
        chunk = fh.read(_HEAD_CHUNK)
        if not chunk:
            rest = b"".join(pending)
            if rest:
                lines.append(rest)
            break
        *ended, tail = chunk.split(b"\n")
        for part in ended:
            line = b"".join(pending) + part
            pending = []
            lines.append(line[:-1] if line.endswith(b"\r") else line)
            if len(lines) == n:
                break
        pending.append(tail)
    return lines[:n]


def _head_reader(n: int):
    def read(batches):
        import pandas as pd

        for pdf in batches:
            paths, numbers, texts = [], [], []
            for uri, path in zip(pdf["_uri"], pdf["path"]):
                with open_file(uri) as fh:
                    first = _first_lines(fh, n)
                for i, raw in enumerate(first, start=1):
                    paths.append(path)
                    numbers.append(i)
                    texts.append(raw.decode("utf-8", errors="replace"))
            yield pd.DataFrame({"path": paths, "line_no": pd.array(numbers, dtype="int32"), "line": texts})

    return read


def tail_lines(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The last ``n`` lines of every visible file: ``(path, from_end, line)``, ``from_end`` 1 for the last line.

    Lines follow ``numbered_lines``.  Each task reads its files backwards
    from the end only until it has ``n`` lines, so the work grows with the
    number of files, not their size.  Where pyarrow cannot open the files,
    every line is numbered and the last ``n`` of each file kept instead.
    """
    listing = binary_files(spark, root, keep_uri=True).select("_uri", "path", "length")
    probe = listing.select("_uri").limit(1).collect()
    if probe and not _opens(probe[0][0]):
        lines = numbered_lines(spark, root)
        last = lines.groupBy("path").agg(F.max("line_no").alias("_last"))
        from_end = (F.col("_last") - F.col("line_no") + 1).cast("int")
        return (
            lines.join(last, "path")
            .where(F.col("line_no") > F.col("_last") - n)
            .select("path", from_end.alias("from_end"), "line")
        )
    return listing.mapInPandas(_tail_lines_reader(n), "path string, from_end int, line string")


def _last_lines(fh, size: int, n: int) -> list[bytes]:
    """The last ``n`` lines of an open file of ``size`` bytes, in file order, LF and a CR before it removed."""
    chunks: list[bytes] = []
    breaks = 0
    pos = size
    ends_lf = False
    while pos > 0:
        step = min(_HEAD_CHUNK, pos)
        pos -= step
        fh.seek(pos)
        chunk = fh.read(step)
        if not chunks:
            ends_lf = chunk.endswith(b"\n")
        chunks.append(chunk)
        breaks += chunk.count(b"\n")
        if breaks - ends_lf >= n:
            break
    text = b"".join(reversed(chunks))
    body = text[:-1] if ends_lf else text
    parts = body.split(b"\n")
    if pos > 0:
        parts = parts[1:]
    last = parts[-n:] if n > 0 and text else []
    out = []
    for i, line in enumerate(last):
        ended = i < len(last) - 1 or ends_lf
        out.append(line[:-1] if ended and line.endswith(b"\r") else line)
    return out


def _tail_lines_reader(n: int):
    def read(batches):
        import pandas as pd

        for pdf in batches:
            paths, places, texts = [], [], []
            for uri, path, length in zip(pdf["_uri"], pdf["path"], pdf["length"]):
                with open_file(uri) as fh:
                    last = _last_lines(fh, int(length), n)
                for i, raw in enumerate(last):
                    paths.append(path)
                    places.append(len(last) - i)
                    texts.append(raw.decode("utf-8", errors="replace"))
            yield pd.DataFrame({"path": paths, "from_end": pd.array(places, dtype="int32"), "line": texts})

    return read


def _tail_reader(n_bytes: int):
    def read(batches):
        import pandas as pd

        for pdf in batches:
            tails = []
            for uri, length in zip(pdf["_uri"], pdf["length"]):
                start = max(0, int(length) - n_bytes)
                with open_file(uri) as fh:
                    fh.seek(start)
                    tails.append(fh.read(int(length) - start))
            yield pd.DataFrame({"path": pdf["path"], "tail": tails})

    return read


def tails(spark: SparkSession, root: str, n_bytes: int = 1024) -> DataFrame:
    """The last ``n_bytes`` bytes of every visible file (all of a shorter one).

    The listing is distributed and never reads contents; each task then
    opens its files and reads only their last bytes, so the work grows with
    the number of files, not their size, and a file of any size works.
    """
    listing = binary_files(spark, root, keep_uri=True).select("_uri", "path", "length")
    probe = listing.select("_uri").limit(1).collect()
    if probe and not _opens(probe[0][0]):
        # pyarrow cannot reach this file system here: read whole files
        # instead, which Spark limits to 2 GiB each.
        whole = binary_files(spark, root)
        tail = F.expr(f"substring(content, greatest(length(content) - {n_bytes - 1}, 1), {n_bytes})")
        return whole.select("path", tail.alias("tail"))
    return listing.mapInPandas(_tail_reader(n_bytes), "path string, tail binary")


def _opens(uri: str) -> bool:
    """Whether pyarrow can open the file named by ``uri`` from this process."""
    try:
        with open_file(uri):
            return True
    except Exception:  # any failure means the file system is out of reach
        return False

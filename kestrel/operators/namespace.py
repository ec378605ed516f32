"""Questions asked of a file-namespace listing as a table.

A listing has one row per file or directory: ``path`` (absolute, no
trailing '/'), ``kind`` ('file' or 'dir'), ``length`` and ``modified``.
Repeated rows for a path are copies.  A directory exists if it has a 'dir'
row or is a proper ancestor of any listed path, so directories are derived
by exploding each path's ancestors; a per-partition partial aggregate folds
the many repeats of each ancestor before the shuffle.  Paths compare
exactly: case, blanks and Unicode form matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.formatting import human_bytes
from kestrel.functions.paths import name, parent, proper_ancestors, strip_trailing_slashes, under
from kestrel.operators.ranking import with_running_total


def distinct_entries(listing: DataFrame) -> DataFrame:
    """One row per path.

    Repeated rows of a path are whole copies, so ``distinct`` over the
    selected columns keeps one per path; it plans as a hash aggregate,
    where keeping the first row per path would need a sort.
    """
    return listing.distinct()


def files(listing: DataFrame) -> DataFrame:
    """Distinct file rows."""
    return distinct_entries(listing.where(F.col("kind") == "file"))


def directories(listing: DataFrame) -> DataFrame:
    """``path`` of every existing directory, '/' included when anything is listed."""
    own = listing.where(F.col("kind") == "dir").select("path")
    ancestors = listing.select(F.explode(proper_ancestors(F.col("path"))).alias("path"))
    return own.unionByName(ancestors).distinct()


def inventory(listing: DataFrame, root: str) -> DataFrame:
    """Files and directories strictly below ``root`` with kind, size and time.

    Directories have length 0 and the time of their own row, or null when
    they exist only as ancestors.  One grouped shuffle on ``path`` merges the
    listing rows with the derived ancestors.
    """
    below = listing.where(under(F.col("path"), root))
    rows = below.select(
        "path",
        (F.col("kind") == "dir").alias("is_dir"),
        F.when(F.col("kind") == "file", F.col("length")).alias("file_length"),
        F.col("modified"),
        (F.col("kind") == "file").alias("is_file"),
    )
    anc = below.select(F.explode(proper_ancestors(F.col("path"))).alias("path")).where(under(F.col("path"), root))
    anc_rows = anc.select(
        "path", F.lit(True).alias("is_dir"), F.lit(None).cast("bigint").alias("file_length"),
        F.lit(None).cast("timestamp").alias("modified"), F.lit(False).alias("is_file"),
    )
    g = rows.unionByName(anc_rows).groupBy("path").agg(
        F.max("is_dir").alias("is_dir"),
        F.max("file_length").alias("file_length"),
        F.max(F.when(~F.col("is_file"), F.col("modified"))).alias("dir_modified"),
        F.max(F.when(F.col("is_file"), F.col("modified"))).alias("file_modified"),
    )
    return g.select(
        "path",
        F.when(F.col("is_dir"), F.lit("dir")).otherwise(F.lit("file")).alias("kind"),
        F.when(F.col("is_dir"), F.lit(0).cast("bigint")).otherwise(F.col("file_length")).alias("length"),
        F.when(F.col("is_dir"), F.col("dir_modified")).otherwise(F.col("file_modified")).alias("modified"),
    )


def files_in(listing: DataFrame, folder: str) -> DataFrame:
    """Distinct files whose parent is exactly ``folder``."""
    return files(listing.where(F.col("path").startswith(folder.rstrip("/") + "/"))).where(parent(F.col("path")) == folder)


def name_glob(listing: DataFrame, folder: str, prefix: str = "", suffix: str = "") -> DataFrame:
    """Files directly in ``folder`` whose name starts with ``prefix`` and ends with ``suffix``.

    This is a shell glob ``prefix*suffix``: '*' matches any characters,
    leading '.' and '_' included; the match is case-sensitive.
    """
    f = files_in(listing, folder)
    n = name(F.col("path"))
    cond = (F.length(n) >= len(prefix) + len(suffix)) & n.startswith(prefix) & n.endswith(suffix)
    return f.where(cond)


def usage_by_child(listing: DataFrame, root: str) -> DataFrame:
    """Bytes under each direct child of ``root``, plus a total row with a null child.

    ``rollup`` yields the per-child sums and the grand total from one
    aggregation.  With nothing below ``root`` the total is 0.
    """
    prefix = root.rstrip("/") + "/"
    below = distinct_entries(listing.where(under(F.col("path"), root)))
    child = F.concat(F.lit(prefix), F.split(F.substring(F.col("path"), len(prefix) + 1, 1 << 30), "/").getItem(0))
    sized = below.select(child.alias("child"), F.when(F.col("kind") == "file", F.col("length")).otherwise(F.lit(0)).alias("b"))
    # An empty input has no grand total, so a row of no bytes always takes part.
    nothing = listing.sparkSession.range(1).select(F.lit(None).cast("string").alias("child"), F.lit(0).cast("bigint").alias("b"))
    out = sized.unionByName(nothing).rollup("child").agg(
        F.sum("b").cast("bigint").alias("bytes"), F.grouping("child").alias("_total")
    ).where((F.col("_total") == 1) | F.col("child").isNotNull())
    return out.select("child", "bytes", human_bytes(F.col("bytes")).alias("size_h"))


def directory_sizes(listing: DataFrame) -> DataFrame:
    """Every existing directory with the count and bytes of distinct files below it.

    One scan: after de-duplicating paths, each entry emits one row per
    proper ancestor (counting it there if it is a file) and a directory row
    emits a zero row for itself; a single grouped shuffle sums them.
    """
    entries = distinct_entries(listing.select("path", "kind", "length"))
    is_file = F.col("kind") == "file"
    up = F.transform(
        proper_ancestors(F.col("path")),
        lambda a: F.struct(
            a.alias("dir"),
            F.when(is_file, 1).otherwise(0).alias("n"),
            F.when(is_file, F.col("length")).otherwise(F.lit(0).cast("bigint")).alias("b"),
        ),
    )
    own = F.when(
        F.col("kind") == "dir",
        F.array(F.struct(F.col("path").alias("dir"), F.lit(0).alias("n"), F.lit(0).cast("bigint").alias("b"))),
    ).otherwise(F.array().cast("array<struct<dir:string,n:int,b:bigint>>"))
    rows = entries.select(F.inline(F.concat(up, own)))
    return rows.groupBy("dir").agg(
        F.sum("n").cast("bigint").alias("files"), F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("bytes")
    )


def utc_text(ts: Column, fmt: str) -> Column:
    """A timestamp printed in UTC whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), fmt)


def text_match_candidates(listing: DataFrame, folder: str, text: str) -> DataFrame:
    """Files directly in ``folder`` whose path or listed time ('yyyy-MM-dd HH:mm', UTC) contains ``text``."""
    f = files_in(listing, folder)
    hit = F.col("path").contains(text) | utc_text(F.col("modified"), "yyyy-MM-dd HH:mm").contains(text)
    return f.where(hit).select("path", "length", "modified")


def files_by_month(listing: DataFrame, root: str) -> DataFrame:
    """``(month, files, bytes)``: distinct files strictly below ``root`` per modification month ('yyyy-MM', UTC).

    The age profile that retention rules are chosen from; a file with no
    modification time falls in a null month.
    """
    below = files(listing.where(under(F.col("path"), root)).select("path", "kind", "length", "modified"))
    return below.groupBy(utc_text(F.col("modified"), "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes")
    )


def reclaim(candidates: DataFrame) -> DataFrame:
    """One row: number of files and their total bytes (0 if none)."""
    return candidates.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"))


def glob_usage(listing: DataFrame, root: str, suffix: str) -> DataFrame:
    """Per directory strictly below ``root``: count and bytes of files directly in it named ``*suffix``."""
    f = files(listing.where(F.col("path").startswith(root.rstrip("/") + "/")))
    d = f.select(parent(F.col("path")).alias("dir"), name(F.col("path")).alias("n"), "length")
    d = d.where(under(F.col("dir"), root) & F.col("n").endswith(suffix))
    return d.groupBy("dir").agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes"))


def manifest_check(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Each expected path as 'dir', 'file' or 'missing', and whether that matches.

    Trailing '/' characters are removed from the manifest path ('/' stays);
    nothing else is normalised.  Directory rows, derived ancestors and file
    rows are cut to the paths the manifest names (one semi-join), folded
    into one row per path by one aggregate, and joined to the manifest.
    """
    m = manifest.withColumn("_norm", strip_trailing_slashes(F.col("path")))
    wanted = m.select(F.col("_norm").alias("_p")).distinct()
    own = listing.select("path", (F.col("kind") == "dir").alias("_is_dir"), (F.col("kind") == "file").alias("_is_file"))
    # Every path repeats the folders near the root, so they are folded before any join.
    ancestors = listing.select(F.explode(proper_ancestors(F.col("path"))).alias("path")).distinct().select(
        "path", F.lit(True).alias("_is_dir"), F.lit(False).alias("_is_file")
    )
    known = (
        own.unionByName(ancestors)
        # Only the manifest's paths are held in memory; the listing, many times longer, passes by unsorted.
        .join(wanted.hint("shuffle_hash"), F.col("path") == F.col("_p"), "left_semi")
        .groupBy("path")
        .agg(F.max("_is_dir").alias("_is_dir"), F.max("_is_file").alias("_is_file"))
        .withColumnRenamed("path", "_known")
    )
    j = m.join(known, m["_norm"] == known["_known"], "left")
    kind = (
        F.when(F.col("_is_dir"), F.lit("dir"))
        .when(F.col("_is_file"), F.lit("file"))
        .otherwise(F.lit("missing"))
    )
    return j.select(
        "check_id", m["path"], kind.alias("kind"),
        F.when(F.col("expected_kind").isNotNull(), kind == F.col("expected_kind")).alias("agrees"),
    )


def size_quantiles(listing: DataFrame, qs: list[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of distinct file lengths: ``(q, length)`` rows."""
    arr = F.array(*[F.lit(q) for q in qs])
    est = files(listing).agg(F.percentile_approx("length", arr, accuracy).alias("v"))
    return est.select(F.inline(F.arrays_zip(arr.alias("q"), F.col("v").alias("length"))))


def usage_by_owner(listing: DataFrame) -> DataFrame:
    """``(owner, files, bytes)`` over distinct files; a null owner is one group."""
    return files(listing.select("path", "kind", "length", "owner")).groupBy("owner").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes")
    )


def longest_unused(listing: DataFrame, root: str, one_in: int = 10) -> DataFrame:
    """``(path, length, last_used, freed)``: the files below ``root`` to delete, longest unused first, to free one byte in ``one_in``.

    A file was last used when it was read or changed, whichever was later.
    ``freed`` adds up the lengths so far; the file that reaches that share is
    the last one.  Needs ``accessed`` in the listing; repeated rows count once.
    """
    files = listing.where((F.col("kind") == "file") & (F.col("length") > 0) & F.col("path").startswith(f"{root}/")).dropDuplicates(["path"])
    used = files.select("path", "length", F.greatest("accessed", "modified").alias("last_used"))
    wanted = -(-(used.agg(F.sum("length")).head()[0] or 0) // one_in)
    return with_running_total(used, [F.col("last_used"), F.col("path")], "length", "freed", up_to=F.lit(wanted))

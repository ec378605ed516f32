"""Inventory, size and retention queries over the namespace listing ``fs_entries``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import namespace as N
from kestrel.session import new_work_path
from kestrel.sources.sinks import write_lines
from kestrel.tables import read_table, table_path

HOME = "/user/hadoop"
LOGS = "/user/hadoop/logs"
DATA = "/user/hadoop/data"
RETENTION_TEXT = "2023-09"
FILE_SIZE_QS = [0.5, 0.9, 0.99, 0.999]


def _listing(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "fs_entries").select("path", "kind", "length", "modified")


def file_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Every file and directory strictly below /user/hadoop with kind, size and time."""
    return N.inventory(_listing(spark, tables), HOME)


def file_glob(spark: SparkSession, tables: str) -> DataFrame:
    """Files directly in /user/hadoop/logs named '*.log'."""
    return N.name_glob(_listing(spark, tables), LOGS, suffix=".log").select("path", "length")


def storage_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes under each direct child of /user/hadoop, with a total row (null child)."""
    return N.usage_by_child(_listing(spark, tables), HOME)


def directory_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """File count and bytes below every existing directory, '/' included."""
    return N.directory_sizes(_listing(spark, tables))


def retention_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Files in /user/hadoop/logs whose path or listed time shows '2023-09'."""
    return N.text_match_candidates(_listing(spark, tables), LOGS, RETENTION_TEXT)


def retention_reclaim(spark: SparkSession, tables: str) -> DataFrame:
    """Files and bytes that deleting the retention candidates would free."""
    return N.reclaim(retention_candidates(spark, tables))


def bulk_delete_selection(spark: SparkSession, tables: str) -> DataFrame:
    """Files the deletes of '*.log' in the logs folder and 'temp_*' in the data folder would remove."""
    listing = _listing(spark, tables)
    logs = N.name_glob(listing, LOGS, suffix=".log").select("path", "length", F.lit("*.log").alias("pattern"))
    temp = N.name_glob(listing, DATA, prefix="temp_").select("path", "length", F.lit("temp_*").alias("pattern"))
    return logs.unionByName(temp)


def glob_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Per directory below /user/hadoop, count and bytes of the '*.log' files it directly holds."""
    return N.glob_usage(_listing(spark, tables), HOME, ".log")


def manifest_check(spark: SparkSession, tables: str) -> DataFrame:
    """Each expected path of ``path_manifest`` as 'dir', 'file' or 'missing'."""
    return N.manifest_check(read_table(spark, tables, "path_manifest"), _listing(spark, tables))


def file_size_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate quantiles of distinct file lengths."""
    return N.size_quantiles(_listing(spark, tables), FILE_SIZE_QS)


def owner_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Files and bytes per owner across the namespace."""
    return N.usage_by_owner(read_table(spark, tables, "fs_entries"))


def files_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Files and bytes below /user/hadoop per modification month."""
    return N.files_by_month(_listing(spark, tables), HOME)


def choose_files_to_delete(spark: SparkSession, listing_path: str, output_path: str, root: str = HOME) -> DataFrame:
    """Choose the files below ``root``, longest unused first, whose deletion frees a tenth of the bytes stored there.

    Their paths are stored below the new folder ``output_path``, one a line
    and in this order, as input for a delete; nothing is deleted here.
    """
    listing = spark.read.parquet(listing_path).select("path", "kind", "length", "modified", "accessed")
    work = new_work_path(spark, "longest-unused")
    N.longest_unused(listing, root).write.parquet(work)
    chosen = spark.read.parquet(work)
    write_lines(chosen.orderBy("last_used", "path").select("path"), output_path)
    return chosen


def free_space_job(spark: SparkSession, tables: str) -> DataFrame:
    """Files to delete under /user/hadoop to free a tenth of its bytes."""
    return choose_files_to_delete(spark, table_path(tables, "fs_entries"), new_work_path(spark, "files-to-delete"))


# ---------------------------------------------------------------------------
# DuckDB statements over ``fs_entries`` and ``path_manifest``.

_ENTRIES = "(SELECT DISTINCT path, kind, length, modified FROM fs_entries)"
_ANCESTORS = (
    "list_transform(range(1, len(string_split(path, '/'))), "
    "lambda i: CASE WHEN i = 1 THEN '/' ELSE array_to_string(string_split(path, '/')[1:i], '/') END)"
)
_DIRS = f"""(SELECT path FROM fs_entries WHERE kind = 'dir'
  UNION SELECT unnest({_ANCESTORS}) AS path FROM fs_entries WHERE path <> '/')"""
_PARENT = "CASE WHEN regexp_extract(path, '^(.*)/[^/]*$', 1) = '' THEN '/' ELSE regexp_extract(path, '^(.*)/[^/]*$', 1) END"
_NAME = "regexp_extract(path, '([^/]*)$', 1)"

FILE_INVENTORY_SQL = f"""
WITH d AS (SELECT path FROM {_DIRS} WHERE starts_with(path, '{HOME}/')),
f AS (SELECT * FROM {_ENTRIES} WHERE kind = 'file' AND starts_with(path, '{HOME}/') AND path NOT IN (SELECT path FROM d))
SELECT d.path, 'dir' AS kind, CAST(0 AS BIGINT) AS length, e.modified
FROM d LEFT JOIN (SELECT path, modified FROM {_ENTRIES} WHERE kind = 'dir') e ON d.path = e.path
UNION ALL SELECT path, 'file', length, modified FROM f
"""
FILE_GLOB_SQL = f"""
SELECT path, length FROM {_ENTRIES}
WHERE kind = 'file' AND {_PARENT} = '{LOGS}' AND ends_with({_NAME}, '.log')
"""
STORAGE_USAGE_BYTES_SQL = f"""
WITH e AS (SELECT * FROM {_ENTRIES} WHERE starts_with(path, '{HOME}/')),
c AS (SELECT '{HOME}/' || split_part(substr(path, {len(HOME) + 2}), '/', 1) AS child,
             CASE WHEN kind = 'file' THEN length ELSE 0 END AS b FROM e)
SELECT child, CAST(SUM(b) AS BIGINT) AS bytes FROM c GROUP BY child
UNION ALL SELECT NULL, CAST(COALESCE(SUM(b), 0) AS BIGINT) FROM c
"""
DIRECTORY_SIZES_SQL = f"""
WITH f AS (SELECT * FROM {_ENTRIES} WHERE kind = 'file'),
c AS (SELECT unnest({_ANCESTORS}) AS dir, length FROM f WHERE path <> '/')
SELECT d.path AS dir, CAST(COUNT(c.dir) AS BIGINT) AS files, CAST(COALESCE(SUM(c.length), 0) AS BIGINT) AS bytes
FROM {_DIRS} d LEFT JOIN c ON c.dir = d.path GROUP BY d.path
"""
RETENTION_CANDIDATES_SQL = f"""
SELECT path, length, modified FROM {_ENTRIES}
WHERE kind = 'file' AND {_PARENT} = '{LOGS}'
  AND (contains(path, '{RETENTION_TEXT}') OR contains(strftime(modified, '%Y-%m-%d %H:%M'), '{RETENTION_TEXT}'))
"""
RETENTION_RECLAIM_SQL = f"""
SELECT COUNT(*) AS files, CAST(COALESCE(SUM(length), 0) AS BIGINT) AS bytes FROM ({RETENTION_CANDIDATES_SQL})
"""
BULK_DELETE_SELECTION_SQL = f"""
SELECT path, length, '*.log' AS pattern FROM {_ENTRIES}
WHERE kind = 'file' AND {_PARENT} = '{LOGS}' AND ends_with({_NAME}, '.log')
UNION ALL
SELECT path, length, 'temp_*' FROM {_ENTRIES}
WHERE kind = 'file' AND {_PARENT} = '{DATA}' AND starts_with({_NAME}, 'temp_')
"""
GLOB_USAGE_SQL = f"""
SELECT {_PARENT} AS dir, COUNT(*) AS files, CAST(SUM(length) AS BIGINT) AS bytes FROM {_ENTRIES}
WHERE kind = 'file' AND ends_with({_NAME}, '.log') AND starts_with({_PARENT}, '{HOME}/')
GROUP BY 1
"""
MANIFEST_CHECK_SQL = f"""
WITH m AS (
  SELECT check_id, path, expected_kind,
    CASE WHEN regexp_replace(path, '/+$', '') = '' AND starts_with(path, '/') THEN '/'
         ELSE regexp_replace(path, '/+$', '') END AS norm
  FROM path_manifest
), k AS (
  SELECT m.*, CASE WHEN norm IN (SELECT path FROM {_DIRS}) THEN 'dir'
                   WHEN norm IN (SELECT path FROM fs_entries WHERE kind = 'file') THEN 'file'
                   ELSE 'missing' END AS kind
  FROM m
)
SELECT check_id, path, kind, CASE WHEN expected_kind IS NOT NULL THEN kind = expected_kind END AS agrees FROM k
"""
OWNER_USAGE_SQL = f"""
SELECT owner, COUNT(*) AS files, CAST(SUM(length) AS BIGINT) AS bytes
FROM (SELECT DISTINCT path, kind, length, owner FROM fs_entries) WHERE kind = 'file' GROUP BY owner
"""
FILES_BY_MONTH_SQL = f"""
SELECT strftime(modified, '%Y-%m') AS month, COUNT(*) AS files, CAST(COALESCE(SUM(length), 0) AS BIGINT) AS bytes
FROM {_ENTRIES} WHERE kind = 'file' AND starts_with(path, '{HOME}/') AND length(path) > {len(HOME) + 1}
GROUP BY 1
"""
FREE_SPACE_SQL = f"""
WITH files AS (
  SELECT path, ANY_VALUE(length) AS length, ANY_VALUE(greatest(modified, coalesce(accessed, modified))) AS last_used
  FROM fs_entries WHERE kind = 'file' AND length > 0 AND starts_with(path, '{HOME}/') GROUP BY path
)
SELECT path, length, last_used, CAST(SUM(length) OVER (ORDER BY last_used, path) AS BIGINT) AS freed
FROM files QUALIFY (freed - length) * 10 < SUM(length) OVER ()
"""

"""Content-addressed WARC archive: every payload stored once, every record header kept exactly.

An archive is a folder with two Parquet datasets.  ``payloads`` holds each
distinct payload under its SHA-256 digest; ``headers`` holds the exact header
block of each record with the digest of its payload.  Joining the two gives
back the original records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 digest: 5 hex digits are 4 base-32 digits."""
    digits = []
    for at in range(1, 41, 5):
        group = F.conv(F.substring(F.sha1(payload), at, 5), 16, 10).cast("int")
        digits += [F.shiftright(group, shift).bitwiseAND(31) for shift in (15, 10, 5, 0)]
    return F.concat(*[F.substring(F.lit(BASE32), d + 1, F.lit(1)) for d in digits])


def _record_id(id_column: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(id_column.cast("string"), F.lit("unknown")), F.lit(">"))


def write_archive(pages: DataFrame, path: str, date: str, page_id: str = "page_id", url: str = "url",
                  body: str = "html", least_bytes: int = 0) -> None:
    """Write one WARC record per row of ``pages`` to the new archive folder ``path``.

    The payload is the body in UTF-8, a null body being empty.  Of the
    records that share a payload of at least ``least_bytes`` bytes, the one
    with the largest id is the response that holds it and the others are
    revisits of that response; smaller payloads always stay responses.  A
    null URL is written as ``about:blank``.  A row that repeats gives a record
    each time.  Pages are grouped by id and digest alone; each page's payload
    crosses the network once, when its record's type is joined to it.
    """
    payload = F.coalesce(F.col(body).cast("binary"), F.lit("").cast("binary"))
    digests = pages.select(
        F.col(page_id).alias("id"), F.regexp_replace(F.coalesce(F.col(url), F.lit("about:blank")), r"[\r\n]", " ").alias("url"),
        F.sha2(payload, 256).alias("digest"), F.length(payload).cast("long").alias("bytes"), base32_sha1(payload).alias("sha1"),
    )
    groups = digests.groupBy("digest").agg(
        F.max("id").alias("holder"), F.min("sha1").alias("_a"), F.max("sha1").alias("_b")
    ).select(
        F.col("digest").alias("_digest"), "holder",
        # Two payloads under one strong digest would differ in the second one.
        F.assert_true(F.col("_a") == F.col("_b"), "different payloads have one digest").alias("_verified"),
    )
    joined = digests.join(groups, digests["digest"] == groups["_digest"])
    revisit = (F.col("bytes") >= least_bytes) & ~F.col("id").eqNullSafe(F.col("holder"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", _record_id(F.col("id"))),
        F.when(revisit, F.concat(field("WARC-Refers-To", _record_id(F.col("holder"))), field("WARC-Profile", F.lit(IDENTICAL)))).otherwise(""),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-Date", F.lit(date)),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        field("Content-Type", F.lit("text/html; charset=utf-8")),
        field("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string")),
        F.lit("\r\n"),
    )
    joined.where(F.col("_verified").isNull()).select("id", "digest", header.alias("header")).write.option("compression", "zstd").parquet(f"{path}/headers")

    held = pages.select(F.col(page_id).alias("id"), payload.alias("payload"))
    holders = groups.select(F.col("holder"), F.col("_digest").alias("digest"))
    # Grouping on the join key needs no further shuffle; it folds repeated rows.
    held.join(holders, held["id"].eqNullSafe(holders["holder"])).where(F.sha2("payload", 256) == F.col("digest")).groupBy("id", "digest").agg(
        F.first("payload").alias("payload")
    ).select("digest", "payload").write.option("compression", "zstd").parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive: id, header text, type, referred id, target URI, and the full payload.

    Every payload is checked against its digest as it is read.  A revisit
    comes with the payload of the response it refers to.
    """
    headers, payloads = spark.read.parquet(f"{path}/headers"), spark.read.parquet(f"{path}/payloads")
    value = lambda name: F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)", 1)
    checked = payloads.select("digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))).alias("payload"))
    return headers.join(checked, "digest", "left").select(
        "id", "header", value("WARC-Type").alias("record_type"),
        F.regexp_extract("header", r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>", 1).try_cast("long").alias("refers_to"),
        value("WARC-Target-URI").alias("url"), "payload",
    )


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write records as standard gzip-compressed WARC files; each ends with the two line ends that close a record."""
    block = F.when(F.col("record_type") == "response", F.col("payload").cast("string")).otherwise("")
    records.select(F.concat("header", block)).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)

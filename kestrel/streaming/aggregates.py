"""Running keyed aggregates over a stream of line files.

The aggregate's state lives in the query's checkpoint, so a stopped query
resumes where it left off without losing or double-counting input.  After
each micro-batch the keys it changed are appended under
``<output>/batch_id=<n>``.  A batch replayed after a failure recomputes the
same rows from the same offsets and state, so a second copy changes nothing:
the current result is, per key, the value of the latest batch that changed
it.

So that a long-running query's result stays cheap to read, every
``SNAPSHOT_EVERY`` batches the latest values of all keys are stored under
``<output>/_snapshots``.  A reader takes the newest finished snapshot and the
changes after it; how long the query has run does not matter.  Nothing is ever
deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.session import versions

# Keeps the running values on the executors' disks, not in their memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
# Files taken up by one micro-batch, so that a long backlog saves its progress.
FILES_PER_BATCH = 1000


# Batches between two snapshots of the whole result.
SNAPSHOT_EVERY = 50


def publish_changes(output: str, keys: Sequence[str] = (), snapshot_every: int = SNAPSHOT_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's changed rows to its own folder.

    With ``keys``, the columns that name a row of the result, it also stores
    a snapshot after every ``snapshot_every`` batches.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{output}/batch_id={batch_id}")
        if keys and (batch_id + 1) % snapshot_every == 0:
            values = [c for c in batch.columns if c not in keys]
            # A snapshot begun before a failure is added to: the latest value of a key counts, however often it is there.
            latest_rows(batch.sparkSession, output, keys, values).write.mode("append").parquet(f"{output}/_snapshots/version={batch_id}")

    return write


def stream_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A streamable folder and file-name filter for ``path``.

    A file stream reads a folder; a table stored as a single file is read as
    its folder filtered to that file's name.
    """
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(hconf)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return p.getParent().toString(), p.getName()
    return path, None


def read_stream(spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame over the parquet files at ``path``."""
    folder, name_filter = stream_source(spark, path)
    reader = spark.readStream.schema(schema)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_running_aggregate(
    spark: SparkSession,
    source: str,
    schema: str,
    build: Callable[[DataFrame], DataFrame],
    output: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
    keys: Sequence[str] = (),
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Start a streaming aggregate over parquet line files at ``source``.

    ``build`` turns the stream of input rows into an aggregate grouped by
    ``keys``; without them no snapshots are stored.  With
    ``available_now`` the query processes what has arrived and stops.  A
    query resumed from an older checkpoint keeps the state store it began with.
    """
    agg = build(read_stream(spark, source, schema, files_per_batch))
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish_changes(output, keys, snapshot_every))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    # A query takes its settings when it starts; the session's own stay as they were.
    before = spark.conf.get(STATE_STORE_SETTING)
    spark.conf.set(STATE_STORE_SETTING, STATE_STORE)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE_SETTING, before)


def latest_rows(spark: SparkSession, output: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the values of the latest batch that changed it, and that ``batch_id``: a snapshot and the changes after it."""
    columns = [*keys, *values, "batch_id"]
    finished = [n for n, done in versions(spark, f"{output}/_snapshots").items() if done]
    published = spark.read.parquet(output).select(*columns)
    if finished:
        snapshot = spark.read.parquet(f"{output}/_snapshots/version={max(finished)}").select(*columns)
        published = published.where(F.col("batch_id") > max(finished)).unionByName(snapshot)
    latest = published.groupBy(*keys).agg(F.max_by(F.struct(*values, "batch_id"), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in (*values, "batch_id")])


def current_result(spark: SparkSession, output: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The running aggregate as it is now: per key, the values published last."""
    return latest_rows(spark, output, keys, values).select(*keys, *values)

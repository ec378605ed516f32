"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns the rows that go on; between
stages they are written as Parquet and read again.  All stages but the last
return the columns of ``docs``.  ``root`` is the folder that holds the tables
``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import decontamination, near_duplicates, secret_scan, sequence_packing, toxicity
from kestrel.llm.columns import free_name
from kestrel.llm.queries import word_tokenizer
from kestrel.operators.ranking import with_position
from kestrel.session import new_work_path
from kestrel.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not; empty texts stay."""
    model = toxicity.train(docs, read_table(spark, root, "labels"), use=F.lit(True))
    name = free_name(docs.columns, "toxicity")
    empty = F.coalesce(F.length("text"), F.lit(0)) == 0
    return toxicity.score(docs, model, name=name).where(empty | (F.col(name) < 0.5)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near duplicates.

    Where an id comes with several texts, each is judged on its own, and a row
    that repeats both id and text goes.  Rows without an id all stay.
    """
    number, known = "doc_id", docs
    if docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").head(1):
        # Ids that repeat cannot tell rows apart, so rows are numbered in the order of their ids.
        number, path = free_name(docs.columns, "number"), new_work_path(spark, "numbered")
        single = docs.where("doc_id is not null").dropDuplicates(["doc_id", "text"])
        with_position(single, [F.col("doc_id"), F.col("text")], number).write.parquet(path)
        known = spark.read.parquet(path)
    groups = near_duplicates.near_duplicates(known, key=number)
    copies = groups.where(~F.col("kept")).select(F.col("id").alias(number)).distinct()
    kept = known.join(copies, number, "left_anti").select(*docs.columns)
    return kept if known is docs else kept.unionByName(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    leaks = decontamination.find_leaks(docs, read_table(spark, root, "benchmark"))
    return docs.join(leaks.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace every secret in the texts by a mark; all documents stay."""
    spans, clean = free_name(docs.columns, "spans"), free_name(docs.columns, "clean")
    found = secret_scan.scan(docs, spans_name=spans, redacted_name=clean)
    changed = {"text": F.col(clean)}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.size(spans) > 0, F.length(clean)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return found.withColumns(changed).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into training sequences of at most 2,048 tokens."""
    return sequence_packing.pack(docs, word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = new_work_path(spark, f"pipeline-{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

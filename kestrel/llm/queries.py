"""The training-data operators applied to the standard tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import (
    decontamination,
    language_id,
    merkle_manifest,
    near_duplicates,
    pivot_search,
    repeated_strings,
    secret_scan,
    sequence_packing,
    token_alignment,
    toxicity,
    warc_archive,
)
from kestrel.session import new_work_path
from kestrel.tables import read_table


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the patterned spans, and all spans."""
    found = secret_scan.scan(read_table(spark, root, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(secret_scan.spans_text("secret_spans", ("assign", "access", "hex")), 256).alias("base_sha256"),
        secret_scan.spans_text("secret_spans", secret_scan.KINDS).alias("spans"),
        count("entropy").alias("n_entropy"),
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every web page, read the archive back and report each record's payload, digest and type."""
    path = new_work_path(spark, "archive")
    warc_archive.write_archive(read_table(spark, root, "pages"), path, date="2024-01-01T00:00:00Z")
    records = warc_archive.read_archive(spark, path)
    return records.select(
        F.col("id").alias("page_id"), F.length("payload").cast("long").alias("payload_bytes"),
        warc_archive.base32_sha1(F.col("payload")).alias("payload_digest"), "record_type", "refers_to", "url",
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every 50th embedding, by cosine."""
    vectors = read_table(spark, root, "embeddings")
    return pivot_search.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def word_tokenizer() -> str:
    """Content of the word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of at most 2,048 tokens."""
    return sequence_packing.pack(read_table(spark, root, "documents"), word_tokenizer())


def fold(key: str, folds: int = 5) -> Column:
    """A row's fold, from the checksum of its id written as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside fold 0, which is held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, root, "labels"), use=fold("doc_id") != 0)
    return toxicity.score(docs, model, name="score").select(
        "doc_id", (fold("doc_id") == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), size=4).withColumnRenamed("id", "doc_id")


def leaked_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages that occur in documents, word for word or reworded."""
    return decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).withColumnRenamed("id", "doc_id")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 50-byte strings that an earlier document has."""
    found = repeated_strings.remove_repeats(read_table(spark, root, "documents"), digest=True)
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.lower(F.hex("kept")).alias("kept_sha256"))


def proved_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's proof in a manifest by language, checked against a copy in which some texts lost their capitals."""
    docs = read_table(spark, root, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    digest = lambda text: merkle_manifest.row_digest([*map(F.col, ("doc_id", "source", "lang", "n_chars")), text])
    changed = fold("doc_id", 3) == 0
    rows = docs.select("doc_id", "lang", digest(F.col("text")).alias("leaf"),
                       F.when(changed, digest(F.translate("text", capitals, capitals.lower()))).alias("copy"))
    path = new_work_path(spark, "manifest")
    merkle_manifest.write_manifest(rows, path, group="lang", order=["doc_id"])
    folded = merkle_manifest.fold(F.coalesce("copy", "leaf"), F.col("siblings"))
    return merkle_manifest.prove(spark, path).select(
        "doc_id", "leaf", F.col("group_digest").alias("subroot"), F.col("root_digest").alias("root"),
        merkle_manifest.siblings_digest(F.col("siblings")).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer line up in every document."""
    files = Path(os.environ["TOKENIZER_DIR"])
    return token_alignment.align(
        read_table(spark, root, "documents"), (files / "byte_bpe_50k.json").read_text(encoding="utf-8"), (files / "piece_bpe_32k.model").read_bytes())


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from the labelled documents outside fold 0, which is held out."""
    docs = read_table(spark, root, "documents")
    model = language_id.train(docs, use=fold("doc_id") != 0)
    found = language_id.identify(docs.select("doc_id", "text"), model, name="lang_pred")
    return found.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "lang_pred", F.col("lang_pred_score").alias("score"), F.col("lang_pred_known").alias("known"))

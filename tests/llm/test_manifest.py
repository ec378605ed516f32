"""Manifest proofs against a plain recursive version, on small made-up rows."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from kestrel.llm import merkle_manifest, queries
from kestrel.session import new_work_path


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def written(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def reduce(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The one digest that nodes end in, and for each the siblings of its way up."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
    top, above = reduce([sha(*run) for run in runs])
    return top, [[(run[:i], run[i + 1:]), *above[at]] for at, run in enumerate(runs) for i in range(len(run))]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    out = [(i, f"text {i} Ä€", "en", "web", i) for i in range(70)]
    out += [(100 + i, "Same TEXT", "fr", None, None) for i in range(9)]
    return out + [(200, None, None, None, None), (201, "", None, "", 0), (202, "LONG " * 300_000, "de", "x", 9)] + [(300, "copy", "it", "a", 1)] * 20


def manifest(spark, rows, order=("doc_id",)):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, siblings long")
    leaves = docs.withColumn("leaf", merkle_manifest.row_digest([F.col(c) for c in docs.columns]))
    path = new_work_path(spark, "manifest-test")
    merkle_manifest.write_manifest(leaves.drop("text"), path, group="lang", order=order)
    return path


def test_proofs_match_a_plain_tree(spark, rows):
    path = manifest(spark, rows)
    trees = {}
    for row in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(row[2], []).append(sha(*map(written, row)))
    groups = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: reduce(trees[g]) for g in groups}
    root, across = reduce([tops[g][0] for g in groups])
    want = []
    for at, g in enumerate(groups):
        for leaf, way in zip(trees[g], tops[g][1]):
            want.append((leaf, tops[g][0], root, [("".join(a), "".join(b)) for a, b in way + across[at]]))
    # The rows have a column called siblings already.
    proofs = merkle_manifest.prove(spark, path)
    assert "siblings" in proofs.columns and "_siblings" in proofs.columns
    got = [(r.leaf, r.group_digest, r.root_digest, [tuple(s) for s in r._siblings]) for r in proofs.collect()]
    assert sorted(got) == sorted(want)
    folded = proofs.select(merkle_manifest.fold(F.col("leaf"), F.col("_siblings")).alias("x")).distinct().collect()
    assert [r.x for r in folded] == [root]


def test_single_leaves_can_be_proved_and_changes_show(spark, rows):
    path = manifest(spark, rows)
    some = merkle_manifest.leaves(spark, path).where("row.doc_id in (3, 202)")
    proofs = merkle_manifest.prove(spark, path, some).select(
        "doc_id", (merkle_manifest.fold(F.col("leaf"), F.col("_siblings")) == F.col("root_digest")).alias("held"),
        (merkle_manifest.fold(F.lit(sha("other")), F.col("_siblings")) == F.col("root_digest")).alias("forged"))
    assert sorted(map(tuple, proofs.collect())) == [(3, True, False), (202, True, False)]


@pytest.mark.parametrize("count", [0, 1, 8, 9])
def test_few_leaves(spark, count):
    path = manifest(spark, [(i, "x", "en", None, None) for i in range(count)])
    found = merkle_manifest.prove(spark, path).collect()
    leaves = [sha(*map(written, (i, "x", "en", None, None))) for i in range(count)]
    assert {r.root_digest for r in found} == ({reduce(leaves)[0]} if count else set())
    assert len(found) == count


def test_lowered_copies_fail_the_proof(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    found = queries.proved_documents(spark, sf0001).collect()
    assert {r.doc_id for r in found} == set(texts)
    for r in found:
        changed = zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in texts[r.doc_id] or "")
        assert r.verified == (not changed)

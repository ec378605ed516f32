"""The training-data operators against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import gzip
import glob
import hashlib
import itertools
import random
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kestrel.llm import (
    decontamination,
    exchange,
    near_duplicates,
    pivot_search,
    queries,
    repeated_strings,
    secret_scan,
    sequence_packing,
    toxicity,
    warc_archive,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, toxicity string, id string"
# Made up for the tests: invented words, and a credential that opens nothing.
VOCABULARY = ["".join(random.Random(i).choices("abcdefgh", k=2 + i % 7)) for i in range(400)]
SECRET = "token = 'a8F3kQ9zL2xV7bN4mT6w'"


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    near = prose(1, 120).split()
    near[60] = "changed"
    texts = [prose(1, 120), prose(1, 120).upper(), " ".join(near), prose(2, 3), prose(2, 3), "", None, " \t\n", prose(3, 9000),
             prose(4, 40) + " " + prose(5, 70), prose(6, 30) + " " + prose(5, 70), "é ß 漢字   x", SECRET + " " + prose(7, 10), "so " * 90, "so " * 80]
    out = [(i, t, "en", None, None if t is None else len(t), "clash", "clash") for i, t in enumerate(texts)]
    return out + [out[0], out[5], (None, prose(1, 120), None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def word_sets(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    size = min(size, len(words))
    return frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1)) if words else frozenset()


def test_near_duplicates_match_all_pairs(docs, none, rows):
    found = {(r.id, r.n_shingles): r for r in near_duplicates.near_duplicates(docs, size=4).collect()}
    sets = {r[0]: word_sets(r[1], 4) for r in rows if r[0] is not None}
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    for i, held in sets.items():
        assert (found[i, len(held)].component_id, found[i, len(held)].kept) == (least[i], least[i] == i)
    assert all(r.kept and r.component_id is None for r in found.values() if r.id is None)
    assert near_duplicates.near_duplicates(none).count() == 0


def test_all_signatures_within_the_threshold_share_a_key():
    rng = np.random.default_rng(1)
    one = rng.integers(0, 2**16, (300, near_duplicates.PLACES)).astype(np.uint16)
    two = one.copy()
    for row in two:
        row[rng.choice(near_duplicates.PLACES, near_duplicates.FARTHEST, replace=False)] ^= 1
    assert (near_duplicates.chunk_keys(one) == near_duplicates.chunk_keys(two)).any(axis=1).all()


def test_leaks_are_found_exact_and_reworded(spark, docs, none):
    passage = prose(50, 40).split()
    reworded = [w for i, w in enumerate(passage) if i % 9]
    more = spark.createDataFrame([(100, prose(51, 90) + " " + " ".join(passage) + " " + prose(52, 90)), (101, prose(53, 20) + " " + " ".join(reworded))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(passage)), (8, None), (9, " "), (None, prose(1, 60)), (10, prose(54, 30))], "item_id long, text string")
    found = decontamination.find_leaks(docs.select("doc_id", "text").union(more), benchmark).collect()
    assert {(r.id, r.item_id) for r in found} == {(100, 7), (101, 7)}
    assert decontamination.find_leaks(none, benchmark).count() == 0
    assert decontamination.find_leaks(more, benchmark.limit(0)).count() == 0


def test_leaks_are_found_in_a_large_benchmark(spark):
    # Made-up words, many enough that the passages have little in common.
    words = ["".join(random.Random(i).choices("abcdefgh", k=8)) for i in range(6000)]
    text = lambda seed, size: random.Random(seed).choices(words, k=size)
    passages = {i: text(i, 38 if i % 10 else 4) for i in range(1500)}
    benchmark = spark.createDataFrame([(i, " ".join(p)) for i, p in passages.items()], "item_id long, text string")
    copies = {i: [w for at, w in enumerate(p) if i % 3 or at % 6 != 5] for i, p in passages.items()}
    table = spark.createDataFrame([(i, " ".join(text(10_000 + i, 70 + i % 40) + c + text(20_000 + i, 90))) for i, c in copies.items()], "doc_id long, text string")
    found = {(r.id, r.item_id) for r in decontamination.find_leaks(table, benchmark).collect()}
    assert len(found) == len(passages) and all(i == item for i, item in found)


def test_short_and_common_passages_flag_nothing(spark):
    # Made-up sentences; the third passage has only words that every document has.
    texts = [f"he said yes to the plan of the day number{i} and it was {prose(i, 60)}" for i in range(300)]
    benchmark = spark.createDataFrame([(1, "yes"), (2, "the plan"), (3, "he said yes to the plan of the day"), (4, prose(7, 30))], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), benchmark).collect()
    assert {(r.id, r.item_id) for r in found} == {(7, 4)}


def test_leaks_come_from_the_latent_search(spark, monkeypatch):
    passages = [(i, prose(900 + i, 80 if i % 2 else 20)) for i in range(20)]
    docs = spark.createDataFrame([(i, f"{prose(950 + i, 60)} {text} {prose(980 + i, 60)}") for i, text in passages], "doc_id long, text string")
    benchmark = spark.createDataFrame(passages, "item_id long, text string")
    assert {(r.id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(i, i) for i in range(20)}
    monkeypatch.setattr(decontamination, "latent_space", lambda part, vocabulary, weights, *_: np.zeros((len(weights), 4), np.float32))
    assert decontamination.find_leaks(docs, benchmark).count() == 0


def test_packing_is_gapless_and_keeps_every_token(docs, none, rows):
    tokenizer = queries.word_tokenizer()
    found = sequence_packing.pack(docs, tokenizer).toPandas()
    encode = sequence_packing.Tokenizer.from_str(tokenizer).encode
    for key, text in {r[0]: r[1] for r in rows if r[0] is not None}.items():
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = found[found.doc_id == key].drop_duplicates("start").sort_values("start")
        assert pieces.length.sum() == len(ids) == pieces.doc_tokens.iloc[0]
        assert [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(pieces.start, pieces.length)] == pieces.ids_crc32.tolist()
    for _, held in found.sort_values("offset").groupby("sequence_id"):
        assert held.offset.tolist() == [0, *held.length.cumsum()[:-1]] and held.length.sum() <= 2048
    assert sequence_packing.pack(none, tokenizer).count() == 0


def test_packing_solver_wastes_little():
    demand = {n: random.Random(n).randint(1, 400) for n in [*range(1, 64), *range(64, 2048, 64)]}
    patterns = sequence_packing.solve(demand)
    packed = {n: sum(p.get(n, 0) * times for p, times in patterns) for n in demand}
    assert packed == demand
    assert sum(times for _, times in patterns) <= 1.02 * sum(n * c for n, c in demand.items()) / 2048 + 1


def test_archive_gives_back_every_payload(spark, scratch):
    rows = [(1, "http://a/", "<p>same</p>"), (2, "http://b/", "<p>same</p>"), (3, None, None), (4, "http://c/\r\nx", ""), (5, "http://d/", "é" * 5000), (5, "http://d/", "é" * 5000)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    warc_archive.write_archive(pages, f"{scratch}/archive", "2024-01-01T00:00:00Z")
    records = warc_archive.read_archive(spark, f"{scratch}/archive")
    found = {r.id: r for r in records.collect()}
    assert {i: bytes(r.payload).decode() for i, r in found.items()} == {i: h or "" for i, _, h in rows}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == 3
    warc_archive.write_warc_files(records, f"{scratch}/warc")
    text = b"".join(gzip.open(f).read() for f in glob.glob(f"{scratch}/warc/part-*"))
    assert text.count(b"WARC/1.1\r\n") == 6 and b"\r\n\r\n<p>same</p>\r\n\r\n" in text
    warc_archive.write_archive(pages.limit(0), f"{scratch}/none", "2024-01-01T00:00:00Z")
    assert warc_archive.read_archive(spark, f"{scratch}/none").count() == 0


def test_secrets_are_found_and_redacted(docs, none, rows):
    found = secret_scan.scan(docs)
    assert found.count() == len(rows)
    row = found.where("doc_id = 12").first()
    assert ("assign", 0, len(SECRET) - 1) in [tuple(s) for s in row.secret_spans] and "a8F3" not in row.redacted_text
    assert found.where("size(secret_spans) > 0").count() == 1
    assert secret_scan.scan(none).count() == 0
    # Made-up strings: a random key, a UUID and a plain word.
    allowed = secret_scan.re.compile("|".join(secret_scan.ALLOWED))
    kinds = [k for k, *_ in secret_scan.find_spans("x9Qf7LmZ2pRt5VbK8nWc 123e4567-e89b-12d3-a456-426614174000 " + "abcdefghijklmnopqrstuvwxyz", allowed)]
    assert kinds == ["entropy"]
    # Made-up keys without a digit, and words that only look long.
    for text, held in (("xQfLmZpRtVbKnWcHsGyD", 1), ("qW+eRtYuIo/PaSdFgHjKl", 1), ("Some-Long_PATH/of/ordinary-Words", 0), ("INTERNATIONALIZATIONS", 0),
                       ("src/main/java/com/Example2/MyControllerTest", 0), ("thumbnail_widget_v2_background", 0), ("IPhoneMacBookWristband", 0), ("z" * 50_000, 0)):
        assert len(secret_scan.find_spans(text, allowed)) == held


def test_toxicity_is_learnt(spark, docs, none, rows):
    # An invented insult stands for toxic text.
    texts = [(i, prose(i, 40) + (" grumbleface " if i % 3 == 0 else " ") + prose(i + 900, 30)) for i in range(400)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(table, labels, use=F.col("doc_id") < 300)
    held = toxicity.score(table.where("doc_id >= 300"), model).collect()
    assert np.mean([(r.toxicity >= 0.5) == (r.doc_id % 3 == 0) for r in held]) > 0.95
    assert toxicity.score(docs, model).where("toxicity between 0 and 1").count() == len(rows)
    assert toxicity.score(none, toxicity.train(none, labels.limit(0), F.lit(True))).count() == 0


def test_fitting_toxicity_takes_little_memory_where_it_is_called(spark):
    texts = spark.createDataFrame([(i, prose(i, 60), i % 2) for i in range(200)], "doc_id long, text string, toxic int")
    tracemalloc.start()
    model = toxicity.train(texts.select("doc_id", "text"), texts.select("doc_id", "toxic"), F.lit(True))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.count_nonzero(model.weights) and peak < 5 * model.weights.nbytes


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((1500, 16))
    vectors[10:14] = vectors[9]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0, None] * 8), (2004, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = pivot_search.nearest(table, table.where("vec_id % 5 = 0"), k=5).toPandas().groupby("query_id").vec_id.apply(list)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for query in range(0, 1500, 5):
        score = unit @ unit[query]
        score[query] = -9
        hits += len(set(found[query]) & set(np.argsort(-score)[:5].tolist()))
    assert len(found) == 300 and hits >= 0.9 * 1500
    assert found[10][:4] == [9, 11, 12, 13]
    assert pivot_search.nearest(table.limit(0), table.limit(0), k=5).count() == 0


def block_of(number: int, texts: list[str]) -> dict:
    rows = pa.RecordBatch.from_pydict({"id": [number * 10_000 + i for i in range(len(texts))], "text": texts, "at": [number] * len(texts)})
    return next(repeated_strings.text_blocks(iter([rows]))).to_pylist()[0]


def deliver(messages: list[dict], work) -> list[dict]:
    """What the targets make of their messages, without Spark."""
    ordered = sorted(messages, key=lambda m: (m["target"], m["tag"], m["source"]))
    return [out for target, held in itertools.groupby(ordered, key=lambda m: m["target"]) for out in work(target, list(held))]


def test_answers_leave_in_bounded_batches():
    rows = [{"a": bytes(exchange.BATCH_BYTES // 2)}] * 5
    assert [len(held) for held in exchange.bounded(rows)] == [2, 2, 1]


def test_answers_on_repeated_parts_do_not_walk_the_corpus_for_every_block():
    rng, none = np.random.default_rng(1), np.zeros(0, np.uint32)
    corpus = np.unique(rng.integers(0, 2**32, 400_000, dtype=np.uint32))
    everything = [exchange.message(0, repeated_strings.PARTS, block, corpus, none) for block in (0, 1)]
    few = [exchange.message(0, repeated_strings.PARTS, block, np.sort(rng.choice(corpus, 50)), none) for block in range(2, 2_000)]
    phrases = [exchange.message(0, repeated_strings.PHRASES, 0, none.astype(np.uint64), none.astype(np.int64))]
    begun = time.process_time()
    found = [m for m in repeated_strings._first_documents(0, phrases + everything + few) if m["tag"] == repeated_strings.PARTS]
    # Looking the parts up takes about a second; 2,000 walks through 400,000 parts take minutes.
    assert time.process_time() - begun < 20
    assert all(np.array_equal(np.frombuffer(m["a"], np.uint32), np.unique(np.frombuffer(asked["a"], np.uint32)))
               for m, asked in zip(found, everything + few))


def test_repeated_strings_match_brute_force(docs, none, rows):
    found = {r.id: bytes(r.kept) for r in repeated_strings.remove_repeats(docs).collect() if r.id is not None}
    seen: set[bytes] = set()
    for key, text in sorted({r[0]: r[1] for r in rows if r[0] is not None}.items()):
        data = (text or "").encode()
        strings = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = {i + j for i, s in enumerate(strings) if s in seen for j in range(50)}
        assert found[key] == bytes(b for i, b in enumerate(data) if i not in gone)
        seen |= set(strings)
    assert repeated_strings.remove_repeats(none).count() == 0


def test_repeated_strings_keep_little_beside_the_texts():
    texts = [[f"{prose(b * 1000 + i, 300)} {prose(i, 20)} {prose(b * 1000 + i + 500, 300)}" for i in range(60)] for b in range(1, 4)]
    blocks = [block_of(b, held) for b, held in enumerate(texts)]
    size = lambda messages: sum(len(m[x]) for m in messages for x in "abcd" if m.get(x))
    asked = [m for b in repeated_strings._ask(4)(exchange.batch_of([b]) for b in blocks) for m in b.to_pylist()]
    answers = deliver(asked, repeated_strings._first_documents)
    # Only phrases that a document repeats come back, and what a block keeps for later takes a few bytes per run.
    assert size(m for m in answers if m["tag"] == repeated_strings.PHRASES) < size(m for m in asked if m["tag"] == repeated_strings.PHRASES) / 10
    left = deliver(blocks + answers, repeated_strings._suffixes(4))
    runs = sum(len(m["b"]) // 4 for m in left if m["tag"] == repeated_strings.SUFFIXES)
    assert runs > 500 and size(m for m in left if m["tag"] == repeated_strings.DONE) < 4 * runs
    found = deliver(blocks + deliver(left, repeated_strings._first_holders), repeated_strings._cut)
    assert len(found) == 180 and all((r["n_removed"] > 0) == (r["id"] >= 10_000) for r in found)


def test_a_common_line_does_not_gather_in_one_place():
    line = " ".join(VOCABULARY[:16])
    texts = [[f"{prose(b * 1000 + i, 40)} {line} {prose(b * 1000 + i + 500, 40)}" for i in range(300)] for b in range(1, 4)]
    blocks = [block_of(b, held) for b, held in enumerate(texts)]
    asked = [m for b in repeated_strings._ask(32)(exchange.batch_of([b]) for b in blocks) for m in b.to_pylist()]
    left = deliver(blocks + deliver(asked, repeated_strings._first_documents), repeated_strings._suffixes(32))
    sent = [m for m in left if m["tag"] != repeated_strings.DONE]
    for m in sent:
        if m["tag"] == repeated_strings.STRINGS:
            assert len(np.unique(np.frombuffer(m["a"], np.uint64))) == len(m["a"]) // 8
            continue
        # No block sends the suffixes of one part from many documents.
        sizes = np.frombuffer(m["b"], np.int32) + repeated_strings.LENGTH - 1
        runs = np.split(np.frombuffer(m["c"], np.uint8), np.cumsum(sizes)[:-1])
        held = {(repeated_strings.parse(run)[0][0], owner) for run, owner in zip(runs, np.frombuffer(m["a"], np.int64))}
        assert max(np.unique([part for part, _ in held], return_counts=True)[1]) < repeated_strings.FREQUENT
    state = [m for m in left if m["tag"] == repeated_strings.DONE]
    found = {r["id"]: r["kept"] for r in deliver(blocks + state + deliver(sent, repeated_strings._first_holders), repeated_strings._cut)}
    seen: set[bytes] = set()
    for key, text in ((b * 10_000 + i, t.encode()) for b, held in enumerate(texts) for i, t in enumerate(held)):
        strings = [text[i:i + 50] for i in range(len(text) - 49)]
        gone = {i + j for i, s in enumerate(strings) if s in seen for j in range(50)}
        assert found[key] == bytes(c for i, c in enumerate(text) if i not in gone)
        seen |= set(strings)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_pipeline_stages_take_odd_and_empty_tables(spark, sf0001, docs, none, rows, name, stage):
    kept = stage(spark, docs, sf0001)
    if name != "packing":
        assert kept.columns == docs.columns
        assert {3, 5, 6, 7, 8, 9, 11} <= {r.doc_id for r in kept.select("doc_id").collect()}
    assert stage(spark, none, sf0001).count() == 0
    if name == "near_duplicates":
        assert sorted(r.doc_id for r in kept.where("doc_id is not null").select("doc_id").collect()) == [0, 3, 5, 6, 7, 8, 9, 10, 11, 12, 13]


def test_texts_that_share_an_id_are_judged_one_by_one(spark, sf0001):
    rows = [(1, prose(1, 50)), (2, prose(2, 50)), (2, prose(1, 50)), (2, prose(3, 50)), (2, prose(3, 50)), (3, ""), (3, ""), (None, prose(1, 50))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf0001).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[1], rows[3], rows[5], rows[7]], key=str)


def test_digest_of_kept_bytes(spark):
    table = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    assert bytes(repeated_strings.remove_repeats(table, digest=True).first().kept) == hashlib.sha256(b"abc").digest()

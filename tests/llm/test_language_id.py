"""Language identification: held-out accuracy, odd rows, and texts unlike anything learnt."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from kestrel.llm import language_id, queries

# Invented words of two made-up languages with letters in common.
WORDS = {"xa": ["".join(random.Random(i).choices(["ta", "ro", "mi", "ész"], k=3)) for i in range(60)],
         "xb": ["".join(random.Random(i).choices(["ost", "erk", "und", "ta"], k=3)) for i in range(60)]}


def prose(lang: str, seed: int, words: int = 30) -> str:
    return " ".join(random.Random(seed).choices(WORDS[lang], k=words))


def labelled(spark):
    rows = [(i, prose(lang, i), lang, "clash") for i, lang in enumerate(["xa", "xb"] * 60)]
    odd = [(500, None, "xa", None), (501, "", "xb", None), (502, "12 !?", "xc", None), (503, prose("xa", 1), None, None), (None, prose("xb", 2), "xb", None)]
    return spark.createDataFrame(rows + odd + rows[:1] * 40, "doc_id long, text string, lang string, Language_Score string")


def test_held_out_documents_get_their_language(spark, sf001):
    found = queries.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").toPandas()
    held_out = found[found.held_out]
    assert (held_out.lang == held_out.lang_pred).mean() > 0.98
    assert found.score.between(0, 1).all() and held_out.known.mean() > 0.95


def test_labels_of_held_out_rows_are_not_used(spark):
    docs = labelled(spark)
    use = F.coalesce(F.col("doc_id") % 5 != 0, F.lit(False))
    one = language_id.train(docs, use)
    other = language_id.train(docs.withColumn("lang", F.when(use, F.col("lang")).otherwise("zz")), use)
    assert one.languages == other.languages and np.allclose(one.centroids, other.centroids)


def test_odd_texts(spark):
    model = language_id.train(labelled(spark), F.lit(True))
    assert set(model.languages) == {"xa", "xb"}
    texts = [None, "", " 12!? ", "\U0001f600", prose("xa", 900), prose("xb", 901).upper(), prose("xa", 902, 200_000), "ççç ççç žžž"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, LANGUAGE string")
    found = language_id.identify(docs, model).orderBy("doc_id").collect()
    assert [r.language for r in found[:7]] == ["und"] * 4 + ["xa", "xb", "xa"]
    assert [r.language_known for r in found] == [False] * 4 + [True] * 3 + [False]
    assert found[7].language in model.languages and docs.where("false").transform(language_id.identify, model).count() == 0


def test_nothing_learnt(spark):
    model = language_id.train(labelled(spark), F.lit(False))
    assert model.languages == [] and model.identify("some text") == ("und", 0.0, False)

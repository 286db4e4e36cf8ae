"""Languages are learnt from some documents and tested on others."""

from __future__ import annotations

import random

from invented_texts import ODD_TEXTS, documents
from pyspark.sql import functions as F

from meterline.llm import language

WORDS = {"en": "the and of to a in that is was he for it with as his on be at by had".split(),
         "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
         "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur".split()}


def _text(draw, lang):
    return " ".join(draw.choices(WORDS[lang], k=draw.randint(15, 60)))


def test_held_out_texts_and_odd_ones(spark):
    draw = random.Random(6)
    rows = [(i, _text(draw, lang), lang, "web") for i, lang in enumerate(list(WORDS) * 120)]
    docs = documents(spark, rows)
    model = language.learn(docs.where("doc_id % 4 > 0").withColumn("language", F.lit("clash")))
    found = language.identify(docs.where("doc_id % 4 = 0").drop("lang"), model).collect()
    right = {row[0]: row[2] for row in rows}
    assert sum(right[row["doc_id"]] == row["lang_pred"] for row in found) >= 0.97 * len(found)
    assert all(0 <= row["score"] <= 1 for row in found)

    odd = dict(enumerate([*ODD_TEXTS, "12 34 !?", _text(draw, "de").upper(), "ж" * 200]))
    predicted = {row["doc_id"]: row for row in language.identify(documents(spark, odd), model).collect()}
    for i, text in odd.items():
        assert (predicted[i]["lang_pred"] == "und") == (not any(map(str.isalpha, text or "")))
    assert predicted[len(odd) - 2]["lang_pred"] == "de"
    assert predicted[len(odd) - 1]["rejected"] and not predicted[len(odd) - 2]["rejected"]


def test_without_labels_nothing_is_determined(spark):
    docs = documents(spark, [(1, "some text", None, "web"), (2, None, "en", "web")])
    model = language.learn(docs)
    assert {row["lang_pred"] for row in language.identify(docs, model).collect()} == {"und"}
    assert language.identify(docs.limit(0), model).count() == 0


def test_accuracy_on_the_sample_corpus(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.learn(docs.where(~held_out))
    found = language.identify(docs.where(held_out), model).where("lang_pred <> 'und'").join(
        docs.select("doc_id", "lang").where("lang is not null"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.95

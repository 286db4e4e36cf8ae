"""Each stage takes the columns of the documents and keeps clean ones; the last packs them."""

from __future__ import annotations

import corpus_pipeline
from invented_texts import documents, prose
from pyspark.sql import functions as F


def test_stages_take_effect(spark):
    passage = prose(900, 72)
    texts = {i: prose(i, 200) for i in range(1, 40)}
    texts |= {50: texts[1] + " x", 51: "Too short.", 52: f"{prose(52, 80)} {passage} {prose(53, 80)}",
              54: f"{prose(54, 80)} {passage} {prose(55, 80)}",
              56: f"{prose(56, 90)} Write to a.b@c.example soon."}  # made up for the test
    docs = documents(spark, texts).withColumns({"n_chars": F.length("text"), "component_id": F.lit("clash")})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").cache()
    kept = {row["doc_id"]: row for row in docs.collect()}
    assert set(kept) == set(texts) - {50, 51}
    assert kept[54]["text"] == f"{prose(54, 80)} {prose(55, 80)}"
    assert kept[56]["text"].endswith("Write to <email> soon.")
    assert all(row["text"] == texts[i] for i, row in kept.items() if i not in (54, 56))
    assert all(row["n_chars"] == len(row["text"]) for row in kept.values())


def test_runs_over_sample_and_odd_rows(spark, small, odd):
    for folder in (small, odd):
        found = corpus_pipeline.run(spark, folder)
        sequences = found.groupBy("sequence_id").agg(F.sum("length").alias("filled"))
        assert sequences.where("filled > 4096").count() == 0
        assert found.select("doc_id").distinct().count() > 50

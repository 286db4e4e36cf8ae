"""Fingerprints are compared with a plain version, and the match guarantee is tried out."""

from __future__ import annotations

import random

import pytest
from invented_texts import ODD_TEXTS, documents, prose
from pyspark.sql import functions as F

from meterline.llm import winnowing
from meterline.llm.winnowing import GRAM, WINDOW


def _plain(text):
    """Each window's smallest hash, the rightmost of equal ones, once."""
    hashes, kept = winnowing.gram_hashes(text), []
    window = min(WINDOW, len(hashes))
    for i in range(len(hashes) - window + 1):
        at = min(range(i, i + window), key=lambda j: (hashes[j], -j))
        if kept[-1:] != [at]:
            kept.append(at)
    return [(int(hashes[i]), i) for i in kept]


@pytest.mark.parametrize("size", [1, GRAM - 1, GRAM, GRAM + 1, GRAM + WINDOW - 2, GRAM + WINDOW - 1, 400])
def test_windows_keep_their_smallest_hash(size):
    draw = random.Random(size)
    for letters in ("a", "ab", "abcdefgh é\U0001f600"):
        text = "".join(draw.choices(letters, k=size))
        hashes = winnowing.gram_hashes(text)
        of_gram = {}
        for i, value in enumerate(hashes):
            assert of_gram.setdefault(text[i:i + GRAM], value) == value
        assert len(set(of_gram.values())) == len(of_gram)
        assert list(zip(*(part.tolist() for part in winnowing.winnow(text)))) == _plain(text)


def test_long_enough_shared_passages_are_always_found():
    for seed in range(50):
        shared = prose(seed, 20)[:GRAM + WINDOW - 1]
        one, other = prose(seed + 100, 30) + shared + prose(seed + 200, 9), prose(seed + 300, 5) + shared
        places = []
        for text in (one, other):
            start = text.index(shared)
            places.append({h for h, p in zip(*winnowing.winnow(text)) if start <= p <= start + len(shared) - GRAM})
        assert places[0] & places[1]


def test_fingerprints_of_a_table(spark):
    long = prose(1, 30_000)
    rows = [(i, text, "en", "web") for i, text in enumerate([*ODD_TEXTS, long, long, long[:len(long) // 2]])] + [(None, "a", None, None)]
    docs = documents(spark, rows).withColumns({"hashes": F.lit("clash"), "first": F.lit(long)})
    found = (winnowing.with_fingerprints(docs, {"own": "text", "other": "first"})
             .withColumns({"near": winnowing.likeness("own", "other"), "self": winnowing.likeness("own", "own"),
                           "written": winnowing.written("own")}).collect())
    assert len(found) == len(rows) and {row["self"] for row in found} == {1.0}
    by_id = {row["doc_id"]: row for row in found}
    last = len(rows) - 2
    assert by_id[0]["written"] == by_id[1]["written"] == "" and by_id[0]["near"] == 0
    assert by_id[last - 1]["written"] == by_id[last - 2]["written"] and by_id[last - 1]["near"] == 1
    assert 0.4 < by_id[last]["near"] < 0.6
    assert winnowing.with_fingerprints(docs.limit(0), {"own": "text"}).count() == 0

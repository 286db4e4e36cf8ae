"""Pattern spans are compared with plain patterns; the tagger with numbers that it wasn't trained on.

All addresses and numbers here are made up.
"""

from __future__ import annotations

import random
import re

import numpy as np
from invented_texts import ODD_TEXTS, documents, prose
from pyspark.sql import functions as F

from meterline.llm import personal_data
from meterline.llm.char_tagger import CharTagger

PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
            r"[0-9](?:[\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _plain_spans(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (kind == 0 or kind == 1 and all(int(part) < 256 for part in match[0].split("."))
                    or kind == 2 and 16 <= len(digits) <= 19 and _luhn(digits) or kind == 3 and 8 <= len(digits) <= 15):
                found.append((kind, *match.span()))
    return found


def test_patterns_match_plain_ones():
    draw = random.Random(7)
    parts = ["1", "255", "256", "007", ".", "..", "-", " ", "+", "(", ")", "@", "a", "b.c", "x@y", "x@y.z", "%", "é",
             "4111111111111111", "4111 1111 1111 1111", "\n", "192.168.0.1", "+1 555 123 4567"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 12)))
        assert personal_data.pattern_spans(text) == _plain_spans(text), text


def test_gradient_of_the_tagger():
    tagger = CharTagger(3, hidden=3)
    tagger.weights = {name: w.astype(np.float64) for name, w in tagger.weights.items()}
    draw = np.random.default_rng(8)
    codes, tags = draw.integers(32, 127, (4, 9), np.uint8), draw.integers(0, 3, (4, 9))
    _, gradient = tagger.loss_and_gradient(codes, tags)
    for name, weights in tagger.weights.items():
        at = np.unravel_index(np.abs(gradient[name]).argmax(), weights.shape)
        losses = []
        for step in (1e-3, -2e-3):
            weights[at] += step
            losses.append(tagger.loss_and_gradient(codes, tags)[0])
        weights[at] += 1e-3
        assert np.isclose((losses[0] - losses[1]) / 2e-3, gradient[name][at], rtol=0.02, atol=1e-4), name


def _phone(draw):
    return " ".join(str(draw.randint(200, 989)) for _ in range(3)) + str(draw.randint(0, 9))


def _texts(seed, plus):
    draw = random.Random(seed)
    return {seed * 1000 + i: f"{prose(seed * 1000 + i, 30)} Call us at {plus}{draw.randint(1, 9)} {_phone(draw)} or write "
                             f"to m{i}@mail{i % 7}.example now. {prose(i, 20)}" for i in range(300)}


def test_the_tagger_adds_phone_numbers_without_a_plus(spark):
    tagger = personal_data.train_tagger(documents(spark, _texts(1, "+")))
    texts = {i: text for i, text in _texts(2, "").items() if i % 10 == 0}
    found = personal_data.find_personal_data(documents(spark, texts), tagger).collect()
    assert all((row["n_email"], row["n_phone"]) == (1, 0) for row in found)
    assert sum("phone:" in row["spans"] for row in found) >= 0.9 * len(found)
    clean = documents(spark, {i: prose(i, 300) + " in 1984, 12 of 300." for i in range(50)})
    assert personal_data.find_personal_data(clean, tagger).where("spans <> ''").count() == 0


def test_added_spans_are_whole_numbers(monkeypatch):
    text = "Dial 5550109999123, or 4111.1111.1111.1111"
    finds = {(3, 5, 15): [], (3, 7, 18): [], (3, 5, 18): [(3, 5, 18)], (3, 4, 19): [(3, 5, 18)], (1, 23, 42): [], (2, 23, 42): [(2, 23, 42)]}
    for find, added in finds.items():
        monkeypatch.setattr(personal_data, "tagged_spans", lambda texts, tagger: [[find]])
        assert personal_data.all_spans([text], CharTagger(5)) == [([], added)], find


def test_the_sample_is_bounded_and_counts_copies_once(spark, monkeypatch):
    taught = []
    monkeypatch.setattr(CharTagger, "train", lambda self, codes, tags: taught.append(codes))
    copies = {i: "Write to a.b@c.example or call +1 555 010 9999." for i in range(500)}
    others = {1000 + i: f"{prose(i, 9)} m{i}@mail.example {prose(i, 9)}" for i in range(50)}
    personal_data.train_tagger(documents(spark, copies))
    assert len(taught.pop()) <= 3
    personal_data.train_tagger(documents(spark, copies | others), windows=400)
    assert 3 < len({row.tobytes() for row in taught[0]}) == len(taught[0]) <= 400


def test_masks_only_personal_data(spark):
    texts = dict(enumerate(ODD_TEXTS)) | {50: "é a.b@c.example, 10.0.0.1 and +1 (555) 010-9999.", 51: "x" * 50_000 + "@"}
    docs = documents(spark, texts).withColumn("spans", F.lit("clash"))
    masked = personal_data.without_personal_data(docs, None)
    assert masked.columns == docs.columns
    assert {row["doc_id"]: row["text"] for row in masked.collect()} == texts | {50: "é <email>, <ip> and <phone>."}
    assert personal_data.train_tagger(docs.where("doc_id < 50")) is None
    assert personal_data.find_personal_data(docs.limit(0), None).count() == 0

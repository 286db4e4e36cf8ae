"""Phrases are compared with a plain count of all runs of words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from meterline.llm import collocations


def _plain(rows, least, longest, most):
    counts, n, found = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, own in counts.items():
        frequent = {phrase: times for phrase, times in own.items() if len(phrase) > 1 and times >= least}
        inside = {phrase[i:i + size] for phrase, times in frequent.items() for size in range(2, len(phrase))
                  for i in range(len(phrase) - size + 1) if times >= own[phrase[i:i + size]]}
        scored = []
        for phrase in frequent.keys() - inside:
            a = own[phrase]
            score, k = min((1000 * a * n[lang] // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        found += [(lang, rank, phrase.decode(), -a, left, right, n[lang], -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(found)


@pytest.mark.parametrize("least, longest, most", [(20, 5, 50), (5, 4, 2000), (3, 2, 10)])
def test_equals_a_plain_count(spark, monkeypatch, least, longest, most):
    monkeypatch.setattr(collocations, "WORDS_PER_SHARD", 1000)
    monkeypatch.setattr(collocations, "WORDS_PER_ROW", 300)
    draw = random.Random(least)
    parts = ["a ", "b ", "B ", "c ", "d\t", "é ", "É ", ". ", "\n", " ", "a b c ", "\x1c ", "\xa0 ", "x,"]
    rows = [("".join(draw.choices(parts, k=draw.choice([0, 3, 60, 300]))), draw.choice(["en", "de", None, "und"]))
            for _ in range(120)]
    rows += [(None, "en"), ("", None), ("a b " * 5_000, "de")] + [rows[5]] * 20
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "text string, lang string, phrase string")
    found = collocations.collocations(docs, least, longest, most)
    assert sorted(map(tuple, found.collect())) == _plain(rows, least, longest, most)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_very_common_pairs_are_dealt_by_three_words(spark, monkeypatch):
    monkeypatch.setattr(collocations, "VERY_COMMON", 150)
    monkeypatch.setattr(collocations, "WORDS_PER_BUCKET", 300)
    draw = random.Random(7)
    # Made-up texts of few words, two of them in every other place.
    rows = [(" ".join(draw.choices(["a", "b", "c", "d", "e", "f."], [9, 9, 2, 2, 1, 1], k=40)), draw.choice(["en", "de"]))
            for _ in range(60)]
    found = collocations.collocations(spark.createDataFrame(rows, "text string, lang string"), 5, 5, 100)
    assert sorted(map(tuple, found.collect())) == _plain(rows, 5, 5, 100)


@pytest.mark.parametrize("very_common", [False, True])
def test_a_shard_reports_a_phrase_for_each_word_at_most(very_common):
    numbers = np.random.default_rng(3).integers(0, 30, 5_000)
    text = pa.table({"place": [0], "words": [collocations._packed(numbers)]})
    known = np.arange(1, 30)
    words = pa.table({"found": [collocations._packed(np.array([known, known, np.full(29, very_common)]))]})
    reports = collocations._reports(text, words, 5, 4)["phrases"].to_pylist()
    told = sum(len(collocations._unpacked(part)) // 6 for part in reports)
    # Pairs of very common words are reported besides.
    assert 0 < told <= np.count_nonzero(numbers) + (29 ** 2 if very_common else 0)


def test_scores_pass_64_bits(spark):
    a, l, r, n = 10 ** 12 + 7, 10 ** 12 + 9, 10 ** 12 + 11, 10 ** 13 + 1
    [(score,)] = spark.createDataFrame([(a, l, r, n)], "a bigint, l bigint, r bigint, n bigint").select(collocations.score()).collect()
    assert score == 1000 * a * n // (l * r)


def test_large_keys_are_ordered_too():
    keys = np.array([2 ** 62, 5, 2 ** 62, 0, 5])
    assert collocations._order(keys).tolist() == [3, 1, 4, 0, 2] == np.argsort(keys, kind="stable").tolist()

"""Counts are compared with a plain version; thresholds with texts made to fail or pass them."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from invented_texts import ODD_TEXTS, documents, prose
from pyspark.sql import functions as F

from meterline.llm import quality

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def _counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_counts_match_a_plain_version(spark):
    draw = random.Random(2)
    texts = dict(enumerate(ODD_TEXTS))
    for i in range(100, 260):  # few words, so windows and lines repeat in many ways
        texts[i] = "".join(draw.choice(("a", "b", "é#")) + draw.choice((" ", " ", "\n", "\t ", "\r\n", "\x0b"))
                           for _ in range(draw.randint(5, 60)))
    found = quality.measured(documents(spark, texts)).collect()
    assert {row["doc_id"]: tuple(row[c] for c in COUNTS) for row in found} == {
        i: _counts(text) for i, text in texts.items()}


def _marks(symbols, count):
    """Words full of symbols, all different."""
    return "".join(f" {symbols}{i}" for i in range(count))


@pytest.fixture(scope="module")
def two_sites(spark):
    """A site where symbols are usual, one where they aren't, and one with too few texts to tell."""
    rows = [(i, prose(i) + _marks("#|", 5 * (i % 12)), "en", "code") for i in range(300)]
    rows += [(1000 + i, prose(i + 500), "en", "news") for i in range(300)]
    rows += [(2000, prose(2000), "en", "small"), (2001, prose(2001) + _marks("#|$%<>", 400), "en", "small")]
    rows += [(3000, prose(3000) + _marks("#|", 55), "en", "news"), (3001, prose(3001), None, None),
             (3002, "Too short.", None, None)]
    return documents(spark, rows)


def test_thresholds_follow_the_source(two_sites):
    rejected = {row["doc_id"] for row in quality.judged(two_sites).where("not kept").collect()}
    assert rejected == {2001, 3000, 3002}


def test_tables_are_kept_and_limits_follow_group_size(spark):
    table = " | ".join(prose(5000).split())
    rows = [(i, prose(i), "en", "news") for i in range(60)] + [(100, table, "en", "news")]
    rows += [(200 + i, prose(i) + _marks("#|", 5 * (i % 12)), "en", "code") for i in range(100)]
    measures = quality.measured(documents(spark, rows))
    assert [row["doc_id"] for row in quality.judged(documents(spark, rows)).where("not kept").collect() if row["doc_id"] <= 100] == []

    def limit(least):
        found = quality.thresholds(measures, quality.Limits(least_documents=least)).where("source = 'code'")
        return found.first()["max_symbol_ratio"]

    own, half, language = limit(1), limit(200), limit(10 ** 9)
    assert own != language and abs(half - (own + language) / 2) < 1e-6


def test_rejected_documents_go_with_all_their_rows(two_sites):
    docs = two_sites.withColumns({"n_words": F.lit("clash"), "kept": F.lit(False)})
    left = quality.without_rejected(docs)
    assert left.columns == docs.columns
    assert left.count() == docs.count() - 3
    assert quality.without_rejected(docs.limit(0)).count() == 0

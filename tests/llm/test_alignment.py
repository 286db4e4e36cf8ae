"""Alignment is compared with the two libraries' own tokens and a plain search for shared ends."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from invented_texts import ODD_TEXTS, documents, prose
from tokenizers import Tokenizer

from meterline.llm import alignment


@pytest.fixture(scope="module")
def files(vocabularies):
    return os.path.join(vocabularies, "byte_bpe_50k.json"), os.path.join(vocabularies, "piece_bpe_32k.model")


def _groups(a_sizes, b_sizes, a, b):
    a_ends, b_ends = list(accumulate(a_sizes)), list(accumulate(b_sizes))
    groups, i, j = [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        k, m = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
        groups.append((a[i:k], b[j:m]))
        i, j = k, m
    return groups


def _plain(rows, files):
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    aligned, docs_of = [], Counter()
    for doc_id, text in rows:
        links, groups, a, b = [], [], [], []
        if text:
            a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
            pieces = [bytes([int(p[1:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in zip(b, map(second.id_to_piece, b))]
            if b"".join(pieces) == f" {text}".encode():
                groups = _groups([len(first.id_to_token(i)) for i in a], map(len, pieces), a, b)
                links = [(x, y) for own, other in groups for x in own for y in other]
            else:
                a, b = [], []
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        docs_of.update(set(links))
        aligned.append((doc_id, len(a), len(b), len(groups), links, sha256(written.encode()).hexdigest() if a else ""))
    best = defaultdict(int)
    for (x, _), docs in docs_of.items():
        best[x] = max(best[x], docs)
    return [(doc_id, n_a, n_b, n_groups, len(links), sum(docs_of[link] == best[link[0]] for link in links),
             sum(docs_of[link] for link in links), written) for doc_id, n_a, n_b, n_groups, links, written in aligned]


def test_equals_the_libraries_tokens(spark, files, monkeypatch):
    monkeypatch.setattr(alignment, "PAIRS_PER_BUNDLE", 5_000)
    draw = random.Random(4)
    parts = [*ODD_TEXTS[2:14], "'ll", "123", "...", "the", " over", "\n ", "\n  ", " \n", "▁", "a▁b"]
    texts = [*ODD_TEXTS, *("".join(draw.choices(parts, k=12)) for _ in range(150)), prose(1), prose(1), "#" * 9_999, prose(2, 5_000)]
    rows = [*enumerate(texts), (None, "a"), (3, "b"), (3, "b")]
    docs = documents(spark, [(i, text, None, None) for i, text in rows]).withColumnRenamed("lang", "pair")
    found = alignment.align_tokens(docs, *files)
    order = lambda row: (row[0] is None, row[0] or 0, row[1:])
    assert sorted(map(tuple, found.collect()), key=order) == sorted(_plain(rows, files), key=order)
    assert alignment.align_tokens(docs.limit(0), *files).count() == 0


def test_cuts_are_all_shared_ends():
    draw = np.random.default_rng(3)
    for share in (0.01, 0.2, 0.7):
        for _ in range(50):
            a, b = (np.append(np.flatnonzero(draw.random(300) < share), 300) for _ in range(2))
            assert alignment.shared_cuts(a, b, np.array([0, len(a)])).tolist() == np.flatnonzero(np.isin(a, b)).tolist()


def test_links_of_large_groups_are_counted_alike(monkeypatch):
    draw = np.random.default_rng(5)
    a, b = draw.integers(0, 9, 400), draw.integers(0, 9, 300)
    starts = np.array([0, 1, 150, 400]), np.array([0, 2, 3, 300])

    def counted():
        total = Counter()
        for group, pair, times in zip(*alignment._links(a, b, *starts)):
            total[group, pair] += times
        return total

    together = counted()
    monkeypatch.setattr(alignment, "MOST_SINGLE_LINKS", 10 ** 9)
    assert counted() == together and sum(together.values()) == 2 + 149 + 250 * 297

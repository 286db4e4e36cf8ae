"""The search is compared with all products, over vectors of many lengths and directions."""

from __future__ import annotations

import math
import random

from meterline.llm import top_products


def _usable(vector):
    return bool(vector) and all(x is not None and math.isfinite(x) for x in vector)


def _by_brute_force(rows, is_query, k):
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and _usable(v)]
    found = set()
    for q, asked in whole:
        if is_query(q):
            scores = sorted((-sum(a * b for a, b in zip(asked, v)), i) for i, v in whole
                            if i != q and len(v) == len(asked))
            found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return found


def _search(spark, rows, divisor, k=5):
    frame = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id bigint, embedding array<float>, id string")
    vectors = top_products.scaled(frame)
    result = top_products.top_products(vectors.where(f"id % {divisor} = 0"), vectors, k)
    return {tuple(row) for row in result.select("query_id", "rank", "vec_id", "score").collect()}


def test_finds_the_largest_products(spark, monkeypatch):
    monkeypatch.setattr(top_products, "VECTORS_PER_BLOCK", 64)
    monkeypatch.setattr(top_products, "QUERIES_PER_BLOCK", 16)
    draw = random.Random(3)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(900):
        length = draw.choice((0.05, 1, 1, 1, 4))
        noise = draw.choice((0.02, 0.8))
        vector = [length * (c + draw.gauss(0, noise)) for c in centres[i % 4]]
        if i % 9 == 0:  # one strong coordinate
            vector = [0.01, 0.0, 3.0 * length, 0.0, 0.02, 0.0]
        rows.append((i, [math.floor(x * 64) / 64 for x in vector]))
    assert _search(spark, rows, 7) == _by_brute_force(rows, lambda q: q % 7 == 0, 5)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 0.0]), (4, [-1.0, -1.0]),
            (5, None), (6, []), (7, [None, 1.0]), (8, [float("nan"), 1.0]), (9, [float("inf"), 1.0]),
            (10, [1.0, 2.0, 3.0]), (None, [9.0, 9.0]), (12, [0.0, 0.0])]
    # Few candidates, ties, a zero query and a query without any partner of its dimension.
    assert _search(spark, rows, 1) == _by_brute_force(rows, lambda q: True, 5)
    assert _search(spark, [], 1) == set()

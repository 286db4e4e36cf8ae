"""Fingerprints and groups are compared with plain versions over all pairs."""

from __future__ import annotations

import random
import re

import xxhash
from invented_texts import ODD_TEXTS, documents, prose
from pyspark.sql import functions as F

from meterline.llm import simhash


def _fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(values: dict[int, int], most_bits=4) -> dict[int, int]:
    """The smallest id that links reach from each id."""
    group = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if group[b] < group[a] and (values[a] ^ values[b]).bit_count() <= most_bits:
                    group[a] = group[b]
                    changed = True
    return group


def test_groups_of_texts(spark):
    texts = dict(enumerate(ODD_TEXTS))
    for i in range(12):
        text = prose(i, 400)
        texts |= {100 + 10 * i: text, 101 + 10 * i: text.upper() if i % 2 else text + " more",
                  102 + 10 * i: text.replace(" ", "\n", 3)}
    docs = documents(spark, texts).withColumns({"fingerprint": F.lit("clash"), "node": F.lit(1)})
    found = simhash.near_duplicates(docs).collect()
    values = {i: _fingerprint(text) for i, text in texts.items()}
    groups = _groups(values)
    assert {tuple(row) for row in found} == {(i, f"{v:016x}", groups[i]) for i, v in values.items()}
    assert len(found) == len(texts)


def test_links_lose_no_close_fingerprint(spark):
    draw = random.Random(1)
    values = {}
    for start in range(0, 600, 6):
        value = draw.getrandbits(64)
        for i in range(start, start + 6):  # a chain of neighbours, some one bit too far
            values[i] = value
            for bit in draw.sample(range(64), draw.choice((3, 4, 4, 5))):
                value ^= 1 << bit
    signed = [(v - (v >> 63 << 64), i) for i, v in values.items()]
    frame = spark.createDataFrame(signed, "fingerprint bigint, node bigint")
    component = {row["node"]: row["component"] for row in simhash.components(simhash.links(frame)).collect()}
    assert {i: component.get(i, i) for i in values} == _groups(values)


def test_rows_without_or_with_shared_ids(spark):
    text = prose(1)
    docs = documents(spark, [(5, text, "en", "web"), (3, text, None, None), (3, prose(2), "en", "web"),
                             (None, text, "en", "web"), (9, prose(2), "en", "web"), (7, prose(3), "en", "web")])
    rows = {(row["doc_id"], row["component_id"]) for row in simhash.near_duplicates(docs).collect()}
    assert rows == {(5, 3), (3, 3), (None, None), (9, 3), (7, 7)}
    kept = simhash.without_near_duplicates(docs.withColumn("component_id", F.lit("clash")))
    assert sorted(str(row["doc_id"]) for row in kept.collect()) == ["3", "3", "7", "None"]
    assert kept.columns == [*docs.columns, "component_id"]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0

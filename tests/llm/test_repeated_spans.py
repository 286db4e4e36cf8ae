"""Passages planted in several documents go from all but the first; other text stays."""

from __future__ import annotations

from invented_texts import ODD_TEXTS, documents, prose
from pyspark.sql import functions as F

from meterline.llm import repeated_spans


def _texts(frame):
    return {row["doc_id"]: row["text"] for row in frame.select("doc_id", "text").collect()}


def test_a_shared_passage_stays_only_where_it_occurs_first(spark):
    passage = prose(99, 64)
    own = {i: (prose(i, 80), prose(50 + i, 80)) for i in range(1, 6)}
    texts = {i: f"{a} {passage} {b}" for i, (a, b) in own.items()}
    texts[6] = prose(6)
    texts[7] = f"{prose(7)} {prose(98, 64)} {prose(8)} {prose(98, 64)} {prose(9)}"  # twice in one text
    docs = documents(spark, texts).withColumns({"hash": F.lit(1), "at": F.lit(2), "lost_id": F.lit("clash")})
    found = repeated_spans.without_repeated_spans(docs)
    kept = _texts(found)
    assert found.columns == docs.columns
    assert kept[1] == texts[1] and kept[6] == texts[6]
    assert all(kept[i] == f"{a} {b}" for i, (a, b) in own.items() if i > 1)
    assert kept[7] == f"{prose(7)} {prose(98, 64)} {prose(8)} {prose(9)}"


def test_a_passage_inside_sentences(spark):
    """Words of its own surround the passage without a mark between them."""
    passage = prose(97, 72)
    docs = documents(spark, {1: f"{prose(1)} so {passage} then {prose(2)}", 2: f"{prose(3)} yet {passage} and {prose(4)}"})
    kept = _texts(repeated_spans.without_repeated_spans(docs))
    assert passage in kept[1]
    # At most the first and the last sentence of the copy are left.
    assert passage[60:-60] not in kept[2]
    assert kept[2].startswith(prose(3)) and kept[2].endswith(prose(4))


def test_passages_in_long_sentences_and_without_marks(spark):
    """Copies of 50 words without a mark, of one long sentence, and in a script without spaces."""
    bare = prose(96, 50).replace(".", "")
    sentence = prose(95, 50).replace(".", "") + "."
    # Made-up characters in no meaningful order.
    script = "".join(chr(0x4E00 + (i * i * 7919 + i * 31) % 9000) for i in range(120))
    texts = {1: bare, 2: bare, 3: f"{prose(1)} {sentence} {prose(2)}", 4: f"{prose(3)} {sentence} {prose(4)}",
             5: f"{prose(5)} so {bare[::-1]} then {prose(6)}", 6: f"{prose(7)} yet {bare[::-1]} and {prose(8)}",
             7: f"一{script}二", 8: f"三四五{script}六七"}
    kept = _texts(repeated_spans.without_repeated_spans(documents(spark, texts)))
    assert all(kept[i] == texts[i] for i in (1, 3, 5, 7))
    assert kept[2] == "" and kept[4] == f"{prose(3)} {prose(4)}"
    # Only a few words at the edges are left of a copy inside a sentence.
    assert len(kept[6]) < len(texts[6]) - 160 and kept[6].startswith(prose(7)) and kept[6].endswith(prose(8))
    assert len(kept[8]) < 65


def test_odd_rows_stay_as_they_are(spark):
    texts = dict(enumerate(text for text in ODD_TEXTS if text != ODD_TEXTS[-1]))
    assert _texts(repeated_spans.without_repeated_spans(documents(spark, texts))) == texts
    short = {1: f"{prose(1)}\nAll rights reserved.\n", 2: f"{prose(2)}\nAll rights reserved.\n"}
    assert _texts(repeated_spans.without_repeated_spans(documents(spark, short))) == short
    same = documents(spark, [(None, prose(1), "en", "web"), (4, prose(1), "en", "web"), (4, prose(1), "en", "web")])
    assert {row["text"] for row in repeated_spans.without_repeated_spans(same).collect()} == {prose(1)}
    assert repeated_spans.without_repeated_spans(same.limit(0)).count() == 0

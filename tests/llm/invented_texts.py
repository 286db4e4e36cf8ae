"""Invented documents for the corpus tests; none of the text or personal data is real."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string"


def documents(spark: SparkSession, texts: dict[int | None, str | None] | list[tuple]) -> DataFrame:
    """A table of documents, from texts by id or from whole rows."""
    rows = texts if isinstance(texts, list) else [(i, text, "en", "web") for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, words: int = 120) -> str:
    """Sentences of made-up words, unlike those of any other seed."""
    draw = random.Random(seed)
    made = ["".join(draw.choices("abcdefghijklmnoprstuvw", k=draw.randint(2, 9))) for _ in range(words)]
    for i in range(7, words, 8):
        made[i] += "."
    return " ".join(made)


#: Texts that break careless code: nothing, blanks, other scripts, odd spaces, special tokens.
ODD_TEXTS = (None, "", " ", "\n\n\t", "a", "  a  b ", "é́ ß İ Σ", "你好 한글",
             " x y　", "\x1c\x85 \x00", "<|endoftext|> <|startoftext|>", "\U0001f600 can't 12½", "#" * 50,
             "one line\n" * 40)

r"""Find and mask e-mail addresses, IP addresses, card and phone numbers.

Patterns find the usual forms with certainty. A character tagger, trained on
the spans that the patterns find in a sample of the corpus, adds further ones
that look alike in their surroundings, such as phone numbers without a plus.

The tagger reads overlapping windows of 64 characters. Each character takes its
tag from the window in whose middle it lies, and spans are put together over
the whole text after that, so no span is cut at a window's edge. All four
kinds hold a digit or an ``@``; windows without one nearby are not tagged.

Defined cases: a null or empty text has no spans (and stays as it is when
masked); overlapping finds of the tagger give way to the patterns; repeated
rows are read each; without any labelled span in the sample only the patterns
count; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.batches import slices
from meterline.llm.char_tagger import OTHER, CharTagger, char_codes

KINDS = ("email", "ip", "card", "phone")
WINDOW = 64
STRIDE = WINDOW // 2
#: The most windows that the tagger is trained on.
TRAINING_WINDOWS = 6000
#: What may stand between the digits of card and phone numbers.
MARKS = " .-\n/"
#: The fewest digits of a number that only the tagger finds.
LEAST_DIGITS = {"email": 0, "ip": 4, "card": 14, "phone": 9}

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
CLUE = re.compile(r"[0-9@]")
_NO_DIGITS = re.compile(r"[^0-9]+")
_FOUR_DIGITS = re.compile(r"[0-9]{4}")

Span = tuple[int, int, int]  # number of the kind, start, end


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each ``@`` with a domain after it and a local part before; looking from the
    ``@`` keeps long texts without one from being searched from every letter."""
    done = 0
    at = text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        start = at
        while start > done and text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        if domain and start < at:
            yield start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """Spans by kind, then start. A match that fails its check is not tried again shorter."""
    if not CLUE.search(text):
        return []
    spans = [(0, start, end) for start, end in _emails(text)]
    spans += [(1, *m.span()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = _NO_DIGITS.sub("", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append((2, *m.span()))
    spans += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(_NO_DIGITS.sub("", m[0])) <= 15]
    return spans


def window_numbers(text: str) -> np.ndarray:
    """The windows near a digit or ``@``; window w begins at character w * STRIDE - STRIDE // 2."""
    clues = np.array([m.start() for m in CLUE.finditer(text)], np.int64) // STRIDE
    near = np.unique(np.concatenate([clues - 1, clues, clues + 1]))
    return near[(near >= 0) & (near * STRIDE < len(text))]


def _cut(values: np.ndarray, numbers: np.ndarray, blank: int) -> np.ndarray:
    """The windows of a text's codes or tags; places outside the text are ``blank``."""
    padded = np.full(len(values) + 2 * WINDOW, blank, np.uint8)
    padded[STRIDE // 2:STRIDE // 2 + len(values)] = values
    return padded[(numbers * STRIDE)[:, None] + np.arange(WINDOW)]


def training_windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and tags (0, or 1 + kind) of the windows near clues.

    The patterns miss card and phone numbers written in other ways, so the tagger also
    has to learn from such ones: half of the phone numbers lose their plus, and half of the
    card and phone numbers have the marks between their digits replaced. A checksum of the
    number decides, so equal ones are changed alike.
    """
    codes, tags = char_codes(text).copy(), np.zeros(len(text), np.uint8)
    for kind, start, end in pattern_spans(text):
        draw = crc32(text[start:end].encode())
        if kind >= 2 and draw & 1:
            between = codes[start + 1:end]
            between[(between == ord(" ")) | (between == ord("-"))] = ord(MARKS[(draw >> 2) % len(MARKS)])
        if kind == 3 and draw & 2:
            codes[start] = ord(" ")
            start += 1
        tags[start:end] = kind + 1
    numbers = window_numbers(text)
    return _cut(codes, numbers, OTHER), _cut(tags, numbers, 0)


def train_tagger(docs: DataFrame, text_column: str = "text", windows: int = TRAINING_WINDOWS) -> CharTagger | None:
    """A tagger fitted to the pattern spans in a sample of at most ``windows`` different
    windows, from about as many documents; None if the sample has no such span."""

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            found = [training_windows(text) for text in rows["text"]]
            yield pa.RecordBatch.from_pydict({
                "codes": pa.array([row.tobytes() for codes, _ in found for row in codes], pa.binary()),
                "tags": pa.array([row.tobytes() for _, tags in found for row in tags], pa.binary())})

    texts = docs.select(F.col(text_column).cast("string").alias("text")).where(F.col("text").rlike("[0-9@]"))
    share = min(1.0, windows / max(1, texts.count()))
    drawn = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000_000)) < share * 1_000_000_000)
    # Equal windows count once, so neither copies of a text nor a common line fill the sample.
    rows = (drawn.mapInArrow(label, "codes binary, tags binary").distinct()
            .orderBy(F.xxhash64("codes"), "codes", "tags").limit(windows).collect())
    codes = np.array([np.frombuffer(row["codes"], np.uint8) for row in rows])
    tags = np.array([np.frombuffer(row["tags"], np.uint8) for row in rows])
    if not tags.any():
        return None
    tagger = CharTagger(len(KINDS) + 1)
    tagger.train(codes, tags)
    return tagger


def tagged_spans(texts: list[str], tagger: CharTagger) -> list[list[Span]]:
    """What the tagger finds in each text, put together from all its windows."""
    numbers = [window_numbers(text) for text in texts]
    windows = [_cut(char_codes(text), own, OTHER) for text, own in zip(texts, numbers) if len(own)]
    if not windows:
        return [[] for _ in texts]
    stacked = np.concatenate(windows)
    middle = slice(STRIDE // 2, STRIDE // 2 + STRIDE)
    tags = np.concatenate([tagger.decode(stacked[i:i + 2048])[:, middle] for i in range(0, len(stacked), 2048)])
    result, done = [], 0
    for text, own in zip(texts, numbers):
        found = np.zeros(len(text) + STRIDE + 1, np.uint8)
        found[(own * STRIDE)[:, None] + np.arange(STRIDE)] = tags[done:done + len(own)]
        found[len(text):] = 0
        done += len(own)
        edges = np.flatnonzero(np.diff(found, prepend=0))
        result.append([(int(found[a]) - 1, int(a), int(b)) for a, b in zip(edges, edges[1:]) if found[a]])
    return result


def all_spans(texts: list[str], tagger: CharTagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the pattern spans, and those together with what the tagger adds."""
    result = []
    for text, found in zip(texts, tagged_spans(texts, tagger) if tagger else [[] for _ in texts]):
        certain = pattern_spans(text)
        added = []
        for kind, start, end in found:
            while start < end and text[start].isspace():
                start += 1
            while start < end and (text[end - 1].isspace() or text[end - 1] in ".,;:"):
                end -= 1
            part = text[start:end]
            digits = len(_NO_DIGITS.sub("", part))
            plausible = digits >= LEAST_DIGITS[KINDS[kind]] and (kind != 0 or "@" in part)
            # An address has no part of four digits, and no span begins or ends within a number.
            plausible = plausible and not (kind == 1 and _FOUR_DIGITS.search(part)
                                           or text[start - 1:start].isdigit() and part[:1].isdigit()
                                           or part[-1:].isdigit() and text[end:end + 1].isdigit())
            if part and plausible and all(end <= a or b <= start for _, a, b in certain):
                added.append((kind, start, end))
        result.append((certain, sorted(certain + added)))
    return result


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, tagger: CharTagger | None, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Per document the number of pattern spans of each kind (``n_email`` ...), the
    hash of their list, and ``spans``: all spans as kind:start:end, by kind and start."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            found = all_spans([text or "" for text in rows["text"]], tagger)
            counts = {f"n_{name}": pa.array([sum(k == kind for k, _, _ in certain) for certain, _ in found], pa.int64())
                      for kind, name in enumerate(KINDS)}
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(rows["doc_id"], pa.int64()), **counts,
                "base_sha256": [sha256(_written(certain).encode()).hexdigest() for certain, _ in found],
                "spans": [_written(spans) for _, spans in found]})

    return docs.select(F.col(id_column).cast("bigint").alias("doc_id"),
                       F.col(text_column).cast("string").alias("text")).mapInArrow(
        find, f"doc_id bigint, {', '.join(f'n_{k} bigint' for k in KINDS)}, base_sha256 string, spans string")


def masked_text(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1:]):
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def without_personal_data(docs: DataFrame, tagger: CharTagger | None, text_column: str = "text") -> DataFrame:
    """``docs`` with all personal data in their texts masked."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        whole = [text or "" for text in texts]
        return pd.Series([None if text is None else masked_text(text, spans)
                          for text, (_, spans) in zip(texts, all_spans(whole, tagger))], dtype=object)

    return docs.withColumn(text_column, mask(text_column))

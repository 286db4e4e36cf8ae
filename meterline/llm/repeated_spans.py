"""Remove passages that an earlier document, or an earlier part of the same one, already has.

A text is cut into sentence parts, after a full stop, comma or other mark and
at line ends, and long parts at word boundaries that the words around them
choose, so that a copied passage is cut alike wherever it stands. Every run of
parts that is just long enough for a passage is hashed, equal hashes are found
over the whole corpus, and parts that lie in a repeated run are removed, except
where the run occurs first, in order of document id and position. Shorter
copies stay: documents rightly share single lines. Of a passage that begins or
ends inside a long part, a few words are left there.

The corpus-wide count keeps one row per hash and task before its shuffle, so
a passage that a third of all documents share stays small; adaptive execution
splits its rows in the join that follows.

Defined cases: a null text stays null, an empty one empty; of repeated rows
with one id none is the earlier, so they keep or lose the same parts; rows
without an id are left alone; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.batches import slices
from meterline.llm.storage import saved, unused_name

#: The shortest passage that is removed, about 25 to 30 words.
LEAST_PASSAGE_BYTES = 160
#: Marks of Chinese and Japanese need no space after them.
PART_END = re.compile(rb"[.!?,;:][ \t\r]|\n|\xe3\x80[\x81\x82]|\xef\xbc[\x81\x8c\x9a\x9b\x9f]")
#: Of so many neighbouring word boundaries in a part, one at least divides it.
BOUNDARIES = 8
#: So many bytes before a boundary decide whether it divides its part.
CONTEXT = 8
#: An odd constant that tells apart the order of parts in a run.
STEP = 0x9E3779B97F4A7C15


def word_boundaries(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where words of a UTF-8 text end, from byte ``CONTEXT`` on, and a hash of the bytes before each end.

    In scripts without spaces every fourth character or so, chosen by the hash, ends a word.
    """
    if len(data) <= CONTEXT:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    raw = np.frombuffer(data, np.uint8)
    space = (raw == 0x20) | (raw == 0x09)
    # The first of three bytes of a character from U+3000 to U+D7FF, or of a Thai or Lao one.
    unspaced = (raw >= 0xE3) & (raw <= 0xED)
    unspaced[:-1] |= (raw[:-1] == 0xE0) & (raw[1:] >= 0xB8) & (raw[1:] <= 0xBB)
    at = np.concatenate([np.flatnonzero(space) + 1, np.flatnonzero(unspaced) + 3])
    free = np.arange(len(at)) >= np.count_nonzero(space)
    inside = (at >= CONTEXT) & (at < len(data))
    at, free = at[inside], free[inside]
    before = np.ndarray(len(data) - CONTEXT + 1, "<u8", data, strides=(1,))[at - CONTEXT]
    value = before * np.uint64(STEP)
    value = (value ^ (value >> np.uint64(32))) * np.uint64(STEP)
    chosen = ~free | (value & np.uint64(3 << 20) == 0)
    at, value = at[chosen], value[chosen]
    order = np.argsort(at, kind="stable")
    return at[order], value[order]


def sentence_parts(data: bytes) -> np.ndarray:
    """Where each part of a UTF-8 text begins, and where the last one ends."""
    bounds = np.unique(np.array([0, *[m.end() for m in PART_END.finditer(data)], len(data)]))
    at, value = word_boundaries(data)
    part = np.searchsorted(bounds, at, "right") - 1
    # Only bytes of the part itself may decide, whatever stands before it.
    own = at - bounds[part] >= CONTEXT
    at, value, part = at[own], value[own], part[own]
    if len(at) < BOUNDARIES:
        return bounds
    first = np.flatnonzero(part[BOUNDARIES - 1:] == part[:len(part) - BOUNDARIES + 1])
    windows = np.lib.stride_tricks.sliding_window_view(value, BOUNDARIES)[first, ::-1]
    return np.union1d(bounds, at[first + BOUNDARIES - 1 - windows.argmin(axis=1)])


def runs(data: bytes, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First part, number of parts and hash of every run of a text.

    From each part on and up to each part, a run has the fewest parts that make
    a passage; together they cover any longer passage from end to end.
    """
    count = len(bounds) - 1
    if count < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    edges = bounds.tolist()
    parts = [data[a:b].strip() for a, b in zip(edges, edges[1:])]
    hashes = np.array([xxhash.xxh64_intdigest(part) for part in parts], np.uint64)
    # One byte for the space after a part, whether a space, several or the text's end follow it.
    sizes = np.cumsum([0, *[len(part) + 1 for part in parts]])
    ends = np.searchsorted(sizes, sizes[:-1] + LEAST_PASSAGE_BYTES)
    starts = np.searchsorted(sizes, sizes[1:] - LEAST_PASSAGE_BYTES, "right") - 1
    onward = np.flatnonzero(ends <= count)
    back = np.flatnonzero((starts >= 0) & (ends[starts] != np.arange(1, count + 1)))
    at, end = np.concatenate([onward, starts[back]]), np.concatenate([ends[onward], back + 1])
    # Sums of hash * STEP ** -position, whose differences times STEP ** first are alike wherever a run stands.
    powers, inverse = (np.cumprod(np.full(count, base, np.uint64)) for base in (STEP, pow(STEP, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * inverse, dtype=np.uint64)])
    return at, end - at, ((sums[end] - sums[at]) * powers[at]).view(np.int64)


def repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``at`` and ``hash`` of every run that occurs earlier in the corpus."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            data = [text.encode() for text in rows["text"]]
            found = [runs(text, sentence_parts(text)) for text in data]
            counts = [len(at) for at, _, _ in found]
            at, _, value = (np.concatenate(columns) for columns in zip(*found))
            yield pa.RecordBatch.from_pydict({"doc_id": np.repeat(np.array(rows["doc_id"], np.int64), counts),
                                              "at": at.astype(np.int32), "hash": value})

    found = (docs.select(F.col(id_column).cast("bigint").alias("doc_id"),
                         F.col(text_column).cast("string").alias("text"))
             .where("doc_id is not null and text is not null")
             .mapInArrow(find, "doc_id bigint, at int, hash bigint"))
    place = F.struct("doc_id", "at")
    shared = saved(found.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                   .where("first <> last").select("hash", "first"), "shared-runs")
    return found.join(shared, "hash").where(place > F.col("first")).select("doc_id", "at", "hash")


def without_runs(text: str, repeated: set[tuple[int, int]]) -> str:
    """``text`` without each passage made of parts in ``repeated`` runs, given by first part and hash."""
    data = text.encode()
    bounds = sentence_parts(data)
    covered = np.zeros(len(bounds) + 1, bool)
    for at, parts, value in zip(*(column.tolist() for column in runs(data, bounds))):
        if (at, value) in repeated:
            covered[at + 1:at + 1 + parts] = True
    change = np.flatnonzero(covered[1:] != covered[:-1])
    kept, done = [], 0
    for first, end in zip(change[::2], change[1::2]):
        kept.append(data[done:bounds[first]])
        done = bounds[end]
    return b"".join([*kept, data[done:]]).decode()


def without_repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with later copies of repeated passages cut from their texts."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, hashes: pd.Series) -> pd.Series:
        return pd.Series([None if text is None else without_runs(text, set(zip(at.tolist(), value.tolist())))
                          for text, at, value in zip(texts, starts, hashes)], dtype=object)

    # A run is told by position and hash together: rows sharing an id may have other texts.
    key, runs_lost = unused_name(docs, "lost_id"), unused_name(docs, "lost_runs")
    lost = (repeated_runs(docs, id_column, text_column).groupBy(F.col("doc_id").alias(key))
            .agg(F.collect_list(F.struct("at", "hash")).alias(runs_lost)))
    touched = F.when(F.col(runs_lost).isNotNull(), F.col(text_column))
    return (docs.join(lost, F.col(id_column) == F.col(key), "left")
            .withColumn(text_column, F.coalesce(cut(touched, F.col(f"{runs_lost}.at"), F.col(f"{runs_lost}.hash")),
                                                F.col(text_column)))
            .drop(key, runs_lost))

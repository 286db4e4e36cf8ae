"""Near-duplicate documents by SimHash fingerprints, found at the points of a covering code.

A fingerprint holds, for each of 64 bits, the majority over the hashes of a
text's word shingles. Two texts are linked if their fingerprints differ in at
most four bits.

To find links without comparing all pairs, a fingerprint is cut into three
segments. Four differing bits leave at most one in some segment. The anchors
of a segment are the words of a code with covering radius 1: a Hamming code
on its first 15 bits, any value on the rest. So of two close fingerprints, one
lies within one bit of some anchor and the other within two, and each
fingerprint is sent to every anchor within that radius. No link is lost, and
fingerprints are compared only where they share an anchor.

Equal fingerprints are one row before any comparison, so thousands of copies
cost no more than one text. An anchor's links are handed on as a spanning
forest, which joins the same documents with fewer rows than fingerprints.

Defined cases: a text without words (null, empty or blank) has fingerprint
zero and is linked like any other; fewer words than a shingle are one shingle;
rows sharing an id are fingerprinted each; a row without an id gets a
fingerprint and no component; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.batches import slices
from meterline.llm.components import components
from meterline.llm.storage import saved

SHINGLE_WORDS = 4
SEED = 42
MOST_BITS = 4
#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
CODED_BITS = 15
COMPARED_AT_ONCE = 2_000_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text; only A-Z are put in lower case, words end at ASCII white space."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    if len(words) > shingle_words:
        starts, ends = starts[:1 - shingle_words], ends[shingle_words - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    shingles = map(joined.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8", len(starts))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the fingerprint of each whole text, as a signed 64-bit integer."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            found = [fingerprint(text, shingle_words) for text in rows["text"]]
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(rows["doc_id"], pa.int64()),
                                              "fingerprint": pa.array(found, pa.int64())})

    return docs.select(F.col(id_column).cast("bigint").alias("doc_id"),
                       F.col(text_column).cast("string").alias("text")).mapInArrow(
        compute, "doc_id bigint, fingerprint bigint")


def _flips(width: int) -> list[list[int]]:
    """For each syndrome of a segment's coded bits, the sets of up to two bits
    whose change leads to an anchor, as masks.

    The coded bits are numbered from 1; a value's syndrome is the XOR of the
    numbers of its set bits, and an anchor's is zero. Other bits count as 0.
    """
    number = [k + 1 if k < CODED_BITS else 0 for k in range(width)]
    found: list[list[int]] = [[] for _ in range(CODED_BITS + 1)]
    found[0].append(0)
    for i in range(width):
        found[number[i]].append(1 << i)
        for j in range(i):
            found[number[i] ^ number[j]].append(1 << i | 1 << j)
    return found


def _anchors(value: Column, segment: int) -> Column:
    """Every anchor within two bits of the fingerprint's segment, as ``anchor`` and ``home``,
    which is true for the one within one bit that changes coded bits alone."""
    first, width = SEGMENTS[segment]
    part = F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << width) - 1))
    syndrome = F.lit(0)
    for k in range(4):
        checked = sum(1 << i for i in range(CODED_BITS) if i + 1 >> k & 1)
        parity = F.bit_count(part.bitwiseAND(F.lit(checked))) % 2
        syndrome = syndrome + parity * (1 << k)
    masks = F.array(*[F.array(*[F.lit(m).cast("bigint") for m in masks]) for masks in _flips(width)])
    home = F.get(F.array(*[F.lit(1 << s >> 1).cast("bigint") for s in range(CODED_BITS + 1)]), syndrome)
    return F.transform(F.get(masks, syndrome), lambda m: F.struct(
        (part.bitwiseXOR(m) + F.lit(segment << 32)).alias("anchor"), (m == home).alias("home")))


def _merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group`` (the smallest member of each row's group) after joining rows ``a`` and ``b``."""
    while len(a):
        a, b = group[a], group[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group[group] != group).any():
            group = group[group]
    return group


def _forest(anchor: np.ndarray, home: np.ndarray, value: np.ndarray, node: np.ndarray,
            most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that join all rows linked at their anchor; rows are sorted by anchor."""
    group = np.arange(len(anchor))
    end = np.searchsorted(anchor, anchor, side="right")
    start = np.searchsorted(anchor, anchor, side="left")
    homes = np.flatnonzero(home)
    total = np.cumsum((end - start)[homes])
    at = 0
    while at < len(homes):
        done = total[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(total, done + COMPARED_AT_ONCE)))
        rows = homes[at:upto]
        count = (end - start)[rows]
        left = np.repeat(rows, count)
        right = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(start[rows], count)
        linked = np.bitwise_count(value[left] ^ value[right]) <= most_bits
        group = _merge(group, left[linked], right[linked])
        at = upto
    joined = np.flatnonzero(group != np.arange(len(group)))
    return node[joined], node[group[joined]]


def links(values: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Edges ``a, b`` between nodes that join all close fingerprints.

    ``values`` has one row per distinct ``fingerprint`` with its ``node``.
    """
    if most_bits > MOST_BITS:
        raise ValueError(f"the anchors find fingerprints that differ in up to {MOST_BITS} bits")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[np.ndarray] | None = None

        def edges(columns: list[np.ndarray]) -> pa.RecordBatch:
            anchor, home, value, node = columns
            a, b = _forest(anchor, home, value.view(np.uint64), node, most_bits)
            return pa.RecordBatch.from_pydict({"a": a, "b": b})

        for batch in batches:
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            rest = new if rest is None else [np.concatenate(pair) for pair in zip(rest, new)]
            # The last anchor may go on in the next batch.
            whole = int(np.searchsorted(rest[0], rest[0][-1])) if len(rest[0]) else 0
            if whole:
                yield edges([column[:whole] for column in rest])
                rest = [column[whole:] for column in rest]
        if rest is not None and len(rest[0]):
            yield edges(rest)

    anchors = F.concat(*[_anchors(F.col("fingerprint"), s) for s in range(len(SEGMENTS))])
    return (values.select(F.explode(anchors).alias("at"), "fingerprint", "node")
            .select("at.anchor", "at.home", "fingerprint", "node")
            .repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row:
    the smallest id that links reach from it, itself included."""
    found = saved(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    values = saved(found.where("doc_id is not null").groupBy("fingerprint")
                   .agg(F.min("doc_id").alias("node")), "fingerprint-values")
    component = components(links(values, most_bits))
    classes = (values.join(component, "node", "left")
               .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (found.join(classes, "fingerprint", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                            most_bits: int = MOST_BITS) -> DataFrame:
    """The document with the smallest id of each group, with its own columns.

    Rows without an id stay, and rows that share an id stay or go together.
    """
    found = near_duplicates(docs, shingle_words, most_bits)
    return docs.join(found.where("doc_id <> component_id").select("doc_id").distinct(),
                     "doc_id", "left_anti").select(*docs.columns)

"""Pack token sequences of a fixed length by fitting length patterns.

A pattern says which lengths fill one sequence, for example 2048 + 1024 +
1024. All patterns of a few documents are listed over coarse length classes,
and a non-negative least squares fit finds how often to use each so that
together they use up the lengths there are. The counts are rounded, whole
patterns are filled with documents, and what is left goes by best fit into
the gaps, then into new sequences.

Spark deals the pieces out evenly over groups of bounded size, and each group
is packed on its own from lengths alone. A group fills thousands of sequences
and leaves at most a few part-filled, so packing groups apart costs next to
nothing, and work and memory per task stay the same at any corpus size.

Defined cases: a null or empty text is a document with the end id alone; only
documents longer than a sequence are cut; rows sharing an id are packed each;
an empty table gives an empty result. A row's id may be null.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from meterline.llm.batches import slices
from meterline.llm.storage import saved, unused_name
from meterline.llm.tokens import CHARS_AT_ONCE, ID_BYTES, spaced_words, word_encoder

SEQUENCE_TOKENS = 4096
END_ID = 1
CLASSES = 64
MOST_PARTS = 4
PIECES_PER_GROUP = 40_000


@lru_cache(maxsize=1)
def patterns(classes: int = CLASSES, most_parts: int = MOST_PARTS) -> list[tuple[int, ...]]:
    """All falling lists of up to ``most_parts`` length classes that add up to a full sequence."""
    found: list[tuple[int, ...]] = []

    def extend(parts: tuple[int, ...], left: int) -> None:
        if left == 0:
            found.append(parts)
        elif len(parts) < most_parts:
            for part in range(min(left, parts[-1] if parts else left), 0, -1):
                extend((*parts, part), left - part)

    extend((), classes)
    return found


def non_negative_fit(a: np.ndarray, b: np.ndarray, rounds: int = 400) -> np.ndarray:
    """``x >= 0`` with the least ``|a x - b|``, by growing a set of used columns.

    Each round adds the column that lowers the error most, solves for the used
    columns and steps back to the border whenever one would turn negative.
    """
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(rounds):
        gain = a.T @ (b - a @ x)
        gain[used] = 0
        if gain.max() <= 1e-6 * max(1.0, b.max()):
            break
        used[gain.argmax()] = True
        while True:
            at = np.flatnonzero(used)
            solved = np.linalg.lstsq(a[:, at], b, rcond=None)[0]
            if (solved > 0).all():
                x[:] = 0
                x[at] = solved
                break
            low = solved <= 0
            step = min(1.0, (x[at][low] / np.maximum(x[at][low] - solved[low], 1e-12)).min())
            x[at] += step * (solved - x[at])
            used[at[low & (x[at] <= 1e-9)]] = False
            x[~used] = 0
    return x


def packed(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``lengths`` lie between 1 and ``size``."""
    unit = -(-size // CLASSES)
    classes = -(-lengths // unit)
    histogram = np.bincount(classes, minlength=CLASSES + 1)[1:].astype(float)
    choices = patterns()
    uses = np.zeros((CLASSES, len(choices)))
    for j, parts in enumerate(choices):
        for part in parts:
            uses[part - 1, j] += 1
    times = np.rint(non_negative_fit(uses, histogram)).astype(int)

    sequence, offset = np.full(len(lengths), -1), np.zeros(len(lengths), int)
    order = np.argsort(lengths, kind="stable")
    pools: dict[int, list[int]] = defaultdict(list)
    for i in order:
        pools[classes[i]].append(i)
    filled: list[int] = []

    def put(i: int, where: int) -> None:
        sequence[i], offset[i] = where, filled[where]
        filled[where] += lengths[i]

    for j in np.flatnonzero(times):
        # The last part only marks a gap: best fit finds a document that fills it closer.
        fixed = choices[j][:-1] or choices[j]
        for _ in range(times[j]):
            if all(len(pools[part]) >= fixed.count(part) for part in fixed):
                filled.append(0)
                for part in fixed:
                    put(pools[part].pop(), len(filled) - 1)

    gaps: dict[int, list[int]] = defaultdict(list)
    for where, used in enumerate(filled):
        gaps[size - used].append(where)
    open_gaps = np.zeros(size + 1, bool)
    open_gaps[[g for g in gaps if g]] = True
    for i in order[::-1]:
        if sequence[i] >= 0:
            continue
        ahead = open_gaps[lengths[i]:]
        fit = int(ahead.argmax())
        if ahead[fit]:
            gap = fit + int(lengths[i])
            where = gaps[gap].pop()
            open_gaps[gap] = bool(gaps[gap])
        else:
            gap, where = size, len(filled)
            filled.append(0)
        put(i, where)
        left = gap - int(lengths[i])
        gaps[left].append(where)
        open_gaps[left] = left > 0
    return sequence, offset


def encoded_pieces(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                   text_column: str = "text", size: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """One row per piece of at most ``size`` ids: its document, place and id bytes."""
    end = struct.pack("<I", end_id)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file, spaced_words)
        for rows in slices(batches, most_chars=CHARS_AT_ONCE):
            pieces = []
            for doc_id, ids in zip(rows["doc_id"], encoder.encode(rows["text"])):
                ids += end
                for number, at in enumerate(range(0, len(ids), size * ID_BYTES)):
                    part = ids[at:at + size * ID_BYTES]
                    pieces.append((doc_id, number, at // ID_BYTES, len(part) // ID_BYTES,
                                   crc32(part), part))
            columns = zip(("doc_id", "piece", "start", "length", "ids_crc32", "ids"), zip(*pieces))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_pydict(
                {name: pa.array(column, kind) for (name, column), kind in zip(columns, types)})

    return docs.select(F.col(id_column).cast("bigint").alias("doc_id"),
                       F.col(text_column).cast("string").alias("text")).mapInArrow(
        encode, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary")


def place_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS,
                 pieces_per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Give each row with a ``length`` its ``sequence_id`` and its ``offset`` there.

    A group's rows pass through a task's memory with all their columns, so
    pieces that carry their token ids call for smaller groups.
    """
    pieces = saved(pieces, "pieces")
    groups = -(-pieces.count() // pieces_per_group) or 1
    number = unused_name(pieces, "group")
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()),
                         StructField("offset", LongType())])

    def place(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        sequence, offset = packed(group.column("length").to_numpy(), size)
        return (group.drop_columns([number])
                .append_column("sequence_id", pa.array(sequence + (key[0].as_py() << 32), pa.int64()))
                .append_column("offset", pa.array(offset, pa.int64())))

    # Rows are dealt in turn, so repeated ids and like lengths spread evenly.
    return (pieces.withColumn(number, F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
            .groupBy(number).applyInArrow(place, schema))

"""Document fingerprints by winnowing: a sparse, position-aware choice of k-gram hashes.

A rolling hash gives every run of ``GRAM`` characters a number. Of each
window of ``WINDOW`` such runs the one with the smallest number is kept, the
rightmost if several share it, together with its position. Two texts that
share any passage of ``GRAM + WINDOW - 1`` characters therefore keep at least
one common hash from inside it, wherever the passage stands, while a passage
shorter than ``GRAM`` characters never counts.

All of it happens row by row in Arrow batches: no shuffle, and a task holds
one text at a time.

Defined cases: a text shorter than a window keeps its smallest hash, one
shorter than ``GRAM`` the hash of the whole text; a null or empty text has an
empty fingerprint, which is like another empty one (1) and unlike all others
(0). Equal texts, repeated rows included, have equal fingerprints. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 10
WINDOW = 16
#: Multiplier of the rolling hash (odd, so that it has an inverse), and of the last mixing step.
BASE = 0x9E3779B97F4A7C15
MIX = 0xD6E8FEB86659FD93

FINGERPRINT = "struct<hashes:array<bigint>,positions:array<int>>"


def gram_hashes(text: str, gram: int = GRAM) -> np.ndarray:
    """A 32-bit hash of each run of ``gram`` characters, from one running sum over the text."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    gram = min(gram, len(chars))
    powers = np.full(len(chars), pow(BASE, -1, 1 << 64), np.uint64)
    powers[:1] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(chars * np.cumprod(powers))])
    # A run's sum still holds the power of its place; the opposite power takes that away.
    powers[1:] = BASE
    rolled = (sums[gram:] - sums[:-gram]) * np.cumprod(powers)[:len(sums) - gram]
    mixed = (rolled ^ rolled >> np.uint64(32)) * np.uint64(MIX)
    return mixed >> np.uint64(32)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The kept hashes of a text in order, and their positions in characters."""
    if not text:
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    hashes = gram_hashes(text, gram)
    # The smallest of these numbers has the smallest hash, then the rightmost place.
    least = hashes << np.uint64(32) | np.arange(len(hashes), 0, -1, dtype=np.uint64)
    size, window = 1, min(window, len(hashes))
    while size < window:
        step = min(size, window - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    kept = least[np.flatnonzero(np.diff(least, prepend=~least[:1]))]
    return ((kept >> np.uint64(32)).astype(np.int64),
            (len(hashes) - (kept & np.uint64(0xFFFFFFFF)).astype(np.int64)).astype(np.int32))


def with_fingerprints(frame: DataFrame, texts: dict[str, str], gram: int = GRAM,
                      window: int = WINDOW) -> DataFrame:
    """``frame`` with a fingerprint for each text column: ``texts`` maps new column names to text columns.

    A fingerprint is a struct of the kept ``hashes`` and their ``positions``. The text
    columns themselves are dropped.
    """
    columns = list(dict.fromkeys(texts.values()))
    others = [name for name in frame.columns if name not in columns]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = {name: batch.column(name) for name in others}
            for name, column in texts.items():
                found = [winnow(text.as_py() or "", gram, window) for text in batch.column(column)]
                ends = pa.array(np.cumsum([0, *(len(hashes) for hashes, _ in found)]), pa.int32())
                hashes, positions = (np.concatenate([part, *parts]) for part, parts in
                                     zip(winnow(""), zip(*found) if found else ((), ())))
                made[name] = pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(ends, pa.array(hashes)),
                     pa.ListArray.from_arrays(ends, pa.array(positions))], ["hashes", "positions"])
            yield pa.RecordBatch.from_pydict(made)

    kept = ", ".join(f"`{name}` {frame.schema[name].dataType.simpleString()}" for name in others)
    new = ", ".join(f"`{name}` {FINGERPRINT}" for name in texts)
    return (frame.withColumns({name: F.col(name).cast("string") for name in columns})
            .mapInArrow(run, ", ".join(filter(None, (kept, new)))))


def likeness(a: str, b: str) -> Column:
    """The share of two fingerprints' distinct hashes that both have, from 0 to 1."""
    one, other = F.col(a)["hashes"], F.col(b)["hashes"]
    every = F.size(F.array_union(one, other))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / every)


def written(fingerprint: str) -> Column:
    """A fingerprint's distinct hashes in order of their first place, as numbers with a space between them."""
    return F.array_join(F.array_distinct(F.col(fingerprint)["hashes"]).cast("array<string>"), " ")

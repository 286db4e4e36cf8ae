"""Align the tokens of two vocabularies and count which ids stand for the same text.

Both vocabularies cut the same bytes. Where a token of each ends at the same
byte is a shared cut, and the tokens between two neighbouring cuts form a
group: each id of the one side is linked to each of the other. Cuts are found
by divide and conquer: search a shared end from the middle of an interval
outwards, by bisection in the other side's ends, and go on with both halves;
an interval without one is a group.

Neither vocabulary merges a character with a space after it. So each such
place is a cut, a task encodes every distinct word once, and it divides all
intervals of some thousand texts at the same time.

How many documents link a pair of ids is known only after a pass over the
whole corpus. Tasks therefore write documents in bundles: each document's
pairs as numbers into a table of the bundle's distinct pairs. Spark sums the
bundles' tables, and every bundle gets back the sums of its own pairs and no
others. Nothing grows with the corpus in a single task or on the driver.

Defined cases: a text that is null, empty or not given back byte for byte by
one of the vocabularies has no tokens: its counts are 0 and its ``groups_sha256``
is empty. Rows sharing an id, and repeated rows, count as documents each. An
empty table gives an empty result.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.batches import slices
from meterline.llm.storage import saved
from meterline.llm.tokens import CUT, LONGEST_WORD, WordEncoder, distinct_words

#: Words whose pieces a task keeps, the earliest and so most frequent ones.
MOST_WORDS = 250_000
#: In a group with more links than this, equal links are counted together from the start.
MOST_SINGLE_LINKS = 4096
#: A bundle is closed once its documents hold this many pairs.
PAIRS_PER_BUNDLE = 2_000_000
#: Characters of text to align at a time.
CHARS_AT_ONCE = 2_000_000
#: A pair of ids is one number: the first id shifted by so many bits, plus the second.
PAIR_BITS = 20

BUNDLE = ("bundle bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
          "groups_sha256 string, numbers binary, times binary, number int, pair bigint, docs bigint")
ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
           "count_sum bigint, groups_sha256 string")

_LOOSE_SPACE = re.compile(r" (?!\S)")
_WORD_START = re.compile(r"(?<=\S)(?= +\S)|(?<=[^ ])(?= \S)")


def words_with_space(text: str) -> bytes:
    """The text after a space, cut before the spaces in front of each word."""
    if not text:
        return b""
    if text[0] == " " or _LOOSE_SPACE.search(text):
        return CUT.join(word.encode() for word in _WORD_START.split(" " + text))
    return b" " + text.encode().replace(b" ", CUT + b" ")


def shared_cuts(a: np.ndarray, b: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The positions in ``a`` of all ends that ``b`` has too.

    Both hold rising ends of tokens over the same bytes. ``starts`` divides ``a``
    into intervals whose last ends are known to be shared. All open intervals are
    searched at once, each from its middle outwards.
    """
    low, high = starts[:-1], starts[1:]
    found, far = [high[high > low] - 1], np.zeros(len(low), np.int64)
    while len(low):
        at = (low + high) // 2 - 1 + np.where(far % 2, far // 2 + 1, -(far // 2))
        inside = (at >= low) & (at < high - 1)
        at = np.where(inside, at, low)
        cut = inside & (b[np.searchsorted(b, a[np.minimum(at, len(a) - 1)])] == a[np.minimum(at, len(a) - 1)])
        found.append(at[cut])
        # Cut intervals go on as two halves, the others search one step further.
        far = np.concatenate([np.zeros(2 * cut.sum(), np.int64), far[~cut] + 1])
        low, high = (np.concatenate([low[cut], at[cut] + 1, low[~cut]]),
                     np.concatenate([at[cut] + 1, high[cut], high[~cut]]))
        still = (high - low > 1) & (far < 2 * (high - low))
        low, high, far = low[still], high[still], far[still]
    return np.sort(np.concatenate(found))


class Vocabularies:
    """Encodes words with both vocabularies and keeps the ids of frequent ones."""

    def __init__(self, byte_level_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor

        self.encoder = WordEncoder(byte_level_file, words_with_space)
        entries = self.encoder.tokenizer.get_vocab(with_added_tokens=False)
        if self.encoder.tokenizer.normalizer or sum(len(entry) == 1 for entry in entries) < 256:
            raise ValueError(f"{byte_level_file} doesn't keep all bytes of a text")
        self.pieces = SentencePieceProcessor(model_file=piece_file)
        names = map(self.pieces.id_to_piece, range(self.pieces.vocab_size()))
        self.b_bytes = [bytes([int(name[1:-1], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        if any(re.search(rb"[^ ] ", piece) for piece in self.b_bytes):
            raise ValueError(f"{piece_file} has pieces that go on after a space, so words can't be encoded apart")
        # A byte-level entry has one character for each byte.
        self.a_lengths = np.zeros(max(entries.values()) + 1, np.int64)
        self.a_lengths[list(entries.values())] = list(map(len, entries))
        self.b_lengths = np.array(list(map(len, self.b_bytes)), np.int64)
        # Each id as text, followed by what stands between it and the next one.
        self.written = pa.array([f"{i}{mark}" for size, marks in ((len(self.a_lengths), ",|"), (len(self.b_bytes), ",;"))
                                 for i in range(size) for mark in marks], pa.string()).cast(pa.binary())
        self.known: dict[str, bytes | None] = {"": b""}

    def encode(self, words: list[str]) -> tuple[list[bytes], list[bytes | None]]:
        """The id bytes of distinct words on both sides; on the second None if the ids don't give back the word."""
        if len(self.known) > MOST_WORDS:
            self.known = dict(islice(self.known.items(), MOST_WORDS // 2))
        known, part = self.known, self.b_bytes.__getitem__
        new = [word for word in words if word not in known]
        for word, ids in zip(new, self.pieces.encode([word[1:] for word in new], num_threads=1)):
            known[word] = array("I", ids).tobytes() if b"".join(map(part, ids)) == word.encode() else None
        ids = list(map(known.__getitem__, words))
        for word in new:
            if len(word) > LONGEST_WORD:
                del known[word]
        return self.encoder.encode_words(words), ids


@lru_cache(maxsize=1)
def vocabularies(byte_level_file: str, piece_file: str) -> Vocabularies:
    """The worker's vocabularies; later tasks of the worker reuse their words."""
    return Vocabularies(byte_level_file, piece_file)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sums of ``values`` between neighbouring ``starts``, which may be equal."""
    return np.diff(np.concatenate([np.zeros(1, np.int64), np.cumsum(values)])[starts])


def _starts(sizes: np.ndarray) -> np.ndarray:
    """Where each of some neighbouring stretches begins, and where the last ends."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes)])


def _ids(words: list[bytes], numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words of some texts in a row, and where each word's begin."""
    taken = pa.array(words, pa.binary()).take(pa.array(numbers))
    starts = _starts(pc.binary_length(taken).to_numpy() // 4)
    return np.frombuffer(taken.buffers()[2] or b"", np.uint32, starts[-1]).astype(np.int64), starts


def _links(a: np.ndarray, b: np.ndarray, a_starts: np.ndarray, b_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The groups of links, the linked pairs, and how often each is linked there."""
    n_a, n_b = np.diff(a_starts), np.diff(b_starts)
    large = n_a * n_b > MOST_SINGLE_LINKS
    sizes = np.where(large, 0, n_a * n_b)
    group = np.repeat(np.arange(len(sizes)), sizes)
    within = np.arange(len(group)) - np.repeat(_starts(sizes)[:-1], sizes)
    pairs = a[a_starts[group] + within // n_b[group]] << PAIR_BITS | b[b_starts[group] + within % n_b[group]]
    parts = [(group, pairs, np.ones(len(group), np.int64))]
    for i in np.flatnonzero(large):
        (own, times), (other, other_times) = (np.unique(ids[starts[i]:starts[i + 1]], return_counts=True)
                                              for ids, starts in ((a, a_starts), (b, b_starts)))
        pairs = (own[:, None] << PAIR_BITS | other).ravel()
        parts.append((np.full(len(pairs), i), pairs, np.outer(times, other_times).ravel()))
    return tuple(map(np.concatenate, zip(*parts)))


def _aligned_texts(texts: list[str | None], tool: Vocabularies) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
    """For some texts: their four counts, their hashes, and the text, pair and times of each of their distinct pairs."""
    words, numbers, starts = distinct_words([words_with_space(text or "") for text in texts])
    a_words, b_words = tool.encode(words)
    # A text with a word that isn't given back has no tokens at all.
    broken = _sums(np.fromiter((ids is None for ids in b_words), bool, len(words))[numbers], starts) > 0
    numbers = np.where(np.repeat(broken, np.diff(starts)), len(words), numbers)
    a, a_starts = _ids([*a_words, b""], numbers)
    b, b_starts = _ids([*(ids or b"" for ids in b_words), b""], numbers)
    a_ends, b_ends = np.cumsum(tool.a_lengths[a]), np.cumsum(tool.b_lengths[b])
    a_cuts = shared_cuts(a_ends, b_ends, a_starts)
    b_cuts = np.searchsorted(b_ends, a_ends[a_cuts])
    groups_a, groups_b = np.append(0, a_cuts + 1), np.append(0, b_cuts + 1)

    # A group's ids stand together: first those of the one side, then those of the other.
    n_a, n_b = np.diff(groups_a), np.diff(groups_b)
    codes = np.empty(len(a) + len(b), np.int64)
    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[a_cuts], last_b[b_cuts] = 1, 1
    codes[np.arange(len(a)) + np.repeat(groups_b[:-1], n_a)] = 2 * a + last_a
    codes[np.arange(len(b)) + np.repeat(groups_a[1:], n_b)] = 2 * (len(tool.a_lengths) + b) + last_b
    a_texts, b_texts = a_starts[starts], b_starts[starts]
    written = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(a_texts + b_texts), tool.written.take(pa.array(codes))), b"")
    hashes = [sha256(memoryview(text.as_buffer())[:-1]).hexdigest() if n else ""
              for text, n in zip(written, np.diff(a_texts))]

    groups = np.searchsorted(a_cuts, a_texts)
    counts = np.stack([np.diff(a_texts), np.diff(b_texts), np.diff(groups), _sums(n_a * n_b, groups)])
    group, pairs, times = _links(a, b, groups_a, groups_b)
    keys = np.repeat(np.arange(len(texts)), np.diff(groups))[group] << (2 * PAIR_BITS) | pairs
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    times = _sums(times[order], np.append(first, len(keys)))
    return counts, hashes, keys[first] >> (2 * PAIR_BITS), keys[first] & ((1 << 2 * PAIR_BITS) - 1), times


def _bundle(number: int, rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    """The rows of a bundle: its documents, then its distinct pairs."""
    schema = pa.schema([("bundle", pa.int64()), ("doc_id", pa.int64()),
                        *((name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")),
                        ("groups_sha256", pa.string()), ("numbers", pa.binary()), ("times", pa.binary()),
                        ("number", pa.int32()), ("pair", pa.int64()), ("docs", pa.int64())])

    def batch(size: int, **columns: object) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema],
            schema=schema)

    pairs, numbers, docs = np.unique(np.concatenate([row[4] for row in rows]), return_inverse=True, return_counts=True)
    numbers, at = numbers.astype(np.int32), 0
    for ids, counts, hashes, text_of, own, times in rows:
        ends = np.searchsorted(text_of, np.arange(len(ids) + 1))
        cut = lambda values: [values[a:b].tobytes() for a, b in zip(ends, ends[1:])]
        yield batch(len(ids), bundle=np.full(len(ids), number), doc_id=ids, groups_sha256=hashes,
                    numbers=cut(numbers[at:at + len(own)]), times=cut(times.astype(np.int32)),
                    **dict(zip(("n_a", "n_b", "n_groups", "n_links"), counts)))
        at += len(own)
    for at in range(0, len(pairs), 100_000):
        some = slice(at, at + 100_000)
        yield batch(len(pairs[some]), bundle=np.full(len(pairs[some]), number),
                    number=np.arange(len(pairs), dtype=np.int32)[some], pair=pairs[some], docs=docs[some])


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per document: tokens of both vocabularies, groups, links, and how common its links are.

    ``n_best`` counts the links whose pair is in as many documents as any pair of
    its first id; ``count_sum`` adds up the documents of all links' pairs.
    """
    def bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, number, rows, size = vocabularies(byte_level_file, piece_file), TaskContext.get().partitionId() << 32, [], 0
        for part in slices(batches, most_chars=CHARS_AT_ONCE):
            counts, hashes, text_of, pairs, times = _aligned_texts(part["text"], tool)
            pa.default_memory_pool().release_unused()  # otherwise Arrow keeps it
            rows.append((part["doc_id"], counts, hashes, text_of, pairs, times))
            size += len(pairs)
            if size > PAIRS_PER_BUNDLE:
                yield from _bundle(number, rows)
                number, rows, size = number + 1, [], 0
        if rows:
            yield from _bundle(number, rows)

    def count(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        common, best = np.zeros((2, pairs.num_rows), np.int64)
        common[pairs["number"].to_numpy()] = pairs["common"].to_numpy()
        best[pairs["number"].to_numpy()] = pairs["best"].to_numpy()
        documents = documents.combine_chunks()
        numbers, times = (np.frombuffer(b"".join(documents[name].to_pylist()), np.int32) for name in ("numbers", "times"))
        starts = np.cumsum([0, *(pc.binary_length(documents["numbers"]).to_numpy() // 4)])
        made = {"n_best": _sums(times * best[numbers], starts), "count_sum": _sums(times * common[numbers], starts)}
        names = [column.split()[0] for column in ALIGNED.split(", ")]
        return pa.table({name: made[name] if name in made else documents[name] for name in names})

    found = saved(docs.select(F.col(id_column).cast("bigint").alias("doc_id"),
                              F.col(text_column).cast("string").alias("text")).mapInArrow(bundles, BUNDLE), "bundles")
    pairs = found.where("number is not null").select("bundle", "number", "pair", "docs")
    total = pairs.groupBy("pair").agg(F.sum("docs").alias("common"))
    first_id = F.shiftright("pair", PAIR_BITS)
    total = total.withColumn("best", (F.col("common") == F.max("common").over(
        Window.partitionBy(first_id))).cast("bigint"))
    known = pairs.join(total, "pair").select(F.col("bundle").alias("of_bundle"), "number", "common", "best")
    documents = found.where("number is null").drop("number", "pair", "docs")
    return documents.groupBy("bundle").cogroup(known.groupBy("of_bundle")).applyInArrow(count, ALIGNED)

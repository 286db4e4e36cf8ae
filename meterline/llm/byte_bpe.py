r"""Byte-level BPE: encode whole texts to token ids, and ids back to bytes.

A text is cut by the vocabulary's split pattern. Within a piece, the
neighbouring byte strings of lowest rank are merged until no merge has a rank.

Spark counts the distinct pieces of the corpus and encodes the most frequent
ones, most of all occurrences, with higher-order functions: they
fold the merges over an array of byte strings, with the ranks in a literal
table of the plan. That costs far more for each piece than the same fold in a
task's own memory, so the long tail of rare pieces is encoded there, each
distinct word once.

Defined cases: a null or empty text has no ids; repeated rows are encoded
each; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import json
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.batches import slices
from meterline.llm.tokens import CUT, LONGEST_WORD, MOST_WORDS, byte_level_words

#: Cuts a text into pieces that are encoded apart.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces that Spark encodes ahead; the table goes to every task.
FREQUENT_PIECES = 50_000
BUCKETS = 1 << 16
NO_RANK = 2 ** 31 - 1
SEED = 42


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks, which are also their ids, from a tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


class Ranks:
    """The rank map as a literal: an array of small maps, found by a hash of the key.

    A single map would be searched from end to end at each lookup.
    """

    def __init__(self, ranks: dict[bytes, int]):
        buckets: list[dict[str, int]] = [{} for _ in range(BUCKETS)]
        for token, rank in ranks.items():
            text = token.decode("latin-1")
            buckets[xxhash.xxh64_intdigest(text.encode(), SEED) % BUCKETS][text] = rank
        self.table = F.from_json(F.lit(json.dumps(buckets)), "array<map<string,int>>")

    def of(self, token: Column) -> Column:
        """The rank of a byte string, or NO_RANK."""
        bucket = F.xxhash64(token).bitwiseAND(F.lit(BUCKETS - 1)).cast("int")
        return F.coalesce(F.element_at(F.get(self.table, bucket), token), F.lit(NO_RANK))


def encode_piece(piece: Column, ranks: Ranks) -> Column:
    """The ids of one piece, given as Latin-1 text (a character per byte) of at least one byte."""
    return _let(F.struct(piece.alias("text"), F.length(piece).alias("length")),
                lambda known: _encoded(known["text"], known["length"], ranks))


def _encoded(piece: Column, length: Column, ranks: Ranks) -> Column:

    def merge(state: Column, _: Column) -> Column:
        parts, pairs = state["parts"], state["pairs"]

        def at(i: Column) -> Column:
            joined = F.concat(F.element_at(parts, i), F.element_at(parts, i + 1))

            def put(token: Column) -> Column:
                none = F.array().cast("array<int>")
                before = F.when(i > 1, F.array(ranks.of(F.concat(F.get(parts, i - 2), token)))).otherwise(none)
                after = F.when(i + 2 <= F.size(parts),
                               F.array(ranks.of(F.concat(token, F.get(parts, i + 1))))).otherwise(none)
                return F.struct(
                    F.concat(F.slice(parts, 1, i - 1), F.array(token), F.slice(parts, i + 2, length)).alias("parts"),
                    F.concat(F.slice(pairs, 1, F.greatest(i - 2, F.lit(0))), before, after,
                             F.slice(pairs, i + 2, length)).alias("pairs"))

            return _let(joined, put)

        least = F.array_min(pairs)
        return F.when(F.coalesce(least, F.lit(NO_RANK)) == NO_RANK, state).otherwise(
            _let(F.array_position(pairs, least).cast("int"), at))

    single = F.transform(F.sequence(F.lit(1), length), lambda i: F.substring(piece, i, F.lit(1)))
    pairs = F.transform(F.sequence(F.lit(1), length - 1), lambda i: ranks.of(F.substring(piece, i, F.lit(2))))
    merged = F.aggregate(F.sequence(F.lit(2), length), F.struct(single.alias("parts"), pairs.alias("pairs")), merge)
    return _let(ranks.of(piece), lambda whole: F.when(whole < NO_RANK, F.array(whole)).otherwise(
        F.transform(merged["parts"], ranks.of)))


def frequent_pieces(docs: DataFrame, ranks: dict[bytes, int], text_column: str = "text",
                    most: int = FREQUENT_PIECES) -> dict[str, tuple[int, ...]]:
    """The ids of the corpus's ``most`` frequent pieces."""
    # (?U) gives Java's \s its Unicode meaning.
    pieces = F.regexp_extract_all(F.col(text_column).cast("string"), F.lit(f"(?U){PATTERN}"), F.lit(0))
    counted = docs.select(F.explode(pieces).alias("piece")).groupBy("piece").count()
    # The fold takes time with the square of a piece's length; longer ones are merged in the tasks.
    common = counted.where(F.length("piece") <= LONGEST_WORD).orderBy(F.desc("count"), "piece").limit(most)
    spread = common.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    latin = F.decode(F.encode("piece", "UTF-8"), "ISO-8859-1")
    rows = spread.select("piece", encode_piece(latin, Ranks(ranks)).alias("ids")).collect()
    return {row["piece"]: tuple(row["ids"]) for row in rows}


def merge_ranked(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece. The next merge is taken from a heap, so a piece of
    a million letters takes little more than a million short ones."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    end = list(range(1, size + 1))  # of the part that begins here; 0 if none does
    before = list(range(-1, size))
    heap: list[tuple[int, int, int]] = []

    def offer(start: int, stop: int) -> None:
        rank = ranks.get(piece[start:stop])
        if rank is not None:
            heappush(heap, (rank, start, stop))

    for i in range(size - 1):
        offer(i, i + 2)
    while heap:
        _, start, stop = heappop(heap)
        middle = end[start]
        if not middle or middle >= size or end[middle] != stop:
            continue  # one of the two parts has been merged since
        end[start], end[middle] = stop, 0
        before[stop] = start
        if stop < size:
            offer(start, end[stop])
        if start:
            offer(before[start], stop)
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start:end[start]]])
        start = end[start]
    return ids


class Codec:
    """Encodes texts and decodes ids in a task, keeping the ids of words that it has met."""

    def __init__(self, ranks: dict[bytes, int], frequent: dict[str, tuple[int, ...]]):
        self.ranks, self.frequent = ranks, frequent
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pattern = regex.compile(PATTERN)
        self.known: dict[bytes, bytes] = {}

    def _word(self, word: str) -> bytes:
        ids = array("I")
        for piece in self.pattern.findall(word):
            ids.extend(self.frequent.get(piece) or merge_ranked(piece.encode(), self.ranks))
        return ids.tobytes()

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        known, parts = self.known, []
        for word in byte_level_words(text).split(CUT) if text else ():
            ids = known.get(word)
            if ids is None:
                ids = self._word(word.decode())
                if len(word) <= LONGEST_WORD:
                    known[word] = ids
            parts.append(ids)
        return b"".join(parts)

    def decode(self, ids: bytes) -> bytes:
        """The byte strings of the ids in a row."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


#: The worker's codec, kept for its next task.
_codecs: dict[str, Codec] = {}


def encode_and_decode(docs: DataFrame, rank_file: str, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """``doc_id``, the ``ids`` of each whole text as bytes, and ``decoded``: the bytes they stand for."""
    ranks = read_ranks(rank_file)
    shared = docs.sparkSession.sparkContext.broadcast(frequent_pieces(docs, ranks, text_column))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rank_file not in _codecs:
            _codecs[rank_file] = Codec(read_ranks(rank_file), shared.value)
        codec = _codecs[rank_file]
        for rows in slices(batches):
            ids = [codec.encode(text) for text in rows["text"]]
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(rows["doc_id"], pa.int64()),
                                              "ids": pa.array(ids, pa.binary()),
                                              "decoded": pa.array(map(codec.decode, ids), pa.binary())})

    return docs.select(F.col(id_column).cast("bigint").alias("doc_id"),
                       F.col(text_column).cast("string").alias("text")).mapInArrow(
        run, "doc_id bigint, ids binary, decoded binary")

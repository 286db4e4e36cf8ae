r"""Find fixed phrases: runs of words that occur together far more often than chance.

Texts are turned into word numbers and dealt into shards of bounded size. The
shards report their words. Those that are frequent in the whole corpus get an id,
which goes back to the shards that hold them. In every shard an index of both reading
directions (the Burrows-Wheeler transform of the words and of their reverse)
holds each phrase as a range of rows, and all phrases one word longer, on
either side, follow from the words beside those rows.

A shard doesn't report all its phrases, which would be several for every word of
its text, but only those that nothing follows or that have the full length.
A shorter phrase occurs as often as all reported ones that begin with it. These
are dealt into buckets by their first two words, so that one bucket holds all that
counts for a phrase. A pair of very common words could fill a bucket alone: shards
count it themselves, and what begins with it is dealt by its first three words.

Defined cases: a null or empty text has no words; a null language is ``und``;
repeated rows count each time; phrases don't reach across the marks
``.,;:!?`` or line ends; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.batches import slices
from meterline.llm.storage import saved

LEAST_COUNT = 100
LONGEST_PHRASE = 5
PHRASES_PER_LANGUAGE = 2000
WORDS_PER_SHARD = 1_000_000
#: Words per row of a shard's text.
WORDS_PER_ROW = 250_000

# Lower-cases A-Z and turns every mark that ends a phrase into a full stop. Then only
# spaces and tabs are white space.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz.........")
SHARDS = "shard bigint, place int, words binary, lang string, counts binary, times bigint"
WORDS = "of_shard bigint, found binary, id int, lang string, word string, times bigint"
#: Words are counted in so many parts.
PARTS = 256
REPORTS = "bucket int, phrases binary"
PHRASES = "phrase array<int>, times bigint"
#: Words of text for each bucket of reported phrases.
WORDS_PER_BUCKET = 2_000_000
#: A pair is very common if both its words occur more often than this.
VERY_COMMON = 500_000
#: Odd and large, to spread numbers over the buckets.
FACTOR = np.int64(0x2545F4914F6CDD1D)
#: More frequent words than this aren't broadcast.
MOST_BROADCAST = 1_000_000


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers of up to 32 bits, compressed: first the lowest bytes of all, then the next ones."""
    return pa.compress(numbers.astype("<i4").reshape(-1, 1).view(np.uint8).T.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes) -> np.ndarray:
    numbers = np.frombuffer(pa.input_stream(pa.py_buffer(packed), compression="zstd").read(), np.uint8)
    return np.ascontiguousarray(numbers.reshape(4, -1).T).view("<i4").ravel()


def _order(keys: np.ndarray) -> np.ndarray:
    """The places of ``keys`` in rising order, equal ones as they stand."""
    bits = len(keys).bit_length()
    if len(keys) and int(keys.max()) >> (63 - bits):
        return np.argsort(keys, kind="stable")
    # Sorting plain numbers is several times as fast.
    return np.sort(keys << bits | np.arange(len(keys))) & ((1 << bits) - 1)


class PhraseIndex:
    """Word numbers, indexed to extend phrases by a word on either side.

    ``words`` holds numbers from 1, with a 0 between stretches that no phrase spans.
    Rows of the forward index are places sorted by the words that follow, those of the
    backward index by the words before; ``depth`` words decide, which is enough to
    extend phrases of up to that length. Beside each row stands the word on the other
    side: the transform. A phrase is a range of rows in both.
    """

    def __init__(self, words: np.ndarray, depth: int):
        self.words = np.concatenate([[0], words, [0]]).astype(np.int64)
        self.depth = depth

    @cached_property
    def left(self) -> tuple[np.ndarray, np.ndarray]:
        """Beside each row of the forward index: the word before it, and the row that begins with that word."""
        return self._transform(self.words)

    @cached_property
    def right(self) -> tuple[np.ndarray, np.ndarray]:
        """The same for the backward index, whose rows are extended by the word after them."""
        return self._transform(self.words[::-1])

    def _transform(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rank, known = words, 1
        while known < self.depth:
            step = min(known, self.depth - known)
            following = np.concatenate([rank[step:], np.zeros(step, np.int64)])
            keys = rank * (following.max() + 1) + following
            order = _order(keys)
            rank = np.empty(len(keys), np.int64)
            rank[order] = np.cumsum(np.diff(keys[order], prepend=-1) > 0)
            known += step
        beside = words[_order(rank) - 1]
        target = np.empty(len(beside), np.int64)
        target[_order(beside)] = np.arange(len(beside))
        return beside, target

    def single_words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All words as phrases: their numbers, and the first rows and counts of their ranges."""
        times = np.bincount(self.words)
        first = np.cumsum(times) - times
        found = np.flatnonzero(times[1:]) + 1
        return found[:, None].astype(np.int32), first[found], first[found], times[found]

    def extended(self, phrases: np.ndarray, forward: np.ndarray, backward: np.ndarray, times: np.ndarray,
                 right: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All phrases that are one word longer than ``phrases``, on the right or the left."""
        beside, target = self.right if right else self.left
        own, other = (backward, forward) if right else (forward, backward)
        phrase = np.repeat(np.arange(len(times)), times)
        start = np.cumsum(times) - times
        rows = np.arange(len(phrase)) + np.repeat(own - start, times)
        key = phrase * (self.words.max() + 1) + beside[rows]
        order = _order(key)
        first = np.flatnonzero(np.diff(key[order], prepend=-1))
        times = np.diff(np.append(first, len(key)))
        row, phrase = rows[order[first]], phrase[order[first]]
        # In its own index the longer phrase begins where its first row leads to; in the other
        # one it takes the part of the shorter phrase's range after all smaller words.
        word, own, other = beside[row].astype(np.int32), target[row], other[phrase] + first - start[phrase]
        real = word > 0
        both = (phrases[phrase], word[:, None]) if right else (word[:, None], phrases[phrase])
        forward, backward = (other, own) if right else (own, other)
        return np.hstack(both)[real], forward[real], backward[real], times[real]

    def ended(self, backward: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How many of each phrase's occurrences no word follows."""
        ends = np.append(0, np.cumsum(self.right[0] == 0))
        return ends[backward + times] - ends[backward]


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with the word numbers of a shard's texts, then for each language and part one with its words,
    their numbers and how often they occur."""
    schema = pa.schema([("shard", pa.int64()), ("place", pa.int32()), ("words", pa.binary()), ("lang", pa.string()),
                        ("counts", pa.binary()), ("times", pa.int64())])
    shard = TaskContext.get().partitionId() << 32

    def fresh() -> tuple:
        following = count(1).__next__
        return defaultdict(lambda: defaultdict(following, {b".": 0})), [], []

    def closed() -> Iterator[pa.RecordBatch]:
        words = np.concatenate(parts)
        words = words[(words > 0) | (np.append(0, words[:-1]) > 0)]
        for at in range(0, len(words), WORDS_PER_ROW):
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, "words": _packed(words[at:at + WORDS_PER_ROW]), "place": at // WORDS_PER_ROW}], schema)
        times = np.bincount(words)
        for lang, known in numbers.items():
            del known[b"."]
            names, own = list(known), np.fromiter(known.values(), np.int64, len(known))
            part = np.fromiter(map(crc32, names), np.int64, len(names)) % PARTS
            order = _order(part)
            yield pa.RecordBatch.from_pylist([
                {"shard": shard, "place": part[places[0]], "words": b" ".join([names[at] for at in places]), "lang": lang,
                 "counts": _packed(np.append(own[places], times[own[places]])), "times": times[own[places]].sum()}
                for places in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(places)], schema)

    numbers, parts, sizes = fresh()
    for rows in slices(batches):
        for text, lang in zip(rows["text"], rows["lang"]):
            cut = (text or "").encode().translate(_PLAIN).replace(b".", b" . ").split()
            if cut:
                parts.append(np.fromiter(map(numbers[lang].__getitem__, cut), np.int32, len(cut)))
                parts.append(np.zeros(1, np.int32))
                sizes.append(len(cut))
        if sum(sizes) > WORDS_PER_SHARD:
            yield from closed()
            shard, (numbers, parts, sizes) = shard + 1, fresh()
    if parts:
        yield from closed()


def _frequent_words(reports: pa.Table, least: int, very_common: int) -> pa.Table:
    """The frequent words of a part with their ids, and for each report the numbers and ids of those it holds."""
    split = pc.split_pattern(reports["words"].combine_chunks().cast(pa.string()), " ")
    row = np.repeat(np.arange(len(split)), pc.list_value_length(split).to_numpy())
    names, langs = split.flatten(), reports["lang"].combine_chunks().take(pa.array(row))
    number, times = np.hstack([_unpacked(counts).reshape(2, -1) for counts in reports["counts"].to_pylist()])
    word = pc.binary_join_element_wise(names, langs, " ").dictionary_encode().indices.to_numpy()
    total = np.bincount(word, times).astype(np.int64)
    # Common words get small ids, which take less room.
    ids = np.empty(len(total), np.int64)
    ids[np.argsort(-total)] = np.arange(len(total)) * PARTS + reports["place"][0].as_py() + 1
    holder = np.empty(len(total), np.int64)
    holder[word] = np.arange(len(word))
    frequent = np.flatnonzero(total >= least)
    listed = pa.table({"id": ids[frequent].astype(np.int32), "lang": langs.take(pa.array(holder[frequent])),
                       "word": names.take(pa.array(holder[frequent])), "times": total[frequent]})
    held = np.flatnonzero(total[word] >= least)
    found = np.array([number[held], ids[word[held]], total[word[held]] > very_common])
    first = np.flatnonzero(np.diff(row[held], prepend=-1))
    returned = pa.table({
        "of_shard": reports["shard"].to_numpy()[row[held[first]]],
        "found": pa.array([_packed(part) for part in np.split(found, first[1:], axis=1)] if len(held) else [], pa.binary())})
    return pa.concat_tables([listed, returned], promote_options="default").select(
        ["of_shard", "found", "id", "lang", "word", "times"])


def _numbered(text: pa.Table, known: np.ndarray) -> np.ndarray:
    """A shard's text as positions in ``known``, counted from 1; all other words are 0."""
    numbers = np.concatenate([np.zeros(0, np.int32), *map(_unpacked, text.sort_by("place")["words"].to_pylist())])
    new = np.zeros(max(numbers.max(initial=0), known.max(initial=0)) + 1, np.int64)
    new[known] = np.arange(1, len(known) + 1)
    return new[numbers]


def _runs(words: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """The runs of two words or more in which all neighbours are ``linked``, with a 0 after each."""
    goes_on = np.append(linked, False)
    kept = np.flatnonzero(goes_on | np.append(False, linked))
    last = ~goes_on[kept]
    runs = np.zeros(len(kept) + last.sum(), np.int64)
    runs[np.arange(len(kept)) + np.cumsum(last) - last] = words[kept]
    return runs


def _reports(text: pa.Table, words: pa.Table, longest: int, buckets: int) -> pa.Table:
    """A shard's phrases of frequent words that nothing follows or that have ``longest`` words, by bucket.

    Phrases in buckets of odd number count from their third word on.
    """
    known, ids, common = np.hstack([np.zeros((3, 0), np.int32), *(
        _unpacked(found).reshape(3, -1) for found in words["found"].to_pylist())])
    numbers, ids, common = _numbered(text, known), np.append(np.int32(0), ids), np.append(False, common > 0)
    index = PhraseIndex(_runs(numbers, (numbers[:-1] > 0) & (numbers[1:] > 0)), longest - 1)
    found, parts = index.single_words(), []
    for length in range(2, longest + 1):
        found = index.extended(*found, right=length % 2 == 0)
        phrases, _, backward, times = found
        apart = common[phrases[:, 0]] & common[phrases[:, 1]]
        if length < longest:
            ended = index.ended(backward, times)
            times = np.where(apart, times, ended) if length == 2 else ended
        told = np.flatnonzero(times)
        phrases, apart = ids[phrases[told]], apart[told] & (length > 2)
        key = phrases[:, 0] * FACTOR + phrases[:, 1]
        if length > 2:
            key = np.where(apart, key * FACTOR + phrases[:, 2], key)
        bucket = (key * FACTOR >> 32) % buckets * 2 + apart
        row = np.zeros((len(told), longest + 2), np.int32)
        row[:, 0], row[:, 1], row[:, 2:length + 2] = bucket, times[told], phrases
        parts.append(row)
    rows = np.concatenate(parts)
    del index, found, parts, phrases, key
    # In the order of their first words the phrases take less room.
    rows = rows[_order(rows[:, 0] * (np.int64(ids.max()) + 1) + rows[:, 2])]
    first = np.flatnonzero(np.diff(rows[:, 0], prepend=-1))
    return pa.table({"bucket": rows[first, 0], "phrases": pa.array(
        [_packed(part[:, 1:].T) for part in np.split(rows, first[1:])] if len(rows) else [], pa.binary())})


def _frequent(reports: pa.Table, least: int, longest: int) -> pa.Table:
    """The phrases of a bucket that occur ``least`` times or more."""
    shortest = 2 + reports["bucket"][0].as_py() % 2
    rows = np.hstack([_unpacked(part).reshape(longest + 1, -1) for part in reports["phrases"].to_pylist()])
    times, words = rows[0].astype(np.int64), rows[1:]
    beginning, parts = words[0].astype(np.int64), []
    for length in range(2, longest + 1):
        # Rows with the same beginning and the same next word share a phrase.
        key = np.where(words[length - 1] > 0, beginning * (int(words.max(initial=0)) + 1) + words[length - 1], 0)
        order = _order(key)
        first = np.flatnonzero(np.diff(key[order], prepend=-1))
        sizes = np.diff(np.append(first, len(key)))
        total = np.add.reduceat(times[order], first) if len(first) else times
        enough = (total >= least) & (key[order[first]] > 0)
        if length >= shortest:
            phrases = words[:length, order[first[enough]]].T
            parts.append(pa.table({
                "phrase": pa.ListArray.from_arrays(np.arange(len(phrases) + 1, dtype=np.int32) * length, phrases.ravel()),
                "times": total[enough]}))
        kept = order[np.repeat(enough, sizes)]
        beginning, words, times = np.repeat(np.arange(1, enough.sum() + 1), sizes[enough]), words[:, kept], times[kept]
    return pa.concat_tables(parts)


def _small(frame: DataFrame) -> DataFrame:
    return F.broadcast(frame) if frame.count() <= MOST_BROADCAST else frame


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST_PHRASE, text_column: str = "text",
                  lang_column: str = "lang") -> tuple[DataFrame, DataFrame, DataFrame]:
    """All words and all phrases of up to ``longest`` words with ``least`` occurrences in a language.

    The first frame has the words as ``id, lang, word, times``, the second the phrases of two
    words or more as ``phrase, times``, with the ids of their words; an id belongs to one
    language. The third has each language's number of words as ``lang, n``.
    """
    shards = saved(docs.select(F.col(text_column).cast("string").alias("text"),
                               F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"))
                   .mapInArrow(_shards, SHARDS), "shards")
    text, words = shards.where("lang is null").select("shard", "place", "words"), shards.where("lang is not null")
    n = saved(words.groupBy("lang").agg(F.sum("times").alias("n")), "words-of-languages")
    buckets = (n.agg(F.sum("n")).first()[0] or 0) // WORDS_PER_BUCKET + 1
    very_common = VERY_COMMON
    known = saved(words.groupBy("place").applyInArrow(
        lambda reports: _frequent_words(reports, least, very_common), WORDS), "frequent-words")
    frequent = known.where("id is not null").select("id", "lang", "word", "times")
    reports = (text.groupBy("shard").cogroup(known.where("id is null").select("of_shard", "found").groupBy("of_shard"))
               .applyInArrow(lambda text, words: _reports(text, words, longest, buckets), REPORTS))
    phrases = reports.groupBy("bucket").applyInArrow(lambda reports: _frequent(reports, least, longest), PHRASES)
    return frequent, saved(phrases, "frequent-phrases"), n


def score() -> Column:
    """``1000 * a * n / (l * r)``, rounded down; the products may pass 64 bits."""
    return F.expr("(cast(a as decimal(16,0)) * cast(n as decimal(16,0)) * 1000BD)"
                  " div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST_PHRASE,
                 most: int = PHRASES_PER_LANGUAGE, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Each language's ``most`` strongest phrases of two words or more.

    A phrase of ``a`` occurrences that is cut into parts of ``l`` and ``r`` occurrences
    scores ``1000 * a * n / (l * r)``, rounded down, with ``n`` the words of its language;
    its weakest cut counts. Phrases that only ever occur inside a longer one are left out.
    """
    words, candidates, n = phrase_counts(docs, least, longest, text_column, lang_column)
    counted = candidates.unionByName(words.select(F.array("id").alias("phrase"), "times"))
    length = F.size("phrase")
    # If a longer phrase is as frequent as one inside it, so is one that is longer by a single word.
    inside = candidates.where(length > 2).select("times", F.explode(F.array(
        F.slice("phrase", F.lit(1), length - 1), F.slice("phrase", F.lit(2), length - 1))).alias("phrase"))
    covered = inside.groupBy("phrase").agg(F.max("times").alias("inside"))
    kept = (candidates.join(covered, "phrase", "left")
            .where(F.col("inside").isNull() | (F.col("inside") < F.col("times"))))
    kept = (kept.withColumn("id", F.col("phrase")[0]).join(_small(words.select("id", "lang")), "id")
            .join(F.broadcast(n), "lang"))
    cuts = kept.select("lang", "phrase", F.col("times").alias("a"), "n", F.explode(F.transform(
        F.sequence(F.lit(1), length - 1),
        lambda k: F.struct(k.alias("k"), F.slice("phrase", F.lit(1), k).alias("first"),
                           F.slice("phrase", k + 1, length - k).alias("rest")))).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "n", "cut.*")
    for part, times in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counted.select(F.col("phrase").alias(part), F.col("times").alias(times)), part)
    weakest = (cuts.withColumn("score", score())
               .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
               .select("lang", "phrase", "cut.*"))
    # Ties at the last place stay until the phrases are spelled out, which decides between them.
    strongest = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = weakest.withColumn("rank", F.rank().over(strongest)).where(F.col("rank") <= most).drop("rank", "k")
    figures = ["lang", "a", "l", "r", "n", "score"]
    spelled = (best.select("*", F.posexplode("phrase").alias("place", "id")).join(words.select("id", "word"), "id")
               .groupBy("phrase", *figures).agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
               .select(*figures, F.array_join("words.word", " ").alias("phrase")))
    order = strongest.orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))

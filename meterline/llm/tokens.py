"""Encode whole texts with a vocabulary file of the tokenizers library.

Both vocabularies here never merge across the start of a word, so a text's
ids are the ids of its words in a row. A Python worker therefore encodes each
distinct word once and keeps its ids as bytes; most words of a corpus repeat,
and Arrow finds the distinct ones and joins their ids much faster than the
library encodes them. Nor do the vocabularies merge letters with punctuation,
so a word that differs from one seen before only in the marks around it isn't
encoded again either.
"""

from __future__ import annotations

import gc
import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Ids are kept and hashed as little-endian unsigned 32-bit integers.
ID_BYTES = 4

#: The word table loses its newest half at this many entries, which bounds a worker's
#: memory; frequent words come early and stay.
MOST_WORDS = 500_000
#: Longer words are rare and not worth keeping.
LONGEST_WORD = 64

#: Characters of text to encode at a time: the more, the fewer words come up again.
CHARS_AT_ONCE = 8_000_000

#: Marks the cuts between words; no UTF-8 text has this byte.
CUT = b"\xff"
_WORD_START = re.compile(r"(?= \S)")
_LOOSE_SPACE = re.compile(r" (?!\S)")
_SPACES_TO_CUTS = bytes.maketrans(b" \t\n\v\f\r", CUT * 6)
_LOWER = bytes(range(256)).lower()
# Between a letter and an ASCII mark, digit or line end after it, and between a mark and a
# letter after it. Apostrophes can belong to the letters that follow them.
_LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
_LETTERS = re.compile(f" ?[{_LETTER}]+").fullmatch
_EDGE = re.compile(rf"(?<=[{_LETTER}])(?=[\n!-@\[-`{{-~])|(?<=[!-&(-/:-@\[-`{{-~])(?=[{_LETTER}])")


def byte_level_words(text: str) -> bytes:
    """Cut before each space that a word follows: such a space belongs to its word."""
    if _LOOSE_SPACE.search(text):
        return CUT.join(word.encode() for word in _WORD_START.split(text))
    return text.encode().replace(b" ", CUT + b" ")


def spaced_words(text: str) -> bytes:
    """Cut at white space, for vocabularies that drop it and letter case."""
    return text.encode().translate(_LOWER).translate(_SPACES_TO_CUTS)


def distinct_words(cut_texts: list[bytes]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of texts with ``CUT`` marks; each word's number in them; where each text's words begin."""
    words = pc.split_pattern(pa.array(cut_texts, pa.binary()), CUT)
    coded = words.flatten().dictionary_encode()
    # By way of numpy, Arrow makes the strings several times as fast as with to_pylist.
    distinct = coded.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
    return distinct, coded.indices.to_numpy(), words.offsets.to_numpy()


class WordEncoder:
    """Text to id bytes, for one vocabulary file and its way of cutting words."""

    def __init__(self, path: str, cut: Callable[[str], bytes]):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # The strings of special tokens are ordinary text when they occur in a document.
        self.tokenizer.encode_special_tokens = True
        self.cut = cut
        self.known: dict[str, bytes] = {}
        # How the vocabulary writes each letter: a word of letters alone then goes
        # straight to the merges, which takes half the time.
        before, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.written = {ord(c): "".join(part for part, _ in split.pre_tokenize_str(
            before.normalize_str(c) if before else c)) for c in map(chr, range(256)) if _LETTERS(c) or c == " "}

    def _encode_new(self, words: list[str]) -> list[str]:
        """Add words to the word table; returns the pieces of words that were added too."""
        known, merged, written = self.known, self.tokenizer.model.tokenize, self.written

        def add_letters(pieces: Iterable[str]) -> None:
            for piece in pieces:
                known[piece] = array("I", [token.id for token in merged(piece.translate(written))]).tobytes()

        add_letters(filter(_LETTERS, words))
        mixed = [word for word in words if word not in known]
        parts = list(map(_EDGE.split, mixed))
        pieces = list(set(chain.from_iterable(parts)).difference(known))
        add_letters(filter(_LETTERS, pieces))
        others = [piece for piece in pieces if piece not in known]
        for at in range(0, len(others), 10_000):
            some = others[at:at + 10_000]
            encodings = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            known.update(zip(some, [array("I", e.ids).tobytes() for e in encodings]))
        for word, own in zip(mixed, parts):
            if len(own) > 1:
                known[word] = b"".join(map(known.__getitem__, own))
        return pieces

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The id bytes of each of some distinct words."""
        if len(self.known) > MOST_WORDS:
            self.known = dict(islice(self.known.items(), MOST_WORDS // 2))
        known = self.known
        ids = list(map(known.get, words))
        missing = [at for at, found in enumerate(ids) if found is None]
        new = [words[at] for at in missing]
        # The long-lived tables hold no cycles, so looking for some in them is a waste.
        collecting = gc.isenabled()
        gc.disable()
        try:
            pieces = self._encode_new(new)
        finally:
            if collecting:
                gc.enable()
        for at, word in zip(missing, new):
            ids[at] = known[word]
        for word in chain(new, pieces):
            if len(word) > LONGEST_WORD:
                known.pop(word, None)
        return ids

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The id bytes of each text; a null text has none."""
        words, numbers, starts = distinct_words([self.cut(text or "") for text in texts])
        ids = pa.array(self.encode_words(words), pa.binary()).take(pa.array(numbers))
        encoded = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts), ids), b"").to_pylist()
        # Arrow would keep the freed memory, some 100 MB in every worker.
        del words, numbers, starts, ids
        pa.default_memory_pool().release_unused()
        return encoded


@lru_cache(maxsize=2)
def word_encoder(path: str, cut: Callable[[str], bytes]) -> WordEncoder:
    """The worker's encoder for a file; later tasks of the worker reuse its word table."""
    return WordEncoder(path, cut)

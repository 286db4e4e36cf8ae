"""Token ids are compared with those of the vocabulary's own library, over whole odd texts."""

from __future__ import annotations

import os
import random
import struct
from zlib import crc32

import pytest
import tiktoken
from invented_texts import ODD_TEXTS, documents, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterline.llm import byte_bpe, packing, record_files


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    pieces = [text for text in ODD_TEXTS[2:14]] + ["'ll", "'S", "123", "...", "the", " over", "\n "]
    mixed = ["".join(draw.choices(pieces, k=12)) for _ in range(150)]
    return dict(enumerate([*ODD_TEXTS, *mixed, *map(prose, range(20)), "x" * 100_000, prose(1, 30_000)]))


def _library_ids(path, texts, end_id):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id] for i, text in texts.items()}


def _check(ids):
    return crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_byte_bpe_round_trip(spark, vocabularies, texts):
    path = os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(path),
                                special_tokens={})
    docs = documents(spark, texts).withColumns({"ids": F.lit("clash"), "decoded": F.lit(1)})
    found = byte_bpe.encode_and_decode(docs, path).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["doc_id"]] or ""
        ids = library.encode_ordinary(text)
        assert bytes(row["ids"]) == struct.pack(f"<{len(ids)}I", *ids), text[:80]
        assert bytes(row["decoded"]) == text.encode()
    assert byte_bpe.encode_and_decode(docs.limit(0), path).count() == 0


def test_record_files_round_trip(spark, vocabularies, texts, scratch):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    docs = documents(spark, texts).withColumn("length", F.lit("clash"))
    folder = f"{scratch}/records"
    record_files.write_records(docs, folder, path)
    index = record_files.build_index(spark, folder)
    before = 0
    ids = _library_ids(path, texts, record_files.END_ID)
    for row in index.orderBy("doc_id").collect():
        own = ids.pop(row["doc_id"])
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (before, len(own), _check(own))
        before += len(own)
    assert not ids
    some = index.where("doc_id % 10 = 3")
    for row in record_files.fetch(spark, folder, some).collect():
        [(at, length, doc_id, data)] = record_files.frames(bytes(row["record"]))
        assert (at, length, doc_id, crc32(data)) == (0, row["length"], row["doc_id"], row["ids_crc32"])


def test_records_with_odd_ids_and_without_rows(spark, vocabularies, scratch):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    docs = documents(spark, [(4, "b", "en", "web"), (None, "a", "en", "web"), (4, "b", "en", "web"), (-2, None, None, None)])
    record_files.write_records(docs, f"{scratch}/some", path)
    rows = record_files.build_index(spark, f"{scratch}/some").orderBy("start").collect()
    assert [(row["doc_id"], row["start"], row["n_tokens"]) for row in rows] == [
        (record_files.NO_ID, 0, 2), (-2, 2, 1), (4, 3, 2), (4, 5, 2)]
    record_files.write_records(docs.limit(0), f"{scratch}/none", path)
    assert record_files.build_index(spark, f"{scratch}/none").count() == 0


def test_damaged_records_are_refused():
    record = record_files.framed(7, struct.pack("<3I", 1, 2, 3)) + b"\n"
    assert [bytes(ids) for _, _, _, ids in record_files.frames(record * 2)] == [struct.pack("<3I", 1, 2, 3)] * 2
    for at in (0, 9, 14, 25, 28):
        damaged = bytearray(record)
        damaged[at] ^= 1  # made up for the test
        with pytest.raises(ValueError):
            list(record_files.frames(bytes(damaged)))
    with pytest.raises(ValueError):
        list(record_files.frames(record[:-5]))


def test_packing_places_every_token_once(spark, vocabularies, texts):
    path = os.path.join(vocabularies, "word_bpe_49k.json")
    docs = documents(spark, texts).withColumn("offset", F.lit("clash"))
    rows = packing.place_pieces(packing.encoded_pieces(docs, path)).collect()
    ids = _library_ids(path, texts, packing.END_ID)
    assert {row["doc_id"] for row in rows} == set(ids)
    filled = {}
    for row in sorted(rows, key=lambda row: (row["sequence_id"], row["offset"])):
        own = ids[row["doc_id"]]
        assert row["start"] == row["piece"] * 4096
        part = own[row["start"]:row["start"] + 4096]
        assert (row["length"], row["ids_crc32"]) == (len(part), _check(part))
        assert row["offset"] == filled.get(row["sequence_id"], 0)
        filled[row["sequence_id"]] = row["offset"] + row["length"]
    assert sum(filled.values()) == sum(map(len, ids.values()))
    assert max(filled.values()) <= 4096
    assert len(filled) <= -(-sum(filled.values()) // 4096) + 1
    empty = packing.place_pieces(packing.encoded_pieces(docs.limit(0), path))
    assert empty.count() == 0


def test_patterns_fill_nearly_every_sequence():
    import numpy as np

    draw = np.random.default_rng(5)
    for lengths in (np.minimum(draw.lognormal(6, 1.2, 20_000).astype(int) + 1, 4096), np.full(1000, 2048),
                    np.full(10, 4096), np.full(100, 3000), np.array([1]), np.array([], int)):
        sequence, offset = packing.packed(lengths)
        filled = np.bincount(sequence, weights=lengths) if len(lengths) else np.zeros(0)
        assert len(offset) == len(lengths) and (filled <= 4096).all() and (filled > 0).all()
        least = max(-(-lengths.sum() // 4096), (lengths > 2048).sum())
        assert len(filled) <= 1.002 * least + 1

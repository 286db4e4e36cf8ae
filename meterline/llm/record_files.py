r"""Token ids in length-delimited binary record files with a separate offset index.

A record file is a row of frames in ascending document order. All integers
are little-endian::

    length     unsigned 64 bits    bytes of data
    check      unsigned 32 bits    masked CRC-32 of the length's eight bytes
    data                           document id (signed 64 bits), bytes per token id (unsigned 8 bits: 2,
                                   or 4 if an id needs it), then the token ids (unsigned)
    check      unsigned 32 bits    masked CRC-32 of the data
    end        one byte            \n

A checksum is masked (rotated right by 15 bits, plus a constant), because the
CRC of data that itself ends in its CRC tells nothing. The index is a Parquet
table that gives the file, offset and length of every document's frame, so a
shuffled reader fetches single frames and a sequential reader needs no index.

Files are written with Spark's committer and read with Spark's readers, so
they can lie in any store that Spark reaches. Documents are spread over files
by ranges of their ids, and a file holds a bounded number of them.

Defined cases: a null or empty text is a record with the end id alone; a row
without a document id gets the smallest 64-bit integer and comes first; rows
sharing an id have a record each; an empty table has no files and an empty
index.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.batches import slices
from meterline.llm.tokens import CHARS_AT_ONCE, ID_BYTES, byte_level_words, word_encoder

END_ID = 2
NO_ID = -2 ** 63
MASK = 0xA282EAD8
DOCUMENTS_PER_FILE = 8_000


def masked(check: int) -> int:
    """The CRC rotated right by 15 bits, plus a constant."""
    return ((check >> 15 | check << 17) + MASK) & 0xFFFFFFFF


def framed(doc_id: int, ids: bytes) -> bytes:
    """One record of 32-bit ids, without the byte that ends it."""
    wide = np.frombuffer(ids, "<u4")
    width = 2 if wide.max(initial=0) < 1 << 16 else ID_BYTES
    data = struct.pack("<qB", doc_id, width) + wide.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked(crc32(length))), data,
                     struct.pack("<I", masked(crc32(data)))))


def frames(content: bytes) -> Iterator[tuple[int, int, int, bytes]]:
    """Offset, length with the end byte, document id and 32-bit ids of each record of a file.

    Raises if a checksum doesn't match or the file ends inside a record.
    """
    view, at = memoryview(content), 0
    while at < len(view):
        if at + 12 > len(view):
            raise ValueError(f"the file ends inside the record at byte {at}")
        size, check = struct.unpack_from("<QI", view, at)
        if check != masked(crc32(view[at:at + 8])) or at + size + 17 > len(view):
            raise ValueError(f"damaged length at byte {at}")
        data = view[at + 12:at + 12 + size]
        if struct.unpack_from("<I", view, at + 12 + size)[0] != masked(crc32(data)):
            raise ValueError(f"damaged record at byte {at}")
        doc_id, width = struct.unpack_from("<qB", data)
        yield at, size + 17, doc_id, np.frombuffer(data[9:], f"<u{width}").astype("<u4").tobytes()
        at += size + 17


def write_records(docs: DataFrame, folder: str, tokenizer_file: str, id_column: str = "doc_id",
                  text_column: str = "text", end_id: int = END_ID) -> None:
    """Encode whole texts and write them to record files in ``folder``, which must be new."""
    end = struct.pack("<I", end_id)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file, byte_level_words)
        for rows in slices(batches, most_chars=CHARS_AT_ONCE):
            ids = encoder.encode(rows["text"])
            yield pa.RecordBatch.from_pydict(
                {"record": [framed(d, i + end) for d, i in zip(rows["doc_id"], ids)]})

    ordered = (docs.select(F.coalesce(F.col(id_column).cast("bigint"), F.lit(NO_ID)).alias("doc_id"),
                           F.col(text_column).cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    # A text row's bytes are written as they are, so the text writer makes binary files too.
    (ordered.mapInArrow(encode, "record binary").select(F.col("record").cast("string"))
     .write.option("maxRecordsPerFile", DOCUMENTS_PER_FILE).option("lineSep", "\n").text(folder))


def _contents(spark: SparkSession, folder: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
            .select(F.col("path").alias("file"), "content"))


def build_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record file and return one row per document.

    ``file``, ``offset`` and ``length`` locate its record; ``start`` counts
    the ids of all documents before it, ``n_tokens`` its own, and
    ``ids_crc32`` is their checksum. Only one row per file is put in order
    by a single task.
    """
    schema = pa.schema([("file", pa.string()), ("doc_id", pa.int64()), ("offset", pa.int64()),
                        ("length", pa.int64()), ("before", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_crc32", pa.int64())])

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("file").to_pylist(), batch.column("content")):
                found, before = [], 0
                for offset, length, doc_id, ids in frames(content.as_buffer()):
                    count = len(ids) // ID_BYTES
                    found.append((file, doc_id, offset, length, before, count, crc32(ids)))
                    before += count
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    records = _contents(spark, folder).mapInArrow(
        parse, "file string, doc_id bigint, offset bigint, length bigint, before bigint, "
               "n_tokens bigint, ids_crc32 bigint")
    path = f"{folder.rstrip('/')}-records"
    records.write.parquet(path)
    records = spark.read.schema(records.schema).parquet(path)
    files = records.groupBy("file").agg(F.min(F.struct("doc_id", "file")).alias("first"),
                                        F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("_start"))
    return (records.join(starts, "file")
            .select("doc_id", (F.col("_start") + F.col("before")).alias("start"), "n_tokens",
                    "ids_crc32", "file", "offset", "length"))


def fetch(spark: SparkSession, folder: str, places: DataFrame) -> DataFrame:
    """The records at ``places``, rows of an index in any order, as binary column ``record``."""
    return (places.join(_contents(spark, folder), "file")
            .withColumn("record", F.expr("substring(content, int(offset + 1), int(length))"))
            .drop("content"))

"""Prepare a corpus for training, from raw documents to packed token sequences.

Every stage takes the documents that the one before it kept and returns them
with the same columns, changed or fewer; the last returns the pieces of the
packed sequences. Each result is written to the shared checkpoint folder and
read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import packing, personal_data, quality, repeated_spans, simhash
from meterline.llm.queries import vocabulary
from meterline.llm.storage import saved


def _with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is such a column, as the text's present length."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else docs


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality.without_rejected(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that occur in an earlier one."""
    return _with_length(repeated_spans.without_repeated_spans(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with addresses and numbers of persons masked."""
    return _with_length(personal_data.without_personal_data(docs, personal_data.train_tagger(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents in pieces, each with its place in a training sequence."""
    pieces = packing.encoded_pieces(docs, vocabulary("word_bpe_49k.json"))
    return packing.place_pieces(pieces, pieces_per_group=10_000)


STAGES = (
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
)


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

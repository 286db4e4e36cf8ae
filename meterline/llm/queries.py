"""Named corpus queries over a data folder.

Each function takes a session and the folder that holds ``documents`` and
``embeddings`` (one Parquet table each) and returns a DataFrame over the whole
table. Vocabulary files are read from the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import (alignment, byte_bpe, collocations, language, licences, packing, personal_data,
                           quality, record_files, repeated_spans, simhash, top_products)
from meterline.sources.scratch import new_folder


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def vocabulary(name: str) -> str:
    """The path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 rows with the largest inner product for every 50th embedding, in steps of 1/256."""
    vectors = top_products.scaled(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_products.top_products(vectors.where("id % 50 = 0"), vectors)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its group of near duplicates."""
    return simhash.near_duplicates(_documents(spark, folder))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without passages that occur earlier in the corpus, and the characters lost."""
    docs = _documents(spark, folder).select("doc_id", "text", F.length("text").alias("chars_before"))
    return repeated_spans.without_repeated_spans(docs).select(
        "doc_id", "text", (F.col("chars_before") - F.length("text")).cast("bigint").alias("removed_chars"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality measures and whether it passes the rules of its language and source."""
    return quality.judged(_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *quality.RATIOS)


def byte_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token count, with the hashes of its ids and of the text decoded from them."""
    coded = byte_bpe.encode_and_decode(_documents(spark, folder), vocabulary("byte_bpe_multi_50k.tiktoken"))
    return coded.select("doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learnt from the labels of four fifths of the documents."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language.identify(docs, language.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    docs = _documents(spark, folder)
    return personal_data.find_personal_data(docs, personal_data.train_tagger(docs))


def record_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to record files, read them back and list each document's place."""
    target = new_folder(spark, "records")
    record_files.write_records(_documents(spark, folder), target, vocabulary("byte_bpe_50k.json"))
    return record_files.build_index(spark, target)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names."""
    return licences.licences(_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Which sequence of 4096 tokens each document, or piece of a longer one, goes to."""
    pieces = packing.encoded_pieces(_documents(spark, folder), vocabulary("word_bpe_49k.json"))
    return packing.place_pieces(pieces.drop("ids"))


def frequent_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's strongest fixed phrases of two to five words, with the counts behind their scores."""
    return collocations.collocations(_documents(spark, folder))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two vocabularies' tokens of each document group together, and how common their links are."""
    return alignment.align_tokens(_documents(spark, folder), vocabulary("byte_bpe_50k.json"),
                                  vocabulary("piece_bpe_32k.model"))

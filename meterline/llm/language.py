"""Language identification by the nearest of several centroids per language.

A text is the vector of its character trigrams, hashed into buckets, weighted
by TF-IDF and scaled to length one. Each language has a few centroids, since
its texts fall into kinds (prose, tables, shouting). The centroid with the
largest cosine names the language, and a text further from it than nearly all
of the texts it was made from is marked as rejected.

The document frequencies come from every labelled text; the centroids from a
sample of ``SAMPLE_PER_LANGUAGE`` texts on average, drawn by a hash of the id.
Whole texts are read in both cases. The driver receives one count per bucket,
one vector per sampled text, and nothing that grows with the corpus.

Defined cases: a text that is null or has no letter is ``und`` with score 0;
texts without a label teach nothing; without any labelled text all are ``und``;
repeated rows are predicted each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.batches import slices

BUCKETS = 4096
SAMPLE_PER_LANGUAGE = 500
CENTROIDS = 4
#: A centroid of fewer of its language's texts describes oddities, not the language.
LEAST_SHARE = 0.03
#: Share of a centroid's own texts that lie further away than a text may.
REJECTED_SHARE = 0.005
UNDETERMINED = "und"


#: ASCII marks and digits count as spaces.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def trigram_counts(text: str) -> np.ndarray:
    """How often each bucket of byte trigrams occurs in the letters of the text, in lower case."""
    letters = f"  {text.lower()} ".encode("utf-8", "replace").translate(_LETTERS)
    data = np.frombuffer(letters, np.uint8).astype(np.uint32)
    hashed = (data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * np.uint32(2654435761) >> np.uint32(20)
    return np.bincount(hashed, minlength=BUCKETS)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass(frozen=True)
class LanguageModel:
    """Bucket weights, centroids as columns, and each centroid's language and least cosine."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    least: np.ndarray

    def vector(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts) * self.weights
        return weighted / max(float(np.linalg.norm(weighted)), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine and whether the text is too far from its centroid."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0, True
        cosines = self.vector(trigram_counts(text)) @ self.centroids
        best = int(cosines.argmax())
        return self.languages[best], float(min(1.0, max(0.0, cosines[best]))), bool(cosines[best] < self.least[best])


def _clusters(vectors: np.ndarray, count: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Unit centroids by spherical k-means, and the centroid of each vector."""
    # Start from texts spread evenly by their likeness to the mean, so no outlier gets a centroid.
    order = np.argsort(vectors @ vectors.mean(axis=0))
    count = min(count, len(vectors))
    centers = vectors[order[(2 * np.arange(count) + 1) * len(vectors) // (2 * count)]]
    for _ in range(rounds):
        centers /= np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-12)
        own = (vectors @ centers.T).argmax(axis=1)
        centers = np.array([vectors[own == c].mean(axis=0) if (own == c).any() else centers[c]
                            for c in range(len(centers))])
    centers /= np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-12)
    return centers, (vectors @ centers.T).argmax(axis=1)


def learn(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          language_column: str = "lang", sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """A model from the rows that have a text with a label."""
    texts = labelled.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text"),
                            F.col(language_column).alias("language")).where(
        "text is not null and language is not null")

    def frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for rows in slices(batches):
            for text in rows["text"]:
                total += trigram_counts(text) > 0
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "texts": total})

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            yield pa.RecordBatch.from_pydict({
                "language": rows["language"],
                "counts": [trigram_counts(text).astype(np.int32).tobytes() for text in rows["text"]]})

    found = (texts.select("text").mapInArrow(frequencies, "bucket bigint, texts bigint")
             .groupBy("bucket").agg(F.sum("texts").alias("texts")).orderBy("bucket").collect())
    sizes = {row["language"]: row["count"] for row in texts.groupBy("language").count().collect()}
    if not sizes:
        return LanguageModel(np.ones(BUCKETS), np.zeros((BUCKETS, 0)), (), np.zeros(0))
    total = sum(sizes.values())
    weights = np.log((1 + total) / (1 + np.array([row["texts"] for row in found]))) + 1

    shares = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, sample / n))])
    drawn = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < shares[F.col("language")] * 1_000_000
    rows = texts.where(drawn).select("text", "language").mapInArrow(
        vectors, "language string, counts binary").collect()
    blank = LanguageModel(weights, np.zeros((BUCKETS, 0)), (), np.zeros(0))
    centroids, languages, least = [], [], []
    for language in sorted({row["language"] for row in rows}):
        own = np.array([blank.vector(np.frombuffer(row["counts"], np.int32))
                        for row in rows if row["language"] == language])
        centers, nearest = _clusters(own, CENTROIDS)
        for c, center in enumerate(centers):
            cosines = (own @ center)[nearest == c]
            if len(cosines) < LEAST_SHARE * len(own):
                continue
            centroids.append(center)
            languages.append(language)
            least.append(np.quantile(cosines, REJECTED_SHARE))
    return LanguageModel(weights, np.array(centroids).T.copy(), tuple(languages), np.array(least))


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (cosine) and ``rejected`` of every whole text."""

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            language, score, rejected = zip(*map(model.predict, rows["text"]))
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(rows["doc_id"], pa.int64()), "lang_pred": pa.array(language, pa.string()),
                "score": pa.array(score, pa.float64()), "rejected": pa.array(rejected, pa.bool_())})

    return docs.select(F.col(id_column).cast("bigint").alias("doc_id"),
                       F.col(text_column).cast("string").alias("text")).mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double, rejected boolean")

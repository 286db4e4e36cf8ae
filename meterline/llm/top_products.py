"""Exact top-k search by inner product, over buckets of vectors of like length.

Vectors are grouped by length, and a query meets the buckets from the longest
down. Once it has k results, the k-th score gives each further bucket a local
threshold: the least cosine that a vector no longer than the bucket's longest
needs to get in. Above 1 the whole bucket is skipped. A high threshold also
confines the coordinate in which the query is largest, which rules out most
vectors by one comparison; under a low one that test lets nearly all through,
so vectors are only cut off by their length. Products are then computed for
whatever is left, so results are exact.

Spark sends blocks of queries to blocks of vectors. A task holds one block of
each, whatever the size of the table or of a bucket, and each query's results
from its lanes are merged at the end.

Defined cases: vectors that are null, empty or hold a null, NaN or infinite
component take no part; vectors of another dimension than the query's are not
compared with it; a row never matches one with its own id; ties go to the
smaller id; an empty table gives an empty result. Scores are exact below 2^53.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTORS_PER_BLOCK = 1024
QUERIES_PER_BLOCK = 1024
#: Ways in which one query block's search is divided among tasks.
LANES = 8
#: Least cosine for which the coordinate test is worth its cost.
COORDINATE_COSINE = 0.6


def scaled(vectors: DataFrame, scale: int = 256, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` with every component x as floor(scale * x); unusable vectors are left out."""
    vector = F.transform(vector_column, lambda x: x.cast("double"))
    unusable = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (vectors.select(F.col(id_column).cast("bigint").alias("id"), vector.alias("vector"))
            .where(F.col("id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", unusable))
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double"))))


def _blocks(vectors: DataFrame, bucket: Column, rows: int) -> DataFrame:
    """One row per block of up to about ``rows`` vectors of one bucket and dimension."""
    keyed = vectors.withColumns({"dimension": F.size("vector"), "bucket": bucket})
    sizes = keyed.groupBy("dimension", "bucket").agg(F.ceil(F.count("*") / rows).alias("parts"))
    # Doubles allow some 7,000 buckets a dimension, so the sizes are small, and broadcasting them
    # leaves the rows of a large bucket free to go to different tasks.
    keyed = keyed.join(F.broadcast(sizes), ["dimension", "bucket"]).withColumn(
        "part", F.pmod(F.xxhash64("id"), F.col("parts")))

    def pack(group: pa.Table) -> pa.Table:
        ids = group.column("id").to_numpy()
        matrix = np.array(group.column("vector").to_pylist())
        length = np.sqrt((matrix ** 2).sum(axis=1))
        order = np.argsort(-length, kind="stable")
        return pa.table({"dimension": pa.array([matrix.shape[1]], pa.int32()),
                         "part": pa.array([group.column("part")[0].as_py()], pa.int64()),
                         "longest": [float(length.max())], "ids": [ids[order].tobytes()],
                         "vectors": [matrix[order].tobytes()]})

    return keyed.groupBy("dimension", "bucket", "part").applyInArrow(
        pack, "dimension int, part bigint, longest double, ids binary, vectors binary")


class Search:
    """The best results so far of one block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.length = np.sqrt((vectors ** 2).sum(axis=1))
        self.best: list[list[tuple[float, int]]] = [[] for _ in ids]
        self.least = np.full(len(ids), -np.inf)

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare with a block of vectors, ordered by falling length."""
        length = np.sqrt((vectors ** 2).sum(axis=1))
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = self.least / (self.length * length[0])
            shortest = self.least / self.length
        # Thresholds up to zero rule out nothing; the margin covers rounding.
        free = ~(self.least > 0)
        active = np.flatnonzero(free | (cosine <= 1 + 1e-9))
        by_length = active[free[active] | (cosine[active] < COORDINATE_COSINE)]
        if len(by_length):
            scores = self.vectors[by_length] @ vectors.T
            for row, q in enumerate(by_length):
                upto = len(ids) if free[q] else np.searchsorted(-length, -shortest[q] * (1 - 1e-9), "right")
                self._add(q, ids[:upto], scores[row, :upto])
        by_coordinate = np.setdiff1d(active, by_length)
        if len(by_coordinate):
            unit = vectors / np.maximum(length, 1e-300)[:, None]
            for q in by_coordinate:
                direction = self.vectors[q] / self.length[q]
                at = int(np.abs(direction).argmax())
                t = min(1.0, cosine[q])
                spread = np.sqrt(max(0.0, (1 - direction[at] ** 2) * (1 - t * t))) + 1e-7
                # A larger cosine than t leaves less room around the query's own coordinate.
                low, high = direction[at] * t - spread, direction[at] * t + spread
                if direction[at] >= t:
                    high = 1.0
                elif -direction[at] >= t:
                    low = -1.0
                left = np.flatnonzero((unit[:, at] >= low) & (unit[:, at] <= high))
                self._add(q, ids[left], vectors[left] @ self.vectors[q])

    def _add(self, q: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = np.flatnonzero((scores >= self.least[q]) & (ids != self.ids[q]))
        if len(good) > self.k:
            good = good[np.lexsort((ids[good], -scores[good]))[:self.k]]
        merged = sorted(self.best[q] + list(zip((-scores[good]).tolist(), ids[good].tolist())))[:self.k]
        self.best[q] = merged
        if len(merged) == self.k:
            self.least[q] = -merged[-1][0]

    def results(self) -> pa.RecordBatch:
        rows = [(q, i, int(-s)) for q, found in zip(self.ids.tolist(), self.best) for s, i in found]
        columns = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                          names=["query_id", "id", "score"])


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` largest products.

    Both tables have ``id`` and ``vector`` as :func:`scaled` returns them.
    """
    once = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    asked = _blocks(once, F.lit(0), QUERIES_PER_BLOCK)
    # Lengths within about 5 percent share a bucket.
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    held = _blocks(vectors, F.floor(10 * F.log(squares + 1)), VECTORS_PER_BLOCK)
    lanes = asked.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))))
    blocks = asked.groupBy("dimension").agg(F.max("part").alias("last"))
    met = (held.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(LANES)).cast("int")).drop("part")
           .join(blocks, "dimension").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), "last"))))
    columns = ["dimension", "part", "lane", "longest", "ids", "vectors"]
    # A query block comes before the vectors that it meets.
    stream = (lanes.withColumn("longest", F.lit(float("inf"))).select(columns)
              .unionByName(met.select(columns)).repartition("dimension", "part", "lane")
              .sortWithinPartitions("dimension", "part", "lane", F.desc("longest")))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            for i in range(batch.num_rows):
                ids = np.frombuffer(batch.column("ids")[i].as_buffer(), np.int64)
                matrix = np.frombuffer(batch.column("vectors")[i].as_buffer()).reshape(len(ids), -1)
                if batch.column("longest")[i].as_py() == float("inf"):
                    if current:
                        yield current.results()
                    current = Search(ids, matrix, k)
                elif current:
                    current.meet(ids, matrix)
        if current:
            yield current.results()

    found = stream.mapInArrow(search, "query_id bigint, id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))

"""Approximate search for the vectors with the largest inner product.

Every vector falls into one bucket of each hash table: a cell of a grid over random
(Gaussian, hence 2-stable) projections.  A query visits the buckets around its own,
nearest cell first: the squared distance from its projections to a cell ranks the
perturbed buckets by their chance of holding neighbours.  It stops at a distance,
fitted on a sample, within which the wanted share of neighbours lies.  What the
tables find is merged and ranked by the exact inner product.

Vectors are hashed where they are read, so none is shuffled and no bucket gathers in
one task: a very common vector costs each task its share of the copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscope.llm.scratch import Scratch

#: Hash tables, projections of each, and cell width in standard deviations.
TABLES, PROJECTIONS, WIDTH = 2, 6, 2.0
#: Vectors that the fitted distance rests on, and how many of them act as queries.
SAMPLE, SAMPLE_QUERIES = 4096, 256
#: Queries sent to the tasks at a time, queries compared at a time, and vectors.
BLOCK, TILE, SLICE = 32_768, 512, 8192
#: More than the rounding error of a matrix product of unit vectors.
ROUNDING = 1e-12


class Buckets:
    """Hash tables for vectors of a given length and largest norm.

    An added coordinate gives all vectors the same norm, which makes the largest
    inner product the smallest distance.
    """

    def __init__(self, length: int, norm: float):
        draw = np.random.default_rng(11)
        self.norm = norm
        self.axes = draw.normal(size=(TABLES, length + 1, PROJECTIONS))
        self.shift = draw.uniform(0, WIDTH, size=(TABLES, 1, PROJECTIONS))
        self.reach = np.inf

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Lower corner of each vector's cell, per table."""
        unit = vectors / self.norm
        rest = np.sqrt(np.maximum(1 - (unit * unit).sum(axis=1, keepdims=True), 0))
        at = np.concatenate([unit, rest], axis=1) @ self.axes + self.shift
        return np.floor(at / WIDTH) * WIDTH

    def places(self, queries: np.ndarray) -> np.ndarray:
        """Projections of the queries, per table."""
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        return unit @ self.axes[:, :-1] + self.shift

    @staticmethod
    def distances(places: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Squared distance of every query to every cell of one table."""
        total = np.zeros((len(places), len(cells)))
        for place, low in zip(places.T, cells.T):
            outside = np.abs(place[:, None] - (low + WIDTH / 2)) - WIDTH / 2
            total += np.maximum(outside, 0) ** 2
        return total

    def fit(self, sample: np.ndarray, k: int, recall: float) -> None:
        """Set the distance that covers ``recall`` of the sample's true neighbours."""
        sample = np.unique(sample, axis=0)
        sample = sample[np.random.default_rng(3).permutation(len(sample))]
        queries = sample[:SAMPLE_QUERIES]
        if len(sample) < 2:
            return
        scores = queries @ sample.T
        np.fill_diagonal(scores, -np.inf)
        nearest = np.argsort(-scores, axis=1)[:, : min(k, len(sample) - 1)]
        tables = zip(self.places(queries), self.cells(sample))
        least = np.min([self.distances(p, c) for p, c in tables], axis=0)
        self.reach = float(np.quantile(np.take_along_axis(least, nearest, 1), recall))

    def scores(self, queries: np.ndarray, places: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Inner products of the queries with the vectors in buckets they visit;
        minus infinity elsewhere."""
        found = np.full((len(queries), len(vectors)), -np.inf)
        for place, cells in zip(places, self.cells(vectors)):
            buckets, member = np.unique(cells, axis=0, return_inverse=True)
            visits = self.distances(place, buckets) <= self.reach
            order = np.argsort(member, kind="stable")
            for b, rows in enumerate(np.split(order, np.cumsum(np.bincount(member))[:-1])):
                asking = np.flatnonzero(visits[:, b])
                if len(asking):
                    found[np.ix_(asking, rows)] = queries[asking] @ vectors[rows].T
        return found


class Best:
    """The ``k`` best vectors of each query so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        self.least = np.full(len(ids), -np.inf)

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores[self.ids[:, None] == ids] = -np.inf
        least = self.least
        if scores.shape[1] > self.k:
            least = np.maximum(least, -np.partition(-scores, self.k - 1, axis=1)[:, self.k - 1])
        margin = ROUNDING * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
        near = (scores >= (least - margin)[:, None]) & (scores > -np.inf)
        query, row = np.nonzero(near)
        # A matrix product rounds by position; these sums are equal for equal vectors.
        exact = (queries[query] * vectors[row]).sum(axis=1)
        query, row, exact = (
            np.concatenate(x) for x in zip(self.found, (query, ids[row], exact))
        )
        order = np.lexsort((row, -exact, query))
        query, row, exact = query[order], row[order], exact[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.k
        self.found = query[kept], row[kept], exact[kept]
        last = rank == self.k - 1
        self.least[query[last]] = exact[last]

    def table(self) -> pd.DataFrame:
        query, row, exact = self.found
        return pd.DataFrame({"query_id": self.ids[query], "vec_id": row, "score": exact})


def nearest(
    vectors: DataFrame, queries: DataFrame, scratch: Scratch, k: int = 20, recall: float = 0.95
) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    ``vectors`` has vec_id (long) and embedding (array of numbers); ``queries`` has
    query_id and embedding.  Other columns are ignored.  Returns ``(query_id, rank,
    vec_id, score)``, nearest first, ties to the smaller vec_id; a query never finds
    its own id.  ``recall`` is the share of neighbours that a sample of 4,096 vectors
    must find; more vectors lie closer together, so the share rises with their number.

    Rows with a null id, and vectors that are null, zero, of another length than most
    or that hold null or non-finite components take no part.  Repeated rows of
    ``vectors`` are listed as often as they occur; of several queries with one id, the
    smallest vector is searched.  Queries are read in blocks of about 32,768.
    """
    vectors = _usable(vectors, "vec_id")
    queries = _usable(queries, "query_id").groupBy("query_id").agg(F.min("embedding").alias("embedding"))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    shapes = vectors.groupBy(F.size("embedding").alias("length")).agg(
        F.count("*").alias("rows"), F.max(norm).alias("norm")
    )
    shape = shapes.orderBy(F.desc("rows"), "length").first()
    if shape is None:
        return scratch.spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors, queries = (d.where(F.size("embedding") == shape.length) for d in (vectors, queries))
    buckets = Buckets(shape.length, shape.norm)
    if shape.rows > k + 1:  # otherwise every vector is among the nearest
        sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding")
        buckets.fit(np.array([row[0] for row in sample.collect()]), k, recall)
    # Every task returns k rows a query, so their number follows the cluster, not the data.
    tasks = vectors.coalesce(2 * scratch.spark.sparkContext.defaultParallelism)
    blocks = -(-queries.count() // BLOCK)
    found = None
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).toPandas()
        if len(part):
            rows = scratch.keep(_search(tasks, part, buckets, k))
            found = rows if found is None else found.union(rows)
    if found is None:
        found = vectors.select(F.col("vec_id").alias("query_id"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _search(vectors: DataFrame, queries: pd.DataFrame, buckets: Buckets, k: int) -> DataFrame:
    """The best of each task's vectors for every query."""
    asked = queries["query_id"].to_numpy(np.int64)
    held = np.stack(queries["embedding"].to_numpy()).astype(np.float64)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tiles = [slice(at, at + TILE) for at in range(0, len(asked), TILE)]
        best = [Best(asked[tile], k) for tile in tiles]
        places = buckets.places(held)
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                part = batch.iloc[at : at + SLICE]
                ids = part["vec_id"].to_numpy(np.int64)
                rows = np.stack(part["embedding"].to_numpy()).astype(np.float64)
                for tile, kept in zip(tiles, best):
                    kept.add(held[tile], buckets.scores(held[tile], places[:, tile], rows), ids, rows)
        for kept in best:
            yield kept.table()

    return vectors.mapInPandas(search, "query_id long, vec_id long, score double")


def _usable(rows: DataFrame, key: str) -> DataFrame:
    """``(key, embedding)`` of the vectors that have a direction, as doubles."""
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select(F.col(key).cast("long").alias(key), numbers.alias("embedding")).where(
        F.col(key).isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )


def nearest_of_every_twentieth(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of each vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    queries = vectors.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    return nearest(vectors, queries, Scratch(spark, "vector-search"))

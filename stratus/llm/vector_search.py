"""Exact search for the largest inner products, by branch and bound over ball trees.

Vectors are dealt into shards with a ball tree each.  No vector in a ball can score higher
with a query than the ball's centre does by more than the query's length times the radius,
so a ball is skipped once that bound is below the query's k-th best score so far.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.session import scratch_path, write_and_read
from stratus.sources.tables import load

#: Vectors of a shard, and queries that a task answers at a time.
SHARD_ROWS = 10_000
QUERY_ROWS = 2_000
LEAF_ROWS = 128
#: Steps of a component: vectors are compared as whole multiples of 1 / 1024.
STEPS = 1024

#: Score of a place that no candidate has taken; all real scores are higher.
NONE = -(1 << 63) + 1
#: Whole numbers up to this are exact as floating-point numbers.
EXACT = 1 << 53

_FOUND = "query_id long, vec_id long, score long"


@dataclass
class Ball:
    """A ball around vectors: its rows if it is a leaf, else two smaller balls."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray | None = None
    halves: tuple[Ball, Ball] | None = None

    @classmethod
    def around(cls, vectors: np.ndarray, rows: np.ndarray) -> Ball:
        own = vectors[rows]
        centre = own.mean(axis=0)
        away = np.sqrt(((own - centre) ** 2).sum(axis=1))
        radius = float(away.max())
        if len(rows) <= LEAF_ROWS or radius == 0:
            return cls(centre, radius, rows)
        first = own[away.argmax()]
        second = own[((own - first) ** 2).sum(axis=1).argmax()]
        order = np.argsort(own @ (second - first), kind="stable")
        half = len(rows) // 2
        return cls(centre, radius, halves=(cls.around(vectors, rows[order[:half]]),
                                           cls.around(vectors, rows[order[half:]])))


class TopScores:
    """The best candidates of a block of queries while balls are searched."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, k: int):
        self.queries, self.query_ids, self.floors, self.k = queries, query_ids, floors, k
        self.lengths = np.sqrt((queries ** 2).sum(axis=1))
        self.scores = np.full((len(queries), k), NONE)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bounds(self, ball: Ball, queries: np.ndarray) -> np.ndarray:
        """Highest score that a vector in the ball can have, with more than what rounding can take away."""
        reach = self.lengths[queries] * (np.sqrt(ball.centre @ ball.centre) + ball.radius)
        return self.queries[queries] @ ball.centre + self.lengths[queries] * ball.radius + 0.5 + 1e-12 * reach

    def search(self, ball: Ball, queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
        """Visit a ball for the queries that it can still improve, each its better half first."""
        least = np.maximum(self.scores[queries, -1], self.floors[queries])
        queries = queries[self.bounds(ball, queries) >= least]
        if not len(queries):
            return
        if ball.halves is None:
            self._scan(queries, vectors[ball.rows], ids[ball.rows])
            return
        one, two = ball.halves
        prefers_one = self.bounds(one, queries) >= self.bounds(two, queries)
        self.search(one, queries[prefers_one], vectors, ids)
        self.search(two, queries, vectors, ids)
        self.search(one, queries[~prefers_one], vectors, ids)

    def _products(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Exact inner products; only very large components need the slower integers."""
        own = self.queries[queries]
        if np.abs(own).max() * np.abs(vectors).max() * vectors.shape[1] < EXACT:
            return (own @ vectors.T).astype(np.int64)
        return own.astype(np.int64) @ vectors.T.astype(np.int64)

    def _scan(self, queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
        for start in range(0, len(vectors), 4096):  # a leaf of equal vectors can be long
            part = ids[start:start + 4096]
            scores = self._products(queries, vectors[start:start + 4096])
            scores[self.query_ids[queries][:, None] == part[None, :]] = NONE
            scores = np.concatenate([self.scores[queries], scores], axis=1)
            merged = np.concatenate([self.ids[queries], np.broadcast_to(part, (len(queries), len(part)))], axis=1)
            best = np.lexsort((merged, -scores), axis=1)[:, :self.k]
            self.scores[queries] = np.take_along_axis(scores, best, axis=1)
            self.ids[queries] = np.take_along_axis(merged, best, axis=1)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    found = np.zeros((len(column), width))
    found[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return found


def _search_shard(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(vectors) or not len(queries):
            return pa.table([pa.array([], pa.int64())] * 3, names)
        width = max(1, *(column.combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max()
                         for column in (vectors["vector"], queries["query"])))
        table, ids = _matrix(vectors["vector"], width), vectors["vec_id"].to_numpy()
        top = TopScores(_matrix(queries["query"], width), queries["query_id"].to_numpy(),
                        queries["floor"].to_numpy(), k)
        top.search(Ball.around(table, np.arange(len(table))), np.arange(len(queries)), table, ids)
        row, place = np.nonzero(top.scores > NONE)
        return pa.table([pa.array(top.query_ids[row]), pa.array(top.ids[row, place]),
                         pa.array(top.scores[row, place])], names)

    return run


def _numbers(first: int, last: int) -> Column:
    return F.explode(F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long")))


def whole_steps(vectors: DataFrame, steps: int = STEPS) -> DataFrame:
    """``vec_id`` and ``vector``, each component as a whole number of steps, rounded down.

    Vectors that are null, or hold a null, NaN or infinite component, are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
            .select(F.col("vec_id").cast("long"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * steps)).alias("vector")))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = SHARD_ROWS,
                       query_rows: int = QUERY_ROWS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    Both sides have ``vec_id`` and ``vector``, of whole numbers.  A query's own ``vec_id`` is no
    candidate; ties go to the smaller ``vec_id``; with fewer candidates all are returned.  Vectors of
    different lengths are compared as if zeros filled up the shorter one.

    A task meets one shard of vectors with one block of queries.  One shard is searched first, and
    its k-th scores are handed to the searches of all others, which can skip what is below.
    """
    spark = vectors.sparkSession
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // query_rows))
    hashed = F.xxhash64(F.lit(3), "vec_id")
    stored = vectors.select("vec_id", "vector", F.pmod(hashed, F.lit(shards)).alias("shard"),
                            _numbers(0, blocks - 1).alias("block"))
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))

    def search(shard_from: int, shard_to: int, asked: DataFrame) -> DataFrame:
        spread = asked.withColumn("shard", _numbers(shard_from, shard_to))
        return (stored.where(F.col("shard").between(shard_from, shard_to)).groupBy("shard", "block")
                .cogroup(spread.groupBy("shard", "block")).applyInArrow(_search_shard(k), _FOUND))

    lowest = F.lit(-(1 << 62)).cast("long")
    found = search(0, 0, asked.withColumn("floor", lowest))
    if shards > 1:
        found = write_and_read(found, scratch_path(spark, "first-scores"))
        floors = found.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("known"))
        found = found.union(search(1, shards - 1, asked.join(floors, "query_id", "left")
                                   .withColumn("floor", F.coalesce("known", lowest)).drop("known")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def most_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches in ``embeddings`` of every vector whose id is divisible by 100."""
    vectors = whole_steps(load(spark, folder, "embeddings"))
    return top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))

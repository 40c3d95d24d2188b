"""Nearest-neighbour search by inner product with vantage-point trees.

Vectors get one more component so that the largest inner product becomes the smallest
distance. Every shard of vectors has a tree: a node holds a vantage point and splits
the rest by their distance from it. A search leaves out a subtree when the triangle
inequality says that none of its points can be among the nearest found so far. Each
such bound is stretched by a factor: at 1 the search is exact, above 1 it leaves out
more and may miss some.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tierwise.storage import ship_package

NEAREST = 20
SHARD_ROWS = 20_000
QUERY_ROWS = 2_000
LEAF = 256
RELAX = 1.05
FOUND = "query_id long, vec_id long, score double"


class Node(NamedTuple):
    """A vantage point with the distance ranges of its two sides, or a leaf of rows."""

    point: np.ndarray | None
    rows: np.ndarray | None
    ranges: tuple[float, float, float, float] | None
    inner: Node | None
    outer: Node | None


def _distance(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    gap = points - to
    return np.sqrt(np.einsum("ij,ij->i", gap, gap))


def build(points: np.ndarray, rows: np.ndarray) -> Node:
    """A tree over ``rows`` of ``points``; the vantage point is the one farthest from the first."""
    if len(rows) <= LEAF:
        return Node(None, rows, None, None, None)
    point = points[rows[np.argmax(_distance(points[rows], points[rows[0]]))]]
    d = _distance(points[rows], point)
    order = np.argsort(d, kind="stable")
    half = len(rows) // 2
    near, far = order[:half], order[half:]
    if d[near[-1]] == d[order[0]] and d[far[-1]] == d[order[0]]:
        return Node(None, rows, None, None, None)
    return Node(point, None, (d[near[0]], d[near[-1]], d[far[0]], d[far[-1]]),
                build(points, rows[near]), build(points, rows[far]))


class Search:
    """The nearest rows of one shard to a set of queries, which go down the tree together."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                 k: int, relax: float):
        self.points, self.ids, self.queries, self.query_ids = points, ids, queries, query_ids
        self.k, self.relax = k, relax
        self.score = np.full((len(queries), k), -np.inf)
        self.best = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.radius = np.full(len(queries), np.inf)
        self.reach = (queries ** 2).sum(1) + (points[0] ** 2).sum() if len(points) else None

    def visit(self, node: Node, who: np.ndarray) -> None:
        if not len(who):
            return
        if node.rows is not None:
            for begin in range(0, len(node.rows), 4096):
                self._leaf(node.rows[begin:begin + 4096], who)
            return
        d = _distance(self.queries[who], node.point)
        a, b, c, e = node.ranges
        gap_inner = np.maximum(np.maximum(a - d, d - b), 0)
        gap_outer = np.maximum(np.maximum(c - d, d - e), 0)
        first = gap_inner <= gap_outer
        for side, gap, chosen in ((node.inner, gap_inner, first), (node.outer, gap_outer, ~first),
                                  (node.outer, gap_outer, first), (node.inner, gap_inner, ~first)):
            self.visit(side, who[chosen & (gap * self.relax <= self.radius[who] * (1 + 1e-9))])

    def _leaf(self, rows: np.ndarray, who: np.ndarray) -> None:
        """Merge the leaf's inner products into the best of each query; ties to smaller ids."""
        # Unlike a matrix product, this sums every pair in one order, so equal vectors tie.
        score = np.einsum("qd,rd->qr", self.queries[who, :-1], self.points[rows, :-1])
        score[self.query_ids[who][:, None] == self.ids[rows][None, :]] = -np.inf
        score = np.concatenate([self.score[who], score], 1)
        ids = np.concatenate([self.best[who], np.broadcast_to(self.ids[rows], (len(who), len(rows)))], 1)
        order = np.lexsort((ids, -score), axis=1)[:, :self.k]
        self.score[who] = np.take_along_axis(score, order, 1)
        self.best[who] = np.take_along_axis(ids, order, 1)
        last = self.score[who, -1]
        self.radius[who] = np.where(np.isfinite(last), np.sqrt(np.maximum(self.reach[who] - 2 * last, 0)), np.inf)

    def found(self) -> pa.Table:
        hit = np.isfinite(self.score)
        return pa.table({"query_id": np.repeat(self.query_ids, hit.sum(1)), "vec_id": self.best[hit],
                         "score": self.score[hit]})


def _matrix(column: pa.ChunkedArray, longest: float | None) -> np.ndarray:
    """Vectors as rows of doubles, with the component that gives all the length ``longest``."""
    flat = pc.list_flatten(column).to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else \
        pc.list_flatten(column.combine_chunks()).to_numpy(zero_copy_only=False)
    v = flat.astype(np.float64).reshape(len(column), -1)
    rest = np.zeros(len(v)) if longest is None else np.sqrt(np.maximum(longest ** 2 - (v ** 2).sum(1), 0))
    return np.column_stack([v, rest])


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite components that are not all zero."""
    v = F.col("embedding").cast("array<double>")
    bad = "exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("embedding"))
            .filter("vec_id is not null and embedding is not null and size(embedding) > 0")
            .filter(f"not {bad} and exists(embedding, x -> x != 0)"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, relax: float = RELAX,
                       shard_rows: int = SHARD_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """Each query's ``k`` nearest vectors by inner product: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding. A query is not its own neighbour; with fewer
    than ``k`` other vectors it gets all of them. Ties go to the smaller id. ``relax``
    stretches the pruning bounds; 1 is exact. Vectors that are null, zero or hold a null
    or non-finite component take no part. Only vectors of equal length meet. A repeated
    row counts once. Each shard's tree meets each block of queries in one task of bounded
    size, and only the ``k`` best of every shard are brought together.
    """
    ship_package(vectors.sparkSession)
    vectors = usable(vectors).dropDuplicates(["vec_id"]).withColumn("dims", F.size("embedding"))
    queries = usable(queries).dropDuplicates(["vec_id"]).withColumn("dims", F.size("embedding"))
    longest2 = F.expr("aggregate(embedding, 0D, (a, x) -> a + x * x)")
    rows, longest = vectors.agg(F.count("*"), F.sqrt(F.max(longest2))).first()
    asked = queries.count()
    shards, blocks = max(1, -(-rows // shard_rows)), max(1, -(-asked // query_rows))
    longest = (longest or 0.0) * (1 + 1e-12)

    def spread(df: DataFrame, mine: str, n: int, other: str, m: int) -> DataFrame:
        return df.select("vec_id", "embedding", "dims", F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(mine),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))).alias(other))

    def search(near: pa.Table, who: pa.Table) -> pa.Table:
        if not near.num_rows or not who.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        points = _matrix(near.column("embedding"), longest)
        s = Search(points, near.column("vec_id").to_numpy(), _matrix(who.column("embedding"), None),
                   who.column("vec_id").to_numpy(), k, relax)
        s.visit(build(points, np.arange(len(points))), np.arange(who.num_rows))
        return s.found()

    keys = ["dims", "shard", "block"]
    found = (spread(vectors, "shard", shards, "block", blocks).groupBy(keys)
             .cogroup(spread(queries, "block", blocks, "shard", shards).groupBy(keys))
             .applyInArrow(search, FOUND))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))

"""Exact nearest vectors by inner product, with a KD-tree in every shard.

Vectors are dealt into shards of bounded size.  A shard's tree splits its
vectors at the median of the widest dimension and keeps the tight box around each node.
A query visits nodes best first: the largest inner product that a box allows bounds
everything inside, and the search ends when no open box can beat the worst of the
results so far.  Each query first searches its own shard; the score it reaches
there travels with it to the other shards, where most boxes then fall at once.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_corpus_table, staged

SHARD_ROWS = 8192
BLOCK_QUERIES = 4096
LEAF = 128

FOUND = "query_id long, vec_id long, score long"


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of ``vectors``, padded with zeros to ``width``."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


class BoxTree:
    """KD-tree over the rows of ``points``, with the smallest and largest coordinates of every node."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        order = np.argsort(ids, kind="stable")
        ids, points = ids[order], points[order]
        order = np.arange(len(ids))
        self.spans, self.children, low, high = [], [], [], []
        todo = [(0, len(ids), None)]
        while todo:
            start, end, parent = todo.pop()
            node, rows = len(self.spans), points[order[start:end]]
            if parent is not None:
                self.children[parent].append(node)
            self.spans.append((start, end))
            self.children.append([])
            low.append(rows.min(axis=0))
            high.append(rows.max(axis=0))
            if end - start > LEAF:
                # Equal coordinates keep the order of ids, so copies split by id.
                ranked = np.argsort(rows[:, np.argmax(high[-1] - low[-1])], kind="stable")
                order[start:end] = order[start:end][ranked]
                middle = (start + end) // 2
                todo += [(start, middle, node), (middle, end, node)]
        self.ids, self.points = ids[order], points[order]
        self.low, self.high = np.array(low), np.array(high)
        self.first_id = np.array([self.ids[a:b].min() for a, b in self.spans])

    def search(self, query: np.ndarray, own: int, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows of at least ``floor`` other than ``own``; smaller ids win ties."""
        bounds = self.high @ np.maximum(query, 0) + self.low @ np.minimum(query, 0)
        ids, scores, worst = np.empty(0, np.int64), np.empty(0), (floor, np.inf)
        heap = [(-bounds[0], 0)]
        while heap and -heap[0][0] >= worst[0]:
            bound, node = heappop(heap)
            if -bound == worst[0] and self.first_id[node] > worst[1]:
                continue
            for child in self.children[node]:
                heappush(heap, (-bounds[child], child))
            if self.children[node]:
                continue
            start, end = self.spans[node]
            found = self.points[start:end] @ query
            fit = (found >= worst[0]) & (self.ids[start:end] != own)
            ids, scores = np.append(ids, self.ids[start:end][fit]), np.append(scores, found[fit])
            if len(ids) >= k:
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                worst = (scores[-1], ids[-1])
        return ids, scores


def _search_shards(queries: DataFrame, vectors: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Search each query (``vec_id``, ``v``, ``floor``) among the vectors that share its ``keys``."""

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(asked["v"].map(len).max(), rows["v"].map(len).max())
        tree = BoxTree(rows["vec_id"].to_numpy(), _matrix(rows["v"], width))
        parts = []
        for own, query, floor in zip(asked["vec_id"], _matrix(asked["v"], width), asked["floor"]):
            ids, scores = tree.search(query, own, k, floor)
            parts.append(pd.DataFrame({"query_id": own, "vec_id": ids, "score": scores.astype("int64")}))
        return pd.concat(parts)

    # Both sides come from one table; new aliases keep their columns apart.
    queries, vectors = (side.select(*[F.col(c).alias(c) for c in side.columns]) for side in (queries, vectors))
    return queries.groupBy(*keys).cogroup(vectors.groupBy(*keys)).applyInPandas(search, FOUND)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query (all, if there are fewer).

    Both tables hold ``vec_id`` and ``v``, an array of whole numbers; the queries are rows of ``vectors``.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, and
    a query is no result of its own.  Vectors of different length count as padded with zeros.  Scores are exact
    below 2^53.  Repeated rows count once.
    """
    vectors = vectors.groupBy("vec_id").agg(F.min("v").alias("v"))
    n = vectors.count()
    shards = -(-n // SHARD_ROWS) or 1
    vectors = staged(vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")), "shards")
    asked = vectors.join(queries.select("vec_id").distinct(), "vec_id", "left_semi")
    near = staged(_search_shards(asked.withColumn("floor", F.lit(float("-inf"))), vectors, ["shard"], k), "near")
    if shards > 1:
        floors = near.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").cast("double").alias("low"))
        floors = floors.select(F.col("query_id").alias("vec_id"), F.when(F.col("n") >= k, F.col("low")).alias("floor"))
        blocks = -(-asked.count() // BLOCK_QUERIES) or 1
        elsewhere = asked.join(floors, "vec_id", "left").select(
            "vec_id",
            "v",
            F.coalesce("floor", F.lit(float("-inf"))).alias("floor"),
            F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"),
            F.explode(F.array_remove(F.sequence(F.lit(0), F.lit(shards - 1)), F.col("shard"))).alias("shard"),
        )
        spread = vectors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        near = near.unionByName(_search_shards(elsewhere, spread, ["shard", "block"], k))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 64, keep: tuple[str, ...] = ()) -> DataFrame:
    """``vec_id``, the columns ``keep`` and ``v``: every component as ``floor(scale * x)``.

    Leaves out vectors that are null or hold a null, infinite or NaN component.
    """
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    )
    floors = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    return embeddings.filter(usable).select(F.col("vec_id").cast("long"), *keep, floors.alias("v"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product of whole-number components."""
    vectors = whole_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)

"""Exact top-k search by inner product with two cover trees.

The candidates are dealt out in shards and the queries in blocks; every shard
meets every block once. There, both are indexed by a cover tree, and pairs of
nodes are visited together: a pair is pruned if no candidate below the one node
can reach the worst k-th score that any query below the other has so far. The
best of each shard are merged per query.

Vectors are compared as whole numbers, so scores and ties are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_SHARDS = 64
SHARD_ROWS = 4096
BLOCK_ROWS = 1024
LEAF_ROWS = 64
MAX_CHILDREN = 32


@dataclass
class Node:
    """Rows ``rows`` of a matrix, none farther than ``radius`` from ``centre``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.norm = float(np.linalg.norm(self.centre))


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Index ``points``: each node's children cover it with balls of half its radius.

    A node stays a leaf if it is small, if its points are equal, or if
    ``MAX_CHILDREN`` such balls leave more than half of them out.
    """
    rows = np.arange(len(points)) if rows is None else rows
    centre = points[rows[0]]
    distance = np.linalg.norm(points[rows] - centre, axis=1)
    node = Node(rows, centre, float(distance.max()))
    if len(rows) <= LEAF_ROWS or node.radius == 0:
        return node
    left, balls = rows, []
    while len(left):
        near = distance <= node.radius / 2
        balls.append(left[near])
        left, distance = left[~near], distance[~near]
        if len(left) and len(balls) >= MAX_CHILDREN and len(left) > len(rows) / 2:
            return node
        if len(left):
            distance = np.linalg.norm(points[left] - points[left[0]], axis=1)
    node.children = [cover_tree(points, ball) for ball in balls]
    return node


class Search:
    """The ``k`` best candidates of each query in one shard; ties go to the smaller id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int):
        self.query_ids, self.ids, self.k = query_ids, ids, k
        # Floating-point products are exact, and fast, while the sums stay below 2^53.
        peak = max(np.abs(queries).max(initial=0), 1) * max(np.abs(points).max(initial=0), 1) * queries.shape[1]
        kind = np.float64 if peak < 2 ** 53 else np.int64
        self.queries, self.points = queries.astype(kind), points.astype(kind)
        self.worst = np.full(len(queries), -np.inf)
        self.best: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        self.visit(cover_tree(queries.astype(np.float64)), cover_tree(points.astype(np.float64)))

    def bound(self, q: Node, c: Node) -> float:
        """No score between the two nodes is higher."""
        most = float(q.centre @ c.centre) + q.radius * c.norm + c.radius * q.norm + q.radius * c.radius
        return most + 1e-9 * (abs(most) + q.norm * c.norm) + 1e-3

    def visit(self, q: Node, c: Node) -> None:
        if self.bound(q, c) < self.worst[q.rows].min():
            return
        if c.children and (c.radius >= q.radius or not q.children):
            for child in sorted(c.children, key=lambda x: -self.bound(q, x)):
                self.visit(q, child)
        elif q.children:
            for child in q.children:
                self.visit(child, c)
        else:
            self.compare(q.rows, c.rows)

    def compare(self, rows: np.ndarray, candidates: np.ndarray) -> None:
        ids = self.ids[candidates]
        for row, scores in zip(rows, self.queries[rows] @ self.points[candidates].T):
            may = (ids != self.query_ids[row]) & (scores >= self.worst[row])
            if not may.any():
                continue
            found = np.concatenate([self.best[row][0], scores[may].astype(np.int64)])
            of = np.concatenate([self.best[row][1], ids[may]])
            if len(found) > self.k:
                enough = found >= np.partition(found, -self.k)[-self.k]
                found, of = found[enough], of[enough]
            order = np.lexsort((of, -found))[:self.k]
            self.best[row] = found[order], of[order]
            if len(order) == self.k:
                self.worst[row] = found[order[-1]]


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int, **others: str) -> DataFrame:
    """(vec_id, vector): components times ``scale``, rounded down; only vectors that are complete and finite.

    ``others`` names further columns to keep: ``label="kind"`` keeps ``kind`` as ``label``.
    """
    x = F.col("v").cast("array<double>")
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    kept = [F.col(column).alias(name) for name, column in others.items()]
    return (vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("v"), *kept)
            .where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & F.forall(x, finite))
            .select("vec_id", F.transform(x, lambda c: F.floor(c * scale)).alias("vector"), *others))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Queries are the rows whose id satisfies ``is_query`` (a condition on
    ``vec_id``); candidates are all rows but those with the query's id. Returns
    query_id, rank (from 1), vec_id and score; fewer ranks if there are fewer
    candidates. Ties go to the smaller id. Vectors that are null, or hold a null
    or non-finite component, or have no id, take no part; vectors are compared
    with those of equal length. Of several queries with one id, the least vector
    counts; candidates with one id count each. Other columns are ignored.
    """
    rows = whole_vectors(vectors, id_col, vector_col, scale).withColumn("dims", F.size("vector"))
    queries = rows.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn(
        "dims", F.size("vector"))
    n, n_queries = rows.count(), queries.count()
    shards, blocks = max(MIN_SHARDS, math.ceil(n / SHARD_ROWS)), max(1, math.ceil(n_queries / BLOCK_ROWS))
    each = lambda count, name: F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)
    place = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    met = rows.select("vec_id", "vector", "dims", place(shards).alias("shard"), each(blocks, "block"),
                      F.lit(False).alias("asks")).union(
        queries.select("vec_id", "vector", "dims", each(shards, "shard"), place(blocks).alias("block"), F.lit(True)))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy(bool)
        if asks.all() or not asks.any() or not group["dims"].iloc[0]:
            found: Iterator = iter(())
        else:
            matrix, ids = np.stack(group["vector"].to_numpy()), group["vec_id"].to_numpy()
            done = Search(matrix[asks], ids[asks], matrix[~asks], ids[~asks], k)
            found = ((query, i, s) for query, (scores, of) in zip(ids[asks], done.best) for s, i in zip(scores, of))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    found = met.groupBy("dims", "shard", "block").applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")

"""Mine hard negatives: other-label vectors that score a little below an anchor's positives.

Scores are inner products of whole numbers, computed for several candidates at a
time by Kronecker packing: the candidates' components are made non-negative and
put into separate bit fields of one wide integer, so that one multiplication for
each component of the anchor adds to all their scores at once. The fields are as
wide as the largest score needs, so none runs into the next and every score can
be read back exactly.

Candidates are dealt out in shards and anchors in blocks, and every shard meets
every block once. A first round finds each anchor's positives, a second one the
negatives that lie in the score range each positive allows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlens.llm.nearest import whole_vectors

MIN_SHARDS = 16
SHARD_ROWS = 1 << 14
BLOCK_ROWS = 1 << 13
SCORES_AT_ONCE = 1 << 22

EXACT_BITS = 53  # floating-point products and sums are exact, and fast, below 2^53
MANY_BITS = 512  # otherwise, integers of about this many bits


class PackedVectors:
    """Whole-number vectors, several to each wide integer, for exact inner products."""

    def __init__(self, vectors: np.ndarray, reach: int):
        """``reach``: no vector that these are multiplied by has a larger sum of absolute components."""
        self.count, self.bias = len(vectors), -int(vectors.min(initial=0))
        most = max(1, reach) * max(1, int(vectors.max(initial=0)) + self.bias)
        self.bits = most.bit_length() + 1  # of a signed sum
        self.kind = np.float64 if self.bits <= EXACT_BITS else object
        self.fields = max(1, (EXACT_BITS if self.kind is np.float64 else MANY_BITS) // self.bits)
        fill = -len(vectors) % self.fields
        apart = np.pad(vectors, ((0, fill), (0, 0))).astype(self.kind) + self.bias
        # The field of candidate i is i // (number of wide integers), so each field holds a run of candidates.
        self.packed = sum(part * 2 ** (self.bits * i) for i, part in enumerate(np.split(apart, self.fields))).T

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Inner products (anchors x vectors)."""
        sums = anchors.astype(self.kind) @ self.packed
        whole = np.int64 if self.kind is np.float64 else object
        sums, half, found = sums.astype(whole), 1 << (self.bits - 1), []
        for _ in range(self.fields):
            field = ((sums + half) & (2 * half - 1)) - half
            sums = (sums - field) >> self.bits
            found.append(field)
        biased = np.concatenate(found, axis=1)[:, :self.count]
        return (biased - self.bias * anchors.astype(whole).sum(axis=1, keepdims=True)).astype(np.int64)


def scores_of_each(anchors: np.ndarray, candidates: np.ndarray) -> Iterator[np.ndarray]:
    """The scores of all candidates, for one anchor after the other."""
    packed = PackedVectors(candidates, int(np.abs(anchors.astype(object)).sum(axis=1).max()))
    step = max(1, SCORES_AT_ONCE // len(candidates))
    for first in range(0, len(anchors), step):
        yield from packed.scores(anchors[first:first + step])


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first; of equal ones, the first."""
    may = np.arange(len(scores))
    if len(scores) > k:
        may = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return may[np.argsort(-scores[may], kind="stable")[:k]]


def positives_in_shard(anchors: pd.DataFrame, rows: pd.DataFrame, k: int) -> Iterator[tuple]:
    """(anchor_id, vec_id, score) of each anchor's ``k`` best other rows of its label."""
    for label, own in anchors.groupby("label"):
        same = rows[rows["label"] == label]
        if not len(same):
            continue
        ids = same["vec_id"].to_numpy()
        for anchor, scores in zip(own["vec_id"], scores_of_each(np.stack(own["vector"]), np.stack(same["vector"]))):
            other = np.flatnonzero(ids != anchor)
            for i in other[best(scores[other], k)]:
                yield anchor, ids[i], scores[i]


def negatives_in_shard(anchors: pd.DataFrame, rows: pd.DataFrame, k: int, low: int, high: int) -> Iterator[tuple]:
    """(anchor_id, place, vec_id, score) of the ``k`` best rows of other labels in the range of each positive."""
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    all_scores = scores_of_each(np.stack(anchors["vector"]), np.stack(rows["vector"]))
    for anchor, label, positives, scores in zip(anchors["vec_id"], anchors["label"], anchors["positive_scores"],
                                                all_scores):
        least, most = -(-positives * low // 100), positives * high // 100
        may = np.flatnonzero((labels != label) & (ids != anchor) & (scores >= least.min()) & (scores <= most.max()))
        may = may[np.argsort(-scores[may], kind="stable")]
        for place, first in enumerate(np.searchsorted(-scores[may], -most)):
            for i in may[first:first + k]:
                if scores[i] >= least[place]:
                    yield anchor, place, ids[i], scores[i]


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """Up to ``negatives`` hard negatives for each positive of each anchor.

    Components are taken times ``scale``, rounded down; a score is the inner product
    with the anchor. Anchors are the rows whose id satisfies ``is_anchor`` (a
    condition on ``vec_id``). An anchor's positives are its ``positives`` best other
    rows of the same label; a positive's negatives are the best rows of other labels
    that score from ``low`` to ``high`` percent of it. Higher scores come first, and of
    equal ones the smaller id. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score; a positive without negatives has
    no rows.

    Rows without an id, a label or a complete, finite vector take no part, and vectors
    are compared with those of equal length. Rows with one id count each, but never for
    an anchor of that id; of several anchors with one id, the least label and vector
    count. Other columns are ignored.
    """
    rows = whole_vectors(vectors.where(F.col(label_col).isNotNull()), id_col, vector_col, scale, label=label_col)
    rows = rows.withColumn("dims", F.size("vector")).where("dims > 0")
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector", "dims")).alias("least"))
    anchors = anchors.select("vec_id", "least.*")
    shards = max(MIN_SHARDS, math.ceil(rows.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(anchors.count() / BLOCK_ROWS))
    each = lambda count, name: F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)
    place = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    dealt = rows.select("*", place(shards).alias("shard"), each(blocks, "block")).groupBy("dims", "shard", "block")

    def meet(asking: DataFrame, search: Callable[..., Iterator[tuple]], options: tuple, schema: str) -> DataFrame:
        names = [column.split()[0] for column in schema.split(", ")]

        def shard(own: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
            some = len(own) and len(found)
            answers = search(own, found.sort_values("vec_id", kind="stable"), *options) if some else ()
            return pd.DataFrame(answers, columns=names).astype("int64")

        # Both sides stem from the same rows, so their columns need identities of their own.
        own_columns = [F.col(c).alias(c) for c in asking.columns]
        asked = asking.select(*own_columns, place(blocks).alias("block"), each(shards, "shard"))
        return asked.groupBy("dims", "shard", "block").cogroup(dealt).applyInPandas(shard, schema)

    order = [F.desc("score"), F.col("found_id")]
    ranked = lambda found, keys: found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    found = meet(anchors, positives_in_shard, (positives,), "anchor_id bigint, found_id bigint, score bigint")
    found = ranked(found, ["anchor_id"]).where(F.col("rank") <= positives)
    of_anchor = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "found_id", "score"))).alias("positives")).checkpoint()
    asking = anchors.join(of_anchor, "vec_id").withColumn("positive_scores", F.col("positives.score")).drop("positives")
    found = meet(asking, negatives_in_shard, (negatives, low, high),
                 "anchor_id bigint, place bigint, found_id bigint, score bigint")
    found = ranked(found, ["anchor_id", "place"]).where(F.col("rank") <= negatives)
    positive = F.get("positives", F.col("place").cast("int"))
    return found.join(of_anchor, F.col("anchor_id") == F.col("vec_id")).select(
        "anchor_id", positive["found_id"].alias("positive_id"), "rank", F.col("found_id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"))

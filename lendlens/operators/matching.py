"""Similarity matching of uncategorised apps (probes) to categorised ones (candidates).

Two measures, both over Unicode code points, case-sensitive:

* ``levenshtein``: ``1 - d / max(len_a, len_b)``; accepted when the score
  times 100, rounded to 6 places, is at least 75.
* ``ratio``: ``round_half_even(200 * LCS / (len_a + len_b))``; accepted at 76.

Each probe's best candidate is the highest-scoring one, ties to the earliest
candidate (smallest ``first_seq``); a probe whose best score is 0 gets ``''``
and 0.

Candidates are dealt out in shards and probes in blocks of bounded size, by a hash
of their ids, and every shard meets every block in one task. No part of an id is a
join key, so a name part that most ids share makes no task larger. A task indexes
its candidates and looks for each probe's best one among those whose characters
alone could give a score above the best found so far (see ``TextIndex``); it returns
one row per probe, so no row is built for a pair. A least score, such as the
acceptance threshold, rules out most candidates before any score is computed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlens.functions import similarity
from lendlens.functions.similarity import TextIndex, percent

LEVENSHTEIN_THRESHOLD = 75
RATIO_THRESHOLD = 76

SHARD_ROWS = 8192
BLOCK_ROWS = 2048
MIN_BLOCKS = 32


@dataclass(frozen=True)
class Measure:
    """A similarity measure with an acceptance threshold on the 0-100 scale."""

    name: str
    threshold: float
    scores: similarity.Measure
    output_type: T.DataType
    scale: int  # of a score: its highest value

    def accepted(self, score: Column, threshold: float | None = None) -> Column:
        """Whether a score reaches ``threshold``, by default the measure's own."""
        threshold = self.threshold if threshold is None else threshold
        return (percent(score) if self.scale == 1 else score) >= F.lit(float(threshold))

    def least_score(self, threshold: float) -> float:
        """``threshold`` on the measure's own scale, less what rounding to 6 places can add."""
        return (threshold - 1e-6) * self.scale / 100


def levenshtein_measure(threshold: float = LEVENSHTEIN_THRESHOLD) -> Measure:
    return Measure("levenshtein", threshold, similarity.EDIT_SIMILARITY, T.DoubleType(), 1)


def ratio_measure(threshold: float = RATIO_THRESHOLD) -> Measure:
    return Measure("ratio", threshold, similarity.SUBSEQUENCE_RATIO, T.IntegerType(), 100)


# ---------------------------------------------------------------- sides

def match_sides(dimension: DataFrame) -> DataFrame:
    """Installed apps split into ``probe`` (no category) and ``candidate`` (categorised)."""
    side = F.when(F.col("category").isNull(), F.lit("probe")).otherwise(F.lit("candidate"))
    return dimension.select("app_id", side.alias("side"), "first_seq")


# ---------------------------------------------------------------- search

def _nearest(dimension: DataFrame, measure: Measure, threshold: float) -> DataFrame:
    """(app_id, matched_app_id, similarity): each probe's best candidate, if its score is positive and
    at least about ``threshold``."""
    spark, named = dimension.sparkSession, dimension.filter(F.col("app_id").isNotNull())
    sizes = named.agg(F.count_if(F.col("category").isNull()), F.count("category")).first()
    shards = max(1, math.ceil(sizes[1] / SHARD_ROWS))
    blocks = max(math.ceil(sizes[0] / BLOCK_ROWS), math.ceil(MIN_BLOCKS / shards))
    # The ids are small and the search is not: the number of tasks follows the work, not the bytes.
    tasks = min(shards * blocks, max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * MIN_BLOCKS))

    def dealt(side: Column, own: str, count: int, other: str, others: int) -> DataFrame:
        rows = named.filter(side).select(
            "app_id", "first_seq", F.pmod(F.xxhash64("app_id"), F.lit(count)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))
        return rows.repartition(tasks, "shard", "block").groupBy("shard", "block")

    least = measure.least_score(threshold)

    def search(probes: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        candidates = candidates.sort_values(["first_seq", "app_id"])
        ids, seqs = candidates["app_id"].tolist(), candidates["first_seq"].tolist()
        index, found = TextIndex(ids), []
        for probe in probes["app_id"]:
            if best := index.best_match(probe, measure.scores, least):
                found.append((probe, ids[best[0]], seqs[best[0]], best[1]))
        return pd.DataFrame(found, columns=["app_id", "matched_app_id", "matched_seq", "similarity"])

    probes = dealt(F.col("category").isNull(), "block", blocks, "shard", shards)
    candidates = dealt(F.col("category").isNotNull(), "shard", shards, "block", blocks)
    found = probes.cogroup(candidates).applyInPandas(
        search, "app_id string, matched_app_id string, matched_seq bigint, similarity double")
    first = F.min(F.struct((-F.col("similarity")).alias("order"), "matched_seq", "matched_app_id", "similarity"))
    return found.groupBy("app_id").agg(first.alias("best")).select(
        "app_id", "best.matched_app_id", F.col("best.similarity").cast(measure.output_type).alias("similarity"))


def accepted_matches(dimension: DataFrame, measure: Measure) -> DataFrame:
    """Each probe with a candidate at or above the threshold, and its best candidate."""
    return _nearest(dimension, measure, measure.threshold).filter(measure.accepted(F.col("similarity")))


def best_matches(dimension: DataFrame, measure: Measure, min_score: float | None = None) -> DataFrame:
    """The best candidate of every probe ('' and 0 when nothing scores above 0).

    With ``min_score`` (0-100 scale), a probe whose best score is below it gets
    '' and 0 as well, which rules out more candidates without a comparison.
    """
    best = _nearest(dimension, measure, min_score or 0)
    if min_score:
        best = best.filter(measure.accepted(F.col("similarity"), min_score))
    probes = dimension.filter(F.col("category").isNull() & F.col("app_id").isNotNull()).select("app_id")
    return probes.join(best, "app_id", "left").select(
        "app_id", F.coalesce("matched_app_id", F.lit("")).alias("matched_app_id"),
        F.coalesce("similarity", F.lit(0).cast(measure.output_type)).alias("similarity"))


# ---------------------------------------------------------------- reports

BIN_WIDTH = 5
BINS = 20


def _bin(score: Column) -> Column:
    """Right-closed bin number k of (5k-5, 5k]; null for a score of 0 (or below)."""
    return F.when(score > 0, F.ceil(score / BIN_WIDTH)).cast("int")


def _bins(spark: SparkSession) -> DataFrame:
    return spark.range(1, BINS + 1).select(F.col("id").cast("int").alias("bin"))


def similarity_histogram(lev: DataFrame, ratio: DataFrame) -> DataFrame:
    """Probes per right-closed bin of width 5, for both measures; all 40 bins present."""
    spark = lev.sparkSession
    scores = (lev.select(F.lit("levenshtein").alias("method"), percent(F.col("similarity")).alias("s"))
              .unionByName(ratio.select(F.lit("ratio").alias("method"), F.col("similarity").cast("double").alias("s"))))
    counts = scores.select("method", _bin(F.col("s")).alias("bin")).filter(F.col("bin").isNotNull()) \
        .groupBy("method", "bin").agg(F.count(F.lit(1)).alias("probes"))
    grid = _bins(spark).select(F.explode(F.array(F.lit("levenshtein"), F.lit("ratio"))).alias("method"), "bin")
    return (grid.join(counts, ["method", "bin"], "left")
            .select("method", ((F.col("bin") - 1) * BIN_WIDTH).alias("bin_lo"),
                    (F.col("bin") * BIN_WIDTH).alias("bin_hi"),
                    F.coalesce("probes", F.lit(0)).cast("bigint").alias("probes")))


def matcher_comparison(lev: DataFrame, ratio: DataFrame, lev_measure: Measure, ratio_measure_: Measure) -> DataFrame:
    """Both measures per bin: matches and accepted matches."""
    spark = lev.sparkSession
    scores = (lev.select(F.lit("lev").alias("m"), percent(F.col("similarity")).alias("s"),
                         lev_measure.accepted(F.col("similarity")).alias("acc"))
              .unionByName(ratio.select(F.lit("ratio").alias("m"), F.col("similarity").cast("double").alias("s"),
                                        ratio_measure_.accepted(F.col("similarity")).alias("acc"))))
    binned = scores.select("m", "acc", _bin(F.col("s")).alias("bin")).filter(F.col("bin").isNotNull())
    counts = binned.groupBy("bin").agg(
        F.count_if(F.col("m") == "lev").alias("lev_matches"),
        F.count_if((F.col("m") == "lev") & F.col("acc")).alias("lev_accepted"),
        F.count_if(F.col("m") == "ratio").alias("ratio_matches"),
        F.count_if((F.col("m") == "ratio") & F.col("acc")).alias("ratio_accepted"))
    cols = ["lev_matches", "lev_accepted", "ratio_matches", "ratio_accepted"]
    return (_bins(spark).join(counts, "bin", "left")
            .select(((F.col("bin") - 1) * BIN_WIDTH).alias("bin_lo"), (F.col("bin") * BIN_WIDTH).alias("bin_hi"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols]))


def top_matches(lev: DataFrame, ratio: DataFrame, k: int = 10) -> DataFrame:
    """The k most similar pairs of each measure, ties by app id; a top-k per measure."""
    parts = []
    for method, df, score in (("levenshtein", lev, percent(F.col("similarity"))),
                              ("ratio", ratio, F.col("similarity").cast("double"))):
        top = (df.select(F.lit(method).alias("method"), "app_id", "matched_app_id", score.alias("similarity"))
               .orderBy(F.desc("similarity"), F.asc("app_id")).limit(k))
        parts.append(top)
    both = parts[0].unionByName(parts[1])
    rank = F.row_number().over(Window.partitionBy("method").orderBy(F.desc("similarity"), F.asc("app_id")))
    return both.select("method", rank.alias("rank"), "app_id", "matched_app_id", "similarity")


def propagate_category(dimension: DataFrame, accepted: DataFrame) -> DataFrame:
    """Uncategorised apps take the category of their accepted match, marked as inferred."""
    cats = dimension.select(F.col("app_id").alias("matched_app_id"), F.col("category").alias("_mcat"))
    matches = accepted.select("app_id", "matched_app_id").join(cats, "matched_app_id", "left")
    joined = dimension.join(matches, "app_id", "left")
    inferred = F.col("category").isNull() & F.col("matched_app_id").isNotNull()
    return joined.select(
        "app_id", "name",
        F.when(inferred, F.col("_mcat")).otherwise(F.col("category")).alias("category"),
        inferred.alias("category_inferred"),
        F.when(inferred, F.col("matched_app_id")).alias("matched_app_id"))

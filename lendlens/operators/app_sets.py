"""Frequent sets: combinations of app kinds that many borrowers hold, and how often those borrowers default."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.operators.default_risk import LOAN_APP

# Sets that are looked up in a batch of baskets at a time.
SETS_AT_ONCE = 1 << 12


def kinds_of_apps(flags: DataFrame) -> DataFrame:
    """(app_id, app_group): each app's category, if it has one, and ``LOAN_APP`` as a further group of loan apps."""
    groups = F.array_compact(F.array("category", F.when(F.col("is_loan"), LOAN_APP)))
    return flags.select("app_id", F.explode(groups).alias("app_group"))


def baskets(outcomes: DataFrame, held: DataFrame, groups: DataFrame) -> DataFrame:
    """(items, borrowers, bad_borrowers): each different set of groups that borrowers hold, an empty one included.

    ``held`` has (user_id, app_id), repeats allowed; ``outcomes`` (user_id, is_bad).
    """
    own = held.join(groups, "app_id").groupBy("user_id").agg(F.array_sort(F.collect_set("app_group")).alias("items"))
    return outcomes.join(own, "user_id", "left").groupBy(
        F.coalesce("items", F.array().cast("array<string>")).alias("items")).agg(
        F.count(F.lit(1)).alias("borrowers"), F.count_if("is_bad").alias("bad_borrowers"))


def holders_of_sets(held: DataFrame, sets: list[list[str]]) -> DataFrame:
    """(place, bad_borrowers): the bad borrowers who hold each of ``sets``, by its place in the list.

    How many sets there are depends on the number of groups, not of borrowers, so every task can hold them all.
    """
    number = {item: i for i, item in enumerate(sorted({item for one in sets for item in one}))}

    def matrix(rows: list[list[str]]) -> np.ndarray:
        found = np.zeros((len(rows), len(number)), np.float32)
        for i, items in enumerate(rows):
            found[i, [number[item] for item in items if item in number]] = 1
        return found

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, totals = matrix(sets), np.zeros(len(sets), np.int64)
        sizes = wanted.sum(axis=1)
        for batch in batches:
            own, weights = matrix(batch.column(0).to_pylist()), batch.column(1).to_numpy()
            for first in range(0, len(sets), SETS_AT_ONCE):
                part = slice(first, first + SETS_AT_ONCE)
                totals[part] += weights @ (own @ wanted[part].T == sizes[part]).astype(np.int64)
        yield pa.record_batch([pa.array(np.arange(len(sets))), pa.array(totals)], ["place", "bad_borrowers"])

    found = held.filter("bad_borrowers > 0").select("items", "bad_borrowers").mapInArrow(
        count, "place bigint, bad_borrowers bigint")
    return found.groupBy("place").agg(F.sum("bad_borrowers").alias("bad_borrowers"))


def default_rates_of_sets(outcomes: DataFrame, held: DataFrame, one_in: int = 10) -> DataFrame:
    """Default rate of the holders of every non-empty set that at least one borrower in ``one_in`` holds.

    ``held`` comes from ``baskets``. ``lift`` compares the rate with that of all borrowers, and is null if none of
    them is bad.
    """
    spark = outcomes.sparkSession
    everyone, all_bad = outcomes.agg(F.count(F.lit(1)), F.count_if("is_bad")).first()
    each = held.select("items", F.explode(F.sequence(F.lit(1), F.col("borrowers").cast("int"))))
    # A little below the share wanted, so that rounding loses no set; the exact condition follows.
    model = FPGrowth(itemsCol="items", minSupport=0.999 / one_in).fit(each.select("items"))
    frequent = model.freqItemsets.filter(F.col("freq") * one_in >= everyone).select(
        F.array_sort("items").alias("items"), "freq").collect() if everyone else []
    names = "place bigint, app_groups string, group_count int, borrowers bigint"
    table = spark.createDataFrame([(i, ",".join(r["items"]), len(r["items"]), r["freq"]) for i, r in enumerate(frequent)],
                                  names)
    bad = F.coalesce("bad_borrowers", F.lit(0)).cast("bigint")
    rate = bad / F.col("borrowers")
    found = table.join(holders_of_sets(held, [r["items"] for r in frequent]), "place", "left")
    return found.select("app_groups", "group_count", "borrowers", bad.alias("bad_borrowers"), rate.alias("bad_rate"),
                        F.try_divide(rate, F.lit(all_bad / max(1, everyone))).alias("lift"))

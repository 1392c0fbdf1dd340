"""Accounts that probably belong to one person, found by the apps on their devices.

Two accounts are compared only if they agree in part of a MinHash signature. For
each of many hash functions, the least hash over an account's apps goes into its
signature; two accounts agree there with a chance equal to their similarity. The
signature is cut into bands, and accounts meet if a whole band agrees: almost surely
if most of their apps are the same, and hardly ever otherwise, however popular the
apps that they share. The pairs found that way are then counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.sources.tables import stage_table

# Accounts with four fifths of their apps in common agree in one of 24 bands of 8 with a chance of 98.8%.
BANDS = 24
BAND_SIZE = 8
ACCOUNTS_AT_ONCE = 1000


def _bands(accounts: DataFrame) -> DataFrame:
    """(user_id, band): a hash of each band of the account's signature. ``accounts`` has (user_id, hashes)."""
    rng = np.random.default_rng(7)
    factors, addends = rng.integers(1, 2 ** 63, (2, BANDS * BAND_SIZE), np.uint64)
    mixers = rng.integers(1, 2 ** 63, BAND_SIZE, np.uint64) | np.uint64(1)

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for batch in (rows.slice(i, ACCOUNTS_AT_ONCE) for i in range(0, rows.num_rows, ACCOUNTS_AT_ONCE)):
                apps = batch.column("hashes")
                hashes = apps.flatten().to_numpy().view(np.uint64)
                starts = np.concatenate([[0], np.cumsum(apps.value_lengths().to_numpy())[:-1]])
                least = np.stack([np.minimum.reduceat((hashes * (f | np.uint64(1)) + a) >> np.uint64(16), starts)
                                  for f, a in zip(factors, addends)], axis=1)
                bands = (least.reshape(-1, BANDS, BAND_SIZE) * mixers).sum(axis=2, dtype=np.uint64)
                bands = bands * np.uint64(BANDS) + np.arange(BANDS, dtype=np.uint64)
                users = np.repeat(batch.column("user_id").to_numpy(), BANDS)
                yield pa.record_batch([pa.array(users), pa.array(bands.ravel().view(np.int64))], ["user_id", "band"])

    return accounts.select("user_id", "hashes").mapInArrow(signatures, "user_id bigint, band bigint")


def similar_accounts(installs: DataFrame, min_apps: int = 10, min_similarity: float = 0.8) -> DataFrame:
    """Pairs of accounts whose devices hold nearly the same apps: user_a < user_b, shared_apps and similarity.

    ``installs`` has (user_id, app_id), repeats allowed. Similarity is the number of apps
    that both hold divided by the number that either holds. Accounts with fewer than
    ``min_apps`` apps, null users and null apps are left out. A few pairs at the least
    similarity can be missed; every pair returned is exact.
    """
    named = installs.filter(F.col("user_id").isNotNull() & F.col("app_id").isNotNull())
    accounts = named.groupBy("user_id").agg(F.collect_set("app_id").alias("apps")).filter(F.size("apps") >= min_apps)
    accounts = stage_table(installs.sparkSession, accounts.withColumn(
        "hashes", F.transform("apps", lambda app: F.xxhash64(app))), "account_apps")
    bands = _bands(accounts)
    pairs = bands.withColumnRenamed("user_id", "user_a").join(bands.withColumnRenamed("user_id", "user_b"), "band").filter(
        "user_a < user_b").select("user_a", "user_b").distinct()
    side = lambda name: accounts.select(F.col("user_id").alias(f"user_{name}"), F.col("apps").alias(f"apps_{name}"))
    shared = F.size(F.array_intersect("apps_a", "apps_b")).cast("bigint")
    counted = pairs.join(side("a"), "user_a").join(side("b"), "user_b").withColumn("shared_apps", shared)
    similarity = F.col("shared_apps") / (F.size("apps_a") + F.size("apps_b") - F.col("shared_apps"))
    return counted.withColumn("similarity", similarity).filter(F.col("similarity") >= min_similarity).select(
        "user_a", "user_b", "shared_apps", "similarity")

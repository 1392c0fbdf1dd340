"""A hot app holding a third of the install log: results stay exact under skew-split joins."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from lendlens.plans import installs as P
from oracle import assert_same

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
}


@pytest.fixture()
def skewed_tables(spark, sf001, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("loan_orders", "risk_scores", "risk_patch", "certifications", "crawl_dumps", "store_listings"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), folder / f"{name}.parquet")
    listed = [r.appId.replace(" ", "") for r in spark.read.parquet(os.path.join(sf001, "store_listings.parquet"))
              .select("appId").limit(50).collect()]
    ids = F.array(*[F.lit(a) for a in listed])
    # Made-up install log: every third row is the same app, users and apps repeat, names are sometimes null.
    log = spark.range(30000).select(
        (F.col("id") * 7919 % 30000).alias("row_seq"),
        (F.col("id") % 2000).alias("user_id"),
        F.when(F.col("id") % 3 == 0, F.lit("com.wavechat.messenger"))
        .when(F.col("id") % 3 == 1, F.element_at(ids, (F.col("id") % len(listed) + 1).cast("int")))
        .otherwise(F.concat(F.lit("app.unlisted."), (F.col("id") % 400).cast("string"))).alias("package_id"),
        F.when(F.col("id") % 5 == 0, F.lit(None).cast("string"))
        .otherwise(F.concat(F.lit("Name "), (F.col("id") % 11).cast("string"))).alias("name"),
        F.lit(None).cast("timestamp_ntz").alias("create_time"))
    log.write.parquet(str(folder / "app_installs.parquet"))
    return str(folder)


@pytest.mark.parametrize("job,sql", [(P.clean_installs, P.CLEAN_INSTALLS_SQL),
                                     (P.fill_name_from_peers, P.FILL_NAME_FROM_PEERS_SQL),
                                     (P.user_app_features, P.USER_APP_FEATURES_SQL),
                                     (P.dedupe_installs, P.DEDUPE_INSTALLS_SQL)],
                         ids=["clean_installs", "fill_name_from_peers", "user_app_features", "dedupe_installs"])
def test_hot_app_results_are_exact(spark, skewed_tables, job, sql):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        assert assert_same(job(spark, skewed_tables), skewed_tables, sql) > 0
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.fixture()
def hot_user_tables(spark, sf001, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("loan_orders", "risk_scores", "risk_patch", "certifications", "crawl_dumps", "store_listings"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), folder / f"{name}.parquet")
    users = [r.user_id for r in spark.read.parquet(os.path.join(sf001, "loan_orders.parquet"))
             .select("user_id").where("user_id IS NOT NULL").distinct().orderBy("user_id").limit(300).collect()]
    ids = F.array(*[F.lit(u) for u in users])
    # Made-up install log: every third row belongs to one borrower, install days fall before and
    # after the borrowers' first orders, and some rows have no time.
    log = spark.range(30000).select(
        (F.col("id") * 7919 % 30000).alias("row_seq"),
        F.when(F.col("id") % 3 == 0, F.lit(users[0]))
        .otherwise(F.element_at(ids, (F.col("id") % len(users) + 1).cast("int"))).alias("user_id"),
        F.concat(F.lit("app.id."), (F.col("id") % 2500).cast("string")).alias("package_id"),
        F.lit(None).cast("string").alias("name"),
        F.when(F.col("id") % 7 == 0, F.lit(None).cast("timestamp_ntz"))
        .otherwise(F.expr("timestamp_ntz'2022-01-01 00:00:00' + make_interval(0, 0, 0, CAST(id % 600 AS INT))"))
        .alias("create_time"))
    log.write.parquet(str(folder / "app_installs.parquet"))
    return str(folder)


def test_hot_user_app_window_is_exact(spark, hot_user_tables):
    from lendlens.plans import features
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        table = features.borrower_app_features_window(spark, hot_user_tables)
        assert assert_same(table, hot_user_tables, features.BORROWER_APP_FEATURES_WINDOW_SQL) > 0
        counts = [r.apps for r in table.select("apps").collect()]
        assert max(counts) > 0 and min(counts) == 0
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)

"""Install-log jobs against their reference SQL, plus hand-worked name-repair cases."""

from __future__ import annotations

import pytest

from lendlens.operators import installs as I
from lendlens.plans import installs as P
from oracle import assert_same

CASES = [
    (P.dedupe_installs, P.DEDUPE_INSTALLS_SQL),
    (P.normalize_install_name, P.NORMALIZE_INSTALL_NAME_SQL),
    (P.fill_name_from_catalog, P.FILL_NAME_FROM_CATALOG_SQL),
    (P.fill_name_from_peers, P.FILL_NAME_FROM_PEERS_SQL),
    (P.canonical_app_name, P.CANONICAL_APP_NAME_SQL),
    (P.enrich_installs, P.ENRICH_INSTALLS_SQL),
    (P.clean_installs, P.CLEAN_INSTALLS_SQL),
    (P.app_dimension, P.APP_DIMENSION_SQL),
    (P.flag_risky_apps, P.FLAG_RISKY_APPS_SQL),
    (P.user_app_features, P.USER_APP_FEATURES_SQL),
    (P.name_repair_audit, P.NAME_REPAIR_AUDIT_SQL),
    (P.category_coverage, P.CATEGORY_COVERAGE_SQL),
    (P.nameless_apps, P.NAMELESS_APPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert assert_same(job(spark, tables), tables, sql) > 0


def test_name_repair_cases(spark):
    # Made-up install rows: (row_seq, user, app, device name).
    installs = spark.createDataFrame([
        (1, 10, "a.cash", None), (2, 11, "a.cash", "cash go"), (3, 12, "a.cash", "Cash Pro"),
        (4, 10, "a.wifi", None), (5, 11, "a.wifi", None),
        (6, 10, "b.wifi", "Wi-Fi Tool"),
        (7, 10, "c.none", None),
    ], "row_seq long, user_id long, app_id string, name string").selectExpr("*", "CAST(NULL AS TIMESTAMP_NTZ) AS create_time")
    catalog = spark.createDataFrame([
        ("a.cash", 1, "OTHER", "FINANCE"), ("a.wifi", 2, "WI", "TOOLS"),
    ], "app_id string, listing_seq long, name string, category string") \
        .selectExpr("*", "CAST(NULL AS DOUBLE) AS score", "CAST(NULL AS STRING) AS installs",
                    "CAST(NULL AS BIGINT) AS ratings", "CAST(NULL AS BIGINT) AS reviews")
    apps = {r.app_id: (r.name, r.category) for r in I.app_table(installs, catalog).collect()}
    assert apps == {"a.cash": ("CASHGO", "FINANCE"), "a.wifi": ("WI", "TOOLS"),
                    "b.wifi": ("WI-FITOOL", None), "c.none": (None, None)}
    filled = I.fill_name_from_catalog(installs, catalog)
    peers = {r.row_seq: (r.name, r.source) for r in I.fill_name_from_peers(filled).collect()}
    assert peers[1] == ("OTHER", "catalog") and peers[2] == ("CASHGO", "device")
    assert peers[7] == (None, None)


def test_name_nulls_never_rise(spark, sf001):
    rows = {r.stage: (r.rows, r.null_names) for r in P.name_repair_audit(spark, sf001).collect()}
    order = ["deduped", "catalog_fill", "peer_fill", "final"]
    assert len({rows[s][0] for s in order}) == 1
    nulls = [rows[s][1] for s in order]
    assert nulls == sorted(nulls, reverse=True)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_fused_cleaning_equals_stepwise_repair(spark, request, folder):
    """One per-app table and one join give the same names as fill, peer fill and canonical naming in sequence."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    tables = request.getfixturevalue(folder)
    installs = P.deduped(spark, tables)
    per_app = P.catalog_per_app(spark, tables)
    peer = I.fill_name_from_peers(I.fill_name_from_catalog(installs, per_app))
    filled = F.col("source").isin("catalog", "peer")
    first = F.first("name").over(Window.partitionBy("app_id").orderBy(
        F.col("name").isNull(), filled, "row_seq").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    stepwise = peer.select("row_seq", "user_id", "app_id", first.alias("name"))
    fused = I.clean_installs(installs, I.app_table(installs, per_app)).select("row_seq", "user_id", "app_id", "name")
    assert sorted(map(tuple, stepwise.collect()), key=repr) == sorted(map(tuple, fused.collect()), key=repr)


@pytest.mark.parametrize("partitions", [1, 5])
def test_cleaning_does_not_depend_on_partitioning(spark, sf001, partitions):
    from lendlens.sources.tables import read_table
    log = read_table(spark, sf001, "app_installs").repartition(partitions)
    installs = I.dedupe_installs(log)
    got = I.clean_installs(installs, I.app_table(installs, P.catalog_per_app(spark, sf001)))
    assert assert_same(got, sf001, P.CLEAN_INSTALLS_SQL) > 0

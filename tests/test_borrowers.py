"""Risk, identity and profile jobs against their reference SQL, plus the id-text export."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from lendlens.functions.dates import parse_date_text, whole_years
from lendlens.operators import borrowers as B
from lendlens.plans import borrowers as P
from oracle import assert_same, rows_of_sql

CASES = [
    (P.borrower_risk, P.BORROWER_RISK_SQL),
    (P.patch_risk_rank, P.PATCH_RISK_RANK_SQL),
    (P.missing_rank_ids, P.MISSING_RANK_IDS_SQL),
    (P.score_nulls_by_provider, P.SCORE_NULLS_BY_PROVIDER_SQL),
    (P.parse_birthdays, P.PARSE_BIRTHDAYS_SQL),
    (P.user_age, P.USER_AGE_SQL),
    (P.rank_patch_audit, P.RANK_PATCH_AUDIT_SQL),
    (P.borrower_profile, P.BORROWER_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert assert_same(job(spark, tables), tables, sql) > 0


def test_birthday_text_rules(spark):
    # Made-up birthday texts, including deliberately unreadable ones.
    texts = ["2000-03-01", " 1999/1/5 ", "2001-02-30", "0000-00-00", "", None, "19xx-01-01",
             "2000-1-05", "2000/12/31", "\t1990-07-07\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_date_text(F.col("t"))).collect()]
    assert got == [dt.date(2000, 3, 1), dt.date(1999, 1, 5), None, None, None, None, None, None,
                   dt.date(2000, 12, 31), dt.date(1990, 7, 7)]


def test_age_uses_mean_year(spark):
    df = spark.createDataFrame([(dt.date(2000, 3, 1),), (dt.date(2000, 4, 10),), (dt.date(2000, 4, 8),)], "b date")
    got = [r[0] for r in df.select(whole_years(F.col("b"), "2023-03-01")).collect()]
    assert got[0] == 22  # 8400 days / 365.2425 = 22.998: a day-count year, not a calendar one
    got = [r[0] for r in df.select(whole_years(F.col("b"), "2023-04-10")).collect()]
    assert got[1:] == [22, 23]  # 8400 and 8402 days


def test_gender_normalisation(spark):
    df = spark.createDataFrame([(g,) for g in ["M", "m", " F", "男", "女", "x", None]], "g string")
    got = [r[0] for r in df.select(B.normalize_gender(F.col("g"))).collect()]
    assert got == ["M", "M", "F", "M", "F", None, None]


def test_missing_rank_id_text(spark, sf001, tmp_path):
    out = str(tmp_path / "ids")
    P.missing_rank_ids(spark, sf001, out_path=out)
    lines = [ln for f in sorted(glob.glob(os.path.join(out, "part-*"))) for ln in open(f).read().splitlines()]
    ids = [int(x) for ln in lines for x in ln.split(",")]
    for ln in lines:
        run = [int(x) for x in ln.split(",")]
        assert run == sorted(run) and " " not in ln
    _, want = rows_of_sql(sf001, P.MISSING_RANK_IDS_SQL)
    assert sorted(ids) == sorted(r[0] for r in want) and len(ids) == len(set(ids))


def test_id_text_splits_into_bounded_lines(spark):
    ids = spark.range(1, 1001).withColumnRenamed("id", "user_id")
    lines = [r[0] for r in B.id_lines(ids, ids_per_line=100).collect()]
    assert len(lines) == 10
    got = [int(x) for ln in lines for x in ln.split(",")]
    assert sorted(got) == list(range(1, 1001))
    assert all([int(x) for x in ln.split(",")] == sorted(int(x) for x in ln.split(",")) for ln in lines)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_credit_feature_table(spark, request, folder):
    from lendlens.plans import features
    tables = request.getfixturevalue(folder)
    assert assert_same(features.borrower_credit_features(spark, tables), tables,
                       features.BORROWER_CREDIT_FEATURES_SQL) > 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_app_features_before_first_order(spark, request, folder):
    from lendlens.plans import features
    tables = request.getfixturevalue(folder)
    assert assert_same(features.borrower_app_features_window(spark, tables), tables,
                       features.BORROWER_APP_FEATURES_WINDOW_SQL) > 0


def test_app_window_keeps_only_earlier_days(spark):
    """Made-up installs around a first order on 2023-03-10: the same day and later days are left out."""
    from lendlens.operators import installs as I
    installs = spark.createDataFrame(
        [(1, "a", dt.datetime(2023, 3, 9, 23, 59)), (1, "b", dt.datetime(2023, 3, 10, 0, 0)),
         (1, "c", dt.datetime(2023, 4, 1)), (1, "d", None), (2, "a", dt.datetime(2020, 1, 1)),
         (None, "a", dt.datetime(2020, 1, 1))],
        "user_id long, app_id string, create_time timestamp")
    firsts = spark.createDataFrame([(1, dt.date(2023, 3, 10))], "user_id long, first_order_date date")
    got = sorted((r.user_id, r.app_id) for r in I.installs_before(installs, firsts).collect())
    assert got == [(1, "a")]


def test_app_window_uses_the_original_loan_and_any_early_install(spark, sf0001, tmp_path):
    """Made-up borrower: a loan of 10 March, extended on 17 March, and installs around both days."""
    from lendlens.plans import features
    from lendlens.sources.tables import APP_INSTALLS, LOAN_ORDERS, read_table, write_table
    day = lambda d: dt.date(2023, 3, d)
    at = lambda d: dt.datetime(2023, 3, d, 12)
    orders = [(1, 5, "A1", None, 1, 0, 10, None, day(10), day(17), day(17)),
              (2, 5, "A2", "A1", 0, 1, 10, None, day(17), day(24), day(24))]
    installs = [(1, 5, "late.then.early", "x", at(20)), (2, 5, "late.then.early", "x", at(2)),
                (3, 5, "between", "y", at(12)), (4, 5, "early", "z", at(1))]
    tables = {"loan_orders": spark.createDataFrame(orders, LOAN_ORDERS),
              "app_installs": spark.createDataFrame(installs, APP_INSTALLS),
              **{n: read_table(spark, sf0001, n) for n in ("crawl_dumps", "store_listings")}}
    for name, table in tables.items():
        write_table(table, str(tmp_path / f"{name}.parquet"))
    row, = features.borrower_app_features_window(spark, str(tmp_path)).collect()
    assert (row.first_order_date, row.apps) == (day(10), 2)

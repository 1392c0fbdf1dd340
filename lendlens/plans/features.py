"""Borrower feature tables that combine loan orders with app installs.

* ``borrower_credit_features``: the borrower profile (loan, risk and identity
  features) with per-user app-install counts.
* ``borrower_app_features_window``: the same app counts, but only over installs
  made before the borrower's first order, so a model trained on them cannot
  see behaviour that followed the loan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.operators import borrowers as B
from lendlens.operators import installs as I
from lendlens.operators import loans as L
from lendlens.plans import borrowers as PB
from lendlens.plans import installs as PI
from lendlens.plans import loans as PL
from lendlens.sources.tables import publish_table, read_table, stage_table

APP_COUNTS = ("apps", "categorised_apps", "game_apps", "casino_apps", "loan_apps")


def borrower_credit_features(spark: SparkSession, tables_dir: str, as_of: str = PL.AS_OF,
                             out_path: str | None = None) -> DataFrame:
    """One row per borrower: the borrower profile plus per-user app counts (0 without installs)."""
    features = PL.labelled_orders(spark, tables_dir, as_of).transform(L.borrower_features)
    borrowers = PB.borrower_ids(spark, tables_dir)
    risk = B.borrower_risk(PB._risk(spark, tables_dir), PB._patch(spark, tables_dir), borrowers)
    ages = B.user_age(PB._certs(spark, tables_dir), borrowers, as_of)
    profile = B.borrower_profile(features, risk, ages)
    installs = PI.staged_installs(spark, tables_dir)
    apps = stage_table(spark, I.app_table(installs, PI.catalog_per_app(spark, tables_dir)), "apps")
    app_features = I.user_app_features(installs, I.flag_risky_apps(I.app_dimension(apps)))
    table = (profile.join(app_features, "user_id", "left")
             .select(*profile.columns, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in APP_COUNTS]))
    return publish_table(spark, table, "borrower_credit_features", out_path)


def borrower_app_features_window(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """One row per borrower: first order date and app counts over installs from before that day (0 without).

    The first order is the earliest of all, extended loans included. An app counts
    if any of its installs is early enough.
    """
    firsts = PL.clean_orders(spark, tables_dir).transform(L.first_order_dates)
    log = read_table(spark, tables_dir, "app_installs")
    installs = stage_table(spark, I.dedupe_installs(log, earliest=F.min("create_time")), "installs_deduped")
    early = I.installs_before(installs.drop("create_time").withColumnRenamed("earliest", "create_time"), firsts)
    apps = stage_table(spark, I.app_table(installs, PI.catalog_per_app(spark, tables_dir)), "apps")
    counts = I.user_app_features(early, I.flag_risky_apps(I.app_dimension(apps)))
    table = (firsts.join(counts, "user_id", "left")
             .select("user_id", "first_order_date",
                     *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in APP_COUNTS]))
    return publish_table(spark, table, "borrower_app_features_window", out_path)


BORROWER_CREDIT_FEATURES_SQL = f"""WITH profile AS ({PB.BORROWER_PROFILE_SQL}),
app_features AS ({PI.USER_APP_FEATURES_SQL})
SELECT p.*, {', '.join(f'coalesce(a.{c}, 0) AS {c}' for c in APP_COUNTS)}
FROM profile p LEFT JOIN app_features a ON p.user_id = a.user_id"""

BORROWER_APP_FEATURES_WINDOW_SQL = f"""WITH firsts AS (
  WITH {PL.ORDERS_CTE}
  SELECT user_id, min(created_date) AS first_order_date FROM uniq
  WHERE user_id IS NOT NULL GROUP BY user_id
),
inst AS (
  WITH {PI.INSTALLS_CTE}
  SELECT e.user_id, c.category, f.is_gambling, f.is_loan
  FROM (SELECT DISTINCT r.user_id, r.app_id FROM raw_i r JOIN firsts o ON r.user_id = o.user_id
        WHERE CAST(r.create_time AS DATE) < o.first_order_date) e
  LEFT JOIN cat1 c ON e.app_id = c.app_id LEFT JOIN flags f ON e.app_id = f.app_id
),
counts AS (
  SELECT i.user_id, count(*) AS apps, count(i.category) AS categorised_apps,
         count(*) FILTER (WHERE i.category = 'GAME') AS game_apps,
         count(*) FILTER (WHERE i.is_gambling) AS casino_apps,
         count(*) FILTER (WHERE i.is_loan) AS loan_apps
  FROM inst i
  GROUP BY i.user_id
)
SELECT f.user_id, f.first_order_date, {', '.join(f'coalesce(c.{c}, 0) AS {c}' for c in APP_COUNTS)}
FROM firsts f LEFT JOIN counts c ON f.user_id = c.user_id"""

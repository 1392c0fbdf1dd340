"""Default-risk jobs: training labels, a default model, and which borrowers default more often.

The ``*_SQL`` constants state each result in DuckDB SQL over the raw tables; the
tests compare the jobs with them. The model is compared with a direct fit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.operators import app_sets
from lendlens.operators import borrowers as B
from lendlens.operators import default_risk as D
from lendlens.operators import installs as I
from lendlens.operators import loans as L
from lendlens.operators import matching as M
from lendlens.operators.backtest import backtest
from lendlens.plans import borrowers as PB
from lendlens.plans import installs as PI
from lendlens.plans import loans as PL
from lendlens.session import run_folder
from lendlens.sources.tables import publish_table, read_table, stage_table

OBSERVED = "2023-03-01"
LABELLED_UNTIL = "2023-04-01"
# Devices whose clock was reset report this day.
CLOCK_RESET = "1970-01-01"


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.bad_borrowers(PL.good_bad_orders(spark, tables_dir))


def loan_vintages(spark: SparkSession, tables_dir: str, as_of: str = PL.AS_OF) -> DataFrame:
    """Portfolio quality by the month in which loans were first lent."""
    return D.loan_vintages(PL.clean_orders(spark, tables_dir), as_of)


def borrower_label_window(spark: SparkSession, tables_dir: str, observed: str = OBSERVED, until: str = LABELLED_UNTIL,
                          as_of: str = PL.AS_OF, out_path: str | None = None) -> DataFrame:
    """Training table for default prediction: features up to a day, labels from loans after it; published."""
    table = D.label_window(PL.clean_orders(spark, tables_dir), observed, until, as_of)
    return publish_table(spark, table, "borrower_label_window", out_path)


def borrower_default_score(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Default probability of every borrower known at the observation date.

    The model is saved to ``model_path`` (a new folder if not given) and the saved
    copy scores. Without both good and bad borrowers there is no model and no row.
    """
    table = borrower_label_window(spark, tables_dir)
    model = D.fit_default_model(table)
    if model is None:
        return table.select("user_id", F.lit(0.0).alias("default_probability")).filter(F.lit(False))
    path = model_path or run_folder(spark, "models", "borrower_default")
    model.save(path)
    return D.score_defaults(table, PipelineModel.load(path))


def risk_rank_default_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each provider's risk rank separates borrowers who default from the others."""
    risk = B.borrower_risk(read_table(spark, tables_dir, "risk_scores"), read_table(spark, tables_dir, "risk_patch"),
                           PB.borrower_ids(spark, tables_dir))
    return D.rates_by_rank(_outcomes(spark, tables_dir), B.earliest_risk(risk))


def dated_installs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, app_id, create_time) of the install log, without test accounts and times of reset clocks."""
    log = I.raw_installs(read_table(spark, tables_dir, "app_installs")).select("user_id", "app_id", "create_time")
    return log.filter(F.to_date("create_time") > F.lit(CLOCK_RESET).cast("date"))


def loan_features_at_lending(spark: SparkSession, tables_dir: str, as_of: str = PL.AS_OF,
                             out_path: str | None = None) -> DataFrame:
    """Loan-level training table: score, loan history and apps known when each loan was lent; published."""
    risk = B.borrower_risk(read_table(spark, tables_dir, "risk_scores"), read_table(spark, tables_dir, "risk_patch"),
                           PB.borrower_ids(spark, tables_dir))
    table = D.features_at_lending(PL.clean_orders(spark, tables_dir), risk, dated_installs(spark, tables_dir),
                                  PI.flag_risky_apps(spark, tables_dir), as_of)
    return publish_table(spark, table, "loan_features_at_lending", out_path)


def app_group_default_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rates of borrowers by the kinds of apps they had before their first loan."""
    dimension = stage_table(spark, I.app_dimension(PI.apps(spark, tables_dir)), "app_dimension")
    categories = M.propagate_category(dimension, M.accepted_matches(dimension, M.ratio_measure()))
    groups = stage_table(spark, D.app_groups(categories, I.flag_risky_apps(dimension)), "app_groups")
    outcomes = stage_table(spark, _outcomes(spark, tables_dir), "borrower_outcomes")
    firsts = PL.raw_orders(spark, tables_dir).transform(L.first_order_dates).join(outcomes, "user_id", "left_semi")
    return D.rates_by_app_group(outcomes, I.installs_before(dated_installs(spark, tables_dir), firsts), groups)


def default_app_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combinations of app kinds that a tenth of all borrowers had before their first loan, and their default rates."""
    flags = PI.flag_risky_apps(spark, tables_dir)
    outcomes = stage_table(spark, _outcomes(spark, tables_dir), "borrower_outcomes")
    firsts = PL.raw_orders(spark, tables_dir).transform(L.first_order_dates).join(outcomes, "user_id", "left_semi")
    held = I.installs_before(dated_installs(spark, tables_dir), firsts)
    baskets = stage_table(spark, app_sets.baskets(outcomes, held, app_sets.kinds_of_apps(flags)), "app_baskets")
    return app_sets.default_rates_of_sets(outcomes, baskets)


def default_model_backtest(spark: SparkSession, tables_dir: str, first: str = "2022-07-01", last: str = "2023-03-01",
                           as_of: str = PL.AS_OF) -> DataFrame:
    """Month by month, what the default model would have predicted from past borrowers, and what happened."""
    orders = stage_table(spark, PL.clean_orders(spark, tables_dir), "clean_orders")
    return backtest(orders, dt.date.fromisoformat(first), dt.date.fromisoformat(last), as_of,
                    lambda table, name: stage_table(spark, table, name))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LOANS_CTE = f"""{PL.LABELLED_CTE},
of_loans AS (
  SELECT *, coalesce(leng_order_no, order_no) AS loan FROM labelled_all
)"""

LOAN_VINTAGES_SQL = f"""WITH {_LOANS_CTE},
lasts AS (
  SELECT *, min(created_date) OVER w AS lent, count(leng_order_no) OVER w AS extensions FROM of_loans
  WINDOW w AS (PARTITION BY user_id, loan)
  QUALIFY row_number() OVER (PARTITION BY user_id, loan ORDER BY created_date DESC, row_seq DESC) = 1
)
SELECT CAST(date_trunc('month', lent) AS DATE) AS month, count(*) AS loans,
       count(*) FILTER (WHERE extensions > 0) AS extended_loans,
       CAST(sum(coalesce(device_money, 0)) AS DECIMAL(28,2)) AS amount, count(overdue_days) AS known_loans,
       count(*) FILTER (WHERE overdue_days > 6) AS bad_loans,
       count(*) FILTER (WHERE overdue_days > 12) AS severe_loans,
       CASE WHEN count(overdue_days) > 0
            THEN count(*) FILTER (WHERE overdue_days > 6) / count(overdue_days) END AS bad_rate
FROM lasts GROUP BY 1"""

BORROWER_LABEL_WINDOW_SQL = f"""WITH {_LOANS_CTE},
before AS (
  SELECT * FROM of_loans WHERE created_date < DATE '{OBSERVED}' AND user_id IS NOT NULL
),
seen AS (
  SELECT *, least(coalesce(repaid_date, DATE '{OBSERVED}'), DATE '{OBSERVED}') - due_date AS late FROM before
  QUALIFY row_number() OVER (PARTITION BY user_id, loan ORDER BY created_date DESC, row_seq DESC) = 1
),
features AS (
  SELECT user_id, count(*) AS loans, count(*) FILTER (WHERE repaid_date < DATE '{OBSERVED}') AS repaid_loans,
         CAST(sum(coalesce(device_money, 0)) AS DECIMAL(28,2)) AS total_amount, max(device_money) AS max_amount,
         count(*) FILTER (WHERE late > 0) AS late_loans, count(*) FILTER (WHERE late > 6) AS over_6_days_loans
  FROM seen GROUP BY user_id
),
dates AS (
  SELECT user_id, min(created_date) AS first_order_date,
         CAST(max(created_date) - min(created_date) AS INTEGER) AS lifetime_days
  FROM before GROUP BY user_id
),
later AS (
  SELECT *, min(created_date) OVER (PARTITION BY user_id, loan) AS lent FROM of_loans
  QUALIFY row_number() OVER (PARTITION BY user_id, loan ORDER BY created_date DESC, row_seq DESC) = 1
),
target AS (
  SELECT user_id, count(*) AS target_loans, max(overdue_days) AS worst_days FROM later
  WHERE lent >= DATE '{OBSERVED}' AND lent < DATE '{LABELLED_UNTIL}' GROUP BY user_id
)
SELECT f.*, d.first_order_date, d.lifetime_days, coalesce(t.target_loans, 0) AS target_loans, t.worst_days,
       CASE WHEN worst_days > 12 THEN 'severe' WHEN worst_days > 6 THEN 'bad'
            WHEN worst_days IS NOT NULL THEN 'good' END AS label
FROM features f JOIN dates d USING (user_id) LEFT JOIN target t USING (user_id)"""

_OUTCOMES_SQL = f"""SELECT user_id, bad_orders > 0 AS is_bad FROM ({PL.GOOD_BAD_ORDERS_SQL})
  WHERE good_orders > 0 OR bad_orders > 0"""

RISK_RANK_DEFAULT_RATES_SQL = f"""WITH outcomes AS ({_OUTCOMES_SQL}),
risk AS (
  SELECT user_id, provider, rank FROM ({PB.BORROWER_RISK_SQL})
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY create_time, provider, rank) = 1
)
SELECT provider, rank, count(*) AS borrowers, count(*) FILTER (WHERE is_bad) AS bad_borrowers,
       count(*) FILTER (WHERE is_bad) / count(*) AS bad_rate
FROM outcomes LEFT JOIN risk USING (user_id) GROUP BY provider, rank"""


LOAN_FEATURES_AT_LENDING_SQL = f"""WITH {PL.LABELLED_CTE},
of_loans AS (SELECT *, coalesce(leng_order_no, order_no) AS loan FROM labelled_all),
lent AS (
  SELECT user_id, loan AS loan_no, min(created_date) AS lent_date,
         first(device_money ORDER BY created_date, row_seq) AS amount,
         first(overdue_days ORDER BY created_date DESC, row_seq DESC) AS overdue_days
  FROM of_loans GROUP BY user_id, loan
),
days AS (SELECT DISTINCT user_id, lent_date FROM lent),
seen AS (
  SELECT d.user_id, d.lent_date, o.repaid_date, o.device_money,
         least(coalesce(o.repaid_date, d.lent_date), d.lent_date) - o.due_date AS late
  FROM days d JOIN of_loans o ON o.user_id = d.user_id AND o.created_date < d.lent_date
  QUALIFY row_number() OVER (PARTITION BY d.user_id, d.lent_date, o.loan ORDER BY created_date DESC, row_seq DESC) = 1
),
history AS (
  SELECT user_id, lent_date, count(*) AS loans, count(*) FILTER (WHERE repaid_date < lent_date) AS repaid_loans,
         sum(coalesce(device_money, 0)) AS total_amount, count(*) FILTER (WHERE late > 0) AS late_loans,
         count(*) FILTER (WHERE late > 6) AS over_6_days_loans
  FROM seen GROUP BY user_id, lent_date
),
risk AS (
  SELECT d.user_id, d.lent_date, r.provider, r.score, r.rank
  FROM days d JOIN ({PB.BORROWER_RISK_SQL}) r ON r.user_id = d.user_id AND r.create_time < d.lent_date + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY d.user_id, d.lent_date
                             ORDER BY create_time DESC, provider, rank, score DESC NULLS LAST) = 1
),
held AS (
  SELECT d.user_id, d.lent_date, count(DISTINCT i.package_id) AS apps,
         count(DISTINCT i.package_id) FILTER (WHERE f.is_loan) AS loan_apps,
         count(DISTINCT i.package_id) FILTER (WHERE f.is_gambling) AS casino_apps
  FROM days d
  JOIN app_installs i ON i.user_id = d.user_id AND CAST(i.create_time AS DATE) < d.lent_date
       AND CAST(i.create_time AS DATE) > DATE '{CLOCK_RESET}'
  JOIN ({PI.FLAG_RISKY_APPS_SQL}) f ON f.app_id = i.package_id
  GROUP BY d.user_id, d.lent_date
)
SELECT user_id, loan_no, lent_date, amount, coalesce(loans, 0) AS loans, coalesce(repaid_loans, 0) AS repaid_loans,
       coalesce(total_amount, 0) AS total_amount, coalesce(late_loans, 0) AS late_loans,
       coalesce(over_6_days_loans, 0) AS over_6_days_loans, provider AS risk_provider, score AS risk_score,
       rank AS risk_rank, coalesce(apps, 0) AS apps, coalesce(loan_apps, 0) AS loan_apps,
       coalesce(casino_apps, 0) AS casino_apps, overdue_days,
       CASE WHEN overdue_days > 12 THEN 'severe' WHEN overdue_days > 6 THEN 'bad'
            WHEN overdue_days IS NOT NULL THEN 'good' END AS label
FROM lent LEFT JOIN history USING (user_id, lent_date) LEFT JOIN risk USING (user_id, lent_date)
LEFT JOIN held USING (user_id, lent_date)"""

"""Loan-book jobs: repayment over time and money outstanding by day.

The ``*_SQL`` constants state each result in DuckDB SQL over the raw tables; the
tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlens.operators import portfolio as P
from lendlens.operators.drift import monthly_drift as drift_by_month
from lendlens.operators.drift import values_by_month
from lendlens.plans import loans as PL
from lendlens.sources.tables import read_table


def repayment_curve(spark: SparkSession, tables_dir: str, as_of: str = PL.AS_OF) -> DataFrame:
    """Share of loans repaid by each day around the due date, per month of lending."""
    return P.repayment_curve(PL.clean_orders(spark, tables_dir), as_of)


def loan_book_by_day(spark: SparkSession, tables_dir: str, as_of: str = PL.AS_OF) -> DataFrame:
    """Money outstanding on every calendar day, and how much of it was late."""
    return P.loan_book_by_day(PL.clean_orders(spark, tables_dir), as_of)


def monthly_drift(spark: SparkSession, tables_dir: str, as_of: str = PL.AS_OF) -> DataFrame:
    """How loan amounts, lateness and risk scores move from month to month."""
    orders = values_by_month(PL.labelled_orders(spark, tables_dir, as_of), ["device_money", "overdue_days"], "created_date")
    scores = values_by_month(read_table(spark, tables_dir, "risk_scores"), ["score"], "create_time")
    return drift_by_month(orders.unionByName(scores))


# ---------------------------------------------------------------- reference SQL (DuckDB)

REPAYMENT_CURVE_SQL = f"""WITH {PL.LABELLED_CTE},
lasts AS (
  SELECT *, min(created_date) OVER (PARTITION BY user_id, coalesce(leng_order_no, order_no)) AS lent FROM labelled_all
  QUALIFY row_number() OVER (PARTITION BY user_id, coalesce(leng_order_no, order_no)
                             ORDER BY created_date DESC, row_seq DESC) = 1
),
ends AS (
  SELECT CAST(date_trunc('month', lent) AS DATE) AS month, status = 10 AS is_repaid,
         CAST(CASE WHEN status = 10 THEN repaid_date ELSE DATE '{PL.AS_OF}' END - due_date AS INTEGER) AS day
  FROM lasts WHERE status IN (11, 12) OR (status = 10 AND repaid_date IS NOT NULL)
),
events AS (
  SELECT month, day, count(*) AS repaid,
         (SELECT count(*) FROM ends later WHERE later.month = ends.month AND later.day >= ends.day) AS at_risk
  FROM ends WHERE is_repaid GROUP BY month, day
)
SELECT month, day AS days_after_due, repaid, at_risk,
       1 - (SELECT product(1 - e.repaid / e.at_risk) FROM events e
            WHERE e.month = events.month AND e.day <= events.day) AS repaid_share
FROM events"""

LOAN_BOOK_BY_DAY_SQL = f"""WITH {PL.ORDERS_CTE},
kept AS (
  SELECT created_date, due_date, coalesce(device_money, 0) AS money,
         CASE WHEN status = 10 THEN repaid_date - 1 ELSE DATE '{PL.AS_OF}' END AS last_day
  FROM uniq WHERE status IN (11, 12) OR (status = 10 AND repaid_date IS NOT NULL)
),
days AS (
  SELECT CAST(d AS DATE) AS day
  FROM (SELECT unnest(generate_series((SELECT min(created_date) FROM kept), DATE '{PL.AS_OF}', INTERVAL 1 DAY)) AS d)
),
book AS (
  SELECT day, count(money) AS open_orders, coalesce(sum(money), 0) AS open_amount,
         count(money) FILTER (WHERE day > due_date) AS overdue_orders,
         coalesce(sum(money) FILTER (WHERE day > due_date), 0) AS overdue_amount,
         coalesce(sum(money) FILTER (WHERE day - due_date > 6), 0) AS bad_amount,
         coalesce(sum(money) FILTER (WHERE day - due_date > 12), 0) AS severe_amount
  FROM days LEFT JOIN kept ON day BETWEEN created_date AND last_day GROUP BY day
)
SELECT *, CASE WHEN open_amount > 0 THEN bad_amount / open_amount END AS bad_share FROM book"""

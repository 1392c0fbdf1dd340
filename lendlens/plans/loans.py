"""Loan-order jobs: from the raw order table to one feature row per borrower.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. The shared
preparation is: read with the declared schema, drop test accounts, reduce
re-exported copies of an order to the smallest ``row_seq``.

The ``*_SQL`` constants state each result in DuckDB SQL over the raw tables
(views named after the tables); the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.operators import loans as L
from lendlens.sources.tables import publish_table, read_table

AS_OF = "2023-04-10"
COHORT_FIRST_BEFORE = "2023-03-01"
COHORT_ORDERS_BEFORE = "2023-04-01"


def raw_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders without test accounts, copies kept."""
    return read_table(spark, tables_dir, "loan_orders").transform(L.exclude_accounts)


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders without test accounts, one row per order number."""
    return raw_orders(spark, tables_dir).transform(L.unique_orders)


def chain_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.roots_of_raw(raw_orders(spark, tables_dir))


# What the chain collapse itself reads from an order row.
COLLAPSE_COLUMNS = ("row_seq", "order_no", "leng_order_no", "is_passive_leng", "is_leng")


def collapsed_orders(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Orders with extension chains collapsed to their final link.

    ``columns`` narrows the rows to what the caller reads (plus what the
    collapse needs) before the per-order de-duplication, so the scan and its
    shuffle carry only those columns. ``row_seq`` is unique, so the narrow
    de-duplication keeps the same rows as the full one.
    """
    raw = raw_orders(spark, tables_dir)
    if columns is not None:
        keep = {*COLLAPSE_COLUMNS, *columns}
        raw = raw.select(*[c for c in raw.columns if c in keep])
    return L.collapse_extensions(raw.transform(L.unique_orders), chain_roots(spark, tables_dir))


def labelled_orders(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return collapsed_orders(spark, tables_dir).transform(L.label_orders, as_of)


def labelled_orders_as_coded(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return (L.collapse_extensions_as_coded(clean_orders(spark, tables_dir), chain_roots(spark, tables_dir))
            .transform(L.label_orders, as_of))


LABEL_COLUMNS = L.ORDER_COLUMNS + ("overdue_days", "is_overdue", "over_6_days", "over_12_days")


# ---------------------------------------------------------------- jobs

def exclude_test_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order table without the test accounts; null users and repeated rows stay."""
    return raw_orders(spark, tables_dir)


def order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: latest order date, exact borrower count, rows, distinct orders."""
    return raw_orders(spark, tables_dir).transform(L.order_summary)


def extension_chain_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order of an extension chain with its role and the chain's root."""
    return L.extension_chain_members(clean_orders(spark, tables_dir), chain_roots(spark, tables_dir))


def collapse_extensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with each extension chain replaced by its final link."""
    return collapsed_orders(spark, tables_dir)


def collapse_extensions_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The double-counting collapse: roots dropped, final links appended a second time."""
    return L.collapse_extensions_as_coded(clean_orders(spark, tables_dir), chain_roots(spark, tables_dir))


def overdue_days(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Lateness and late flags of every order, chains not collapsed."""
    return (clean_orders(spark, tables_dir).transform(L.label_orders, as_of)
            .select("order_no", "user_id", "status", "overdue_days", "is_overdue", "over_6_days",
                    "over_12_days"))


def loan_orders_labelled(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                         out_path: str | None = None) -> DataFrame:
    """Collapsed orders with lateness labels, published as the labelled order table."""
    labelled = labelled_orders(spark, tables_dir, as_of).select(*LABEL_COLUMNS)
    return publish_table(spark, labelled, "loan_orders_labelled", out_path)


def user_order_counts(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return labelled_orders(spark, tables_dir, as_of).transform(L.user_order_counts)


def user_money_totals(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return labelled_orders(spark, tables_dir, as_of).transform(L.user_money_totals)


def user_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collapsed_orders(spark, tables_dir).transform(L.user_lifetime)


def borrower_features(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                      out_path: str | None = None) -> DataFrame:
    """The flagship job: one feature row per borrower, published as a table."""
    features = labelled_orders(spark, tables_dir, as_of).transform(L.borrower_features)
    return publish_table(spark, features, "borrower_features", out_path)


def borrower_features_as_coded(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Borrower features over the double-counting collapse, where final links count twice."""
    return labelled_orders_as_coded(spark, tables_dir, as_of).transform(L.borrower_features)


def good_bad_orders(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return labelled_orders(spark, tables_dir, as_of).transform(L.good_bad_orders)


def borrower_label(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The good/bad credit target per borrower, over the same labelled orders as the features."""
    return labelled_orders(spark, tables_dir, as_of).transform(L.borrower_label)


def borrower_cohort(spark: SparkSession, tables_dir: str, first_before: str = COHORT_FIRST_BEFORE,
                    orders_before: str = COHORT_ORDERS_BEFORE) -> DataFrame:
    narrow = collapsed_orders(spark, tables_dir, ("user_id", "created_date", "device_money", "status"))
    return narrow.transform(L.borrower_cohort, first_before, orders_before)


# ---------------------------------------------------------------- reference SQL (DuckDB)

ORDERS_CTE = """
orders AS (
  SELECT * FROM loan_orders
  WHERE user_id IS NULL OR user_id NOT IN (330696, 196761, 196519)
),
uniq AS (
  SELECT * FROM orders QUALIFY row_number() OVER (PARTITION BY order_no ORDER BY row_seq) = 1
),
roots AS (
  SELECT DISTINCT order_no AS root FROM uniq WHERE is_passive_leng = 1 AND leng_order_no IS NULL
),
marked AS (
  SELECT u.*,
         coalesce(u.order_no IN (SELECT root FROM roots), false) AS is_root,
         coalesce(u.leng_order_no IN (SELECT root FROM roots), false) AS links_root,
         (u.leng_order_no IS NOT NULL AND u.is_passive_leng = 0 AND u.is_leng = 1) AS is_final
  FROM uniq u
),
collapsed AS (
  SELECT row_seq, user_id, order_no, leng_order_no, is_passive_leng, is_leng, status, device_money,
         created_date, due_date, repaid_date
  FROM marked WHERE NOT (is_root OR links_root) OR is_final
),
as_coded AS (
  SELECT row_seq, user_id, order_no, leng_order_no, is_passive_leng, is_leng, status, device_money,
         created_date, due_date, repaid_date, 1 AS copy
  FROM marked WHERE NOT is_root
  UNION ALL
  SELECT row_seq, user_id, order_no, leng_order_no, is_passive_leng, is_leng, status, device_money,
         created_date, due_date, repaid_date, 2 AS copy
  FROM marked WHERE links_root AND is_final
)"""


def _labelled_cte(source: str, name: str) -> str:
    return f"""
{name}_days AS (
  SELECT *, CAST(CASE WHEN status = 12 THEN DATE '{AS_OF}' - due_date
                      WHEN status = 10 THEN repaid_date - due_date END AS INTEGER) AS overdue_days
  FROM {source}
),
{name} AS (
  SELECT *, CAST(overdue_days > 0 AS INTEGER) AS is_overdue,
         CAST(overdue_days > 6 AND overdue_days < 12 AS INTEGER) AS over_6_days,
         CAST(overdue_days > 12 AS INTEGER) AS over_12_days
  FROM {name}_days
)"""


LABELLED_CTE = ORDERS_CTE + "," + _labelled_cte("collapsed", "labelled") + "," \
    + _labelled_cte("as_coded", "labelled_as_coded") + "," + _labelled_cte("uniq", "labelled_all")

_BAND = """CASE WHEN max(device_money) <= 5000 THEN '5000以內'
            WHEN max(device_money) <= 10000 THEN '5000-10000'
            WHEN max(device_money) <= 15000 THEN '10000-15000'
            WHEN max(device_money) <= 20000 THEN '15000-20000'
            WHEN max(device_money) <= 25000 THEN '20000-25000'
            WHEN max(device_money) IS NOT NULL THEN '25000以上' END"""

_COUNTS = f"""count(order_no) AS order_count, max(device_money) AS max_amount,
       {_BAND} AS max_amount_band,
       count(*) FILTER (WHERE status = 10) AS repaid_orders,
       count(*) FILTER (WHERE status = 12) AS open_overdue_orders,
       count(*) FILTER (WHERE is_overdue = 1) AS ever_overdue_orders,
       count(*) FILTER (WHERE is_overdue = 0) AS never_overdue_orders,
       count(*) FILTER (WHERE over_6_days = 1) AS over_6_days_orders,
       count(*) FILTER (WHERE over_12_days = 1) AS over_12_days_orders"""

_MONEY = """CAST(sum(coalesce(device_money, 0)) AS DECIMAL(28,2)) AS total_amount,
       CAST(sum(coalesce(device_money, 0)) AS DOUBLE) / count(order_no) AS avg_amount,
       CAST(sum(coalesce(device_money, 0)) FILTER (WHERE status = 10) AS DECIMAL(28,2)) AS repaid_amount,
       CAST(sum(coalesce(device_money, 0)) FILTER (WHERE status = 12) AS DECIMAL(28,2)) AS open_overdue_amount,
       CAST(sum(coalesce(device_money, 0)) FILTER (WHERE is_overdue = 1) AS DECIMAL(28,2)) AS ever_overdue_amount,
       CAST(sum(coalesce(device_money, 0)) FILTER (WHERE is_overdue = 0) AS DECIMAL(28,2)) AS never_overdue_amount"""


def _lifetime_cte(source: str) -> str:
    return f"""
firsts AS (
  SELECT user_id, created_date AS first_order_date, device_money AS first_order_amount FROM {source}
  WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_date, row_seq) = 1
),
lasts AS (
  SELECT user_id, created_date AS last_order_date, device_money AS last_order_amount FROM {source}
  WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_date DESC, row_seq DESC) = 1
),
lifetime AS (
  SELECT f.user_id, first_order_date, first_order_amount, last_order_date, last_order_amount,
         CAST(last_order_date - first_order_date AS INTEGER) AS lifetime_days
  FROM firsts f JOIN lasts l USING (user_id)
)"""


def _features_sql(source: str) -> str:
    return f"""WITH {LABELLED_CTE}, {_lifetime_cte(source)},
agg AS (
  SELECT user_id, {_COUNTS}, {_MONEY}
  FROM {source} WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT a.user_id, order_count, max_amount, max_amount_band, repaid_orders, open_overdue_orders,
       ever_overdue_orders, never_overdue_orders, over_6_days_orders, over_12_days_orders,
       total_amount, avg_amount, repaid_amount, open_overdue_amount, ever_overdue_amount,
       never_overdue_amount, first_order_date, first_order_amount, last_order_date,
       last_order_amount, lifetime_days
FROM agg a JOIN lifetime USING (user_id)"""


EXCLUDE_TEST_ACCOUNTS_SQL = """SELECT * FROM loan_orders
WHERE user_id IS NULL OR user_id NOT IN (330696, 196761, 196519)"""

ORDER_SUMMARY_SQL = f"""WITH {ORDERS_CTE}
SELECT max(created_date) AS latest_order_date, count(DISTINCT user_id) AS borrowers,
       count(*) AS order_rows, count(DISTINCT order_no) AS distinct_orders
FROM orders"""

EXTENSION_CHAIN_MEMBERS_SQL = f"""WITH {ORDERS_CTE}
SELECT order_no, user_id,
       CASE WHEN is_root THEN order_no ELSE leng_order_no END AS root_order_no,
       CASE WHEN is_root THEN 'root' WHEN is_final THEN 'final' ELSE 'middle' END AS role
FROM marked WHERE is_root OR links_root"""

COLLAPSE_EXTENSIONS_SQL = f"WITH {ORDERS_CTE}\nSELECT * FROM collapsed"

COLLAPSE_EXTENSIONS_AS_CODED_SQL = f"WITH {ORDERS_CTE}\nSELECT * FROM as_coded"

OVERDUE_DAYS_SQL = f"""WITH {LABELLED_CTE}
SELECT order_no, user_id, status, overdue_days, is_overdue, over_6_days, over_12_days
FROM labelled_all"""

LOAN_ORDERS_LABELLED_SQL = f"""WITH {LABELLED_CTE}
SELECT row_seq, user_id, order_no, leng_order_no, is_passive_leng, is_leng, status, device_money,
       created_date, due_date, repaid_date, overdue_days, is_overdue, over_6_days, over_12_days
FROM labelled"""

USER_ORDER_COUNTS_SQL = f"""WITH {LABELLED_CTE}
SELECT user_id, {_COUNTS}
FROM labelled WHERE user_id IS NOT NULL GROUP BY user_id"""

USER_MONEY_TOTALS_SQL = f"""WITH {LABELLED_CTE}
SELECT user_id, {_MONEY}
FROM labelled WHERE user_id IS NOT NULL GROUP BY user_id"""

USER_LIFETIME_SQL = f"""WITH {ORDERS_CTE}, {_lifetime_cte('collapsed')}
SELECT * FROM lifetime"""

BORROWER_FEATURES_SQL = _features_sql("labelled")

BORROWER_FEATURES_AS_CODED_SQL = _features_sql("labelled_as_coded")

GOOD_BAD_ORDERS_SQL = f"""WITH {LABELLED_CTE}
SELECT user_id,
       count(*) FILTER (WHERE overdue_days <= 6) AS good_orders,
       CAST(coalesce(sum(coalesce(device_money, 0)) FILTER (WHERE overdue_days <= 6), 0) AS DECIMAL(28,2)) AS good_amount,
       count(*) FILTER (WHERE overdue_days > 6) AS bad_orders,
       CAST(coalesce(sum(coalesce(device_money, 0)) FILTER (WHERE overdue_days > 6), 0) AS DECIMAL(28,2)) AS bad_amount,
       count(*) FILTER (WHERE overdue_days > 12) AS severe_orders,
       CAST(coalesce(sum(coalesce(device_money, 0)) FILTER (WHERE overdue_days > 12), 0) AS DECIMAL(28,2)) AS severe_amount
FROM labelled WHERE user_id IS NOT NULL GROUP BY user_id"""

BORROWER_LABEL_SQL = f"""WITH {LABELLED_CTE}
SELECT user_id, count(*) AS orders, count(overdue_days) AS orders_with_lateness,
       max(overdue_days) AS worst_overdue_days,
       CASE WHEN max(overdue_days) > 12 THEN 'severe' WHEN max(overdue_days) > 6 THEN 'bad'
            WHEN max(overdue_days) IS NOT NULL THEN 'good' END AS label,
       CASE WHEN max(overdue_days) IS NOT NULL THEN CAST(max(overdue_days) > 6 AS INTEGER) END AS is_bad
FROM labelled WHERE user_id IS NOT NULL GROUP BY user_id"""

BORROWER_COHORT_SQL = f"""WITH {ORDERS_CTE},
firsts AS (
  SELECT user_id, min(created_date) AS first_order_date FROM collapsed
  WHERE user_id IS NOT NULL GROUP BY user_id
  HAVING min(created_date) < DATE '{COHORT_FIRST_BEFORE}'
)
SELECT c.user_id, order_no, created_date, device_money, status, first_order_date
FROM collapsed c JOIN firsts f ON c.user_id = f.user_id
WHERE created_date < DATE '{COHORT_ORDERS_BEFORE}'"""

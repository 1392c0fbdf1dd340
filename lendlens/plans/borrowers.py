"""Borrower risk and identity jobs, and the wide borrower profile.

Borrowers are the distinct users with orders once the test accounts are
dropped. The ``*_SQL`` constants state each result in DuckDB SQL over the raw
tables; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.operators import borrowers as B
from lendlens.operators import loans as L
from lendlens.operators.metrics import count_report
from lendlens.plans import loans as PL
from lendlens.session import run_folder
from lendlens.sources.tables import publish_table, read_table, stage_table, write_table

AS_OF = PL.AS_OF


def borrower_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PL.raw_orders(spark, tables_dir).transform(L.borrowers)


def _risk(spark, tables_dir):
    return read_table(spark, tables_dir, "risk_scores")


def _patch(spark, tables_dir):
    return read_table(spark, tables_dir, "risk_patch")


def _certs(spark, tables_dir):
    return read_table(spark, tables_dir, "certifications")


def borrower_risk(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Borrowers' risk rows with missing ranks replaced by the patch; published as a table."""
    risk = B.borrower_risk(_risk(spark, tables_dir), _patch(spark, tables_dir), borrower_ids(spark, tables_dir))
    return publish_table(spark, risk, "borrower_risk", out_path)


def patch_risk_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.patch_risk_rank(_risk(spark, tables_dir), _patch(spark, tables_dir))


def missing_rank_ids(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Borrowers with a missing risk rank; their ids are also written as comma-joined text."""
    ids = stage_table(spark, B.missing_rank_users(_risk(spark, tables_dir), borrower_ids(spark, tables_dir)),
                      "missing_rank_ids")
    export_id_text(spark, ids, out_path or run_folder(spark, "exports", "missing_rank_ids"))
    return ids


def export_id_text(spark: SparkSession, ids: DataFrame, out_path: str) -> str:
    """Write the ids as comma-joined ascending text lines for a database look-up.

    The lines are written by the tasks that build them (one part file each), so
    no single task writes the whole list.
    """
    write_table(B.id_lines(ids), out_path, fmt="text")
    return out_path


def score_nulls_by_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.score_nulls_by_provider(_risk(spark, tables_dir))


def parse_birthdays(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Publish the parsed identity table and return the quarantined rows."""
    certs = _certs(spark, tables_dir)
    publish_table(spark, B.parsed_certifications(certs), "certifications_parsed", out_path)
    return B.birthday_quarantine(certs)


def user_age(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return B.user_age(_certs(spark, tables_dir), borrower_ids(spark, tables_dir), as_of)


def borrower_profile(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                     out_path: str | None = None) -> DataFrame:
    """One wide row per borrower; published as the profile table."""
    features = PL.labelled_orders(spark, tables_dir, as_of).transform(L.borrower_features)
    borrowers = borrower_ids(spark, tables_dir)
    risk = B.borrower_risk(_risk(spark, tables_dir), _patch(spark, tables_dir), borrowers)
    ages = B.user_age(_certs(spark, tables_dir), borrowers, as_of)
    return publish_table(spark, B.borrower_profile(features, risk, ages), "borrower_profile", out_path)


def rank_patch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of counts that check the rank patch."""
    borrowers = borrower_ids(spark, tables_dir)
    risk, patch = _risk(spark, tables_dir), _patch(spark, tables_dir)
    null_rank = B.missing_rank_users(risk, borrowers)
    patched = B.borrower_risk(risk, patch, borrowers)
    repeated = patched.groupBy("user_id").count().filter(F.col("count") >= 2)
    return count_report({
        "borrowers": borrowers,
        "null_rank_borrowers": null_rank,
        "patch_rows": patch,
        "patch_non_borrowers": patch.join(borrowers, "user_id", "left_anti"),
        "unpatched_borrowers": null_rank.join(patch.select("user_id"), "user_id", "left_anti"),
        "repeated_users": repeated,
        "null_ranks_after": patched.filter(F.col("rank").isNull()),
    })


# ---------------------------------------------------------------- reference SQL (DuckDB)

BORROWERS_CTE = """
borrowers AS (
  SELECT DISTINCT user_id FROM loan_orders
  WHERE user_id IS NOT NULL AND user_id NOT IN (330696, 196761, 196519)
)"""

_BIRTHDAY_PARSE = r"""CASE
  WHEN regexp_matches(t, '^(\d{4})-(\d{2})-(\d{2})$') OR regexp_matches(t, '^(\d{4})/(\d{1,2})/(\d{1,2})$')
  THEN try_strptime(regexp_extract(t, '^(\d{4})', 1) || '-'
                    || lpad(regexp_extract(t, '^\d{4}[-/](\d{1,2})', 1), 2, '0') || '-'
                    || lpad(regexp_extract(t, '(\d{1,2})$', 1), 2, '0'), '%Y-%m-%d') END"""

CERTS_CTE = f"""
certs_t AS (
  SELECT *, regexp_replace(birthday, '^\\s+|\\s+$', '', 'g') AS t FROM certifications
),
certs_p AS (
  SELECT user_id, birthday, gender, CAST({_BIRTHDAY_PARSE} AS DATE) AS bday FROM certs_t
),
certs_ok AS (
  SELECT user_id, bday AS birthday, gender FROM certs_p WHERE bday IS NOT NULL AND year(bday) >= 1
)"""

PATCHED_BODY = """SELECT user_id, provider, score, status, rank, create_time FROM risk_scores
WHERE rank IS NOT NULL AND user_id IN (SELECT user_id FROM borrowers)
UNION ALL
SELECT user_id, provider, score, status, rank, create_time FROM risk_patch"""

BORROWER_RISK_SQL = f"""WITH {BORROWERS_CTE}
{PATCHED_BODY}"""

PATCH_RISK_RANK_SQL = """SELECT user_id, provider, score, status, rank, create_time FROM risk_scores
WHERE rank IS NOT NULL
UNION ALL
SELECT user_id, provider, score, status, rank, create_time FROM risk_patch"""

MISSING_RANK_IDS_SQL = f"""WITH {BORROWERS_CTE}
SELECT DISTINCT user_id FROM risk_scores
WHERE rank IS NULL AND user_id IN (SELECT user_id FROM borrowers)"""

SCORE_NULLS_BY_PROVIDER_SQL = """SELECT provider, count(*) AS rows,
       count(*) FILTER (WHERE score IS NULL) AS null_scores,
       count(*) FILTER (WHERE rank IS NULL) AS null_ranks
FROM risk_scores GROUP BY provider"""

PARSE_BIRTHDAYS_SQL = f"""WITH {CERTS_CTE}
SELECT user_id, birthday AS birthday_text,
       CASE WHEN birthday IS NULL THEN 'null' ELSE 'unparsed' END AS reason
FROM certs_p WHERE bday IS NULL OR year(bday) < 1"""

USER_AGE_SQL = f"""WITH {BORROWERS_CTE}, {CERTS_CTE}
SELECT user_id, birthday, gender,
       CAST(floor((DATE '{AS_OF}' - birthday) / 365.2425) AS INTEGER) AS age
FROM certs_ok WHERE user_id IN (SELECT user_id FROM borrowers)"""

RANK_PATCH_AUDIT_SQL = f"""WITH {BORROWERS_CTE},
null_rank AS (
  SELECT DISTINCT user_id FROM risk_scores
  WHERE rank IS NULL AND user_id IN (SELECT user_id FROM borrowers)
),
patched AS ({PATCHED_BODY})
SELECT (SELECT count(*) FROM borrowers) AS borrowers,
       (SELECT count(*) FROM null_rank) AS null_rank_borrowers,
       (SELECT count(*) FROM risk_patch) AS patch_rows,
       (SELECT count(*) FROM risk_patch WHERE user_id NOT IN (SELECT user_id FROM borrowers)
           OR user_id IS NULL) AS patch_non_borrowers,
       (SELECT count(*) FROM null_rank WHERE user_id NOT IN
           (SELECT user_id FROM risk_patch WHERE user_id IS NOT NULL)) AS unpatched_borrowers,
       (SELECT count(*) FROM (SELECT user_id FROM patched GROUP BY user_id HAVING count(*) >= 2))
           AS repeated_users,
       (SELECT count(*) FROM patched WHERE rank IS NULL) AS null_ranks_after"""

def _profile_sql() -> str:
    features = PL.BORROWER_FEATURES_SQL
    body = features.removeprefix("WITH ")
    head, select = body.split("\nSELECT a.user_id", 1)
    return f"""WITH {head},
features AS (SELECT a.user_id{select}),
{BORROWERS_CTE.strip()},
{CERTS_CTE.strip()},
patched AS ({PATCHED_BODY}),
risk1 AS (
  SELECT user_id, provider AS risk_provider, score AS risk_score, rank AS risk_rank FROM patched
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY create_time, provider, rank IS NULL,
                             rank NULLS FIRST, score NULLS FIRST, status NULLS FIRST) = 1
),
ages AS (
  SELECT user_id, birthday, CAST(floor((DATE '{AS_OF}' - birthday) / 365.2425) AS INTEGER) AS age,
         CASE WHEN g IN ('M', 'F') THEN g END AS gender
  FROM (SELECT *, CASE upper(regexp_replace(gender, '^\\s+|\\s+$', '', 'g'))
                    WHEN '男' THEN 'M' WHEN '女' THEN 'F'
                    ELSE upper(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')) END AS g
        FROM certs_ok WHERE user_id IN (SELECT user_id FROM borrowers))
),
age1 AS (
  SELECT * FROM ages
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY birthday, gender NULLS FIRST, age) = 1
)
SELECT f.user_id, order_count, total_amount, max_amount_band, ever_overdue_orders, lifetime_days,
       risk_provider, risk_score, risk_rank, a.birthday, a.age, a.gender
FROM features f LEFT JOIN risk1 r ON f.user_id = r.user_id LEFT JOIN age1 a ON f.user_id = a.user_id"""


BORROWER_PROFILE_SQL = _profile_sql()

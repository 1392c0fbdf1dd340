"""Data-quality jobs over the input tables.

The ``*_SQL`` constants state each result in DuckDB SQL over the raw tables;
the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlens.operators import quality as Q
from lendlens.sources.tables import INPUT_TABLES, SCHEMAS, read_table

# Keys the jobs assume unique: (check name, table, key columns).
UNIQUENESS_CHECKS = (
    ("loan_orders.order_no", "loan_orders", ("order_no",)),
    ("risk_scores.user_id", "risk_scores", ("user_id",)),
    ("risk_patch.user_id", "risk_patch", ("user_id",)),
    ("certifications.user_id", "certifications", ("user_id",)),
    ("app_installs.user_id+package_id", "app_installs", ("user_id", "package_id")),
)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count of every column of every input table."""
    return Q.null_profiles({name: read_table(spark, tables_dir, name) for name in INPUT_TABLES})


def key_uniqueness_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = None
    for check, table, keys in UNIQUENESS_CHECKS:
        part = Q.key_uniqueness(read_table(spark, tables_dir, table), list(keys), check)
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _null_profile_sql() -> str:
    parts = []
    for table in INPUT_TABLES:
        for field in SCHEMAS[table].fields:
            parts.append(f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS rows, "
                         f"count(*) FILTER (WHERE \"{field.name}\" IS NULL) AS nulls FROM {table}")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()

KEY_UNIQUENESS_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{check}' AS check_name, count(*) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(keys)} FROM {table})) AS distinct_keys, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(keys)} FROM {table})) AS surplus_rows "
    f"FROM {table}"
    for check, table, keys in UNIQUENESS_CHECKS)

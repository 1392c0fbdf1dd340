"""Install-log jobs: raw device log to one named, categorised row per user and app.

The ``*_SQL`` constants state each result in DuckDB SQL over the raw tables;
the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.operators import catalog as C
from lendlens.operators import installs as I
from lendlens.plans import catalog as PC
from lendlens.sources.tables import publish_table, read_table, stage_table


def deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.dedupe_installs(read_table(spark, tables_dir, "app_installs"))


def staged_installs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The de-duplicated log written once, for jobs that read it more than once."""
    return stage_table(spark, deduped(spark, tables_dir), "installs_deduped")


def catalog_per_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.catalog_row_per_app(PC.catalog(spark, tables_dir))


def apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-app table (canonical name, catalog columns, install facts)."""
    return I.app_table(deduped(spark, tables_dir), catalog_per_app(spark, tables_dir))


# ---------------------------------------------------------------- jobs

def dedupe_installs(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """First sighting of each app per user, published as the de-duplicated install table."""
    return publish_table(spark, deduped(spark, tables_dir), "installs_deduped", out_path)


def normalize_install_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_table(spark, tables_dir, "app_installs")
    return I.with_normalized_name(log).select("row_seq", "name_norm")


def fill_name_from_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.fill_name_from_catalog(deduped(spark, tables_dir), catalog_per_app(spark, tables_dir))


def fill_name_from_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.fill_name_from_peers(fill_name_from_catalog(spark, tables_dir))


def canonical_app_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apps(spark, tables_dir).select("app_id", "name")


def enrich_installs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.enrich_installs(deduped(spark, tables_dir), catalog_per_app(spark, tables_dir))


def clean_installs(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Named, categorised installs, published as the clean install table."""
    installs = staged_installs(spark, tables_dir)
    table = I.clean_installs(installs, I.app_table(installs, catalog_per_app(spark, tables_dir)))
    return publish_table(spark, table, "clean_installs", out_path)


def app_dimension(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """One row per installed app, published as the app dimension table."""
    return publish_table(spark, I.app_dimension(apps(spark, tables_dir)), "app_dimension", out_path)


def flag_risky_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.flag_risky_apps(I.app_dimension(apps(spark, tables_dir)))


def user_app_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    installs = staged_installs(spark, tables_dir)
    table = stage_table(spark, I.app_table(installs, catalog_per_app(spark, tables_dir)), "apps")
    return I.user_app_features(installs, I.flag_risky_apps(I.app_dimension(table)))


def name_repair_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and null names after each repair stage (raw, deduped, catalog_fill, peer_fill, final)."""
    raw = I.raw_installs(read_table(spark, tables_dir, "app_installs"))
    installs = staged_installs(spark, tables_dir)
    per_app = stage_table(spark, catalog_per_app(spark, tables_dir), "catalog_per_app")
    catalog_fill = I.fill_name_from_catalog(installs, per_app)
    stages = [
        ("raw", raw), ("deduped", installs), ("catalog_fill", catalog_fill),
        ("peer_fill", I.fill_name_from_peers(catalog_fill)),
        ("final", I.clean_installs(installs, I.app_table(installs, per_app))),
    ]
    parts = [df.agg(F.lit(stage).alias("stage"), F.count(F.lit(1)).alias("rows"),
                    F.count_if(F.col("name").isNull()).alias("null_names")) for stage, df in stages]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def category_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.category_coverage(apps(spark, tables_dir))


def nameless_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.nameless_apps(apps(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

INSTALLS_CTE = f"""{PC.UNION_CTE},
cat1 AS (
  SELECT * FROM catalog WHERE app_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY listing_seq) = 1
),
raw_i AS (
  SELECT row_seq, user_id, package_id AS app_id, name, create_time FROM app_installs
  WHERE user_id IS NULL OR user_id NOT IN (330696, 196761, 196519)
),
dedup AS (
  SELECT * FROM raw_i QUALIFY row_number() OVER (PARTITION BY user_id, app_id ORDER BY row_seq) = 1
),
norm AS (
  SELECT *, replace(upper(name), ' ', '') AS name_norm FROM dedup
),
cfill AS (
  SELECT n.row_seq, n.user_id, n.app_id, coalesce(n.name_norm, c.name) AS name,
         (n.name_norm IS NULL AND c.name IS NOT NULL) AS filled
  FROM norm n LEFT JOIN cat1 c ON n.app_id = c.app_id
),
peer AS (
  SELECT app_id, arg_min(name, row_seq) AS peer_name FROM cfill
  WHERE name IS NOT NULL AND NOT filled GROUP BY app_id
),
pfill AS (
  SELECT f.row_seq, f.user_id, f.app_id, coalesce(f.name, p.peer_name) AS name,
         CASE WHEN f.name IS NOT NULL AND NOT f.filled THEN 'device' WHEN f.filled THEN 'catalog'
              WHEN p.peer_name IS NOT NULL THEN 'peer' END AS source
  FROM cfill f LEFT JOIN peer p ON f.app_id = p.app_id
),
dev AS (
  SELECT app_id, arg_min(name_norm, row_seq) FILTER (WHERE name_norm IS NOT NULL) AS dev_name,
         min(row_seq) AS first_seq, count(*) AS install_rows
  FROM norm GROUP BY app_id
),
apps AS (
  SELECT d.app_id, coalesce(d.dev_name, c.name) AS name, c.category, c.score, c.installs, c.ratings,
         c.reviews, d.first_seq, d.install_rows, c.app_id IS NOT NULL AS listed
  FROM dev d LEFT JOIN cat1 c ON d.app_id = c.app_id
),
clean AS (
  SELECT n.row_seq, n.user_id, n.app_id, n.create_time, a.name, a.category, a.score, a.installs,
         a.ratings, a.reviews
  FROM dedup n LEFT JOIN apps a ON n.app_id = a.app_id
),
flags AS (
  SELECT app_id, name, category, coalesce(category = 'CASINO', false) AS is_gambling,
         ({' OR '.join(f"coalesce(contains(lower(app_id), '{k}'), false) OR coalesce(contains(lower(name), '{k}'), false)" for k in I.LOAN_KEYWORDS)}) AS is_loan
  FROM apps
)"""

DEDUPE_INSTALLS_SQL = f"WITH {INSTALLS_CTE}\nSELECT row_seq, user_id, app_id, name, create_time FROM dedup"

NORMALIZE_INSTALL_NAME_SQL = "SELECT row_seq, replace(upper(name), ' ', '') AS name_norm FROM app_installs"

FILL_NAME_FROM_CATALOG_SQL = f"WITH {INSTALLS_CTE}\nSELECT * FROM cfill"

FILL_NAME_FROM_PEERS_SQL = f"WITH {INSTALLS_CTE}\nSELECT * FROM pfill"

CANONICAL_APP_NAME_SQL = f"WITH {INSTALLS_CTE}\nSELECT app_id, name FROM apps"

ENRICH_INSTALLS_SQL = f"""WITH {INSTALLS_CTE}
SELECT n.row_seq, n.user_id, n.app_id, n.create_time, n.name, c.category, c.score, c.installs,
       c.ratings, c.reviews
FROM dedup n LEFT JOIN cat1 c ON n.app_id = c.app_id"""

CLEAN_INSTALLS_SQL = f"WITH {INSTALLS_CTE}\nSELECT * FROM clean"

APP_DIMENSION_SQL = f"""WITH {INSTALLS_CTE}
SELECT app_id, any_value(name) AS name, any_value(category) AS category, min(row_seq) AS first_seq
FROM clean GROUP BY app_id"""

FLAG_RISKY_APPS_SQL = f"WITH {INSTALLS_CTE}\nSELECT * FROM flags"

USER_APP_FEATURES_SQL = f"""WITH {INSTALLS_CTE}
SELECT c.user_id, count(*) AS apps, count(c.category) AS categorised_apps,
       count(*) FILTER (WHERE c.category = 'GAME') AS game_apps,
       count(*) FILTER (WHERE f.is_gambling) AS casino_apps,
       count(*) FILTER (WHERE f.is_loan) AS loan_apps
FROM clean c LEFT JOIN flags f ON c.app_id = f.app_id
WHERE c.user_id IS NOT NULL GROUP BY c.user_id"""

NAME_REPAIR_AUDIT_SQL = f"""WITH {INSTALLS_CTE}
SELECT 'raw' AS stage, count(*) AS rows, count(*) FILTER (WHERE name IS NULL) AS null_names FROM raw_i
UNION ALL SELECT 'deduped', count(*), count(*) FILTER (WHERE name IS NULL) FROM dedup
UNION ALL SELECT 'catalog_fill', count(*), count(*) FILTER (WHERE name IS NULL) FROM cfill
UNION ALL SELECT 'peer_fill', count(*), count(*) FILTER (WHERE name IS NULL) FROM pfill
UNION ALL SELECT 'final', count(*), count(*) FILTER (WHERE name IS NULL) FROM clean"""

CATEGORY_COVERAGE_SQL = f"""WITH {INSTALLS_CTE}
SELECT count(*) AS rows, count(*) FILTER (WHERE category IS NULL) AS uncategorised_rows,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE category IS NULL)) / count(*) END
           AS uncategorised_share,
       count(DISTINCT app_id) AS apps,
       count(DISTINCT app_id) FILTER (WHERE category IS NULL) AS uncategorised_apps
FROM clean"""

NAMELESS_APPS_SQL = f"""WITH {INSTALLS_CTE}
SELECT a.app_id, count(*) AS installs, any_value(a.listed) AS listed
FROM apps a JOIN clean c ON a.app_id = c.app_id
WHERE a.name IS NULL GROUP BY a.app_id"""

"""App-catalog jobs: both store crawls to one clean catalog, with diagnostics.

The ``*_SQL`` constants state each result in DuckDB SQL over the raw tables;
the tests compare the jobs with them. The SQL parses the dumps line by line,
an independent formulation of the record-wise parser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.operators import catalog as C
from lendlens.operators.metrics import count_report
from lendlens.sources import crawl as S
from lendlens.sources.tables import publish_table, read_table, stage_table


def crawl1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.parse_crawl_dumps(read_table(spark, tables_dir, "crawl_dumps"))


def crawl2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.ingest_store_listings(read_table(spark, tables_dir, "store_listings"))


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.union_crawls(crawl1(spark, tables_dir), crawl2(spark, tables_dir))


def resolved_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.resolve_category(listings(spark, tables_dir))


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean catalog, computed (not published)."""
    return C.build_catalog(resolved_listings(spark, tables_dir))


# ---------------------------------------------------------------- jobs

def crawl_text_ingest(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Parse the text dumps (non-.txt files skipped) and publish the listing table."""
    return publish_table(spark, crawl1(spark, tables_dir), "crawl_listings", out_path)


def store_listing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl2(spark, tables_dir)


def catalog_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings(spark, tables_dir)


def resolve_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolved_listings(spark, tables_dir)


def app_catalog(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Publish the clean catalog and return the reloaded copy."""
    return publish_table(spark, catalog(spark, tables_dir), "app_catalog", out_path)


def union_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of both crawls and of their union, and whether the union holds them all."""
    counts = count_report({"crawl1_rows": crawl1(spark, tables_dir), "crawl2_rows": crawl2(spark, tables_dir),
                           "union_rows": listings(spark, tables_dir)})
    return counts.withColumn("holds", F.col("union_rows") == F.col("crawl1_rows") + F.col("crawl2_rows"))


def multi_listed_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = C.multi_listed(listings(spark, tables_dir)).select("listing_seq", "app_id", "category", "crawl")
    return C.sorted_report(report, ["app_id", "listing_seq"])


def listings_per_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.sorted_report(C.listings_per_app(listings(spark, tables_dir)), [("listings", True), "app_id"])


def category_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category combinations of multi-listed apps before ('raw') and after ('resolved') the rules."""
    union = stage_table(spark, listings(spark, tables_dir), "catalog_union")
    raw = C.category_combinations(union, "raw")
    resolved = C.category_combinations(C.build_catalog(C.resolve_category(union)), "resolved")
    return raw.unionByName(resolved)


def category_combination_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = C.combination_counts(category_combinations(spark, tables_dir))
    return C.sorted_report(counts, ["stage", ("apps", True), "cross_category"])


def catalog_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.catalog_conflicts(catalog(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_WHOLE = r"'^[+-]?[0-9]+$'"
_DECIMAL = r"'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"


def _field_sql(key: str) -> str:
    prefix = f"{key} : "
    return (f"arg_min(substr(line, {len(prefix) + 1}), ln) FILTER (WHERE starts_with(line, '{prefix}'))"
            f" AS f_{key}")


CRAWL1_CTE = f"""
dump_files AS (
  SELECT file_name, string_split(content, chr(10)) AS lines FROM crawl_dumps
  WHERE lower(file_name) LIKE '%.txt'
),
dump_lines AS (
  SELECT file_name, regexp_replace(unnest(lines), '\\r$', '') AS line,
         generate_subscripts(lines, 1) AS ln
  FROM dump_files
),
dump_numbered AS (
  SELECT *, sum(CASE WHEN starts_with(line, 'title : ') THEN 1 ELSE 0 END)
              OVER (PARTITION BY file_name ORDER BY ln) AS position
  FROM dump_lines
),
dump_records AS (
  SELECT file_name, CAST(position AS INTEGER) AS position,
         {', '.join(_field_sql(k) for k in S.DUMP_FIELDS)}
  FROM dump_numbered WHERE position >= 1 GROUP BY file_name, position
),
crawl1 AS (
  SELECT file_name, position, f_title AS title, replace(f_appId, ' ', '') AS app_id,
         CASE WHEN regexp_matches(f_score, {_DECIMAL}) THEN TRY_CAST(f_score AS DOUBLE) END AS score,
         f_installs AS installs,
         CASE WHEN regexp_matches(f_ratings, {_WHOLE}) THEN TRY_CAST(f_ratings AS BIGINT) END AS ratings,
         CASE WHEN regexp_matches(f_reviews, {_WHOLE}) THEN TRY_CAST(f_reviews AS BIGINT) END AS reviews,
         replace(regexp_replace(file_name, '\\.[tT][xX][tT]$', ''), ' ', '') AS category
  FROM dump_records
)"""

CRAWL2_CTE = f"""
crawl2 AS (
  SELECT row_seq, replace(title, ' ', '') AS title, replace(appId, ' ', '') AS app_id,
         CASE WHEN regexp_matches(score, {_DECIMAL}) THEN TRY_CAST(score AS DOUBLE) END AS score,
         installs,
         CASE WHEN regexp_matches(ratings, {_WHOLE}) THEN TRY_CAST(ratings AS BIGINT) END AS ratings,
         CASE WHEN regexp_matches(reviews, {_WHOLE}) THEN TRY_CAST(reviews AS BIGINT) END AS reviews,
         genreId AS category
  FROM store_listings
)"""

_RULE_CASE = "CASE " + " ".join(
    f"WHEN contains(lower(category), '{k}') THEN {i}" for i, (k, _) in enumerate(C.CATEGORY_RULES, 1)) + " END"
_LABEL_CASE = "CASE rule " + " ".join(
    f"WHEN {i} THEN '{label}'" for i, (_, label) in enumerate(C.CATEGORY_RULES, 1)) + " END"

UNION_CTE = f"""{CRAWL1_CTE},
{CRAWL2_CTE.strip()},
stacked AS (
  SELECT 1 AS crawl, file_name, position, CAST(NULL AS BIGINT) AS row_seq, app_id, title, score,
         installs, ratings, reviews, category FROM crawl1
  UNION ALL
  SELECT 2, NULL, NULL, row_seq, app_id, title, score, installs, ratings, reviews, category FROM crawl2
),
union_all AS (
  SELECT crawl, row_number() OVER (ORDER BY crawl, file_name NULLS FIRST, position NULLS FIRST,
                                   row_seq NULLS FIRST) AS listing_seq,
         app_id, title, score, installs, ratings, reviews, category
  FROM stacked
),
app_rule AS (
  SELECT app_id, min({_RULE_CASE}) AS rule FROM union_all WHERE app_id IS NOT NULL GROUP BY app_id
),
resolved AS (
  SELECT u.crawl, u.listing_seq, u.app_id, u.title, u.score, u.installs, u.ratings, u.reviews,
         coalesce({_LABEL_CASE}, u.category) AS category
  FROM union_all u LEFT JOIN app_rule r ON u.app_id = r.app_id
),
catalog AS (
  SELECT listing_seq,
         replace(regexp_replace(upper(title), '[:\\-].*$', ''), ' ', '') AS name,
         app_id, score, installs, ratings, reviews, category
  FROM resolved
  QUALIFY row_number() OVER (PARTITION BY app_id, category ORDER BY listing_seq) = 1
)"""

CRAWL_TEXT_INGEST_SQL = f"WITH {CRAWL1_CTE}\nSELECT * FROM crawl1"

STORE_LISTING_INGEST_SQL = f"WITH {CRAWL2_CTE}\nSELECT * FROM crawl2"

CATALOG_UNION_SQL = f"WITH {UNION_CTE}\nSELECT * FROM union_all"

RESOLVE_CATEGORY_SQL = f"WITH {UNION_CTE}\nSELECT * FROM resolved"

APP_CATALOG_SQL = f"WITH {UNION_CTE}\nSELECT * FROM catalog"

UNION_RECONCILIATION_SQL = f"""WITH {UNION_CTE}
SELECT c1 AS crawl1_rows, c2 AS crawl2_rows, u AS union_rows, u = c1 + c2 AS holds FROM (
  SELECT (SELECT count(*) FROM crawl1) AS c1, (SELECT count(*) FROM crawl2) AS c2,
         (SELECT count(*) FROM union_all) AS u)"""

MULTI_LISTED_APPS_SQL = f"""WITH {UNION_CTE}
SELECT listing_seq, app_id, category, crawl FROM union_all
WHERE app_id IN (SELECT app_id FROM union_all WHERE app_id IS NOT NULL GROUP BY app_id HAVING count(*) >= 2)"""

LISTINGS_PER_APP_SQL = f"""WITH {UNION_CTE}
SELECT app_id, count(category) AS listings FROM union_all
WHERE app_id IS NOT NULL GROUP BY app_id HAVING count(*) >= 2"""

_COMBINATIONS = f"""WITH {UNION_CTE},
combos AS (
  SELECT 'raw' AS stage, app_id, string_agg(category, ',' ORDER BY listing_seq) AS cross_category
  FROM union_all WHERE app_id IS NOT NULL GROUP BY app_id HAVING count(*) >= 2
  UNION ALL
  SELECT 'resolved', app_id, string_agg(category, ',' ORDER BY listing_seq)
  FROM catalog WHERE app_id IS NOT NULL GROUP BY app_id HAVING count(*) >= 2
)"""

CATEGORY_COMBINATIONS_SQL = _COMBINATIONS + "\nSELECT * FROM combos"

CATEGORY_COMBINATION_COUNTS_SQL = _COMBINATIONS + """
SELECT stage, cross_category, count(*) AS apps FROM combos GROUP BY stage, cross_category"""

CATALOG_CONFLICTS_SQL = f"""WITH {UNION_CTE}
SELECT app_id, array_to_string(list_sort(list_distinct(list(category))), ',') AS categories,
       count(*) AS rows
FROM catalog WHERE app_id IS NOT NULL GROUP BY app_id HAVING count(*) >= 2"""

"""Similarity-matching jobs: uncategorised installed apps to their nearest categorised app.

Both measures start from the app dimension of the clean install log, staged
once so the matching stages read it from files. ``*_SQL`` constants state
the edit-distance results in DuckDB SQL (all pairs, as a reference); the
subsequence-ratio results are checked against a brute-force computation in
the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlens.operators import installs as I
from lendlens.operators import matching as M
from lendlens.plans import installs as PI
from lendlens.sources.tables import load_table, publish_table, stage_table


def dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_table(spark, I.app_dimension(PI.apps(spark, tables_dir)), "app_dimension")


def _best(spark, tables_dir, measure, dim=None):
    dim = dim if dim is not None else dimension(spark, tables_dir)
    return stage_table(spark, M.best_matches(dim, measure), f"{measure.name}_best_match")


# ---------------------------------------------------------------- jobs

def match_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.match_sides(I.app_dimension(PI.apps(spark, tables_dir)))


def levenshtein_best_match(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                           min_score: float | None = None) -> DataFrame:
    """Nearest candidate of every probe by edit-distance similarity; published as the match table.

    ``min_score`` (0-100) bounds the search by the blocking: probes whose best
    score is below it get '' and 0.
    """
    best = M.best_matches(dimension(spark, tables_dir), M.levenshtein_measure(), min_score)
    return publish_table(spark, best, "levenshtein_best_match", out_path)


def ratio_best_match(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                     min_score: float | None = None) -> DataFrame:
    """Nearest candidate of every probe by subsequence ratio; published as the match table.

    ``min_score`` (0-100) bounds the search as for ``levenshtein_best_match``.
    """
    best = M.best_matches(dimension(spark, tables_dir), M.ratio_measure(), min_score)
    return publish_table(spark, best, "ratio_best_match", out_path)


def levenshtein_accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.accepted_matches(dimension(spark, tables_dir), M.levenshtein_measure())


def ratio_accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.accepted_matches(dimension(spark, tables_dir), M.ratio_measure())


def _both_best(spark: SparkSession, tables_dir: str, lev_path: str | None, ratio_path: str | None):
    """Both best-match tables: read from their published folders when given, else computed (once each)."""
    dim = None
    if lev_path is None or ratio_path is None:
        dim = dimension(spark, tables_dir)
    lev = load_table(spark, lev_path) if lev_path else _best(spark, tables_dir, M.levenshtein_measure(), dim)
    ratio = load_table(spark, ratio_path) if ratio_path else _best(spark, tables_dir, M.ratio_measure(), dim)
    return lev, ratio


# The three match reports below take the folders that levenshtein_best_match and
# ratio_best_match published (``out_path``), so a schedule computes the costly
# matching once and every report reads its result; without them they compute it.

def similarity_histogram(spark: SparkSession, tables_dir: str, lev_path: str | None = None,
                         ratio_path: str | None = None) -> DataFrame:
    return M.similarity_histogram(*_both_best(spark, tables_dir, lev_path, ratio_path))


def matcher_comparison(spark: SparkSession, tables_dir: str, lev_path: str | None = None,
                       ratio_path: str | None = None) -> DataFrame:
    lev, ratio = _both_best(spark, tables_dir, lev_path, ratio_path)
    return M.matcher_comparison(lev, ratio, M.levenshtein_measure(), M.ratio_measure())


def top_matches(spark: SparkSession, tables_dir: str, lev_path: str | None = None,
                ratio_path: str | None = None) -> DataFrame:
    return M.top_matches(*_both_best(spark, tables_dir, lev_path, ratio_path))


def propagate_category(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Categories inferred from accepted ratio matches; published as the app category table."""
    dim = dimension(spark, tables_dir)
    table = M.propagate_category(dim, M.accepted_matches(dim, M.ratio_measure()))
    return publish_table(spark, table, "app_category", out_path)


def app_category_coverage_after_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Install rows and apps still without a category once accepted ratio matches lend theirs.

    Measures what the matching adds over the exact catalog join: the same
    coverage figures before and after ``propagate_category``.
    """
    apps = stage_table(spark, PI.apps(spark, tables_dir), "apps")
    accepted = M.accepted_matches(I.app_dimension(apps), M.ratio_measure())
    return I.coverage_after_inference(apps, accepted)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DIM = f"""{PI.INSTALLS_CTE},
probes AS (SELECT app_id, first_seq FROM apps WHERE category IS NULL),
cands AS (SELECT app_id, first_seq FROM apps WHERE category IS NOT NULL),
lev_pairs AS (
  SELECT p.app_id, c.app_id AS cand, c.first_seq AS cseq,
         CASE WHEN greatest(length(p.app_id), length(c.app_id)) = 0 THEN CAST(1 AS DOUBLE)
              ELSE CAST(1 AS DOUBLE) - levenshtein(p.app_id, c.app_id)
                   / CAST(greatest(length(p.app_id), length(c.app_id)) AS DOUBLE) END AS sim
  FROM probes p, cands c
),
lev_best AS (
  SELECT * FROM lev_pairs QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY sim DESC, cseq) = 1
),
lev_result AS (
  SELECT p.app_id, CASE WHEN coalesce(b.sim, 0) > 0 THEN b.cand ELSE '' END AS matched_app_id,
         CASE WHEN coalesce(b.sim, 0) > 0 THEN b.sim ELSE CAST(0 AS DOUBLE) END AS similarity
  FROM probes p LEFT JOIN lev_best b ON p.app_id = b.app_id
)"""

MATCH_SIDES_SQL = f"""WITH {PI.INSTALLS_CTE}
SELECT app_id, CASE WHEN category IS NULL THEN 'probe' ELSE 'candidate' END AS side, first_seq FROM apps"""

LEVENSHTEIN_BEST_MATCH_SQL = f"WITH {_DIM}\nSELECT * FROM lev_result"

LEVENSHTEIN_ACCEPTED_SQL = f"WITH {_DIM}\nSELECT * FROM lev_result WHERE round(similarity * 100, 6) >= 75"


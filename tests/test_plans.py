"""Plan checks: no nested-loop or Cartesian joins, no row-at-a-time Python, pruned scans."""

from __future__ import annotations

import pytest

from lendlens.plans import borrowers, catalog, features, installs, loans, matching, quality

JOBS = [
    loans.borrower_features, loans.borrower_features_as_coded, loans.extension_chain_members,
    loans.borrower_cohort, loans.order_summary, borrowers.borrower_profile, borrowers.rank_patch_audit,
    borrowers.user_age, catalog.app_catalog, catalog.catalog_union, catalog.category_combinations,
    installs.clean_installs, installs.user_app_features, installs.name_repair_audit,
    quality.null_profile, quality.key_uniqueness_audit, matching.levenshtein_accepted,
    matching.ratio_best_match, matching.similarity_histogram, matching.top_matches,
    features.borrower_credit_features, features.borrower_app_features_window, loans.borrower_label,
    matching.app_category_coverage_after_inference,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_quadratic_joins_or_row_udfs(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for banned in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython"):
        assert banned not in text, banned


def test_install_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(installs.category_coverage(spark, sf0001))
    scans = [line for line in text.splitlines() if "app_installs.parquet" in line or "FileScan" in line]
    assert scans and all("create_time" not in line for line in scans if "app_installs" in line)


def test_filters_reach_the_scan(spark, sf0001):
    from pyspark.sql import functions as F
    from lendlens.sources.tables import read_table
    df = read_table(spark, sf0001, "loan_orders").filter(F.col("status") == 12).select("order_no")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,12)]" in text
    assert "ReadSchema: struct<order_no:string,status:int>" in text


def test_narrow_collapse_reads_only_needed_order_columns(spark, sf0001):
    from lendlens.operators import loans as L
    df = loans.collapsed_orders(spark, sf0001, ("user_id", "created_date")).transform(L.first_order_dates)
    schemas = [line for line in plan_text(df).splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert schemas and all("device_money" not in line and "repaid_date" not in line for line in schemas)

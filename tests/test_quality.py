"""Data-quality reports against their reference SQL."""

from __future__ import annotations

import pytest

from lendlens.plans import quality as P
from oracle import assert_same

CASES = [
    (P.null_profile, P.NULL_PROFILE_SQL),
    (P.key_uniqueness_audit, P.KEY_UNIQUENESS_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert assert_same(job(spark, tables), tables, sql) > 0


def test_null_key_counts_as_one_value(spark):
    from lendlens.operators.quality import key_uniqueness
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "k long")
    row = key_uniqueness(df, ["k"], "t.k").collect()[0]
    assert (row.rows, row.distinct_keys, row.surplus_rows) == (5, 3, 2)

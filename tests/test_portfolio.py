"""Loan-book jobs against reference SQL and hand-worked loans."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lendlens.operators import default_risk as D
from lendlens.operators import portfolio as O
from lendlens.plans import default_risk as PD
from lendlens.plans import portfolio as P
from lendlens.sources.tables import LOAN_ORDERS
from oracle import assert_same

CASES = [
    (P.repayment_curve, P.REPAYMENT_CURVE_SQL),
    (P.loan_book_by_day, P.LOAN_BOOK_BY_DAY_SQL),
    (PD.loan_features_at_lending, PD.LOAN_FEATURES_AT_LENDING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert assert_same(job(spark, tables), tables, sql) > 0


def _orders(spark, rows):
    """Made-up orders: (order, status, money, created, due, repaid)."""
    day = lambda s: s and dt.date.fromisoformat(s)
    return spark.createDataFrame([(i, i, no, None, 0, 0, status, Decimal(money), day(a), day(b), day(c))
                                  for i, (no, status, money, a, b, c) in enumerate(rows)], LOAN_ORDERS)


def test_open_loans_are_unfinished_in_the_repayment_curve(spark):
    orders = _orders(spark, [
        ("A", 10, 1, "2023-04-01", "2023-04-08", "2023-04-07"),
        ("B", 10, 1, "2023-04-01", "2023-04-08", "2023-04-10"),
        ("C", 12, 1, "2023-04-01", "2023-04-08", None),  # two days late on the last day, open
        ("D", 11, 1, "2023-04-05", "2023-04-12", None),  # leaves two days before it is due
        ("E", 13, 1, "2023-04-05", "2023-04-12", None),
    ])
    rows = O.repayment_curve(orders, "2023-04-10").orderBy("days_after_due").collect()
    # On day -1, three loans are left of which one is repaid; on day 2, one of two.
    assert [tuple(r)[1:4] for r in rows] == [(-1, 1, 3), (2, 1, 2)]
    assert [r.repaid_share for r in rows] == pytest.approx([1 / 3, 2 / 3])


def test_as_of_join_takes_the_latest_earlier_row(spark):
    day = lambda n: dt.date(2023, 1, n)
    left = spark.createDataFrame([(1, day(5), "a"), (1, day(1), "b"), (2, day(9), "c"), (1, day(5), "d")],
                                 "user_id int, day date, loan string")
    right = spark.createDataFrame([(1, day(2), 10), (1, day(5), 20), (1, day(6), 30), (2, day(10), 40), (1, day(4), None)],
                                  "user_id int, day date, score int")
    found = {r.loan: r.score for r in D.as_of_join(left, right, "user_id", "day").collect()}
    assert found == {"a": 20, "b": None, "c": None, "d": 20}

"""Loan-order jobs against their reference SQL, on the generated tables and the odd copy."""

from __future__ import annotations

import pytest

from lendlens.plans import loans as P
from oracle import assert_same

CASES = [
    (P.exclude_test_accounts, P.EXCLUDE_TEST_ACCOUNTS_SQL),
    (P.order_summary, P.ORDER_SUMMARY_SQL),
    (P.extension_chain_members, P.EXTENSION_CHAIN_MEMBERS_SQL),
    (P.collapse_extensions, P.COLLAPSE_EXTENSIONS_SQL),
    (P.collapse_extensions_as_coded, P.COLLAPSE_EXTENSIONS_AS_CODED_SQL),
    (P.overdue_days, P.OVERDUE_DAYS_SQL),
    (P.loan_orders_labelled, P.LOAN_ORDERS_LABELLED_SQL),
    (P.user_order_counts, P.USER_ORDER_COUNTS_SQL),
    (P.user_money_totals, P.USER_MONEY_TOTALS_SQL),
    (P.user_lifetime, P.USER_LIFETIME_SQL),
    (P.borrower_features, P.BORROWER_FEATURES_SQL),
    (P.borrower_features_as_coded, P.BORROWER_FEATURES_AS_CODED_SQL),
    (P.good_bad_orders, P.GOOD_BAD_ORDERS_SQL),
    (P.borrower_cohort, P.BORROWER_COHORT_SQL),
    (P.borrower_label, P.BORROWER_LABEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert assert_same(job(spark, tables), tables, sql) > 0


# Made-up orders covering a three-link chain, same-day ties, the 12-day edge and an open overdue loan.
HAND_ORDERS = [
    (1, 1, "A1", None, 1, 0, 10, 5000, "2023-01-01", "2023-01-08", "2023-01-08"),
    (2, 1, "A2", "A1", 1, 1, 10, 5000, "2023-01-08", "2023-01-15", "2023-01-15"),
    (3, 1, "A3", "A1", 0, 1, 10, 5000, "2023-01-15", "2023-01-22", "2023-01-29"),
    (4, 2, "B1", None, 0, 0, 10, 5001, "2023-02-01", "2023-02-08", "2023-02-06"),
    (5, 2, "B2", None, 0, 0, 10, 10000, "2023-02-01", "2023-02-08", "2023-02-14"),
    (6, 2, "B3", None, 0, 0, 10, 8000, "2023-03-01", "2023-03-08", "2023-03-20"),
    (7, 3, "C1", None, 0, 0, 12, 25001, "2023-03-21", "2023-03-28", None),
    (8, 9, "X1", None, 0, 0, 10, 1000, "2023-01-01", "2023-01-08", "2023-01-08"),
]


def _hand_orders(spark):
    from lendlens.sources.tables import LOAN_ORDERS
    import datetime as dt
    from decimal import Decimal
    def day(s):
        return dt.date.fromisoformat(s) if s else None
    rows = [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], Decimal(r[7]), day(r[8]), day(r[9]), day(r[10]))
            for r in HAND_ORDERS]
    return spark.createDataFrame(rows, LOAN_ORDERS)


@pytest.mark.parametrize("coded", [False, True])
def test_hand_worked_borrowers(spark, coded):
    from lendlens.operators import loans as L
    orders = L.unique_orders(L.exclude_accounts(_hand_orders(spark), [9]))
    collapsed = L.collapse_extensions_as_coded(orders) if coded else L.collapse_extensions(orders)
    rows = {r.user_id: r for r in L.borrower_features(L.label_orders(collapsed, "2023-04-10")).collect()}
    assert set(rows) == {1, 2, 3}
    u1 = rows[1]
    want1 = (3, 15000, 15000, 2, 2, 0, 5000, 5000, 7) if coded else (1, 5000, 5000, 1, 1, 0, 5000, 5000, 0)
    assert (u1.order_count, u1.total_amount, u1.repaid_amount, u1.ever_overdue_orders, u1.over_6_days_orders,
            u1.over_12_days_orders, u1.first_order_amount, u1.last_order_amount, u1.lifetime_days) == want1
    assert u1.max_amount_band == "5000以內"
    u2 = rows[2]
    assert (u2.order_count, u2.total_amount, u2.repaid_amount, u2.ever_overdue_orders, u2.over_6_days_orders,
            u2.over_12_days_orders, u2.first_order_amount, u2.last_order_amount, u2.lifetime_days,
            u2.max_amount_band) == (3, 23001, 23001, 2, 0, 0, 5001, 8000, 28, "5000-10000")
    u3 = rows[3]
    assert (u3.order_count, u3.total_amount, u3.repaid_amount, u3.ever_overdue_orders, u3.over_12_days_orders,
            u3.max_amount_band) == (1, 25001, None, 1, 1, "25000以上")


def test_hand_worked_overdue_days(spark):
    from lendlens.operators import loans as L
    days = {r.order_no: r.overdue_days for r in L.label_orders(_hand_orders(spark), "2023-04-10").collect()}
    assert {k: days[k] for k in ["A2", "A3", "B1", "B2", "B3", "C1"]} == {
        "A2": 0, "A3": 7, "B1": -2, "B2": 6, "B3": 12, "C1": 13}


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_features_do_not_depend_on_partitioning(spark, sf001, partitions):
    from lendlens.operators import loans as L
    from lendlens.sources.tables import read_table
    raw = read_table(spark, sf001, "loan_orders").repartition(partitions)
    orders = L.unique_orders(L.exclude_accounts(raw))
    got = L.borrower_features(L.label_orders(L.collapse_extensions(orders), P.AS_OF))
    assert assert_same(got, sf001, P.BORROWER_FEATURES_SQL) > 0


def test_hand_worked_labels(spark):
    """Made-up lateness rows: worst day count decides the class; no lateness gives nulls."""
    from lendlens.operators import loans as L
    rows = [(1, 3), (1, 7), (2, 13), (2, None), (3, None), (4, 6), (4, -2), (5, 12), (None, 40)]
    df = spark.createDataFrame(rows, "user_id long, overdue_days int")
    got = {r.user_id: (r.orders, r.orders_with_lateness, r.worst_overdue_days, r.label, r.is_bad)
           for r in L.borrower_label(df).collect()}
    assert got == {1: (2, 2, 7, "bad", 1), 2: (2, 1, 13, "severe", 1), 3: (1, 0, None, None, None),
                   4: (2, 2, 6, "good", 0), 5: (1, 1, 12, "bad", 1)}

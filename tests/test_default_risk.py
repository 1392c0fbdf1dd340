"""Default-risk jobs against reference SQL, hand-worked loans and a direct fit of the model."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from lendlens.operators import default_risk as D
from lendlens.plans import default_risk as P
from lendlens.sources.tables import LOAN_ORDERS
from oracle import assert_same

CASES = [
    (P.loan_vintages, P.LOAN_VINTAGES_SQL),
    (P.borrower_label_window, P.BORROWER_LABEL_WINDOW_SQL),
    (P.risk_rank_default_rates, P.RISK_RANK_DEFAULT_RATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert assert_same(job(spark, tables), tables, sql) > 0


# Made-up orders: (row_seq, user, order, root, status, money, created, due, repaid). User 1 extends a loan
# across the observation date and then takes a new one; user 2 borrows only afterwards.
ORDERS = [
    (1, 1, "A1", None, 10, 5000, "2023-02-01", "2023-02-08", "2023-02-20"),
    (2, 1, "B1", None, 10, 7000, "2023-02-20", "2023-02-27", "2023-03-05"),
    (3, 1, "B2", "B1", 10, 7100, "2023-03-05", "2023-03-12", "2023-04-05"),
    (4, 1, "C1", None, 10, 9000, "2023-03-10", "2023-03-17", "2023-03-25"),
    (5, 2, "D1", None, 12, 100, "2023-03-10", "2023-03-17", None),
]


def _orders(spark):
    day = lambda s: s and dt.date.fromisoformat(s)
    rows = [(seq, user, no, root, 0, int(root is not None), status, Decimal(money), day(a), day(b), day(c))
            for seq, user, no, root, status, money, a, b, c in ORDERS]
    return spark.createDataFrame(rows, LOAN_ORDERS)


def test_no_order_feeds_features_and_label(spark):
    row, = D.label_window(_orders(spark), "2023-03-01", "2023-04-01", "2023-04-10").collect()
    # B1 was still open on the day and two days late; its extension B2 belongs to neither side.
    assert row.asDict() == {
        "user_id": 1, "loans": 2, "repaid_loans": 1, "total_amount": Decimal(12000), "max_amount": Decimal(7000),
        "late_loans": 2, "over_6_days_loans": 1, "first_order_date": dt.date(2023, 2, 1), "lifetime_days": 19,
        "target_loans": 1, "worst_days": 8, "label": "bad"}


def test_extended_loan_counts_once_in_the_month_it_was_lent(spark):
    rows = {str(r.month): r for r in D.loan_vintages(_orders(spark), "2023-04-10").collect()}
    assert set(rows) == {"2023-02-01", "2023-03-01"}
    feb, mar = rows["2023-02-01"], rows["2023-03-01"]
    assert (feb.loans, feb.extended_loans, feb.amount, feb.bad_loans, feb.severe_loans) == (2, 1, 12100, 2, 1)
    assert (mar.loans, mar.known_loans, mar.bad_loans, mar.severe_loans, mar.bad_rate) == (2, 2, 2, 1, 1.0)


def test_app_groups_compare_holders_with_all_others(spark):
    outcomes = spark.createDataFrame([(1, True), (2, False), (3, True)], "user_id long, is_bad boolean")
    held = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (1, "b"), (9, "b")], "user_id long, app_id string")
    categories = spark.createDataFrame([("a", "GAME"), ("b", None)], "app_id string, category string")
    flags = spark.createDataFrame([("a", False), ("b", True)], "app_id string, is_loan boolean")
    rates = D.rates_by_app_group(outcomes, held, D.app_groups(categories, flags)).collect()
    assert sorted(map(tuple, rates)) == [("GAME", 2, 1, 0.5, 1.0), ("LOAN_APP", 1, 1, 1.0, 0.5),
                                         ("UNCATEGORISED", 1, 1, 1.0, 0.5)]


def test_default_scores_equal_a_direct_fit(spark, sf001):
    table = P.borrower_label_window(spark, sf001).toPandas()
    scores = P.borrower_default_score(spark, sf001).toPandas().set_index("user_id")["default_probability"]
    x = table[list(D.MODEL_INPUTS)].astype(float).fillna(0).to_numpy()
    known = table["label"].notna().to_numpy()
    y = table["label"].isin(["bad", "severe"]).to_numpy()[known].astype(float)
    spread = x[known].std(axis=0, ddof=1)
    x = np.where(spread > 0, (x - x[known].mean(axis=0)) / np.where(spread > 0, spread, 1), 0)
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([2 * D.PENALTY] * len(D.MODEL_INPUTS) + [0])
    w = np.zeros(x.shape[1])
    for _ in range(50):  # Newton steps
        p = 1 / (1 + np.exp(-x[known] @ w))
        slope = x[known].T @ (p - y) / len(y) + penalty @ w
        w -= np.linalg.solve((x[known].T * (p * (1 - p))) @ x[known] / len(y) + penalty, slope)
    want = 1 / (1 + np.exp(-x @ w))
    assert len(scores) == len(table)
    assert np.allclose(scores.loc[table["user_id"]].to_numpy(), want, atol=1e-6)


def test_one_outcome_alone_gives_no_model(spark):
    assert D.fit_default_model(D.label_window(_orders(spark), "2023-03-01", "2023-04-01", "2023-04-10")) is None

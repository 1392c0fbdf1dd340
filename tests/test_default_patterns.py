"""App sets and the model backtest against brute force and hand-worked rows. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from lendlens.operators import app_sets, backtest
from lendlens.operators import default_risk as D
from lendlens.plans import default_risk as P
from lendlens.plans import loans as PL
from lendlens.sources.tables import LOAN_ORDERS


@pytest.mark.parametrize("bad_share", [0.4, 0.0])
def test_app_sets_equal_brute_force(spark, monkeypatch, bad_share):
    monkeypatch.setattr(app_sets, "SETS_AT_ONCE", 7)
    rng = random.Random(5)
    flags = [(f"app{i}", rng.choice(["GAME", "CASINO", "TOOLS", "MUSIC", None]), i % 3 == 0) for i in range(12)]
    outcomes = [(user, rng.random() < bad_share) for user in range(60)]
    held = [(user, f"app{rng.randrange(14)}") for user, _ in outcomes[10:] for _ in range(rng.randrange(9))]
    groups_of = {app: {g for g in (category, "LOAN_APP" if loan else None) if g} for app, category, loan in flags}
    own = {user: set() for user, _ in outcomes}
    for user, app in held:
        own[user] |= groups_of.get(app, set())
    want, bad_users = {}, {user for user, is_bad in outcomes if is_bad}
    for size in range(1, 6):
        for items in combinations(sorted(set().union(*own.values())), size):
            holders = {user for user in own if own[user] >= set(items)}
            if 10 * len(holders) >= len(own):
                bad = len(holders & bad_users)
                want[",".join(items)] = (size, len(holders), bad, bad / len(holders), pytest.approx(
                    bad / len(holders) / (len(bad_users) / len(own))) if bad_users else None)
    outcomes = spark.createDataFrame(outcomes, "user_id long, is_bad boolean")
    flags = spark.createDataFrame(flags, "app_id string, category string, is_loan boolean")
    held = spark.createDataFrame(held + held[:20], "user_id long, app_id string")
    found = app_sets.baskets(outcomes, held, app_sets.kinds_of_apps(flags))
    rows = app_sets.default_rates_of_sets(outcomes, found).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == want and len(rows) == len(want) > 10
    nobody = app_sets.baskets(outcomes.limit(0), held, app_sets.kinds_of_apps(flags))
    assert app_sets.default_rates_of_sets(outcomes.limit(0), nobody).count() == 0


def test_parts_of_frequent_sets_are_frequent(spark, sf001):
    holders = {frozenset(r.app_groups.split(",")): r.borrowers for r in P.default_app_sets(spark, sf001).collect()}
    assert holders
    for items, n in holders.items():
        assert all(holders[items - {item}] >= n for item in items if len(items) > 1)


def test_ranking_quality(spark):
    may, june = dt.date(2022, 5, 1), dt.date(2022, 6, 1)
    rows = [(may, 9, True, 0.9), (may, 9, True, 0.5), (may, 9, False, 0.5000001), (may, 9, False, 0.1),
            (june, 4, None, None)]
    scored = spark.createDataFrame(rows, "month date, training_borrowers long, is_bad boolean, probability double")
    got = {r.month: tuple(r)[1:] for r in backtest.ranking_quality(scored).collect()}
    # Of the four pairs, three are in order and one is equal at 6 decimals.
    assert got == {may: (9, 4, 2, pytest.approx(2.0000001), 3.5 / 4), june: (4, 0, 0, 0.0, None)}


def test_backtest_sees_only_the_past(spark, sf001):
    orders = PL.clean_orders(spark, sf001)
    row, = P.default_model_backtest(spark, sf001, "2022-12-01", "2022-12-01").collect()
    training = D.label_window(orders, "2022-10-01", "2022-11-01", PL.AS_OF).filter("label is not null")
    test = D.label_window(orders, "2022-12-01", "2023-01-01", PL.AS_OF).filter("label is not null")
    scores = {r[0]: r[1] for r in D.score_defaults(test, D.fit_default_model(training)).collect()}
    bad = {r.user_id for r in test.filter("label <> 'good'").collect()}
    pairs = [(round(scores[b], 6), round(scores[g], 6)) for b in bad for g in scores.keys() - bad]
    auc = sum((b > g) + (b == g) / 2 for b, g in pairs) / len(pairs)
    assert tuple(row) == (dt.date(2022, 12, 1), training.count(), len(scores), len(bad),
                          pytest.approx(sum(scores.values())), pytest.approx(auc))


def test_months_without_both_outcomes_have_no_row(spark, sf001):
    rows = P.default_model_backtest(spark, sf001, "2021-01-01", "2021-02-01")
    assert rows.columns == ["month", "training_borrowers", "borrowers", "bad_borrowers", "expected_bad", "auc"]
    assert rows.count() == 0


def test_backtest_writes_each_window_by_itself(spark):
    plans = []

    def stage(table, name):
        plans.append(table._jdf.queryExecution().optimizedPlan().toString())
        return table

    orders = spark.createDataFrame([], LOAN_ORDERS)
    assert backtest.backtest(orders, dt.date(2022, 7, 1), dt.date(2022, 7, 1), "2023-04-10", stage).count() == 0
    assert len(plans) == 2 and not any("Union" in plan for plan in plans)

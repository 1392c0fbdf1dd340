"""Monthly drift against exact distributions."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from lendlens.operators.drift import monthly_drift
from lendlens.plans import portfolio as P


def _values(rows):
    groups = defaultdict(list)
    for name, month, value in rows:
        groups[name, month].append(value)
    return groups


def _check(found, rows):
    groups, before = _values(rows), {}
    assert {(r.column_name, r.month) for r in found} == set(groups) and len(found) == len(groups)
    for r in sorted(found, key=lambda r: r.month):
        values = groups[r.column_name, r.month]
        known = sorted(v for v in values if v is not None)
        assert (r.rows, r.nulls) == (len(values), len(values) - len(known))
        if not known:
            assert r.q10 is r.q50 is r.q90 is r["shift"] is None
            continue
        share = lambda x, of: sum(v <= x for v in of) / len(of)
        for rank, q in ((0.1, r.q10), (0.5, r.q50), (0.9, r.q90)):
            assert sum(v < q for v in known) / len(known) <= rank + 0.02 and share(q, known) >= rank - 0.02
        last = before.get(r.column_name)
        if last is None:
            assert r["shift"] is None
        else:
            points = sorted(set(known) | set(last))
            assert abs(r["shift"] - max(abs(share(x, known) - share(x, last)) for x in points[::max(1, len(points) // 400)])) < 0.04
        before[r.column_name] = known


def test_monthly_drift_of_made_up_values(spark):
    rng, rows = random.Random(6), []
    for month in range(1, 8):
        day = dt.date(2022, month, 1)
        rows += [("normal", day, rng.gauss(month % 3, 1)) for _ in range(4000)]
        rows += [("steps", day, rng.choice([5000.0, 10000.0, None])) for _ in range(500 * (month != 3))]
        rows += [("unknown", day, None if month < 4 or month == 5 else 1.0)] * 3
    values = spark.createDataFrame(rows, "column_name string, month date, value double").repartition(5)
    _check(monthly_drift(values).collect(), rows)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_monthly_drift_job(spark, request, folder):
    tables = request.getfixturevalue(folder)
    from lendlens.plans import loans as PL
    from lendlens.sources.tables import read_table
    orders = PL.labelled_orders(spark, tables).collect()
    rows = [(c, r.created_date.replace(day=1), None if r[c] is None else float(r[c]))
            for r in orders for c in ("device_money", "overdue_days")]
    rows += [("score", r.create_time.date().replace(day=1), r.score)
             for r in read_table(spark, tables, "risk_scores").collect()]
    _check(P.monthly_drift(spark, tables).collect(), rows)

"""Similar accounts against a comparison of all pairs."""

from __future__ import annotations

import random

from lendlens.operators.accounts import similar_accounts


def test_similar_accounts(spark):
    # Made-up devices: groups of accounts that share most apps, popular apps that all hold, and repeats.
    rng = random.Random(8)
    held = {}
    for person in range(60):
        apps = {f"app{int(rng.paretovariate(0.4)) % 3000}" for _ in range(rng.choice([9, 12, 30, 80]))} | {"popular"}
        for account in range(rng.choice([1, 2, 3, 5])):
            lost = set(rng.sample(sorted(apps), len(apps) * rng.choice([0, 5, 10, 20, 30]) // 100))
            held[person * 10 + account] = apps - lost
    rows = [(u, a) for u, apps in held.items() for a in apps for _ in range(rng.choice([1, 1, 2]))]
    installs = spark.createDataFrame([*rows, (None, "app1"), (5000, None)], "user_id long, app_id string").repartition(3)
    want = {}
    for a in held:
        for b in held:
            shared = len(held[a] & held[b])
            if a < b and min(len(held[a]), len(held[b])) >= 10 and shared / len(held[a] | held[b]) >= 0.8:
                want[a, b] = (shared, shared / len(held[a] | held[b]))
    rows = similar_accounts(installs).collect()
    found = {(r.user_a, r.user_b): (r.shared_apps, r.similarity) for r in rows}
    assert len(rows) == len(found) and found.items() <= want.items()
    assert len(found) >= 0.95 * len(want) > 50


def test_no_accounts(spark):
    assert similar_accounts(spark.createDataFrame([], "user_id long, app_id string")).count() == 0

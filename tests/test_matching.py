"""Similarity matching: scores, blocked joins against brute force, reports."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendlens.functions import similarity
from lendlens.functions.similarity import EDIT_SIMILARITY, SUBSEQUENCE_RATIO, TextIndex
from lendlens.operators import matching as M
from lendlens.plans import installs as PI
from lendlens.plans import matching as P
from oracle import assert_same


def dp_lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def dp_lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def lev_score(a, b):
    m = max(len(a), len(b))
    return 1.0 if m == 0 else 1.0 - dp_lev(a, b) / m


def ratio_score(a, b):
    s = len(a) + len(b)
    return 100 if s == 0 else int(round(200 * dp_lcs(a, b) / s))


def all_scores(measure, text, texts):
    index = TextIndex(texts)
    rows = np.argsort(-index.lengths, kind="stable")
    scores = np.zeros(len(texts))
    scores[rows] = measure.score(measure.shared(index, text, rows), len(text), index.lengths[rows])
    bounds = measure.score(index.in_common(text), len(text), index.lengths)
    assert (scores <= bounds).all()
    return scores.tolist()


some_text = st.text(alphabet="abc.x中", max_size=70)


@given(some_text, st.lists(some_text, min_size=1, max_size=5))
@settings(max_examples=300, deadline=None)
def test_scores_equal_dynamic_program(text, texts):
    assert all_scores(EDIT_SIMILARITY, text, texts) == [lev_score(text, t) for t in texts]
    assert all_scores(SUBSEQUENCE_RATIO, text, texts) == [ratio_score(text, t) for t in texts]


# Made-up id pairs with hand-computed scores: (a, b, edit similarity x 100, ratio).
CASES = [
    ("com.cash.go", "com.cash.pro", 83.333333, 87),
    ("abcd", "abce", 75.0, 75),
    ("kitten", "sitting", 57.142857, 62),
    ("abcdefgh", "abcdexyz", 62.5, 62),
    ("abc", "xyz", 0.0, 0),
    ("", "", 100.0, 100),
]


def test_scores_of_worked_pairs():
    for a, b, lev, ratio in CASES:
        assert [round(100 * x, 6) for x in all_scores(EDIT_SIMILARITY, a, [b])] == [lev]
        assert all_scores(SUBSEQUENCE_RATIO, a, [b]) == [ratio]


def _brute(dimension_rows, measure_name):
    probes = sorted([r for r in dimension_rows if r.category is None], key=lambda r: r.first_seq)
    cands = sorted([r for r in dimension_rows if r.category is not None], key=lambda r: r.first_seq)
    score = lev_score if measure_name == "levenshtein" else ratio_score
    best = {}
    for p in probes:
        top, top_id = 0, ""
        for c in cands:
            s = score(p.app_id, c.app_id)
            if s > top:
                top, top_id = s, c.app_id
        best[p.app_id] = (top_id, top) if top > 0 else ("", 0)
    return best


def _as_dict(df, pct: bool):
    return {r.app_id: (r.matched_app_id, round(r.similarity, 9) if pct else r.similarity) for r in df.collect()}


@pytest.fixture(scope="module")
def dimension_rows(spark, sf001):
    return PI.apps(spark, sf001).select("app_id", "category", "first_seq").collect()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["levenshtein", "ratio"])
def test_best_match_equals_brute_force(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    rows = PI.apps(spark, tables).select("app_id", "category", "first_seq").collect()
    job = P.levenshtein_best_match if name == "levenshtein" else P.ratio_best_match
    got = _as_dict(job(spark, tables), name == "levenshtein")
    want = _brute(rows, name)
    if name == "levenshtein":
        want = {k: (v[0], round(v[1], 9)) for k, v in want.items()}
    assert got == want


FLOOR = 60


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["levenshtein", "ratio"])
def test_floor_match_equals_brute_force(spark, request, folder, name):
    """Probes whose best score reaches the floor keep their exact best match; the rest get '' and 0."""
    tables = request.getfixturevalue(folder)
    rows = PI.apps(spark, tables).select("app_id", "category", "first_seq").collect()
    job = P.levenshtein_best_match if name == "levenshtein" else P.ratio_best_match
    got = _as_dict(job(spark, tables, min_score=FLOOR), name == "levenshtein")
    want = {}
    for k, (c, s) in _brute(rows, name).items():
        pct = round(s * 100, 6) if name == "levenshtein" else s
        keep = pct >= FLOOR
        want[k] = (c if keep else "", (round(s, 9) if name == "levenshtein" else s) if keep else 0)
    assert got == want
    assert any(v[0] for v in want.values())


@pytest.mark.parametrize("name", ["levenshtein", "ratio"])
def test_accepted_equals_brute_force(spark, sf001, dimension_rows, name):
    job = P.levenshtein_accepted if name == "levenshtein" else P.ratio_accepted
    got = _as_dict(job(spark, sf001), name == "levenshtein")
    want = _brute(dimension_rows, name)
    if name == "levenshtein":
        want = {k: (v[0], round(v[1], 9)) for k, v in want.items() if round(v[1] * 100, 6) >= 75}
    else:
        want = {k: v for k, v in want.items() if v[1] >= 76}
    assert got == want and len(got) > 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [(P.match_sides, P.MATCH_SIDES_SQL),
                                     (P.levenshtein_best_match, P.LEVENSHTEIN_BEST_MATCH_SQL),
                                     (P.levenshtein_accepted, P.LEVENSHTEIN_ACCEPTED_SQL)],
                         ids=["match_sides", "levenshtein_best_match", "levenshtein_accepted"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert assert_same(job(spark, tables), tables, sql) > 0


def _mutate(rng, s):
    ops = rng.randrange(4)
    for _ in range(ops):
        i = rng.randrange(len(s) + 1)
        kind = rng.randrange(3)
        if kind == 0:
            s = s[:i] + rng.choice("abc.xyz") + s[i:]
        elif kind == 1 and s:
            s = s[:i] + s[i + 1:]
        elif s:
            s = s[:i] + rng.choice("abc.xyz") + s[i + 1:]
    return s


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_of_random_ids(spark, monkeypatch, seed):
    """Accepted and best matches equal brute force, in one task or many, short and empty ids included."""
    if seed > 1:
        monkeypatch.setattr(M, "SHARD_ROWS", 7)
        monkeypatch.setattr(M, "BLOCK_ROWS", 11)
    rng = random.Random(seed)
    base = ["".join(rng.choice("abcdefgh.") for _ in range(rng.randrange(0, 14))) for _ in range(40)]
    cands = list(dict.fromkeys(base))
    probes = [p for p in dict.fromkeys(_mutate(rng, rng.choice(cands)) for _ in range(80)) if p not in cands]
    probes += ["", "a"] if "" not in cands else ["a"]
    probes = [p for p in dict.fromkeys(probes) if p not in cands]
    rows = [(c, "X", i) for i, c in enumerate(cands)] + [(p, None, 1000 + i) for i, p in enumerate(probes)]
    dim = spark.createDataFrame(rows, "app_id string, category string, first_seq long")
    for measure, score, ok in ((M.levenshtein_measure(), lev_score, lambda s: round(s * 100, 6) >= 75),
                               (M.ratio_measure(), ratio_score, lambda s: s >= 76)):
        accepted = {r.app_id: r.matched_app_id for r in M.accepted_matches(dim, measure).collect()}
        assert accepted == {p: max(cands, key=lambda c: score(p, c)) for p in probes if any(ok(score(p, c)) for c in cands)}
        best = {r.app_id: (r.matched_app_id, r.similarity) for r in M.best_matches(dim, measure).collect()}
        for p in probes:
            top = max((score(p, c) for c in cands), default=0)
            winner = next((c for c in cands if score(p, c) == top), "") if top > 0 else ""
            assert best[p][0] == winner and abs(best[p][1] - (top if top > 0 else 0)) < 1e-9


@pytest.mark.parametrize("seed", [4, 5])
@pytest.mark.parametrize("floor", [20, 55, 90])
def test_floor_match_on_random_ids(spark, seed, floor):
    """With a floor below, between or above the thresholds, the floored pick equals brute force."""
    rng = random.Random(seed)
    cands = list(dict.fromkeys("".join(rng.choice("abcde.") for _ in range(rng.randrange(0, 12)))
                               for _ in range(30)))
    probes = [p for p in dict.fromkeys(_mutate(rng, rng.choice(cands)) for _ in range(40)) if p not in cands]
    probes = probes + [p for p in ("", "zz") if p not in cands and p not in probes]
    rows = [(c, "X", i) for i, c in enumerate(cands)] + [(p, None, 1000 + i) for i, p in enumerate(probes)]
    dim = spark.createDataFrame(rows, "app_id string, category string, first_seq long")
    for measure, score, pct in ((M.levenshtein_measure(), lev_score, lambda s: round(s * 100, 6)),
                                (M.ratio_measure(), ratio_score, lambda s: s)):
        best = {r.app_id: (r.matched_app_id, r.similarity)
                for r in M.best_matches(dim, measure, min_score=floor).collect()}
        assert set(best) == set(probes)
        for p in probes:
            top = max((score(p, c) for c in cands), default=0)
            keep = top > 0 and pct(top) >= floor
            winner = next(c for c in cands if score(p, c) == top) if keep else ""
            assert best[p][0] == winner, (measure.name, p)
            assert abs(best[p][1] - (top if keep else 0)) < 1e-9


def test_histogram_and_comparison(spark, sf001, dimension_rows):
    hist = P.similarity_histogram(spark, sf001).collect()
    assert len(hist) == 40
    lev = _brute(dimension_rows, "levenshtein")
    ratio = _brute(dimension_rows, "ratio")
    import math
    def bins(vals):
        out = {}
        for v in vals:
            if v > 0:
                k = math.ceil(v / 5)
                out[k] = out.get(k, 0) + 1
        return out
    want_lev = bins(round(v[1] * 100, 6) for v in lev.values())
    want_ratio = bins(v[1] for v in ratio.values())
    for r in hist:
        want = want_lev if r.method == "levenshtein" else want_ratio
        assert r.probes == want.get(r.bin_hi // 5, 0)
    comp = {r.bin_lo: r for r in P.matcher_comparison(spark, sf001).collect()}
    assert len(comp) == 20
    assert sum(r.lev_accepted for r in comp.values()) == sum(1 for v in lev.values() if round(v[1] * 100, 6) >= 75)
    assert sum(r.ratio_accepted for r in comp.values()) == sum(1 for v in ratio.values() if v[1] >= 76)
    assert all(r.lev_matches == want_lev.get(r.bin_hi // 5, 0) for r in comp.values())


def test_top_matches_and_propagation(spark, sf001, dimension_rows):
    top = P.top_matches(spark, sf001).collect()
    ratio = _brute(dimension_rows, "ratio")
    want = sorted(ratio.items(), key=lambda kv: (-kv[1][1], kv[0]))[:10]
    got = [(r.app_id, r.matched_app_id, r.similarity) for r in sorted(
        (r for r in top if r.method == "ratio"), key=lambda r: r.rank)]
    assert got == [(k, v[0], float(v[1])) for k, v in want]
    props = P.propagate_category(spark, sf001).collect()
    cats = {r.app_id: r.category for r in dimension_rows}
    accepted = {k: v for k, v in ratio.items() if v[1] >= 76}
    assert len(props) == len(dimension_rows)
    for r in props:
        if r.app_id in accepted:
            assert r.category_inferred and r.matched_app_id == accepted[r.app_id][0]
            assert r.category == cats[accepted[r.app_id][0]]
        else:
            assert not r.category_inferred and r.matched_app_id is None and r.category == cats[r.app_id]


ids = st.text(alphabet="ab.1中", min_size=0, max_size=12)


@given(st.lists(ids, min_size=1, max_size=12, unique=True), ids)
@settings(max_examples=200, deadline=None)
def test_best_match_in_blocks_equals_comparison_of_all(texts, text):
    for measure, score in ((EDIT_SIMILARITY, lev_score), (SUBSEQUENCE_RATIO, ratio_score)):
        best = max(range(len(texts)), key=lambda i: score(text, texts[i]))
        top = score(text, texts[best])
        for least in (0, top, top * 0.7, top * 1.01 + 0.01):
            want = (best, top) if top > 0 and top >= least else None
            assert TextIndex(texts).best_match(text, measure, least) == want


def test_a_name_part_that_most_ids_share(spark, monkeypatch):
    """Matches equal brute force, and no task gets far more ids than others."""
    monkeypatch.setattr(M, "SHARD_ROWS", 100)
    monkeypatch.setattr(M, "BLOCK_ROWS", 100)
    rng = random.Random(9)
    names = list(dict.fromkeys("com.common." + "".join(rng.choices("abcd", k=rng.randrange(3, 9))) for _ in range(900)))
    rows = [(name, "X" if i % 2 else None, i) for i, name in enumerate(names)]
    dim = spark.createDataFrame(rows, "app_id string, category string, first_seq long")
    found = {r.app_id: r.matched_app_id for r in M.best_matches(dim, M.ratio_measure()).collect()}
    assert found == {p: max(names[1::2], key=lambda c: ratio_score(p, c)) for p in names[::2]}
    shards = -(-len(names[1::2]) // 100)
    sizes = [r[1] for r in dim.where("category is not null").groupBy(F.pmod(F.xxhash64("app_id"), F.lit(shards))).count()
             .collect()]
    assert len(sizes) == shards and max(sizes) < 2 * min(sizes)


def test_few_scores_are_computed(dimension_rows, monkeypatch):
    probes = [r.app_id for r in dimension_rows if r.category is None]
    index = TextIndex([r.app_id for r in dimension_rows if r.category is not None])
    computed = []

    def counted(index, text, rows):
        computed.append(len(rows))
        return SUBSEQUENCE_RATIO.shared(index, text, rows)

    monkeypatch.setattr(similarity, "BLOCK", 16)
    for probe in probes:
        index.best_match(probe, similarity.Measure(SUBSEQUENCE_RATIO.score, counted), 0)
    assert sum(computed) < len(probes) * len(index.lengths) / 4


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_coverage_after_inference_equals_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    apps = PI.apps(spark, tables).select("app_id", "category", "first_seq", "install_rows").collect()
    accepted = {k for k, v in _brute(apps, "ratio").items() if v[1] >= 76}
    before = [a for a in apps if a.category is None]
    after = [a for a in before if a.app_id not in accepted]
    took = [a for a in before if a.app_id in accepted]
    want = (sum(a.install_rows for a in apps), sum(a.install_rows for a in before),
            sum(a.install_rows for a in after), sum(a.install_rows for a in took),
            len(apps), len(before), len(after), len(took))
    got = tuple(P.app_category_coverage_after_inference(spark, tables).collect()[0])
    assert got == want
    assert folder == "odd" or 0 < want[-1] < want[5]


def test_reports_read_published_matches(spark, sf0001, tmp_path):
    """Reports over published best-match folders equal the reports that compute the matching."""
    lev_path, ratio_path = str(tmp_path / "lev"), str(tmp_path / "ratio")
    P.levenshtein_best_match(spark, sf0001, out_path=lev_path)
    P.ratio_best_match(spark, sf0001, out_path=ratio_path)
    for report in (P.similarity_histogram, P.matcher_comparison, P.top_matches):
        read = report(spark, sf0001, lev_path=lev_path, ratio_path=ratio_path)
        computed = report(spark, sf0001)
        assert read.columns == computed.columns
        assert sorted(read.collect()) == sorted(computed.collect()), report.__name__


def test_scores_of_very_long_and_short_texts_together():
    rng = random.Random(5)
    texts = ["".join(rng.choices("abc界", k=n)) for n in (700, 300, 1, 0, 65, 64, 63, 20)]
    for text in texts:
        assert all_scores(EDIT_SIMILARITY, text, texts) == [lev_score(text, t) for t in texts]
        assert all_scores(SUBSEQUENCE_RATIO, text, texts) == [ratio_score(text, t) for t in texts]

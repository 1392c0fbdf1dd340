"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from lendlens.llm import spelling

SCHEMA = "doc_id long, text string, word string, n int, near string, reduced string"


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b))) and len(b) == len(a) + 1


def _expected(texts, ratio):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * words[w] else None
    found = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        found.add((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return found


def _texts():
    rng = random.Random(4)
    stems = ["banana", "ananas", "éclairs", "letters", "Straße", "mississippi", "aaaaaa"]
    words = Counter({s: 900 for s in stems})
    for stem in stems * 12:
        i, letter = rng.randrange(len(stem)), rng.choice("aeisÉé")
        variant = rng.choice([stem[:i] + stem[i + 1:], stem[:i] + letter + stem[i:], stem[:i] + letter + stem[i + 1:]])
        words[variant] += rng.choice([3, 5, 6, 30, 31, 180])
    words |= {"chained": 5, "chainedx": 25, "chainedxy": 125, "chainedxyz": 625, "chainedxyzz": 3125, "Chained×": 24}
    everything = list(words.elements())
    rng.shuffle(everything)
    texts = [rng.choice([" ", ", ", "-", "1"]).join(everything[i:i + 40]) for i in range(0, len(everything), 40)]
    return texts + [None, "", " .", "short words"]


@pytest.mark.parametrize("ratio", [2, 5])
def test_spelling_variants(spark, monkeypatch, ratio):
    monkeypatch.setattr(spelling, "WORDS_AT_ONCE", 50)
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "w", 1, "n", "r") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = spelling.spelling_variants(docs, ratio=ratio)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _expected(texts, ratio)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0


def test_neighbourhoods_are_not_broadcast(spark, tmp_path):
    spark.createDataFrame([("banana", 9), ("banan", 5)], "word string, n bigint").write.parquet(str(tmp_path / "words"))
    near = spelling.words_one_edit_apart(spark.read.parquet(str(tmp_path / "words")), "0123")
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in near.distinct().collect()} == {("banana", "banan", 5), ("banan", "banana", 9)}

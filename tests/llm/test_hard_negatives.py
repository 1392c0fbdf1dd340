"""Hard negatives against a plain search, and packed products against plain ones."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, score string, dims int, block int, shard int"


def _rows():
    rng = random.Random(11)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = []
    for i in range(400):
        label = rng.choice([0, 0, 0, 1, 2, 3])
        rows.append((i, [c + rng.gauss(0, 0.7) for c in centres[label]], label))
    same = [0.5] * 8
    rows += [(400 + i, same, i % 2) for i in range(40)]  # ties
    rows += [(500, None, 1), (510, [1.0, None] * 4, 1), (520, [math.nan] * 8, 1), (530, [math.inf] * 8, 1),
             (540, same, None), (None, same, 1), (550, [0.0] * 8, 2), (560, [], 1), (570, [1.0, 2.0], 1), (7, same, 2),
             (7, same, 2), (20, same, 3)]
    return rows


def _expected(rows, positives, negatives):
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
              if i is not None and v and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor in sorted({r[0] for r in usable if r[0] % 10 == 0}):
        _, vector, label = min((r for r in usable if r[0] == anchor), key=lambda r: (r[2], r[1]))
        score = lambda r: sum(a * b for a, b in zip(vector, r[1]))
        others = sorted(((-score(r), r[0], r[2]) for r in usable if r[0] != anchor and len(r[1]) == len(vector)))
        for p, positive, _ in [o for o in others if o[2] == label][:positives]:
            fit = [o for o in others if o[2] != label and -50 * p <= -100 * o[0] <= -95 * p][:negatives]
            found += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fit, 1)]
    return sorted(found)


@pytest.mark.parametrize("shard_rows, block_rows", [(1 << 14, 1 << 13), (7, 9)])
def test_hard_negatives(spark, monkeypatch, shard_rows, block_rows):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    rows = _rows()
    vectors = spark.createDataFrame([(*r, 0, "s", 1, 2, 3) for r in rows], SCHEMA).repartition(3)
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == _expected(rows, 5, 3)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("size", [1, 200, 1 << 20, 1 << 28])
@pytest.mark.parametrize("count", [1, 2, 7, 50])
def test_packed_products_are_exact(size, count):
    rng = np.random.default_rng(size + count)
    anchors, vectors = rng.integers(-size, size + 1, (5, 16)), rng.integers(-size, size + 1, (count, 16))
    packed = hard_negatives.PackedVectors(vectors, int(np.abs(anchors).sum(axis=1).max()))
    assert packed.fields > 1 or size == 1 << 20
    assert (packed.scores(anchors) == anchors @ vectors.T).all()

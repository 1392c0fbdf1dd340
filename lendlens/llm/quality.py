"""Text quality from positive and unlabelled examples.

Only good documents are trusted as examples; the rest of the corpus is
unlabelled and holds good and bad text. A logistic model is fitted by
minimising the non-negative unbiased risk: with class prior p, the loss of the
unlabelled text taken as bad, less p times that of the good text taken as bad,
estimates the loss on bad text. Where that estimate falls below zero the model
has begun to overfit, and the step is taken the other way.

The model reads simple measures of the text alone, whatever its language.
Measures are taken of every whole text, and their scales over all of them;
the fit itself uses a sample of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.llm.columns import unused_name
from lendlens.sources.tables import stage_table

# Rows of each kind (trusted and unlabelled) that the fit uses at most, about.
SAMPLE_ROWS = 20_000

MEASURES = ("log_words", "word_length", "long_words", "repeated_next", "distinct_words", "upper_case", "digits",
            "marks", "sentence_ends", "symbols", "symbol_words")
_UPPER = np.isin(np.arange(256), np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
_DIGIT = np.isin(np.arange(256), np.frombuffer(b"0123456789", np.uint8))
_SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8))
_MARK = np.isin(np.arange(256), np.frombuffer(b",;:'\"()-", np.uint8))
_END = np.isin(np.arange(256), np.frombuffer(b".?", np.uint8))
_SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"
_SYMBOL = np.isin(np.arange(256), np.frombuffer(_SYMBOLS, np.uint8))
LONG_WORD = 25
PIECE = 1 << 20


def measure(text: bytes | None) -> list[float]:
    """The ``MEASURES`` of one text; shares are of its words or of its bytes other than white space."""
    words = (text or b"").split()
    if not words:
        return [0.0] * len(MEASURES)
    of = np.zeros(256, np.int64)
    for start in range(0, len(text), PIECE):
        of += np.bincount(np.frombuffer(text[start:start + PIECE], np.uint8), minlength=256)
    n, solid = len(words), of[~_SPACE].sum()
    return [float(np.log(n)), min(solid / n, 2.0 * LONG_WORD), sum(len(w) > LONG_WORD for w in words) / n,
            sum(map(eq, words, words[1:])) / n, len(set(words)) / n ** 0.9, of[_UPPER].sum() / solid,
            of[_DIGIT].sum() / solid, of[_MARK].sum() / solid, of[_END].sum() / n, of[_SYMBOL].sum() / solid,
            sum(map(_SYMBOLS.__contains__, map(itemgetter(-1), words))) / n]


def measures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, measures) of every row."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(t.as_py()) for t in batch.column("text")]
            yield pa.record_batch([batch.column("id"), pa.array(found, pa.list_(pa.float64()))], ["id", "measures"])

    return rows.mapInArrow(each, f"id {rows.schema['id'].dataType.simpleString()}, measures array<double>")


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 2000, rate: float = 0.05,
        decay: float = 1e-4) -> np.ndarray:
    """Weights (the last is the constant) that minimise the non-negative risk by Adam steps."""
    good, unlabelled = (np.column_stack([x, np.ones(len(x))]) for x in (good, unlabelled))
    weights, mean, square = (np.zeros(good.shape[1]) for _ in range(3))
    soft = lambda z: np.logaddexp(0, z)  # loss of taking a text as bad; soft(-z): as good
    slope = lambda z: 1 / (1 + np.exp(-np.clip(z, -50, 50)))
    for step in range(1, steps + 1):
        g, u = good @ weights, unlabelled @ weights
        bad_risk = soft(u).mean() - prior * soft(g).mean()
        of_bad = unlabelled.T @ slope(u) / len(u) - prior * good.T @ slope(g) / len(g)
        of_good = -prior * good.T @ slope(-g) / len(g)
        grad = of_good + of_bad if bad_risk >= 0 else -of_bad
        grad = grad + decay * weights
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad ** 2
        weights = weights - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fixed quarter, by the checksum of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


class Model(NamedTuple):
    """A logistic model: one weight for each measure, and a constant."""

    weights: np.ndarray
    constant: float

    def column(self, measures: Column) -> Column:
        """The score, computed by Spark."""
        margin = F.lit(self.constant)
        for i, weight in enumerate(self.weights.tolist()):
            margin = margin + measures[i] * weight
        return 1 / (1 + F.exp(-margin))

    def score(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(measures @ self.weights + self.constant, -500, 500)))


def train(table: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> Model:
    """Fit a model to ``table`` (from ``measures``) and the good documents among ``labels``.

    Labels and texts of held-out documents are not used, nor are rows with a null
    id. The class prior is the share of good documents among the labels used.
    With no good documents or no texts to learn from, every text scores the class
    prior, or 0.5 if there are no labels.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("good")).where(
        ~held_out(F.col("id")) & F.col("id").isNotNull() & F.col("good").isNotNull())
    marked, prior = known.agg(F.sum("good"), F.avg("good")).first()
    prior = 0.5 if prior is None else prior
    learn = table.where(F.col("id").isNotNull() & ~held_out(F.col("id")))
    parts = [F.col("measures")[i] for i in range(len(MEASURES))]
    n, *stats = table.agg(F.count(F.lit(1)), *[f(p) for f in (F.avg, F.stddev_pop) for p in parts]).first()

    def sample(rows: DataFrame, count: int) -> np.ndarray:
        share = min(1.0, SAMPLE_ROWS / max(count, 1))
        picked = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))
        found = picked.select("measures", "id").orderBy("id", "measures").collect()
        return np.array([r[0] for r in found], float).reshape(-1, len(MEASURES))

    good = sample(learn.join(known.where("good = 1").select("id").distinct(), "id"), int(marked or 0))
    unlabelled = sample(learn, n)
    if not len(good) or not len(unlabelled):
        return Model(np.zeros(len(MEASURES)), float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))))
    centre, scale = np.array(stats[:len(parts)]), np.maximum(np.array(stats[len(parts):]), 1e-6)
    weights = fit((good - centre) / scale, (unlabelled - centre) / scale, prior)
    return Model(weights[:-1] / scale, float(weights[-1] - (centre / scale) @ weights[:-1]))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Score every row of ``docs``: (id, held_out, score, predicted).

    ``labels`` marks documents as good (1) or bad (0); see ``train`` for how they
    are used. ``score`` is the estimated probability that a text is good,
    ``predicted`` 1 from ``threshold`` on. Null and empty texts get a score like
    any other. Other columns of both tables are ignored.
    """
    table = stage_table(docs.sparkSession, measures(docs, id_col, text_col), "text_measures")
    score = train(table, labels, id_col, label_col).column(F.col("measures"))
    return table.select(F.col("id").alias(id_col), held_out(F.col("id")).alias("held_out"), score.alias("score"),
                        (score >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, id_col: str = "doc_id",
              text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with all their columns.

    The texts are measured again rather than shuffled to meet their scores.
    """
    table = stage_table(docs.sparkSession, measures(docs, id_col, text_col), "text_measures")
    model, names = train(table, labels, id_col, label_col), docs.columns

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *own, texts = batch.columns
            scores = model.score(np.array([measure(t.as_py()) for t in texts]).reshape(-1, len(MEASURES)))
            yield pa.RecordBatch.from_arrays(own, names).filter(pa.array(scores >= threshold))

    return docs.select(*names, F.col(text_col).cast("binary").alias(unused_name(docs, "text_bytes"))).mapInArrow(each, docs.schema)

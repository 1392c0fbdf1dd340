"""Backtest of the default model: fitted on past borrowers, tested on later ones, month by month."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlens.operators import default_risk as D

MONTHS_BEFORE = 2  # from the day on which training borrowers are observed to the month tested


def add_months(day: dt.date, months: int) -> dt.date:
    """The first day of the month ``months`` after that of ``day``."""
    years, month = divmod(day.month - 1 + months, 12)
    return dt.date(day.year + years, month + 1, 1)


def label_windows(orders: DataFrame, months: Iterable[dt.date], as_of: str | dt.date) -> DataFrame:
    """The labelled rows of ``label_window`` for loans of each month, known on its first day (``observed``)."""
    parts = [D.label_window(orders, month, add_months(month, 1), as_of).filter("label is not null")
             .withColumn("observed", D.day_column(month)) for month in months]
    return reduce(DataFrame.unionByName, parts)


def ranking_quality(scored: DataFrame) -> DataFrame:
    """Per month: borrowers, bad ones, how many were expected, and how well the scores rank them.

    ``scored`` has (month, training_borrowers, is_bad, probability); a row whose ``is_bad`` is null only keeps its
    month in the result. ``auc`` is the share of pairs of a bad and a good borrower in which the bad one has the higher
    probability at 6 decimals, equal ones counting half; null without pairs.
    """
    # At 6 decimals a month has a million different scores at most, however many borrowers.
    levels = scored.groupBy("month", "training_borrowers", F.round("probability", 6).alias("level")).agg(
        F.count_if("is_bad").alias("bad"), F.count_if(~F.col("is_bad")).alias("good"),
        F.sum("probability").alias("expected"))
    below = Window.partitionBy("month").orderBy("level").rowsBetween(Window.unboundedPreceding, -1)
    ranked = levels.withColumn("below", F.coalesce(F.sum("good").over(below), F.lit(0)))
    wins = F.sum(F.col("bad") * (F.col("below") + F.col("good") / 2))
    return ranked.groupBy("month", "training_borrowers").agg(
        F.sum(F.col("bad") + F.col("good")).alias("borrowers"), F.sum("bad").alias("bad_borrowers"),
        F.coalesce(F.sum("expected"), F.lit(0.0)).alias("expected_bad"),
        F.try_divide(wins, (F.sum("bad") * F.sum("good")).cast("double")).alias("auc"))


def backtest(orders: DataFrame, first: dt.date, last: dt.date, as_of: str | dt.date,
             stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """How the default model would have done in each month from ``first`` to ``last``.

    The model for a month is fitted on borrowers observed two months before, whose loans of one month have
    had another to go bad. Months without both good and bad training borrowers have no row. ``stage`` writes a table
    under a name and reads it again.
    """
    months, month = [], first
    while month <= last:
        months.append(month)
        month = add_months(month, 1)
    observed = sorted({add_months(m, -MONTHS_BEFORE) for m in months} | set(months))
    # One at a time: in a union, a task would read its part of every window.
    windows, scored = {m: stage(label_windows(orders, [m], as_of), "backtest_windows") for m in observed}, []
    for month in months:
        training, test = windows[add_months(month, -MONTHS_BEFORE)], windows[month]
        model = D.fit_default_model(training)
        if model is None:
            continue
        fitted_on = F.lit(training.count()).alias("training_borrowers")
        outcome = test.select("user_id", F.col("label").isin("bad", "severe").alias("is_bad"))
        known = D.score_defaults(test, model).join(outcome, "user_id")
        scored.append(known.select(
            D.day_column(month).alias("month"), fitted_on, "is_bad", F.col("default_probability").alias("probability")))
        # The month keeps its row if there is nobody to test.
        scored.append(training.sparkSession.range(1).select(
            D.day_column(month).alias("month"), fitted_on, F.lit(None).cast("boolean").alias("is_bad"),
            F.lit(None).cast("double").alias("probability")))
    if not scored:
        return ranking_quality(label_windows(orders.limit(0), [first], as_of).select(
            F.col("observed").alias("month"), F.col("loans").alias("training_borrowers"), F.lit(True).alias("is_bad"),
            F.lit(0.0).alias("probability")))
    return ranking_quality(reduce(DataFrame.unionByName, scored))

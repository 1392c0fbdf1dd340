"""How the distribution of a number moves from month to month, from one quantile sketch per month.

A sketch is a few kilobytes, whatever the number of rows, and is built where the rows
are read, so only sketches are shuffled and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranks from such a sketch are off by about 0.4%.
SKETCH_SIZE = 800
# Distributions are compared by this many evenly spread quantiles of each.
POINTS = 200


def values_by_month(rows: DataFrame, columns: list[str], date: str) -> DataFrame:
    """(column_name, month, value): the given numbers of each row, and the first day of its month."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    return rows.select(F.trunc(date, "month").alias("month"), F.explode(values).alias("v")).select(
        "v.column_name", "month", "v.value")


def _largest_difference(points: Column, others: Column) -> Column:
    """The largest difference between the shares of values up to x, over all ``points`` x of both distributions."""
    share = lambda of, x: F.size(F.filter(of, lambda point: point <= x)) / POINTS
    return F.array_max(F.transform(F.concat(points, others), lambda x: F.abs(share(points, x) - share(others, x))))


def monthly_drift(values: DataFrame) -> DataFrame:
    """Rows, nulls, quantiles and shift per column and month of ``values`` (column_name, month, value).

    ``shift`` is the largest difference, over all numbers x, between the share of values up to
    x in this month and in the latest earlier month that has values. Quantiles and shift are
    estimates; they are null in months without values, and shift in the first one.
    """
    sketch = F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE))
    months = values.groupBy("column_name", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.count("value").alias("known"), sketch.alias("sketch"))
    ranks = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    months = months.withColumn("points", F.when(F.col("known") > 0, F.kll_sketch_get_quantile_double("sketch", ranks)))
    earlier = Window.partitionBy("column_name").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    compared = months.withColumn("before", F.last("points", ignorenulls=True).over(earlier))
    quantile = lambda rank: F.when(F.col("known") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(rank)))
    return compared.select(
        "column_name", "month", "rows", (F.col("rows") - F.col("known")).alias("nulls"),
        quantile(0.1).alias("q10"), quantile(0.5).alias("q50"), quantile(0.9).alias("q90"),
        _largest_difference(F.col("points"), F.col("before")).alias("shift"))

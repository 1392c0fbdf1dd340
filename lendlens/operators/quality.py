"""Data-quality reports: null counts per column, key uniqueness.

Each table is scanned once: all null counts of a table come from a single
aggregate, and are turned into rows with ``unpivot``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: the table's row count and the column's null count (empty text is not null)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    counts = df.agg(*aggs)
    labelled = counts.select("rows", *[F.col(f"_n{i}").alias(c) for i, c in enumerate(df.columns)])
    return (labelled.unpivot(["rows"], list(df.columns), "column_name", "nulls")
            .select(F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls"))


def null_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = null_profile(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def key_uniqueness(df: DataFrame, keys: Sequence[str], check_name: str) -> DataFrame:
    """Rows, distinct key values (a null is a value) and surplus rows for one key.

    Grouping by the key treats null as a group of its own, and the per-key
    counts combine map-side before the shuffle.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.lit(check_name).alias("check_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
    ).withColumn("surplus_rows", F.col("rows") - F.col("distinct_keys"))

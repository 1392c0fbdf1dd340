"""One-row count reports built from several DataFrames in a single pass.

Each named input contributes its row count. The inputs are tagged, stacked
with ``unionByName`` and counted in one aggregate, so no join (and no cross
join of one-row frames) is needed, and an empty input counts 0.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_report(parts: Mapping[str, DataFrame]) -> DataFrame:
    """One row with one BIGINT column per name: the row count of that DataFrame."""
    names = list(parts)
    tagged = None
    for name in names:
        one = parts[name].select(F.lit(name).alias("_metric"))
        tagged = one if tagged is None else tagged.unionByName(one)
    return tagged.agg(*[F.count_if(F.col("_metric") == name).alias(name) for name in names])

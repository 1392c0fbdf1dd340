"""Dense 1..n numbering of a DataFrame in a given order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by the order keys; each row
gets its partition id and its index within the partition (the low bits of
``monotonically_increasing_id``); a one-row-per-partition count table gives
each partition's offset. That table is bounded by the partition count, so it
is broadcast. The tagged rows are checkpointed first, so both uses see the
same partitioning even if a stage is recomputed after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlens.session import shared_dir

_INDEX_BITS = 33


def with_sequence(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (keys should be unique)."""
    shared_dir(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)))
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + F.col("_idx") + 1)
            .drop("_pid", "_idx", "_off"))

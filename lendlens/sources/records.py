"""The records of CSV files, however large, with quoted line breaks, split over many tasks.

A file is read in blocks, each by a task of its own, so a task can begin in the
middle of a quoted cell, where a line break doesn't end the record. Quotes tell: those
inside a cell are doubled, so a line begins inside a cell exactly if the number of
quotes before it is odd. Each block's count is enough to know how the next one begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlens.sources.tables import stage_table


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each line's place in its block, and the quotes in the block before it and after it."""
    block, nth, quotes = None, 0, 0
    for batch in batches:
        found = np.cumsum(batch.column("quotes").to_numpy(), dtype=np.int64)
        files, starts = batch.column("file"), batch.column("block")
        changed = pc.or_(pc.not_equal(files[1:], files[:-1]), pc.not_equal(starts[1:], starts[:-1])) if len(batch) else []
        cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if (files[a].as_py(), starts[a].as_py()) != block:
                block, nth, quotes = (files[a].as_py(), starts[a].as_py()), 0, 0
            after = found[a:b] - (found[a - 1] if a else 0) + quotes
            before = np.append(quotes, after[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(c)[a:b] for c in ("file", "file_name", "block", "line")]
                + [pa.array(np.arange(nth, nth + b - a)), pa.array(before), pa.array(after)],
                ["file", "file_name", "block", "line", "nth", "before", "after"])
            nth, quotes = nth + b - a, int(after[-1])


def _numbered_lines(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """Every line with its place in its block, and the quotes in the block before it and after it.

    One task reads a block from its beginning to its end, so nothing is shuffled.
    """
    lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", glob).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"),
        (F.length("value") - F.length(F.replace("value", F.lit('"')))).alias("quotes"))
    return lines.mapInArrow(_in_blocks, "file string, file_name string, block bigint, line string, nth bigint, "
                                        "before bigint, after bigint")


def csv_records(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """(file, file_name, number, record) of the files at ``path`` whose names match ``glob``.

    ``number`` is unique and ascending within a file, 0 for its first line. A record is its
    text, line breaks in cells included; blank lines between records are left out.
    """
    lines = stage_table(spark, _numbered_lines(spark, path, glob), "csv_lines")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    quotes = lines.groupBy("file", "block").agg(F.max("after").alias("all")).select(
        "file", "block", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("before_block"))
    # A line takes a byte at least, so no block has more lines than bytes and numbers don't meet.
    lines = lines.join(F.broadcast(quotes), ["file", "block"]).select(
        "file", "file_name", "block", "line", (F.col("block") + F.col("nth")).alias("number"),
        ((F.col("before_block") + F.col("before")) % 2 == 0).alias("begins"),
        ((F.col("after") - F.col("before")) % 2 == 0).alias("closed"))
    # The record that is open where a block begins is the last one begun in an earlier block.
    begun = F.when(F.col("begins"), F.col("number"))
    blocks = lines.groupBy("file", "block").agg(F.max(begun).alias("last")).select(
        "file", "block", F.max("last").over(earlier).alias("open"))
    whole = F.col("begins") & F.col("closed")
    so_far = Window.partitionBy("file", "block").orderBy("number")
    parts = lines.filter(~whole).join(blocks, ["file", "block"]).withColumn(
        "record", F.coalesce(F.max(begun).over(so_far), "open"))
    joined = parts.groupBy("file", "file_name", F.col("record").alias("number")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("number").alias("n"), "line"))).alias("lines")).select(
        "file", "file_name", "number", F.array_join("lines.line", "\n").alias("record"))
    records = lines.filter(whole).select("file", "file_name", "number", F.col("line").alias("record")).union(joined)
    ended = F.regexp_replace("record", r"\r\z", "")
    return records.withColumn("record", ended).filter(F.length("record") > 0)

"""Connected components of a link table, kept on the cluster throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.session import shared_dir


def _link_to_least(links: DataFrame) -> DataFrame:
    """Re-attach each node's neighbours, and the node itself, to the least of them.

    ``links`` holds (node, other). The least neighbour comes from an aggregate
    that combines before the shuffle, and returns by a join, so a node with very
    many neighbours is neither gathered in one task nor paired with itself.
    """
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    moved = links.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.union(least.select("node", F.col("least").alias("other")))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` with the least node it can reach.

    ``links`` has two columns of one orderable type, in either direction and
    repeated at will; rows with a null end and loops are ignored. Returns
    (node, root), one row per node that has a link; an empty table gives an
    empty result.

    Alternates two steps until the table rests: attach a node's larger
    neighbours to its least neighbour, then do so with its smaller ones. Each
    pass is checkpointed, so a lost executor costs one pass.
    """
    shared_dir(links.sparkSession)
    now = (links.toDF("a", "b").where("a != b")
           .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct().checkpoint())
    before = None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first()
        if mark == before or mark[0] == 0:
            return now.select("node", F.col("other").alias("root")).union(
                now.select("other", "other").distinct())
        before = mark
        both = now.union(now.select("other", "node"))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        larger = (now.select(F.col("other").alias("node"), F.col("node").alias("larger")).join(least, "node")
                  .select(F.col("larger").alias("node"), F.col("least").alias("other")))
        now = _link_to_least(larger).where("node != other").distinct().checkpoint()

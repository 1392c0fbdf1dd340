"""Mix sources to target weights by capped water-filling.

The mix is as large as its input. Each source's target is its weight's share,
but no source is repeated more than ``max_epochs`` times: sources whose share
exceeds that are clamped there, and what they leave is dealt to the others in
proportion to their weights, until no target is above its cap.

A source then gives each document as many whole repetitions as its target
allows, and the rest as one more repetition of a part of its documents. These are
drawn from the longest to the shortest, each with a seeded threshold on the words
that are still owed, so that short documents make up for what long ones left over.
Documents are taken whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlens.llm.columns import unused_name
from lendlens.operators.ordering import with_sequence
from lendlens.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"

# Documents are drawn within strata of about this many, so that one large source
# is spread over many tasks.
DOCUMENTS_PER_STRATUM = 1000


def word_count(text: Column) -> Column:
    """Number of words (runs of anything but ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Words to take from each source: (source, source_size, n_docs, target).

    ``sizes`` holds (source, size) for each document, ``weights`` (source,
    weight) with whole positive weights; a null source is a source like any
    other. The targets add up to the size of all sources, and none exceeds
    ``max_epochs`` times its source's size.
    """
    shared_dir(sizes.sparkSession)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    big = "decimal(38,0)"
    table = totals.alias("t").join(weights.alias("w"), F.expr("t.source <=> w.source")).select(
        "t.*", F.col("weight").cast(big).alias("weight"),
        (F.col("source_size") * max_epochs).cast(big).alias("cap")).checkpoint()
    everything = table.agg(F.sum("source_size").cast(big)).first()[0] or 0
    left, shared, clamped = everything, None, F.lit(False)
    while True:
        open_weight, capped = table.agg(F.sum(F.when(~clamped, F.col("weight"))).cast(big),
                                        F.sum(F.when(clamped, F.col("cap"))).cast(big)).first()
        left = everything - (capped or 0)
        if (left, open_weight) == shared or not open_weight:
            break
        # Whole numbers on both sides, so that every run clamps the same sources.
        shared = (left, open_weight)
        clamped = clamped | (F.col("weight") * F.lit(left).cast("decimal(38,0)")
                             > F.col("cap") * F.lit(open_weight).cast("decimal(38,0)"))
    level = float(left) / float(open_weight) if open_weight else 0.0
    return table.select("source", "source_size", "n_docs", F.when(clamped, F.col("cap").cast("double")).otherwise(
        F.col("weight").cast("double") * level).alias("target"))


def cycled_weights(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source, weight): the sources by code point, null last, weigh ``weights`` in turn."""
    ranked = with_sequence(sizes.select("source").distinct(), [F.col("source").asc_nulls_last()], "place")
    return ranked.select("source", F.element_at(F.lit(list(weights)), (
        (F.col("place") - 1) % len(weights) + 1).cast("int")).alias("weight"))


def drawn(documents: Column, share: Column) -> Column:
    """Whether each of ``documents`` (size, threshold), in order, is among those that hold ``share`` of all words.

    Its threshold decides, unless the documents after it could make up for one choice only.
    """
    def step(state: Column, document: Column) -> Column:
        size, rest = document["size"], state["rest"] - document["size"]
        owed = state["owed"] + share * size
        beyond = lambda left: F.greatest(F.lit(0.0), -share * rest - left, left - (1 - share) * rest)
        if_taken, if_left = beyond(owed - size), beyond(owed)
        take = F.when(if_taken == if_left, owed >= document["threshold"] * size).otherwise(if_taken < if_left)
        take = take & (share > 0)
        return F.struct((owed - F.when(take, size).otherwise(0)).alias("owed"), rest.alias("rest"),
                        F.concat(state["taken"], F.array(take)).alias("taken"))

    words = F.aggregate(documents, F.lit(0).cast("bigint"), lambda total, document: total + document["size"])
    start = F.struct(F.lit(0.0).alias("owed"), words.alias("rest"), F.array().cast("array<boolean>").alias("taken"))
    return F.aggregate(documents, start, step, lambda state: state["taken"])


def mix(docs: DataFrame, weights: tuple[int, ...] | DataFrame = (1, 2, 3), max_epochs: int = 3, seed: int = 42,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often each document goes into the mix.

    ``weights`` is a table (source, weight), or a tuple that the sources take in
    turn by code point, null last. Returns one row per row of ``docs``: its id,
    ``text_key`` (a hash that tells rows with the same id but other texts
    apart), ``size`` in words (null text: 0), ``source_size`` and ``target`` of
    its source, and ``taken``, the words that the mix takes, repetitions
    included: ``floor(target / source_size)`` or one more whole repetitions, so
    never above ``max_epochs`` times the size. The words taken from a source
    come as near to its target as whole documents allow, which is nearer than the
    size of its longest one if they fit one stratum.

    What is drawn depends on ``seed`` and the rows, not on how they are
    partitioned; equal rows change places without effect. Documents without
    words are never taken. Other columns of ``docs`` are ignored, and an empty
    table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       F.xxhash64(text_col).alias("text_key"), word_count(F.col(text_col)).alias("size"))
    shared_dir(docs.sparkSession)
    rows = rows.checkpoint()
    sizes = rows.select("source", "size")
    table = weights if isinstance(weights, DataFrame) else cycled_weights(sizes, weights)
    targets = source_targets(sizes, table, max_epochs)

    order, strata = F.xxhash64(F.lit(seed), "id", "text_key"), F.ceil(F.col("n_docs") / DOCUMENTS_PER_STRATUM)
    document = F.struct((-F.col("size")).alias("rank"), order.alias("order"), "id", "text_key", "size",
                        (F.pmod(F.xxhash64(order), F.lit(1 << 20)) / (1 << 20)).alias("threshold"))
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    dealt = (rows.alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source"))
             .groupBy("r.source", F.pmod(F.xxhash64(order), strata).alias("stratum"), "source_size", "target")
             .agg(F.array_sort(F.collect_list(document)).alias("documents")))
    each = dealt.select("source_size", "target", F.floor(epochs).alias("whole"), F.explode(
        F.arrays_zip("documents", drawn(F.col("documents"), epochs - F.floor(epochs)).alias("more"))).alias("one"))
    return each.select(F.col("one.documents.id").alias(id_col), "one.documents.text_key", "one.documents.size",
                       "source_size", "target", (F.col("one.documents.size") * (
                           F.col("whole") + F.col("one.more").cast("int"))).cast("bigint").alias("taken"))


def repeat_documents(docs: DataFrame, taken: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mixed corpus: every column of ``docs``, one row per repetition, with its whole text.

    ``taken`` is what ``mix`` returned for ``docs``.
    """
    item, key, times = (unused_name(docs, name) for name in ("item", "key", "times"))
    counts = taken.where("taken > 0").groupBy(F.col(id_col).alias(item), F.col("text_key").alias(key)).agg(
        F.max(F.col("taken") / F.col("size")).cast("int").alias(times))
    joined = docs.join(counts, F.col(id_col).eqNullSafe(F.col(item)) & (F.xxhash64(text_col) == F.col(key)))
    again = F.explode(F.array_repeat(F.lit(0), F.col(times))).alias(unused_name(docs, "repetition"))
    return joined.select(*docs.columns, again).select(*docs.columns)

"""SimHash near-duplicate documents, found by meeting in the middle.

Two fingerprints that differ in at most ``radius`` bits have a common variant
that each reaches by flipping at most half the radius. So every fingerprint
emits all its variants within half the radius, equal variants meet, and their
owners are linked.

The variants are dealt out by their leading bits: a fingerprint is sent once
to each value that the leading bits of its variants take, and the task that
receives it makes the variants with those leading bits. All variants meet as if
each had been shuffled, while some fifty rows cross the network for each
fingerprint instead of about two thousand.

Equal fingerprints are merged before this, and all owners of a variant are
linked to one of them rather than to each other, so large groups of copies stay
linear in the number of their members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.llm.components import connected_components
from lendlens.llm.simhash import bit_counts
from lendlens.sources.tables import stage_table

SEED = 42
PIECE = 1 << 16  # shingles hashed at a time, so that a very long text needs little memory

# Leading bits by which variants are dealt out: at least MIN_BITS, to keep many
# tasks busy, and more once a value would gather over this many fingerprints.
MIN_BITS = 10
FINGERPRINTS_PER_VALUE = 1000
# Variants compared at a time within a task.
VARIANTS_AT_ONCE = 1 << 22


def text_fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of the ``shingle``-word sequences of ``text``, lower-cased in A-Z, repeats included."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    starts = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for first in range(0, starts, PIECE):
        part = words[first:first + PIECE + shingle - 1]
        parts = zip(*(part[i:] for i in range(shingle))) if len(words) >= shingle else [part]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, parts), repeat(SEED)), np.uint64)
        ones += bit_counts(hashes)
    return int(np.packbits(ones * 2 > starts, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """(id, text_key, fingerprint) of every row; words are what white space in ASCII separates.

    A text of fewer words than ``shingle`` counts as one sequence; a null text
    or one without words has fingerprint 0. ``text_key`` is a hash of the text that
    tells rows with the same id apart.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                       F.col(text_col).cast("binary").alias("text"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.record_batch([batch.column("id"), batch.column("text_key"), pa.array(found, pa.int64())],
                                  ["id", "text_key", "fingerprint"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(each, f"id {id_type}, text_key bigint, fingerprint bigint")


def _masks(bits: int, flips: int) -> np.ndarray:
    """Every way to flip exactly ``flips`` of the lowest ``bits`` bits."""
    return np.array([sum(1 << i for i in c) for c in combinations(range(bits), flips)], np.uint64)


def meet(own: np.ndarray, at: np.ndarray, spent: np.ndarray, bits: int, radius: int) -> np.ndarray:
    """Links (n x 2) between fingerprints that share a variant, all at most ``radius`` bits apart.

    ``at`` is each fingerprint ``own`` with its leading bits already moved to the
    value at hand, for which it has ``spent`` flips; the lowest ``bits`` are free.
    """
    half = (radius + 1) // 2
    left = half - spent
    sizes = np.array([sum(math.comb(bits, f) for f in range(k + 1)) for k in range(half + 1)])
    if len(own) < 2:
        return np.empty((0, 2), np.uint64)
    if bits and sizes[left].sum() > VARIANTS_AT_ONCE:
        bit, found = np.uint64(1 << (bits - 1)), []
        for value in (np.uint64(0), bit):
            flip = (at & bit) != value
            keep = ~flip | (left > 0)
            found.append(meet(own[keep], np.where(flip, at ^ bit, at)[keep], (spent + flip)[keep], bits - 1, radius))
        return np.unique(np.concatenate(found), axis=0)
    variants, owners, flips = [], [], []
    for more in range(half + 1):
        may = np.flatnonzero(left >= more)
        masks = _masks(bits, more)
        variants.append((at[may, None] ^ masks).ravel())
        owners.append(np.repeat(may, len(masks)))
        flips.append(np.repeat(spent[may] + more, len(masks)))
    variant = np.concatenate(variants)
    ordered = np.sort(variant)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(shared):
        return np.empty((0, 2), np.uint64)
    place = np.minimum(np.searchsorted(shared, variant), len(shared) - 1)
    hit = np.flatnonzero(shared[place] == variant)
    place, owner, flips = place[hit], own[np.concatenate(owners)[hit]], np.concatenate(flips)[hit]
    # With an odd radius, two owners that both flipped `half` bits may be too far apart: one that flipped fewer is the centre.
    centre = np.full(len(shared), np.iinfo(np.uint64).max)
    central = flips <= radius - half
    np.minimum.at(centre, place[central], owner[central])
    any_centre = np.zeros(len(shared), bool)
    any_centre[place[central]] = True
    links = np.stack([owner, centre[place]], axis=1)[any_centre[place]]
    links = np.unique(links[links[:, 0] != links[:, 1]], axis=0)
    return links[np.bitwise_count(links[:, 0] ^ links[:, 1]) <= radius]


def fingerprint_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) that connect all ``fingerprint`` values at most ``radius`` bits apart.

    ``prints`` holds distinct fingerprints. Every link joins two values within
    the radius, and any two such values are connected by links.
    """
    half = (radius + 1) // 2
    count = prints.count()
    lead = min(63, max(MIN_BITS, math.ceil(math.log2(max(count, 1) / FINGERPRINTS_PER_VALUE))))
    free = 64 - lead
    moves = np.concatenate([_masks(lead, f) for f in range(half + 1)]).astype(np.int64).tolist()
    dealt = prints.select("fingerprint", F.explode(F.lit(moves).cast("array<bigint>")).alias("move")).select(
        "fingerprint", F.shiftrightunsigned("fingerprint", free).bitwiseXOR(F.col("move")).alias("lead"))

    def links(group: pd.DataFrame) -> pd.DataFrame:
        own = group["fingerprint"].to_numpy().view(np.uint64)
        value = np.uint64(group["lead"].iloc[0])
        spent = np.bitwise_count((own >> np.uint64(free)) ^ value).astype(np.int64)
        at = (own & np.uint64((1 << free) - 1)) | (value << np.uint64(free))
        return pd.DataFrame(meet(own, at, spent, free, radius).view(np.int64), columns=["a", "b"])

    return dealt.groupBy("lead").applyInPandas(links, "a bigint, b bigint")


def _first_of_groups(prints: DataFrame, radius: int) -> DataFrame:
    """(fingerprint, root, first): the group of each fingerprint, and the group's first row.

    First is the least id, and of rows with one id the least text key; rows
    without an id come last.
    """
    row = F.struct(F.col("id").isNull().alias("nameless"), "id", "text_key")
    own = prints.groupBy("fingerprint").agg(F.min(row).alias("first")).checkpoint()
    roots = connected_components(fingerprint_links(own.select("fingerprint"), radius)).toDF("fingerprint", "root")
    named = own.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    return named.select("fingerprint", "root").join(named.groupBy("root").agg(F.min("first").alias("first")), "root")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                          radius: int = 4) -> DataFrame:
    """One row per row of ``docs``: id, its ``fingerprint`` and its ``component_id``.

    Documents link if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id reachable by links, the row's own
    included. Empty and null texts share fingerprint 0 and so link with each
    other. Rows with a null id take part, but only name a group of their kind.
    Other columns of ``docs`` are ignored. An empty table gives an empty result.
    """
    prints = stage_table(docs.sparkSession, fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    groups = _first_of_groups(prints, radius).select("fingerprint", F.col("first.id").alias("component_id"))
    return prints.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                           radius: int = 4) -> DataFrame:
    """The row of ``docs`` with the least id of each group of near duplicates, with all its columns.

    Of rows that repeat both id and text, any one stays.
    """
    prints = stage_table(docs.sparkSession, fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    first = _first_of_groups(prints, radius).select("first.id", "first.text_key").distinct()
    columns = [F.col("doc")[c].alias(c) for c in docs.columns]
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.struct("*").alias("doc"))
    same = rows["id"].eqNullSafe(first["id"]) & (rows["text_key"] == first["text_key"])
    return rows.join(first, same, "left_semi").dropDuplicates(["id", "text_key"]).select(*columns)


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))

"""Benchmark passages in training text, found with suffix arrays of the training text.

Every shard of the training documents (one Arrow batch) gets a suffix array
over its words, and every suffix of every benchmark item is looked up in it by
binary search. That gives each suffix's longest verbatim match and where it
stands; matches of at least ``window`` words mark their document as affected.

A match consists of benchmark words only, so the array holds just the suffixes
that begin with enough of them in a row. Short items count as a whole.

The benchmark is a query set: it is sent to the executors in blocks of bounded
size, and each block is matched against all documents. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlens.llm.columns import unused_name

# Words are runs of ASCII digits and letters and of anything beyond ASCII; A-Z is lower-cased.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
              for b in range(256))

# Text of the benchmark that is sent to the executors at a time.
BLOCK_BYTES = 16 << 20


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


class Benchmark:
    """A block of items as one sequence of word numbers, and the places in it where a window starts."""

    def __init__(self, items: Sequence[tuple[str, bytes | None]], window: int):
        self.window, self.number, self.items = window, {}, []
        coded, starts, sizes, owners, end = [], [], [], [], 0
        for item, text in items:
            numbers = [self.number.setdefault(w, len(self.number) + 1) for w in words(text)]
            if not numbers:
                continue
            first = np.arange(max(1, len(numbers) - window + 1))
            coded += [np.array(numbers, np.uint32), np.zeros(1, np.uint32)]  # a 0 stands after each item
            starts.append(first + end)
            sizes.append(np.full(len(first), min(window, len(numbers))))
            owners.append(np.full(len(first), len(self.items)))
            self.items.append(item)
            end += len(numbers) + 1
        joined = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64)
        self.coded = joined(coded).astype(np.uint32)
        self.starts, self.sizes, self.owners = joined(starts), joined(sizes), joined(owners)
        self.shortest = int(self.sizes.min(initial=window))


class Matches(NamedTuple):
    """What one document shares with the benchmark."""

    n_words: int
    hit: np.ndarray  # for each word, whether a benchmark window covers it
    items: set[str]
    longest: int  # words of the longest verbatim match


def sort_keys(coded: np.ndarray, at: np.ndarray, sizes: np.ndarray | int, window: int, fill: int = 0) -> np.ndarray:
    """The ``window`` words from each place ``at``, as bytes that sort like the words; ``fill`` follows ``sizes`` words."""
    keys = np.full((len(at), window), fill, ">u4")
    for i in range(window):
        inside = np.flatnonzero((at + i < len(coded)) & (i < sizes))
        keys[inside, i] = coded[at[inside] + i]
    return keys.view(f"S{4 * window}").ravel()


def match_shard(texts: Sequence[bytes | None], bench: Benchmark) -> list[Matches]:
    """Build the suffix array of ``texts`` and look up every benchmark suffix in it.

    Suffixes are sorted by their first ``window`` words, which is as far as the search compares them.
    """
    numbers = []
    for text in texts:
        found = words(text)
        numbers += [np.fromiter(map(bench.number.get, found, repeat(0)), np.uint32, len(found)), np.zeros(1, np.uint32)]
    sizes = np.array([len(own) for own in numbers[::2]], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])  # a 0 stands after each document
    coded = np.concatenate([np.zeros(0, np.uint32), *numbers])
    del numbers
    items: list[set[str]] = [set() for _ in texts]
    longest = np.zeros(len(texts), np.int64)
    edges = np.zeros(len(coded) + 1, np.int32)  # +1 where a hit begins, -1 where it ends

    ends = np.flatnonzero(coded == 0)
    run = ends.repeat(np.diff(ends, prepend=-1)) - np.arange(len(coded))  # benchmark words in a row
    array = np.flatnonzero(run >= bench.shortest)
    if len(array) and len(bench.starts):
        keys = sort_keys(coded, array, bench.window, bench.window)
        order = np.argsort(keys, kind="stable")
        keys, array = keys[order], array[order]
        wanted = (bench.coded, bench.starts, bench.sizes, bench.window)
        low = np.searchsorted(keys, sort_keys(*wanted), side="left")
        high = np.searchsorted(keys, sort_keys(*wanted, fill=0xFFFFFFFF), side="right")
        for i in np.flatnonzero(low < high).tolist():
            at, size, start = array[low[i]:high[i]], int(bench.sizes[i]), int(bench.starts[i])
            edges[at] += 1
            edges[at + size] -= 1
            of = np.searchsorted(starts, at, side="right") - 1
            for d in np.unique(of).tolist():
                items[d].add(bench.items[bench.owners[i]])
            np.maximum.at(longest, of, size)
            # A match that began a word earlier, in both texts, has been followed already.
            if start and bench.coded[start - 1]:
                at = at[(at == 0) | (coded[at - 1] != bench.coded[start - 1])]
            while len(at) and bench.coded[start + size]:
                at = at[coded[at + size] == bench.coded[start + size]]
                size += 1
                np.maximum.at(longest, np.searchsorted(starts, at, side="right") - 1, size)
    hit = np.cumsum(edges) > 0
    return [Matches(int(n), hit[s:s + n], found, int(most)) for n, s, found, most in zip(sizes, starts, items, longest)]


def spans(hit: np.ndarray) -> list[dict[str, int]]:
    """The runs of true values as start and end (excluded)."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]))).tolist()
    return [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]


MATCH = "n_words bigint, n_hit bigint, spans array<struct<start:bigint,end:bigint>>, items array<string>, longest bigint"
_ARROW_MATCH = pa.struct({
    "n_words": pa.int64(), "n_hit": pa.int64(), "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    "items": pa.list_(pa.string()), "longest": pa.int64()})


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, bytes | None]]]:
    block, size = [], 0
    for item, text in benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")),
                                       F.col(text_col).cast("binary")).toLocalIterator():
        if block and size + len(text or b"") > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((item, text and bytes(text)))
        size += len(text or b"")
    yield block


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text",
                      match_col: str = "benchmark_match") -> DataFrame:
    """``docs`` with a column ``match_col`` that says what each text shares with ``benchmark``.

    It holds the number of words, the number of words hit, their ``spans``
    (word positions), the ids of the ``items`` found as sorted strings, and the
    longest verbatim match in words. A word is hit if it lies in an occurrence
    of ``window`` consecutive words of an item; an item of fewer words counts as
    one window, one without words (or null) as none. A null text has no words.
    Items that share an id count as one, and a null id reads as an empty string.
    A column of ``docs`` that is named ``match_col`` already is replaced; all
    others, whatever their names, and all rows stay as they are.
    """
    found = docs.drop(match_col)
    columns = found.schema
    for n, block in enumerate(_blocks(benchmark, item_id_col, item_text_col)):

        def each(batches: Iterator[pa.RecordBatch], items=block, later=n > 0) -> Iterator[pa.RecordBatch]:
            bench = Benchmark(items, window)
            for batch in batches:
                *own, texts = batch.columns
                before = own.pop().to_pylist() if later else repeat(None)
                rows = []
                for m, old in zip(match_shard(texts.to_pylist(), bench), before):
                    hit, items, longest = m.hit.copy(), m.items, m.longest
                    if old:
                        for span in old["spans"]:
                            hit[span["start"]:span["end"]] = True
                        items, longest = items | set(old["items"]), max(longest, old["longest"])
                    rows.append({"n_words": m.n_words, "n_hit": int(hit.sum()), "spans": spans(hit),
                                 "items": sorted(items), "longest": longest})
                yield pa.RecordBatch.from_arrays([*own, pa.array(rows, _ARROW_MATCH)], [*columns.names, match_col])

        found = found.select(*found.columns, F.col(text_col).cast("binary").alias(unused_name(found, "text_bytes"))).mapInArrow(
            each, T.StructType([*columns.fields, T.StructField(match_col, T.StructType.fromDDL(MATCH))]))
    return found


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10, **columns: str) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    match = unused_name(docs, "benchmark_match")
    found = benchmark_matches(docs, benchmark, window, match_col=match, **columns)
    return found.where(found[match]["n_hit"] == 0).drop(match)

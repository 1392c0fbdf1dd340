"""Remove passages that repeat verbatim anywhere in the corpus.

A word goes if it lies in a window of ``length`` consecutive words that also
starts somewhere else. The windows are found level by level. First, windows of
half the length are compared: of these only such as have the least hash near
them, since every full window holds one. Those that repeat are extended to the
full length, and compared again.

Comparing takes a shuffle of hashes, not of text. The corpus is kept in chunks
of a few megabytes; each chunk asks about its distinct hashes, dealt out by
value, and gets one bit back for each: whether it repeats. A passage that very
many documents share is thus asked about once for each chunk, not once for each
document.

Hashes have 64 bits, so two different windows among n are taken for equal with
a chance of about n^2 / 2^65.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.sources.tables import stage_table

CHUNK_BYTES = 4 << 20
MIN_BUCKETS = 256
WORDS_PER_BUCKET = 4_000_000


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one (the finisher of MurmurHash3)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive values, from the hashes of its two (overlapping) halves."""
    if length == 1:
        return words
    half, n = (length + 1) // 2, max(0, len(words) - length + 1)
    halves = window_hashes(words, half)
    return mix(halves[:n] * np.uint64(0x9E3779B97F4A7C15) + halves[length - half:length - half + n])


def slide(pick: Callable[[np.ndarray, np.ndarray], np.ndarray], x: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` consecutive values."""
    n, step = max(0, len(x) - width + 1), 1
    while 2 * step <= width:
        x = pick(x[:-step], x[step:])
        step *= 2
    return pick(x[:n], x[width - step:width - step + n])


class Chunk:
    """Documents as lists of words, with the hashes of their windows."""

    def __init__(self, docs: list[list[bytes]], length: int):
        self.docs, self.length = docs, length
        self.sizes = np.array([len(d) for d in docs], np.int64)
        ends = np.cumsum(self.sizes)
        words = np.fromiter((xxhash.xxh64_intdigest(w) for d in docs for w in d), np.uint64, int(ends[-1]))
        half = (length + 1) // 2
        self.full = window_hashes(words, length)
        halves = window_hashes(words, half)
        self.inside = np.arange(len(self.full)) + length <= np.repeat(ends, self.sizes)[:len(self.full)]
        # Each full window is led by the least of the half windows in it.
        width = length - half + 1
        self.leader = np.where(self.inside, slide(np.minimum, halves, width), np.uint64(0))[:len(self.full)]
        around = np.concatenate([np.zeros(width - 1, np.uint64), self.leader, np.zeros(width - 1, np.uint64)])
        self.leaders = halves[halves == slide(np.maximum, around, width)[:len(halves)]] if len(self.full) else halves[:0]

    def first_question(self) -> np.ndarray:
        return ask(self.leaders)

    def second_question(self, leaders: np.ndarray) -> np.ndarray:
        """Ask about the full windows whose leaders repeat."""
        return ask(self.full[self.inside & among(self.leader, leaders)])

    def removed(self, leaders: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """For each word, whether a repeated window covers it."""
        starts = np.flatnonzero(self.inside & among(self.leader, leaders) & among(self.full, windows))
        edges = np.zeros(int(self.sizes.sum()) + 1, np.int64)
        edges[starts] += 1
        edges[starts + self.length] -= 1
        return np.cumsum(edges)[:-1] > 0


def ask(hashes: np.ndarray) -> np.ndarray:
    """What to send about ``hashes``: sorted and scrambled, each at most twice (twice: it repeats here)."""
    found = np.sort(mix(hashes))
    keep = np.ones(len(found), bool)
    keep[2:] = found[2:] != found[:-2]
    return found[keep]


def among(hashes: np.ndarray, scrambled: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` are in the sorted array ``scrambled``."""
    if not len(scrambled):
        return np.zeros(len(hashes), bool)
    wanted = mix(hashes)
    return scrambled[np.minimum(np.searchsorted(scrambled, wanted), len(scrambled) - 1)] == wanted


def _edges(asked: np.ndarray, bits: int) -> np.ndarray:
    """Where the hashes of each bucket (their highest ``bits`` bits) begin and end."""
    return np.searchsorted(asked >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))


def questions(chunk: str, asked: np.ndarray, bits: int) -> pd.DataFrame:
    edges = _edges(asked, bits)
    full = np.flatnonzero(np.diff(edges))
    return pd.DataFrame({"chunk": chunk, "bucket": full.astype(np.int32),
                         "hashes": [asked[edges[b]:edges[b + 1]].tobytes() for b in full]})


def answer(group: pd.DataFrame) -> pd.DataFrame:
    """One bucket: for each chunk's hashes, one bit each that says whether it came more than once."""
    asked = [np.frombuffer(h, np.uint64) for h in group["hashes"]]
    _, place, count = np.unique(np.concatenate(asked), return_inverse=True, return_counts=True)
    repeated = np.split(count[place] > 1, np.cumsum([len(a) for a in asked])[:-1])
    return pd.DataFrame({"chunk": group["chunk"], "bucket": group["bucket"],
                         "repeated": [np.packbits(r).tobytes() for r in repeated]})


def repeated_hashes(asked: np.ndarray, answers: pd.DataFrame, bits: int) -> np.ndarray:
    """The distinct hashes of ``asked`` that the answers say repeat, sorted."""
    edges, found = _edges(asked, bits), np.zeros(len(asked), bool)
    for bucket, packed in zip(answers["bucket"], answers["repeated"]):
        a, b = edges[bucket], edges[bucket + 1]
        found[a:b] = np.unpackbits(np.frombuffer(packed, np.uint8), count=b - a).astype(bool)
    return np.unique(asked[found])


def _pack(docs: list[list[bytes]]) -> tuple[int, bytes]:
    text = b"\n".join(b" ".join(d) for d in docs)
    return len(text), pa.compress(text, "zstd", asbytes=True)


def _unpack(state: pd.DataFrame, length: int) -> Chunk:
    row = state.iloc[0]
    text = pa.decompress(row["packed"], int(row["size"]), "zstd", asbytes=True)
    return Chunk([d.split() for d in text.split(b"\n")], length)


def into_chunks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The corpus as rows (chunk, ids, n_words, size, packed): some documents' words each, compressed."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum([len(t.as_py() or b"") for t in batch.column("text")])
            cuts = np.flatnonzero(np.diff(sizes // CHUNK_BYTES, prepend=-1)).tolist() + [len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                part = batch.slice(a, b - a)
                words = [(t.as_py() or b"").split() for t in part.column("text")]
                size, packed = _pack(words)
                yield pa.RecordBatch.from_arrays([
                    pa.array([uuid.uuid4().hex]), pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), pa.concat_arrays([part.column("id")])),
                    pa.array([sum(map(len, words))], pa.int64()), pa.array([size], pa.int64()), pa.array([packed])],
                    ["chunk", "ids", "n_words", "size", "packed"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(each, f"chunk string, ids array<{id_type}>, n_words bigint, size bigint, packed binary")


def remove_repeats(docs: DataFrame, length: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_words, n_removed and the ``text`` that is left.

    Words are what ASCII white space separates, compared as they are; the words
    left are joined by one space. All copies of a repeated passage go, within a
    document too. A null text has no words. Documents of fewer words than
    ``length`` stay whole. Rows with the same id, or none, are separate documents.
    Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    chunks = stage_table(docs.sparkSession, into_chunks(docs, id_col, text_col), "text_chunks")
    id_type = chunks.schema["ids"].dataType.elementType.simpleString()
    n_words = chunks.agg(F.sum("n_words")).first()[0] or 0
    bits = max(MIN_BUCKETS - 1, n_words // WORDS_PER_BUCKET).bit_length()
    question, reply = "chunk string, bucket int, hashes binary", "chunk string, bucket int, repeated binary"

    def first(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for i in range(len(part)):
                state = part.iloc[i:i + 1]
                yield questions(state["chunk"].iloc[0], _unpack(state, length).first_question(), bits)

    def second(state: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        chunk = _unpack(state, length)
        leaders = repeated_hashes(chunk.first_question(), answers, bits)
        return questions(state["chunk"].iloc[0], chunk.second_question(leaders), bits)

    def last(state: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        chunk, level = _unpack(state, length), answers["level"]
        leaders = repeated_hashes(chunk.first_question(), answers[level == 1], bits)
        windows = repeated_hashes(chunk.second_question(leaders), answers[level == 2], bits)
        gone = np.split(chunk.removed(leaders, windows), np.cumsum(chunk.sizes)[:-1])
        left = [b" ".join(w for w, g in zip(d, r.tolist()) if not g) if r.any() else b" ".join(d)
                for d, r in zip(chunk.docs, gone)]
        return pd.DataFrame({"id": pd.Series(list(state["ids"].iloc[0]), dtype=object), "n_words": chunk.sizes,
                             "n_removed": [int(r.sum()) for r in gone], "text": [t.decode() for t in left]})

    by_chunk = chunks.groupBy("chunk")
    asked = chunks.select("chunk", "size", "packed").mapInPandas(first, question)
    one = stage_table(docs.sparkSession, asked.groupBy("bucket").applyInPandas(answer, reply), "repeated_half_windows")
    asked = chunks.select("chunk", "size", "packed").groupBy("chunk").cogroup(one.groupBy("chunk")).applyInPandas(
        second, question)
    two = asked.groupBy("bucket").applyInPandas(answer, reply)
    answers = one.withColumn("level", F.lit(1)).union(two.withColumn("level", F.lit(2)))
    return by_chunk.cogroup(answers.groupBy("chunk")).applyInPandas(
        last, f"id {id_type}, n_words bigint, n_removed bigint, text string").withColumnRenamed("id", id_col)

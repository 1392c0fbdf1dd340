"""Pack tokenised documents into training sequences by the sum-of-squares rule.

Texts are cut into pieces of at most a sequence's size, and each piece goes to
one sequence. A piece is placed in that open sequence for which the sum, over all
gaps, of the squared number of open sequences with that gap becomes smallest:
so no gap piles up for which pieces may be lacking later. A sequence is opened
only if none has room. Pieces are placed longest first.

Pieces are dealt out in groups that are packed apart from each other. A group
is large enough that the few sequences it leaves unfilled hardly count, and only
lengths and ids are shuffled, not the tokens.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lendlens.llm.columns import unused_name
from lendlens.sources.tables import stage_table

PIECES_PER_GROUP = 1 << 14

# Words whose tokens are kept for later texts, and the longest such word.
KEPT_WORDS = 1 << 20
KEPT_LENGTH = 64
TOKENS_AT_ONCE = 1 << 22

# Python splits words at these as well, tokenizers do not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
# Punctuation, letters, punctuation; without what could begin a contraction ('s) or a special token (<|...|>).
PLAIN_WORD = re.compile(r"([!-&(-/:;=-@\[-`{-~]*)([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-/:-@\[-`{-~]*)")
BYTES = ByteLevel(add_prefix_space=False, use_regex=False)
SAMPLE = "It's an odd (SAMPLE) text,\n\twith  spaces; cafés, 12 numbers, \"quotes\" and well-known ... signs!"


class TokenIds:
    """Token ids of texts, as little-endian 32-bit numbers.

    If the tokenizer treats words apart, as those do that drop white space, each
    word is tokenised once and its ids are kept; other tokenizers get whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.kept: dict[str, bytes] = {}
        whole = self.encode(SAMPLE)
        self.plain_words = True
        self.by_words = self.of_words(SAMPLE.split()) == whole
        if not self.by_words:
            self.kept, self.plain_words = {}, False
            self.by_words = self.of_words(SAMPLE.split()) == whole

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def part(self, letters: str) -> bytes:
        """Ids of a run of only letters or only punctuation, which needs no splitting."""
        ids = self.kept.get(letters)
        if ids is None:
            symbols = letters if letters.isascii() else BYTES.pre_tokenize_str(letters)[0][0]
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(symbols)], "<u4").tobytes()
            self.keep(letters, ids)
        return ids

    def keep(self, word: str, ids: bytes) -> None:
        if len(word) <= KEPT_LENGTH:
            self.kept[word] = ids

    def word(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word) if self.plain_words else None
        # A run of lower-case letters is its own part; all else is kept under the word as it stands.
        ids = b"".join(self.part(x.lower()) for x in plain.groups() if x) if plain else self.encode(word)
        self.keep(word, ids)
        return ids

    def of_words(self, words: list[str]) -> bytes:
        try:
            return b"".join([self.kept[w] for w in words])
        except KeyError:
            if len(self.kept) > KEPT_WORDS:
                self.kept.clear()
            return b"".join([self.kept.get(w) or self.word(w) for w in words])

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.by_words and not any(c in text for c in SEPARATORS):
            return self.of_words(text.split())
        return self.encode(text)


def token_pieces(docs: DataFrame, tokenizer_json: str, size: int = 2048, end_id: int = 0, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Every document's token ids and ``end_id``, cut into pieces of ``size`` tokens.

    ``tokenizer_json`` is the content of a ``tokenizers`` file. Returns, per piece,
    the document's id, ``piece`` (from 0), ``start`` (the document's tokens before
    it), ``length`` and ``ids`` (binary, little-endian 32-bit numbers). Only the last
    piece of a document may be shorter than ``size``. A null or empty text is just
    ``end_id``. Rows with a null or repeated id count each; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    names = ["id", "piece", "start", "length", "ids"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_ids, end, width = TokenIds(tokenizer_json), np.array([end_id], "<u4").tobytes(), 4 * size

        def batch(ids: pa.Array, of: list[int], starts: list[int], parts: list[bytes]) -> pa.RecordBatch:
            start = np.array(starts, np.int64)
            return pa.record_batch([ids.take(pa.array(of, pa.int64())), pa.array((start // size).astype(np.int32)),
                                    pa.array(start), pa.array([len(p) // 4 for p in parts], pa.int64()),
                                    pa.array(parts, pa.binary())], names)

        for rows in batches:
            of, starts, parts, held = [], [], [], 0
            for i, text in enumerate(rows.column("text")):
                tokens = token_ids(text.as_py()) + end
                for at in range(0, len(tokens), width):
                    of.append(i)
                    starts.append(at // 4)
                    parts.append(tokens[at:at + width])
                held += len(tokens) // 4
                if held >= TOKENS_AT_ONCE:
                    yield batch(rows.column("id"), of, starts, parts)
                    of, starts, parts, held = [], [], [], 0
            yield batch(rows.column("id"), of, starts, parts)

    found = rows.mapInArrow(pieces, f"id {id_type}, piece int, start bigint, length bigint, ids binary")
    return found.withColumnRenamed("id", id_col)


def sum_of_squares(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) and the offset in it of each piece."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_with: list[list[int]] = [[] for _ in range(size + 1)]  # sequences by gap
    count, opened = np.zeros(size + 1, np.int64), 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        # A sequence with gap g gets gap g - length: the change of the sum, halved and without its constant.
        change = count[:size + 1 - length] - count[length:]
        change = np.where(count[length:] > 0, change, np.iinfo(np.int64).max)
        gap = length + int(change.argmin())
        if count[gap]:
            sequence[i] = open_with[gap].pop()
            count[gap] -= 1
        else:
            gap, sequence[i], opened = size, opened, opened + 1
        offset[i] = size - gap
        if gap > length:  # full sequences are closed
            open_with[gap - length].append(int(sequence[i]))
            count[gap - length] += 1
    return sequence, offset


def pack(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each is placed.

    ``length`` is each piece's length, from 1 to ``size``. The pieces of a sequence
    follow each other without a gap, from offset 0. All columns are shuffled, so keep
    wide ones out. No pieces give no sequences.
    """
    rows = stage_table(pieces.sparkSession, pieces, "pieces")
    groups, group = max(1, math.ceil(rows.count() / PIECES_PER_GROUP)), unused_name(rows, "group")
    dealt = rows.withColumn(group, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def place(table: pa.Table) -> pa.Table:
        sequence, offset = sum_of_squares(table.column("length").to_numpy(), size)
        first = table.column(group)[0].as_py() << 32
        return (table.drop_columns([group]).append_column("sequence_id", pa.array(sequence + first))
                .append_column("offset", pa.array(offset)))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return dealt.groupBy(group).applyInArrow(place, f"{columns}, sequence_id bigint, offset bigint")


def packed_sequences(docs: DataFrame, tokenizer_json: str, size: int = 2048, end_id: int = 0, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The training sequences themselves: ``sequence_id``, ``ids`` and their ``pieces``.

    ``ids`` holds at most ``size`` token ids as in ``token_pieces``; ``pieces`` lists
    offset, document id and piece in order.
    """
    pieces = token_pieces(docs, tokenizer_json, size, end_id, id_col, text_col).withColumnRenamed(id_col, "id")
    pieces = stage_table(docs.sparkSession, pieces, "token_pieces").withColumn("at", F.monotonically_increasing_id())
    placed = pack(pieces.select("at", "length"), size).drop("length")
    parts = F.array_sort(F.collect_list(F.struct("offset", F.col("id").alias(id_col), "piece", "ids")))
    return pieces.join(placed, "at").groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"))

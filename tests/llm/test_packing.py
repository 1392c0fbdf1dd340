"""Packing: token ids, gapless places, exact round trip and few sequences."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lendlens.llm import packing

SCHEMA = "doc_id long, text string, piece string, start int, length int, ids string, group string, id int"


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_json(request):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], request.param), encoding="utf-8") as file:
        return file.read()


def _texts():
    rng = random.Random(5)
    words = ["Plain", "words", "café,", "It's", "(odd)", "x_y", "12.5%", "ÉTÉ", "é", "''s", "<|endoftext|>", "naïve!",
             "日本語", "end.", "\x1cx", "a b", "'re", "don't", "ß", "–", "CO2"]
    texts = [rng.choice([" ", "  ", "\n", "\t"]).join(rng.choice(words) for _ in range(rng.randint(1, 60)))
             for _ in range(150)]
    return texts + [None, None, "", " \n", "word " * 3000, "x" * 5000, "one", "one"]


ROWS = [(i, t, "p", 1, 2, "i", "g", 4) for i, t in enumerate(_texts())] + [(3, "again", *"p", 1, 2, "i", "g", 4),
                                                                        (None, "no id", "p", 1, 2, "i", "g", 4)]


def test_ids_equal_those_of_whole_texts(tokenizer_json):
    tokenizer, ids = Tokenizer.from_str(tokenizer_json), packing.TokenIds(tokenizer_json)
    for text in _texts():
        want = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids(text), "<u4").tolist() == want, text


def test_sequences_hold_every_document_once(spark, tokenizer_json):
    tokenizer, size = Tokenizer.from_str(tokenizer_json), 128
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    found = packing.packed_sequences(docs, tokenizer_json, size=size, end_id=0).collect()
    texts, total = defaultdict(list), 0
    for row in found:
        ids, at = np.frombuffer(row.ids, "<u4").tolist(), 0
        assert len(ids) <= size
        total += len(ids)
        for part, after in zip(row.pieces, [*[p.offset for p in row.pieces[1:]], len(ids)]):
            assert part.offset == at < after
            texts[part.doc_id, part.piece].append(ids[at:after])
            at = after
    for row in ROWS:
        if row[0] == 3:  # two documents have this id
            continue
        want = tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [0]
        for piece, start in enumerate(range(0, len(want), size)):
            assert texts.pop((row[0], piece)) == [want[start:start + size]]
    assert {key[0] for key in texts} == {3}
    assert len(found) <= total / size * 1.05 + 1


def test_no_documents(spark, tokenizer_json):
    empty = spark.createDataFrame([], SCHEMA)
    assert packing.packed_sequences(empty, tokenizer_json).count() == 0


def test_pieces_go_where_the_squares_become_smallest():
    rng, size = random.Random(2), 30
    lengths = np.array([rng.randint(1, size) for _ in range(300)])
    sequence, offset = packing.sum_of_squares(lengths, size)
    used: dict[int, int] = {}
    squares = lambda levels: sum(n * n for n in np.bincount([size - u for u in levels if u < size], minlength=size))
    for i in np.argsort(-lengths, kind="stable"):
        room = [s for s, u in used.items() if u + lengths[i] <= size]
        result = lambda s: squares({**used, s: used.get(s, 0) + lengths[i]}.values())
        assert offset[i] == used.get(sequence[i], 0) and (sequence[i] in room or not room)
        assert not room or result(sequence[i]) == min(map(result, room))
        used[sequence[i]] = offset[i] + lengths[i]

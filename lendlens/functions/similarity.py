"""String similarity, computed for one text against many at a time.

* Edit similarity: ``1 - d / max(len_a, len_b)``, ``d`` the Levenshtein distance
  (insert, delete, replace each 1); two empty texts score 1.
* Subsequence ratio: ``200 * L / (len_a + len_b)`` rounded half to even to an
  integer, ``L`` the longest common subsequence; two empty texts score 100.

Lengths count code points. Both measures follow from how many characters two
texts share in order, and no two texts share more than the characters they have in
common in any order. That bound costs little, so a search for the best match
computes few scores: ``TextIndex`` visits candidates in blocks, those with the highest
bound first, and stops once no candidate left can win.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256
WORD_BITS = 63  # longer texts are worked on as Python integers

_bit_counts = np.frompyfunc(int.bit_count, 1, 1)


def _kind(text: str) -> type:
    """Type of numbers with a bit for each character of ``text``."""
    return np.uint64 if len(text) <= WORD_BITS else object


def _number(text: str, value: int) -> np.uint64 | int:
    return np.uint64(value) if len(text) <= WORD_BITS else value


def edit_similarity(shared: np.ndarray, length: int, lengths: np.ndarray) -> np.ndarray:
    """The score if ``shared`` characters of the longer text need no edit."""
    longest = np.maximum(np.maximum(length, lengths), 1)
    return np.where(np.maximum(length, lengths) == 0, 1.0, 1.0 - (longest - shared) / longest)


def subsequence_ratio(shared: np.ndarray, length: int, lengths: np.ndarray) -> np.ndarray:
    """The score if ``shared`` is the length of the longest common subsequence."""
    total = length + lengths
    return np.where(total == 0, 100.0, np.rint(200.0 * shared / np.maximum(total, 1)))


class TextIndex:
    """Texts to be compared with others, in an order of preference for equal scores."""

    def __init__(self, texts: list[str]):
        self.lengths = np.array([len(t) for t in texts], np.int64)
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        alphabet, codes = np.unique(points, return_inverse=True)
        self.code_of = {chr(point): code for code, point in enumerate(alphabet)}
        rows = np.repeat(np.arange(len(texts)), self.lengths)
        places = np.arange(len(points)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        self.codes = np.zeros((int(self.lengths.max(initial=0)), len(texts)), np.intp)  # a column per text
        self.codes[places, rows] = codes
        counts = np.bincount(codes * len(texts) + rows, minlength=len(alphabet) * len(texts))
        self.counts = counts.reshape(len(alphabet), len(texts)).astype(np.min_scalar_type(len(self.codes)))

    def in_common(self, text: str) -> np.ndarray:
        """How many characters each indexed text has in common with ``text``, in any order."""
        known = [c for c in set(text) if c in self.code_of]
        most = np.array([[min(text.count(c), len(self.codes))] for c in known], self.counts.dtype).reshape(-1, 1)
        return np.minimum(self.counts[[self.code_of[c] for c in known] or slice(0)], most).sum(axis=0, dtype=np.int64)

    def _steps(self, text: str, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each place: how many of ``rows`` (longest first) reach it, and which bits of ``text`` match them there."""
        bits = np.zeros(len(self.code_of) + 1, _kind(text))
        for i, c in enumerate(text):
            if c in self.code_of:
                bits[self.code_of[c]] |= _number(text, 1 << i)
        reach = np.searchsorted(-self.lengths[rows], -np.arange(1, self.lengths[rows].max(initial=0) + 1), "right")
        for place, n in enumerate(reach):
            yield n, bits[self.codes[place, rows[:n]]]

    def common_subsequence(self, text: str, rows: np.ndarray) -> np.ndarray:
        """Length of the longest common subsequence of ``text`` and each of ``rows``, which come longest first.

        Bit-parallel: a zero bit marks a character of ``text`` at which the length grows.
        """
        full = _number(text, (1 << len(text)) - 1)
        state = np.full(len(rows), full, _kind(text))
        for n, match in self._steps(text, rows):
            taken = state[:n] & match
            state[:n] = ((state[:n] + taken) | (state[:n] - taken)) & full
        ones = _bit_counts(state) if state.dtype == object else np.bitwise_count(state)
        return len(text) - ones.astype(np.int64)

    def unedited(self, text: str, rows: np.ndarray) -> np.ndarray:
        """The longer length less the edit distance, for ``text`` and each of ``rows``, which come longest first.

        Bit-parallel: bits tell where the distance rises or falls from one character of ``text`` to the next.
        """
        longest = np.maximum(self.lengths[rows], len(text))
        if not text:
            return longest - self.lengths[rows]
        full, last, one = (_number(text, x) for x in ((1 << len(text)) - 1, len(text) - 1, 1))
        rise, fall = np.full(len(rows), full, _kind(text)), np.full(len(rows), full ^ full, _kind(text))
        distance = np.full(len(rows), len(text), np.int64)
        for n, match in self._steps(text, rows):
            up, down = rise[:n], fall[:n]
            across = ((((match & up) + up) ^ up) | match) & full
            more, less, either = down | (full ^ (across | up)), up & across, match | down
            distance[:n] += ((more >> last) & one).astype(np.int64) - ((less >> last) & one).astype(np.int64)
            more, less = ((more << one) | one) & full, (less << one) & full
            rise[:n], fall[:n] = less | (full ^ (either | more)), more & either
        return longest - distance

    def best_match(self, text: str, measure: Measure, least: float) -> tuple[int, float] | None:
        """The first indexed text of the highest score, and the score, if it is positive and at least ``least``."""
        score = lambda shared, rows: measure.score(shared, len(text), self.lengths[rows])
        bounds = score(self.in_common(text), slice(None))
        left = np.flatnonzero((bounds >= least) & (bounds > 0))
        left = left[np.argsort(-bounds[left], kind="stable")]
        best = None
        for first in range(0, len(left), BLOCK):
            block = left[first:first + BLOCK]
            if best:
                if bounds[block[0]] < best[1]:
                    break
                block = block[(bounds[block] > best[1]) | (block < best[0])]
            block = block[np.argsort(-self.lengths[block], kind="stable")]
            scores = score(measure.shared(self, text, block), block)
            top = float(scores.max(initial=0))
            if top > 0 and top >= least and (not best or top >= best[1]):
                found = int(block[scores == top].min())
                best = (found, top) if not best or top > best[1] else (min(found, best[0]), top)
        return best


@dataclass(frozen=True)
class Measure:
    """How to score texts by what they share, and how to find what they share."""

    score: Callable[[np.ndarray, int, np.ndarray], np.ndarray]
    shared: Callable[[TextIndex, str, np.ndarray], np.ndarray]


EDIT_SIMILARITY = Measure(edit_similarity, TextIndex.unedited)
SUBSEQUENCE_RATIO = Measure(subsequence_ratio, TextIndex.common_subsequence)


def percent(similarity: Column) -> Column:
    """An edit similarity on the 0-100 scale, rounded to 6 places so float error
    such as ``(1 - 7/10) * 100 = 30.000000000000004`` cannot move it across a bin edge."""
    return F.round(similarity * 100, 6)

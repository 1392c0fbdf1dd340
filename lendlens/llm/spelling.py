"""Group spelling variants: rare words that differ in one letter from a far more frequent one.

Words one edit apart are found by reduced-alphabet generation. Every letter is
hashed to one of a few symbols, which makes words short of letters but not of
length. Words one edit apart are then at most one edit apart in reduced form, and
so few symbols are possible at each place that all reduced words within one edit
can be generated. They are joined with the reduced vocabulary, and the words
found that way are compared as they are written.

The number of symbols follows the size of the vocabulary, so that a reduced word
stands for few words however large the corpus is.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.session import shared_dir
from lendlens.sources.tables import stage_table

LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))
SYMBOLS = "0123456789abcdef"
MIN_SYMBOLS = 4

# Distinct words that a task counts before it hands them on.
WORDS_AT_ONCE = 1 << 19


def word_counts(docs: DataFrame, min_length: int, text_col: str = "text") -> DataFrame:
    """(word, n): how often each word of ``min_length`` letters or more occurs in all texts.

    Words are runs of the letters A-Z, a-z and U+00C0-U+00FF; only A-Z are lower-cased.
    """
    long_word = re.compile(f"[a-zÀ-ÿ]{{{min_length},}}")

    def batch_of(counts: Counter[str]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                               ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                # Lower-casing bytes changes A-Z alone.
                counts.update(long_word.findall((text.as_py() or b"").lower().decode()))
                if len(counts) > WORDS_AT_ONCE:
                    yield batch_of(counts)
                    counts.clear()
        yield batch_of(counts)

    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def reduced(word: Column, symbols: str) -> Column:
    """``word`` with each letter replaced by one of ``symbols``."""
    return F.translate(word, LETTERS, "".join(symbols[i % len(symbols)] for i in range(len(LETTERS))))


def one_edit_neighbourhood(word: Column, symbols: str) -> Column:
    """Every string over ``symbols`` that is at most one edit away from ``word``, once."""
    def at_each_place(places: int, letter: str, replaced: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(word) + places),
                           lambda i: F.overlay(word, F.lit(letter), i, F.lit(replaced)))

    edits = [F.array(word), at_each_place(0, "", 1)]
    for symbol in symbols:
        edits += [at_each_place(0, symbol, 1), at_each_place(1, symbol, 0)]
    return F.array_distinct(F.concat(*edits))


def words_one_edit_apart(words: DataFrame, symbols: str) -> DataFrame:
    """(word, near, near_n) for every two of ``words`` that differ by one letter added, lost or replaced."""
    form = reduced(F.col("word"), symbols)
    asking = words.select("word", F.explode(one_edit_neighbourhood(form, symbols)).alias("reduced"))
    known = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), form.alias("reduced"))
    one_edit = (F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1)
    # Spark takes the neighbourhoods for as small as the words they come from, and would broadcast them.
    return asking.hint("merge").join(known, "reduced").where(one_edit).drop("reduced")


def with_roots(forms: DataFrame, longest: int) -> DataFrame:
    """(word, root): the end of the chain of forms that starts at each word, of at most ``longest`` steps."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    for _ in range(math.ceil(math.log2(max(1, longest)))):  # every pass doubles the steps taken
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        roots = roots.checkpoint()
    return roots


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5,
                      text_col: str = "text") -> DataFrame:
    """Every word of ``docs`` with the word that it is probably a variant of.

    Words have ``min_length`` letters and ``min_count`` occurrences or more, counted
    over all texts. ``form`` is the most frequent word one edit away (of equally frequent
    ones, the first by code points), if it occurs at least ``ratio`` times as often;
    ``root`` is where the forms lead in the end, or the word itself. Returns word, form,
    root, n, n_near (how many words are one edit away) and form_n. ``ratio`` must be over
    1, so that no chain of forms is a circle. Null and empty texts hold no words; other
    columns are ignored.
    """
    if ratio <= 1:
        raise ValueError("ratio must be over 1")
    spark = docs.sparkSession
    shared_dir(spark)
    words = stage_table(spark, word_counts(docs, min_length, text_col).where(F.col("n") >= min_count), "words")
    size, most = words.agg(F.count("*"), F.max("n")).first()
    # Words of ten letters have about as many reduced forms as there are words.
    symbols = SYMBOLS[:max(MIN_SYMBOLS, math.ceil(size ** 0.1))]
    near = words_one_edit_apart(words, symbols).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(-F.col("best.rank") >= F.col("n") * ratio, F.struct(F.col("best.near").alias("form"),
                                                                   (-F.col("best.rank")).alias("n"))).alias("of"))
    found = found.select("word", F.col("of.form").alias("form"), "n", "n_near", F.col("of.n").alias("form_n"))
    found = found.checkpoint()
    longest = math.ceil(math.log(max(most or 1, 1), ratio)) + 1
    roots = with_roots(found.where("form is not null"), longest)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                                                    "n_near", "form_n")

"""The corpus operators applied to the corpus tables, one function per result.

Each takes ``(spark, tables_dir)`` and reads ``<tables_dir>/<table>.parquet``:
``documents`` (doc_id, text, source, lang), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm import (contamination, extraction, language, licences, mixing, near_duplicates, nearest,
                          packing, passages, quality)
from lendlens.sources.tables import table_path


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near duplicates.

    Four-word shingles; fingerprints link at up to four differing bits.
    """
    groups = near_duplicates.near_duplicate_groups(corpus_table(spark, tables_dir, "documents"), shingle=4, radius=4)
    return groups.withColumn("fingerprint", near_duplicates.as_hex(groups["fingerprint"]))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each: sources weigh 1, 2, 3 in turn, at most 3 epochs."""
    return mixing.mix(corpus_table(spark, tables_dir, "documents"), weights=(1, 2, 3), max_epochs=3).drop("text_key")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that are not held out."""
    return quality.score_quality(corpus_table(spark, tables_dir, "documents"),
                                 corpus_table(spark, tables_dir, "labels"), threshold=0.7)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document shares with the benchmark, in windows of ten words."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination.benchmark_matches(docs, corpus_table(spark, tables_dir, "benchmark"), window=10)
    match = F.col("benchmark_match")
    return found.select("doc_id", match["n_words"].alias("n_words"), match["n_hit"].alias("n_hit"),
                        F.size(match["items"]).cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(match["items"], ",").cast("binary"), 256).alias("items_sha256"),
                        (match["n_hit"] > 0).alias("contaminated"),
                        match["longest"].alias("longest_match"), match["spans"].alias("spans"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = corpus_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extraction.extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("bigint"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors, by inner product, of every hundredth embedding."""
    return nearest.top_k(corpus_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10, scale=1024)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the windows of 35 words that repeat anywhere."""
    left = passages.remove_repeats(corpus_table(spark, tables_dir, "documents"), length=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup and address."""
    pages = corpus_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return language.identify_languages(pages, corpus_table(spark, tables_dir, "documents"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence sentences and licences that every document states."""
    return licences.find_licences(corpus_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document's tokens go in training sequences of 2048 tokens.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; by default it is what the environment
    variable ``TOKENIZER_DIR`` names. Only the driver reads the file.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = packing.token_pieces(corpus_table(spark, tables_dir, "documents"), file.read(), size=2048)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), size=2048)

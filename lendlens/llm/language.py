"""The language of web pages, by fusing several kinds of evidence.

Bayes' rule combines, for each language, how likely the page's text is in it,
how likely a page in it declares the language that the markup does, and how
common it is on the page's host. The host's prior is smoothed towards that of
its domain, which is smoothed towards that of the address suffix, and that
towards the whole web; all come from grouped sums over all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.llm.extraction import main_text
from lendlens.sources.tables import stage_table

# Labelled texts of each language that the text model is fitted to at most, about.
TEXTS_PER_LANGUAGE = 2_000
BINS = 1 << 14  # hashed sequences of three bytes
# Neighbouring sequences overlap, so a text counts for no more than this many independent ones.
TEXT_WEIGHT = 30
# How often pages declare the language that they are in.
DECLARED_RIGHT = 0.9
# Pages by which a parent's prior counts for each host, domain and suffix.
SMOOTHING = 5.0
_DECLARED = re.compile(r"<html[^>]*?\slang\s*=\s*[\"']?([a-zA-Z]{2,3})", re.I)


def sequence_counts(text: str) -> np.ndarray:
    """How often each bin of three-byte sequences occurs in ``text``, lower-cased, marks left out."""
    raw = np.frombuffer(" ".join(re.findall(r"[^\W\d_]+", text.lower())).encode(), np.uint8).astype(np.uint32)
    if len(raw) < 3:
        return np.zeros(BINS, np.int64)
    codes = (raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761)
    return np.bincount(codes >> np.uint32(18), minlength=BINS)


def text_model(texts: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages of ``texts``, and the logarithm of each bin's share in each (bins x languages).

    Every language counts, however rare. Uses a sample of about ``TEXTS_PER_LANGUAGE``
    texts of each that has more, else all; null texts and languages are left out.
    """
    rows = texts.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.empty((BINS, 0))
    share = F.lit(TEXTS_PER_LANGUAGE) / F.element_at(F.create_map(*[F.lit(x) for s in sizes.items() for x in s]), F.col("lang"))

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for lang, own in part.groupby("lang"):
                counts = sum(map(sequence_counts, own["text"]))
                full = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": lang, "bin": full, "n": counts[full]})

    found = (rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))
             .mapInPandas(count, "lang string, bin int, n bigint").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full((BINS, len(languages)), 0.5)
    np.add.at(counts, (found["bin"].to_numpy(int), np.searchsorted(languages, found["lang"]).astype(int)), found["n"])
    return languages, np.log(counts / counts.sum(axis=0))


def page_evidence(html: str | None, languages: list[str], model: np.ndarray) -> np.ndarray:
    """Log likelihood of a page's text and declared language in each language."""
    counts = sequence_counts(main_text(html))
    evidence = counts @ model * min(1.0, TEXT_WEIGHT / max(1, counts.sum()))
    declared = _DECLARED.search(html or "")
    if declared and declared[1].lower() in languages:
        right = np.array(languages) == declared[1].lower()
        evidence = evidence + np.log(np.where(right, DECLARED_RIGHT, (1 - DECLARED_RIGHT) / max(1, len(languages) - 1)))
    return evidence - np.logaddexp.reduce(evidence)


def identify_languages(pages: DataFrame, texts: DataFrame, url_col: str = "url", html_col: str = "html",
                       text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``pages`` without ``html_col``, with the most likely ``language`` and its ``confidence``.

    ``texts`` holds example texts with their language. A page without text or
    declaration gets its host's most common language, one without an address
    the web's. Columns that are named like the results already are replaced. With
    no examples, both results are null.
    """
    languages, model = text_model(texts, text_col, lang_col)
    others = pages.drop(html_col, "language", "confidence")
    if not languages:
        return others.withColumns({"language": F.lit(None).cast("string"), "confidence": F.lit(None).cast("double")})
    each = range(len(languages))

    @F.pandas_udf("array<double>")
    def evidence(html: pd.Series) -> pd.Series:
        return pd.Series([np.exp(page_evidence(h, languages, model)).tolist() for h in html])

    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^\w+://(?:[^/@]*@)?([^/:?#]*)", 1))
    scored = stage_table(pages.sparkSession, pages.select(
        F.struct(*others.columns).alias("page"), host.alias("host"), evidence(html_col).alias("own")), "page_evidence")

    def sums(rows: DataFrame, key: Column, name: str) -> DataFrame:
        """Pages of each language for each ``key``, under ``name``."""
        return rows.groupBy(key.alias(name)).agg(F.array(*[F.sum(F.col("n")[i]) for i in each]).alias("n"))

    def smooth(n: Column, parent: Column) -> Column:
        total = F.aggregate(n, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(n, parent, lambda x, p: (x + SMOOTHING * p) / (total + SMOOTHING))

    # From the hosts up, then the priors from the top down.
    hosts = stage_table(pages.sparkSession, sums(scored.select("host", F.col("own").alias("n")), F.col("host"), "host"), "hosts")
    domain, suffix = (F.substring_index("host", ".", -k) for k in (2, 1))
    domains = sums(hosts, domain, "domain")
    suffixes = sums(hosts, suffix, "suffix")
    everywhere = sums(hosts, F.lit(1), "all").first()
    flat = F.lit([1.0 / len(languages)] * len(languages))
    world = smooth(F.lit(list(everywhere["n"]) if everywhere else [0.0] * len(languages)), flat)
    suffixes = suffixes.select("suffix", smooth(F.col("n"), world).alias("suffix_prior"))
    domains = domains.withColumn("suffix", F.substring_index("domain", ".", -1)).join(suffixes, "suffix").select(
        "domain", smooth(F.col("n"), F.col("suffix_prior")).alias("domain_prior"))
    priors = hosts.withColumn("domain", domain).join(domains, "domain").select("host", "n", "domain_prior")

    # A page doesn't vote for itself.
    rest = F.zip_with("n", "own", lambda n, o: F.greatest(n - o, F.lit(0.0)))
    fused = F.zip_with("own", smooth(rest, F.col("domain_prior")), lambda o, p: o * p)
    best = F.array_max("fused")
    return (scored.join(priors, "host").withColumn("fused", fused).select(
        "page.*", F.element_at(F.lit(languages), F.array_position("fused", best).cast("int")).alias("language"),
        (best / F.aggregate("fused", F.lit(0.0), lambda a, x: a + x)).alias("confidence")))

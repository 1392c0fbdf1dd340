"""Text expressions: space stripping, app-name normalisation, keyword tests, number parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-number and decimal-number text, as accepted from crawled store figures.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def strip_spaces(col: Column) -> Column:
    """Remove every ASCII space, inner ones too (other white space is kept)."""
    return F.replace(col, F.lit(" "), F.lit(""))


def normalize_install_name(name: Column) -> Column:
    """Device-reported app name: upper-cased, ASCII spaces removed; null stays null."""
    return strip_spaces(F.upper(name))


def normalize_catalog_name(title: Column) -> Column:
    """Store title as an app name: upper-cased, cut before the first ':' or '-', spaces removed."""
    return strip_spaces(F.regexp_replace(F.upper(title), r"(?s)[:\-].*$", ""))


def whole_number(text: Column) -> Column:
    """BIGINT value of whole-number text; null for anything else."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))


def decimal_number(text: Column) -> Column:
    """DOUBLE value of decimal-number text; null when empty or not a number."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def contains_any(col: Column, keywords: Sequence[str]) -> Column:
    """True when the lower-cased text contains any keyword (lower-cased); false for null text."""
    low = F.lower(col)
    hit = F.lit(False)
    for keyword in keywords:
        hit = hit | F.coalesce(low.contains(keyword.lower()), F.lit(False))
    return hit

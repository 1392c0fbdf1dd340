"""Date expressions: strict parsing of captured date text and whole-year ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of a captured date: ISO with two-digit month and day, or
# slashes with one- or two-digit month and day.
DATE_TEXT_PATTERNS = (
    r"^(\d{4})-(\d{2})-(\d{2})$",
    r"^(\d{4})/(\d{1,2})/(\d{1,2})$",
)

# Mean Gregorian year in days, used to turn a day count into whole years.
DAYS_PER_YEAR = 365.2425


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing white space (not only the ASCII space ``trim`` removes)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_date_text(text: Column, patterns: tuple[str, ...] = DATE_TEXT_PATTERNS) -> Column:
    """The date a text denotes, or null when it fits no pattern or is no real calendar date.

    Year, month and day are pulled out by the first matching pattern and
    rebuilt as ``yyyy-MM-dd``; the strict ``try_to_date`` then rejects
    impossible days such as February 30 or month 00.
    """
    t = strip_whitespace(text)
    parts = None
    for pattern in patterns:
        ymd = F.concat_ws("-", F.regexp_extract(t, pattern, 1),
                          F.lpad(F.regexp_extract(t, pattern, 2), 2, "0"),
                          F.lpad(F.regexp_extract(t, pattern, 3), 2, "0"))
        parts = F.when(t.rlike(pattern), ymd) if parts is None else parts.when(t.rlike(pattern), ymd)
    parsed = F.try_to_date(parts, "yyyy-MM-dd")
    return F.when(F.year(parsed) >= 1, parsed)


def whole_years(start: Column, as_of: str | dt.date) -> Column:
    """Whole years from ``start`` to ``as_of``: days over the mean year, rounded down."""
    day = F.lit(dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of)
    return F.floor(F.datediff(day, start) / F.lit(DAYS_PER_YEAR)).cast("int")


def parse_date_columns(df, like: str, patterns: tuple[str, ...] = DATE_TEXT_PATTERNS, strict: bool = True):
    """Parse every string column whose name contains ``like`` into a date.

    With ``strict``, a non-empty text that fits no pattern raises an error
    instead of silently becoming null; empty and null texts are null.
    """
    from pyspark.sql import types as T

    cols = {}
    for field in df.schema.fields:
        if like in field.name and isinstance(field.dataType, T.StringType):
            text = F.col(f"`{field.name}`")
            parsed = parse_date_text(text, patterns)
            if strict:
                bad = parsed.isNull() & (strip_whitespace(text) != "")
                parsed = F.when(bad, F.raise_error(F.concat(F.lit(f"unreadable date in {field.name}: "), text))
                                ).otherwise(parsed).cast("date")
            cols[field.name] = parsed
    return df.withColumns(cols)

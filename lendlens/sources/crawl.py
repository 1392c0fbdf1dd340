"""App-store crawl ingestion.

The first crawl is a folder of text dumps, one file per store category, each a
run of ``key : value`` lines per app (``title`` first). The second crawl is a
table with one row per listing. Both become the listing schema::

    title, app_id, score DOUBLE, installs STRING, ratings BIGINT, reviews BIGINT, category

Parsing is narrow (no shuffle): every dump is split into records at the lines
that begin ``title : ``, and each field is pulled out of its record with one
anchored regular expression, so a record that lacks a field gets a null there
instead of shifting later values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.text import decimal_number, strip_spaces, whole_number

# Fields of a dump record, in the order the crawler writes them.
DUMP_FIELDS = ("title", "appId", "score", "installs", "ratings", "reviews")
RECORD_START = "title : "

LISTING_COLUMNS = ("title", "app_id", "score", "installs", "ratings", "reviews", "category")


def read_crawl_folder(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """A folder of dump files as ``(file_name, content)`` rows, one per file.

    ``_metadata.file_name`` is percent-encoded; ``+`` is protected before
    decoding so a literal plus survives.
    """
    files = spark.read.text(path, wholetext=True, pathGlobFilter=glob)
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return files.select(name.alias("file_name"), F.col("value").alias("content"))


def category_from_file_name(file_name):
    """The store category a dump file stands for: its name without ``.txt`` and ASCII spaces."""
    return strip_spaces(F.regexp_replace(file_name, r"(?i)\.txt$", ""))


def _field(record, key: str):
    pattern = rf"(?dm)^{key} : ([^\n]*)"
    value = F.regexp_replace(F.regexp_extract(record, pattern, 1), r"\r\z", "")
    return F.when(record.rlike(rf"(?dm)^{key} : "), value)


def parse_crawl_dumps(dumps: DataFrame, fields: Sequence[str] = DUMP_FIELDS) -> DataFrame:
    """One row per app record of the ``.txt`` dumps: file_name, position and the parsed fields."""
    txt = dumps.filter(F.lower(F.col("file_name")).endswith(".txt"))
    records = F.split(F.col("content"), rf"\n(?={RECORD_START})")
    preamble = (~F.col("content").startswith(RECORD_START)).cast("int")
    exploded = txt.select("file_name", preamble.alias("_pre"), F.posexplode(records).alias("_pos", "_rec"))
    rec = F.col("_rec")
    parsed = exploded.select(
        "file_name",
        (F.col("_pos") + 1 - F.col("_pre")).cast("int").alias("position"),
        *[_field(rec, f).alias(f"_{f}") for f in fields],
    ).filter(F.col("position") >= 1)
    return parsed.select(
        "file_name", "position",
        F.col("_title").alias("title"),
        strip_spaces(F.col("_appId")).alias("app_id"),
        decimal_number(F.col("_score")).alias("score"),
        F.col("_installs").alias("installs"),
        whole_number(F.col("_ratings")).alias("ratings"),
        whole_number(F.col("_reviews")).alias("reviews"),
        category_from_file_name(F.col("file_name")).alias("category"),
    )


def ingest_store_listings(listings: DataFrame) -> DataFrame:
    """The second crawl in the listing schema; ids and titles lose their ASCII spaces."""
    return listings.select(
        "row_seq",
        strip_spaces(F.col("title")).alias("title"),
        strip_spaces(F.col("appId")).alias("app_id"),
        decimal_number(F.col("score")).alias("score"),
        F.col("installs"),
        whole_number(F.col("ratings")).alias("ratings"),
        whole_number(F.col("reviews")).alias("reviews"),
        F.col("genreId").alias("category"),
    )


def read_store_listings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The second crawl from a CSV or Parquet file, in the listing schema."""
    from lendlens.sources.tables import STORE_LISTINGS, load_table

    spaces = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"} if fmt == "csv" else {}
    return ingest_store_listings(load_table(spark, path, fmt, STORE_LISTINGS, **spaces))

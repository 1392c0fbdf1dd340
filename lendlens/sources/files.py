"""CSV inputs: single headed files and folders of them.

Text exports mark missing values in several ways (an empty cell, ``NULL``,
``NA``), also in columns of numbers and dates. So every column is read as text,
these texts become null, and the rest is cast to the declared type; a text that
doesn't parse fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlens.functions.dates import parse_date_columns
from lendlens.operators.ordering import with_sequence
from lendlens.sources.records import csv_records
from lendlens.sources.tables import APP_INSTALLS, LOAN_ORDERS

# Cell texts that mean "missing" in the exported files.
NULL_TOKENS = ("", "NULL", "NA")
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# Rows are numbered by their file and their place in it, which is below 2^FILE_BITS.
FILE_BITS = 43


# Quotes within a quoted cell are doubled; an empty cell is missing, a quoted empty one is not.
CSV_OPTIONS = {"nullValue": "NULL", "emptyValue": "", "mode": "FAILFAST", "multiLine": "true", "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _cells(record: str, names: Sequence[str]) -> Column:
    """A CSV record as a struct of texts called ``names``."""
    return F.from_csv(record, ", ".join(f"`{name}` string" for name in names), CSV_OPTIONS)


def _read_text(spark: SparkSession, path: str, schema: T.StructType, glob: str = "*",
               check_header: bool = False) -> DataFrame:
    """The columns of ``schema`` as text, by position; with ``check_header``, each file's header must name them."""
    names = schema.fieldNames()
    rows = csv_records(spark, path, glob).select("file", "number", _cells("record", names).alias("cells"))
    is_header = F.col("number") == 0
    if check_header:
        known = F.array("cells.*") == F.array(*map(F.lit, names))
        is_header = F.when(is_header & ~known, F.raise_error(F.concat(F.lit("unexpected header in "), F.col("file")))
                           ).otherwise(is_header)
    return rows.filter(~is_header).select("cells.*")


def _typed(df: DataFrame, schema: T.StructType, tokens: Sequence[str], timestamp_format: str) -> DataFrame:
    """Missing-value texts become null in columns of any type; other texts must parse, or the job fails."""
    def column(field: T.StructField) -> Column:
        text = F.when(~F.col(field.name).isin(list(tokens)), F.col(field.name)) if tokens else F.col(field.name)
        if isinstance(field.dataType, T.TimestampNTZType):
            return F.to_timestamp_ntz(text, F.lit(timestamp_format))
        return text.cast(field.dataType)

    return df.select(*[column(f).alias(f.name) for f in schema.fields])


def csv_scan(spark: SparkSession, path: str, schema: T.StructType,
             null_tokens: Sequence[str] = NULL_TOKENS, timestamp_format: str = TIMESTAMP_FORMAT) -> DataFrame:
    """A headed CSV file (quoted fields allowed) read with a declared schema."""
    return _typed(_read_text(spark, path, schema), schema, null_tokens, timestamp_format)


def csv_folder_scan(spark: SparkSession, folder: str, schema: T.StructType,
                    null_tokens: Sequence[str] = NULL_TOKENS,
                    timestamp_format: str = TIMESTAMP_FORMAT) -> DataFrame:
    """Every ``.csv`` file of a folder stacked into one table; other files are skipped.

    Headers are checked against the schema's column names, so a file whose
    columns are in another order fails instead of silently swapping values;
    read such layouts separately and stack them with ``unionByName``.
    """
    return _typed(_read_text(spark, folder, schema, "*.csv", check_header=True), schema, null_tokens, timestamp_format)


def rows_by_header(spark: SparkSession, path: str, names: Sequence[str], number: str = "row_seq") -> DataFrame:
    """Columns ``names``, all as text, from the ``.csv`` files at ``path``, matched by each file's own header.

    ``number`` is added unless it is among the names: unique and ascending by
    file name, then by position in the file. A file whose header doesn't hold
    exactly ``names``, in any order, fails the job.
    """
    cells = _cells("record", [f"cell_{i}" for i in range(len(names))])
    rows = csv_records(spark, path, "*.csv").select("file", "file_name", "number", cells.alias("cells")).select(
        "file", "file_name", F.col("number").alias("at"), F.array("cells.*").alias("cells"))
    headers = with_sequence(rows.filter("at = 0").select("file", "file_name", F.col("cells").alias("header")),
                            ["file_name", "file"], "nth")
    # One row a file, so the records needn't be shuffled.
    found = rows.filter("at > 0").drop("file_name").join(F.broadcast(headers.drop("file_name")), "file", "left")
    known = F.sort_array("header") == F.sort_array(F.array(*map(F.lit, names)))
    place = F.when(known, F.array_position("header", F.lit(names[0]))).otherwise(
        F.raise_error(F.concat(F.lit("unexpected header in "), F.col("file"))))
    columns = [F.element_at("cells", F.array_position("header", F.lit(n)).cast("int")).alias(n) for n in names]
    if number not in names:
        columns.append((F.shiftleft(F.col("nth") - 1, FILE_BITS) + F.col("at")).cast("string").alias(number))
    return found.filter(place > 0).select(*columns)


def read_install_log(spark: SparkSession, folder: str) -> DataFrame:
    """The raw app-install log, a folder of headed ``.csv`` files without row numbers, in the declared schema."""
    names = [f.name for f in APP_INSTALLS.fields if f.name != "row_seq"]
    return _typed(rows_by_header(spark, folder, names), APP_INSTALLS, NULL_TOKENS, TIMESTAMP_FORMAT)


# Headers of the order export as written by the lending system: the three date columns are named
# in Chinese (creation date, due date, repayment date).
ORDER_EXPORT_RENAMES = {"生成日期": "created_date", "到期日期": "due_date", "還款日期": "repaid_date"}
ORDER_EXPORT_DATE_MARK = "日期"


def read_order_export(spark: SparkSession, path: str) -> DataFrame:
    """The raw order export (CSV) in the declared order schema.

    Every column is read as text first; the date columns (their headers contain
    ``日期``, "date") are parsed strictly, so an unreadable date fails the job. An
    export without ``row_seq`` gets it from the order of its lines.
    """
    header = spark.read.option("header", "true").option("pathGlobFilter", "*.csv").csv(path).columns
    raw = rows_by_header(spark, path, header)
    raw = _typed(raw, T.StructType([T.StructField(c, T.StringType()) for c in raw.columns]), NULL_TOKENS, "")
    parsed = parse_date_columns(raw, ORDER_EXPORT_DATE_MARK).withColumnsRenamed(ORDER_EXPORT_RENAMES)
    return parsed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LOAN_ORDERS.fields])

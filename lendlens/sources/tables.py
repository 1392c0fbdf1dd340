"""Declared schemas of the input tables, and table read/write helpers.

Every input is read with its schema declared, never inferred, so a file whose
layout drifts fails at the scan instead of silently changing types. Parquet
keeps column pruning and filter pushdown at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lendlens.session import run_folder

LOAN_ORDERS = T.StructType([
    T.StructField("row_seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("order_no", T.StringType()),
    T.StructField("leng_order_no", T.StringType()),
    T.StructField("is_passive_leng", T.IntegerType()),
    T.StructField("is_leng", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("device_money", T.DecimalType(18, 2)),
    T.StructField("created_date", T.DateType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("repaid_date", T.DateType()),
])

RISK_SCORES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("provider", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("rank", T.StringType()),
    T.StructField("create_time", T.TimestampNTZType()),
])

# The patch carries the same six columns as the risk table.
RISK_PATCH = RISK_SCORES

CERTIFICATIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("birthday", T.StringType()),
    T.StructField("gender", T.StringType()),
])

CRAWL_DUMPS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.StringType()),
])

STORE_LISTINGS = T.StructType([
    T.StructField("row_seq", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("appId", T.StringType()),
    T.StructField("genreId", T.StringType()),
    T.StructField("score", T.StringType()),
    T.StructField("installs", T.StringType()),
    T.StructField("ratings", T.StringType()),
    T.StructField("reviews", T.StringType()),
])

APP_INSTALLS = T.StructType([
    T.StructField("row_seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("package_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("create_time", T.TimestampNTZType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "loan_orders": LOAN_ORDERS,
    "risk_scores": RISK_SCORES,
    "risk_patch": RISK_PATCH,
    "certifications": CERTIFICATIONS,
    "crawl_dumps": CRAWL_DUMPS,
    "store_listings": STORE_LISTINGS,
    "app_installs": APP_INSTALLS,
}

INPUT_TABLES = tuple(SCHEMAS)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one input table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                **options: str) -> str:
    """Write ``df`` to ``path`` (a folder) and return the path."""
    writer = df.write.format(fmt).mode(mode)
    if fmt == "csv":
        options.setdefault("header", "true")
        options.setdefault("escape", '"')
        options.setdefault("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        # Leading and trailing spaces are data (device-reported names carry them).
        options.setdefault("ignoreLeadingWhiteSpace", "false")
        options.setdefault("ignoreTrailingWhiteSpace", "false")
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)
    return path


def load_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None,
               **options: str) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        options.setdefault("header", "true")
        options.setdefault("escape", '"')
        options.setdefault("multiLine", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def stage_table(spark: SparkSession, df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a fresh folder below the shared folder and read it back.

    Used where a job publishes a table and continues from the written copy:
    the lineage is cut there, so a lost executor recomputes from the files,
    not from the raw inputs, and later stages read what was published.
    """
    path = run_folder(spark, "tables", name)
    write_table(df, path, fmt=fmt)
    return load_table(spark, path, fmt=fmt, schema=df.schema if fmt != "parquet" else None)


def publish_table(spark: SparkSession, df: DataFrame, name: str, out_path: str | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """Write a result table to ``out_path`` (or a fresh shared folder) and return the written copy."""
    if out_path is None:
        return stage_table(spark, df, name, fmt=fmt)
    write_table(df, out_path, fmt=fmt)
    return load_table(spark, out_path, fmt=fmt, schema=df.schema if fmt != "parquet" else None)

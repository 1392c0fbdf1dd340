"""The de-duplicated install table, kept up to date as new parts of the log arrive.

The table is cut into buckets of users. A new part of the log is merged into the buckets
that it touches, in one aggregate of first sightings; only those are read and written again, together with what they say about each app. Every merge writes to a new folder
and then commits a list of the folder that holds each bucket. Readers follow the last
list, so an interrupted merge changes nothing, and repeating one changes nothing either.

Layout of a store: ``installs/<folder>/bucket=<n>``, ``apps/<folder>/bucket=<n>`` and
``commits/<number>-<folder>``. One merge runs at a time. Folders that no recent list
names can be deleted at any time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.operators import installs as I
from lendlens.operators.loans import first_row_per_key

BUCKETS = 64
INSTALLS = "row_seq bigint, user_id bigint, app_id string, name string, create_time timestamp_ntz, bucket int"
APPS = ("app_id string, device struct<row_seq: bigint, name_norm: string>, first_seq bigint, install_rows bigint, "
        "bucket int")


def _last_commit(spark: SparkSession, store: str) -> tuple[int, dict[int, str]]:
    """The number of the last complete commit (0 if none) and the folder that holds each bucket."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/commits/*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    last = max((status.getPath().getParent().getName() for status in found), default="")
    rows = spark.read.parquet(f"{store}/commits/{last}").collect() if last else []  # one for each bucket
    return int(last.partition("-")[0] or 0), {r.bucket: r.folder for r in rows}


def _read(spark: SparkSession, store: str, table: str, schema: str, folders: dict[int, str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    paths = [f"{store}/{table}/{folder}/bucket={bucket}" for bucket, folder in sorted(folders.items())]
    # The bucket is part of the path, below a folder that differs: take it from there.
    bucket = F.regexp_extract("_metadata.file_path", r"/bucket=(\d+)/[^/]*$", 1).cast("int")
    columns = schema.rpartition(",")[0]
    return spark.read.schema(columns).parquet(*paths).withColumn("bucket", bucket)


def add_installs(log: DataFrame, store: str) -> None:
    """Merge new rows of the install log into the store."""
    spark = log.sparkSession
    last, folders = _last_commit(spark, store)
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(BUCKETS)).cast("int")
    new = I.raw_installs(log).select(*I.INSTALL_COLUMNS).withColumn("bucket", bucket)
    touched = [r.bucket for r in new.select("bucket").distinct().collect()]
    old = _read(spark, store, "installs", INSTALLS, {b: folders[b] for b in touched if b in folders})
    merged = first_row_per_key(old.unionByName(new), ["bucket", "user_id", "app_id"])
    folder = uuid.uuid4().hex
    if not touched:
        return
    merged.repartition("bucket").write.partitionBy("bucket").parquet(f"{store}/installs/{folder}")
    own = {b: folder for b in touched}
    facts = I.app_facts(_read(spark, store, "installs", INSTALLS, own), "bucket")
    facts.repartition("bucket").write.partitionBy("bucket").parquet(f"{store}/apps/{folder}")
    commit = spark.createDataFrame(sorted((folders | own).items()), "bucket int, folder string")
    commit.coalesce(1).write.parquet(f"{store}/commits/{last + 1:012d}-{folder}")


def stored_installs(spark: SparkSession, store: str) -> DataFrame:
    """The first sighting of each app on each user's device, over all batches."""
    return _read(spark, store, "installs", INSTALLS, _last_commit(spark, store)[1]).select(*I.INSTALL_COLUMNS)


def stored_app_facts(spark: SparkSession, store: str) -> DataFrame:
    """What the stored installs say about each app, without reading them."""
    return I.merged_app_facts(_read(spark, store, "apps", APPS, _last_commit(spark, store)[1]))

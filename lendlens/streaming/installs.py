"""The install log as a stream into the de-duplicated install table.

New log files land in a folder. Each micro-batch is merged into an install store
(see ``lendlens.sources.install_store``), which keeps the first sighting of each app on
each user's device whatever order the rows arrive in. The stream itself keeps no state
but the files it has read, which its checkpoint records; a batch that is repeated after
a crash merges the same rows again and changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lendlens.sources.install_store import add_installs
from lendlens.sources.tables import APP_INSTALLS


def install_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet",
                   files_per_batch: int | None = None) -> DataFrame:
    """The install-log files of ``source_dir``, or that one file, as a stream with the declared schema."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_dir)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isFile():
        source_dir, glob = path.getParent().toString(), path.getName()
    reader = spark.readStream.schema(APP_INSTALLS).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start_dedupe(spark: SparkSession, source_dir: str, store: str, checkpoint_path: str,
                 glob: str = "*.parquet", files_per_batch: int | None = None,
                 available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Start the stream from ``source_dir`` into the install store at ``store``."""
    writer = (install_stream(spark, source_dir, glob, files_per_batch).writeStream
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda batch, _: add_installs(batch, store))
              .queryName(query_name or f"install_dedupe_{uuid.uuid4().hex[:8]}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

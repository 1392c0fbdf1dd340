"""Raw exports to the typed tables that the other jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlens.sources.files import read_install_log, read_order_export
from lendlens.sources.tables import publish_table


def order_export_ingest(spark: SparkSession, export_path: str, out_path: str | None = None) -> DataFrame:
    """The order export (a CSV file, or a folder of its parts) as the table ``loan_orders``."""
    return publish_table(spark, read_order_export(spark, export_path), "loan_orders", out_path)


def install_log_ingest(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """The folder of install-log CSV files as the table ``app_installs``."""
    return publish_table(spark, read_install_log(spark, folder), "app_installs", out_path)

"""Install tables kept up to date by a stream over the install log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlens.operators import installs as I
from lendlens.plans.installs import catalog_per_app
from lendlens.session import run_folder
from lendlens.sources.install_store import stored_app_facts, stored_installs
from lendlens.sources.tables import table_path
from lendlens.streaming.installs import start_dedupe


def _caught_up(spark: SparkSession, tables_dir: str, store: str | None, checkpoint_path: str | None) -> str:
    """Stream ``app_installs`` into the install store until all its files are read; return the store."""
    base = run_folder(spark, "streams", "install_dedupe")
    store = store or f"{base}/store"
    query = start_dedupe(spark, table_path(tables_dir, "app_installs"), store, checkpoint_path or f"{base}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return store


def install_dedupe_stream(spark: SparkSession, tables_dir: str, store: str | None = None,
                          checkpoint_path: str | None = None) -> DataFrame:
    """The first sighting of each app per user, from the log as far as it has arrived.

    Without explicit paths a fresh store and checkpoint are created below the shared
    folder. Given the same paths again, a run reads only files that arrived since.
    """
    return stored_installs(spark, _caught_up(spark, tables_dir, store, checkpoint_path))


def clean_installs_stream(spark: SparkSession, tables_dir: str, store: str | None = None,
                          checkpoint_path: str | None = None) -> DataFrame:
    """The clean install table, with only new log files merged in; paths as for ``install_dedupe_stream``."""
    store = _caught_up(spark, tables_dir, store, checkpoint_path)
    apps = I.named_apps(stored_app_facts(spark, store), catalog_per_app(spark, tables_dir))
    return I.clean_installs(stored_installs(spark, store), apps)

"""The install store and its stream equal the batch jobs, across restarts, repeats and late rows."""

from __future__ import annotations

import glob
import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lendlens.plans import installs as PI
from lendlens.plans import streaming as PS
from lendlens.session import shared_dir
from lendlens.sources import install_store as IS
from lendlens.sources.tables import APP_INSTALLS, read_table
from lendlens.streaming import installs as S
from oracle import assert_same


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_equals_batch_over_restarts(spark, sf001, tmp_path):
    # Split the log into shuffled files so rows arrive out of order and across batches.
    parts = str(tmp_path / "parts")
    log = spark.read.parquet(os.path.join(sf001, "app_installs.parquet"))
    log.repartition(6, F.rand(7)).write.parquet(parts)
    files = sorted(glob.glob(os.path.join(parts, "part-*.parquet")))
    source, store, check = tmp_path / "source", str(tmp_path / "store"), str(tmp_path / "check")
    source.mkdir()
    for f in files[:3]:
        shutil.copy(f, source)
    S.start_dedupe(spark, str(source), store, check, files_per_batch=1).awaitTermination()
    for f in files[3:]:
        shutil.copy(f, source)
    S.start_dedupe(spark, str(source), store, check, files_per_batch=2).awaitTermination()
    want = _rows(PI.deduped(spark, sf001))
    assert _rows(IS.stored_installs(spark, store)) == want

    # A restart with nothing new, a repeated file and an interrupted merge leave the result unchanged.
    S.start_dedupe(spark, str(source), store, check).awaitTermination()
    IS.add_installs(spark.read.parquet(files[0]), store)
    last = sorted(os.listdir(os.path.join(store, "commits")))[-1]
    shutil.copytree(os.path.join(store, "commits", last), os.path.join(store, "commits", "9" * 12 + "-interrupted"),
                    ignore=shutil.ignore_patterns("*_SUCCESS*"))
    assert _rows(IS.stored_installs(spark, store)) == want
    facts = lambda df: _rows(df.select("app_id", "device", "first_seq", "install_rows"))
    from lendlens.operators.installs import app_facts
    assert facts(IS.stored_app_facts(spark, store)) == facts(app_facts(PI.deduped(spark, sf001)))


def test_only_the_buckets_of_new_rows_are_written_again(spark, sf0001, tmp_path):
    store, log = str(tmp_path / "store"), read_table(spark, sf0001, "app_installs")
    user = log.filter("user_id is not null").first().user_id
    IS.add_installs(log.filter(F.col("user_id") != user), store)
    before = IS._last_commit(spark, store)[1]
    IS.add_installs(log.filter(F.col("user_id") == user), store)
    after = IS._last_commit(spark, store)[1]
    assert len(before) > 1 and sum(before.get(bucket) != folder for bucket, folder in after.items()) == 1
    IS.add_installs(log.limit(0), store)
    assert IS._last_commit(spark, store)[1] == after
    assert _rows(IS.stored_installs(spark, store)) == _rows(PI.deduped(spark, sf0001).filter("user_id is not null"))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_registered_stream_jobs(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert assert_same(PS.install_dedupe_stream(spark, tables), tables, PI.DEDUPE_INSTALLS_SQL) > 0
    assert assert_same(PS.clean_installs_stream(spark, tables), tables, PI.CLEAN_INSTALLS_SQL) > 0


def test_registered_stream_job_reads_a_folder_of_part_files(spark, sf0001, tmp_path):
    spark.read.parquet(os.path.join(sf0001, "app_installs.parquet")).repartition(3).write.parquet(
        str(tmp_path / "app_installs.parquet"))
    assert _rows(PS.install_dedupe_stream(spark, str(tmp_path))) == _rows(PI.deduped(spark, sf0001))


def test_merge_writes_new_installs_only_once(spark, tmp_path):
    log = spark.createDataFrame([(2, 1, "a", "A", None), (1, 1, "a", "B", None)], APP_INSTALLS)
    staged = Path(shared_dir(spark), "lendlens", "tables", "new_installs")
    before = len(list(staged.glob("*")))
    IS.add_installs(log, str(tmp_path / "store"))
    assert len(list(staged.glob("*"))) == before
    assert [r.row_seq for r in IS.stored_installs(spark, str(tmp_path / "store")).collect()] == [1]

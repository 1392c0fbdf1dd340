"""CSV scans and staged tables: round trips equal the tables they came from."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import types as T

from lendlens.sources import files as FS
from lendlens.sources.records import _numbered_lines
from lendlens.sources.tables import RISK_PATCH, SCHEMAS, load_table, read_table, stage_table, write_table

# Made-up patch rows in the export's style: NULL for missing, six-decimal scores, quoted times.
PATCH_CSV = """user_id,provider,score,status,rank,create_time
101,16,NULL,1,"GOOD","2023-03-01 10:00:00"
102,17,592.000000,1,EXCELLENT,"2023-03-02 11:30:05"
103,4,,1,NA,2023-03-03 00:00:00
"""


def test_csv_scan_reads_null_tokens(spark, tmp_path):
    path = tmp_path / "patch.csv"
    path.write_text(PATCH_CSV)
    rows = FS.csv_scan(spark, str(path), RISK_PATCH).orderBy("user_id").collect()
    assert [(r.user_id, r.score, r.rank) for r in rows] == [(101, None, "GOOD"), (102, 592.0, "EXCELLENT"),
                                                           (103, None, None)]
    assert str(rows[1].create_time) == "2023-03-02 11:30:05"


def test_csv_folder_scan_stacks_csv_files_only(spark, tmp_path):
    folder = tmp_path / "logs"
    folder.mkdir()
    (folder / "a.csv").write_text(PATCH_CSV)
    (folder / "b.csv").write_text(PATCH_CSV.replace("101", "201"))
    (folder / "desktop.ini").write_text("[x]\n")
    assert FS.csv_folder_scan(spark, str(folder), RISK_PATCH).count() == 6


def test_csv_folder_scan_rejects_reordered_columns(spark, tmp_path):
    folder = tmp_path / "bad"
    folder.mkdir()
    lines = PATCH_CSV.splitlines()
    (folder / "a.csv").write_text("provider,user_id,score,status,rank,create_time\n" + "\n".join(lines[1:]))
    with pytest.raises(Exception, match="unexpected header"):
        FS.csv_folder_scan(spark, str(folder), RISK_PATCH).collect()


@pytest.mark.parametrize("name", ["loan_orders", "risk_scores", "app_installs", "store_listings"])
@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_round_trip(spark, sf0001, tmp_path, name, fmt):
    df = read_table(spark, sf0001, name)
    path = write_table(df, str(tmp_path / f"{name}.{fmt}"), fmt=fmt)
    back = FS.csv_scan(spark, path, SCHEMAS[name], null_tokens=()) if fmt == "csv" \
        else load_table(spark, path, fmt=fmt)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_stage_table_reloads_unchanged(spark, sf0001):
    df = read_table(spark, sf0001, "certifications")
    back = stage_table(spark, df, "certifications_copy")
    assert back.schema.simpleString() == df.schema.simpleString()
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


# Made-up order export in the lending system's layout, with Chinese date headers.
ORDER_EXPORT = """user_id,order_no,leng_order_no,is_passive_leng,is_leng,status,device_money,生成日期,到期日期,還款日期,row_seq
1,A1,,1,0,10,5000,2023-01-01,2023-01-08,2023/1/8,1
1,A2,A1,0,1,12,5000,2023-01-08,2023-01-15,,2
"""


def test_order_export_reads_into_order_schema(spark, tmp_path):
    from lendlens.sources.tables import LOAN_ORDERS
    path = tmp_path / "orders.csv"
    path.write_text(ORDER_EXPORT)
    df = FS.read_order_export(spark, str(path))
    assert df.schema.simpleString() == LOAN_ORDERS.simpleString()
    rows = df.orderBy("row_seq").collect()
    assert str(rows[0].repaid_date) == "2023-01-08" and rows[1].repaid_date is None
    assert rows[1].leng_order_no == "A1" and rows[0].leng_order_no is None


def test_order_export_rejects_unreadable_dates(spark, tmp_path):
    path = tmp_path / "orders.csv"
    path.write_text(ORDER_EXPORT.replace("2023-01-15", "15th Jan"))
    with pytest.raises(Exception, match="unreadable date"):
        FS.read_order_export(spark, str(path)).collect()


def test_store_listings_from_csv(spark, sf0001, tmp_path):
    from lendlens.sources.crawl import ingest_store_listings, read_store_listings
    raw = read_table(spark, sf0001, "store_listings")
    path = write_table(raw, str(tmp_path / "store.csv"), fmt="csv")
    back = read_store_listings(spark, path, fmt="csv")
    want = ingest_store_listings(raw)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_shuffle_partitions_follow_the_input_volume(spark, sf0001):
    from lendlens.session import input_bytes, shuffle_partitions_for, size_shuffles
    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 2**40) == 100 * 2**40 // (128 * 2**20)
    assert shuffle_partitions_for(10 * 2**30, per_partition=2**30, minimum=1) == 10
    files = [os.path.join(dp, f) for dp, _, fs in os.walk(sf0001) for f in fs]
    assert input_bytes(spark, sf0001) == sum(os.path.getsize(f) for f in files)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                             "spark.sql.adaptive.advisoryPartitionSizeInBytes")}
    try:
        n = size_shuffles(spark, sf0001, per_partition=2**16)
        assert n == shuffle_partitions_for(input_bytes(spark, sf0001), 2**16)
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(n)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_missing_marks_in_typed_columns_become_null(spark, tmp_path):
    """A made-up patch file with ``NA`` where a number and a time belong."""
    path = tmp_path / "patch.csv"
    path.write_text("user_id,provider,score,status,rank,create_time\n7,4,NA,1,GOOD,NA\n")
    row = FS.csv_scan(spark, str(path), RISK_PATCH).first()
    assert (row.user_id, row.score, row.rank, row.create_time) == (7, None, "GOOD", None)


def test_order_export_without_positions_is_numbered_in_file_order(spark, tmp_path):
    path = tmp_path / "orders.csv"
    path.write_text("\n".join(line.rpartition(",")[0] for line in ORDER_EXPORT.splitlines()))
    rows = FS.read_order_export(spark, str(path)).collect()
    assert sorted((r.row_seq, r.order_no) for r in rows) == [(1, "A1"), (2, "A2")]


def test_install_log_matches_columns_by_header_and_keeps_texts(spark, tmp_path):
    """A made-up log: quoted cells with commas, quotes and line breaks, and a second file in another order."""
    (tmp_path / "b.csv").write_text('package_id,create_time,user_id,name\nz,2023-01-02 03:04:05.000006,3,"NA"\n')
    (tmp_path / "a.csv").write_text('user_id,package_id,name,create_time\n2,y," a ""b"",\nc ",NULL\n1,x,,NA\n')
    (tmp_path / "notes.txt").write_text("not a log\n")
    rows = FS.read_install_log(spark, str(tmp_path)).orderBy("row_seq").collect()
    assert [(r.user_id, r.package_id, r.name) for r in rows] == [(2, "y", ' a "b",\nc '), (1, "x", None), (3, "z", None)]
    assert [str(r.create_time) for r in rows] == ["None", "None", "2023-01-02 03:04:05.000006"]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_a_large_csv_is_read_by_many_tasks(spark, tmp_path, line_end):
    """Blocks that begin inside quoted cells give the same rows as one reader of the whole file."""
    # Made-up cells with quotes, commas, blank lines and line breaks, some longer than a block.
    texts = ['plain', 'a "b", c', f'x{line_end}y', line_end * 3, '"', f'"{line_end}",1,2{line_end}"', ' end ', "é" * 9,
             "long\n" * 400]
    rows = [(str(i), texts[i * 7 % len(texts)] if i % 50 else texts[-1], str(i % 3)) for i in range(900)]
    path = tmp_path / "large.csv"
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows([("id", "text", "more"), *rows])
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "text", "more")])
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert _numbered_lines(spark, str(path), "*").select("block").distinct().count() > 50
        assert sorted(map(tuple, FS.csv_scan(spark, str(path), schema, ()).collect())) == sorted(rows)
        numbered = FS.rows_by_header(spark, str(path), ["text", "more", "id"]).collect()
        assert [r.id for r in sorted(numbered, key=lambda r: int(r.row_seq))] == [r[0] for r in rows]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_install_log_with_an_unknown_header_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text("user,package_id,name,create_time\n2,y,b,NULL\n")
    with pytest.raises(Exception, match="unexpected header"):
        FS.read_install_log(spark, str(tmp_path)).collect()


def test_lines_are_numbered_without_a_shuffle(spark, tmp_path):
    (tmp_path / "a.csv").write_text('x\n"1\n2"\n3\n')
    lines = _numbered_lines(spark, str(tmp_path), "*.csv")
    assert "Exchange" not in lines._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in lines.select("line", "nth", "before", "after").collect()] == [
        ("x", 0, 0, 0), ('"1', 1, 0, 1), ('2"', 2, 1, 2), ("3", 3, 2, 2)]

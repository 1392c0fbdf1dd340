"""Catalog jobs against their reference SQL, plus hand-worked dump and rule cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendlens.operators import catalog as C
from lendlens.plans import catalog as P
from lendlens.sources import crawl as S
from oracle import assert_same

CASES = [
    (P.crawl_text_ingest, P.CRAWL_TEXT_INGEST_SQL),
    (P.store_listing_ingest, P.STORE_LISTING_INGEST_SQL),
    (P.catalog_union, P.CATALOG_UNION_SQL),
    (P.resolve_category, P.RESOLVE_CATEGORY_SQL),
    (P.app_catalog, P.APP_CATALOG_SQL),
    (P.union_reconciliation, P.UNION_RECONCILIATION_SQL),
    (P.multi_listed_apps, P.MULTI_LISTED_APPS_SQL),
    (P.listings_per_app, P.LISTINGS_PER_APP_SQL),
    (P.category_combinations, P.CATEGORY_COMBINATIONS_SQL),
    (P.category_combination_counts, P.CATEGORY_COMBINATION_COUNTS_SQL),
    (P.catalog_conflicts, P.CATALOG_CONFLICTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert assert_same(job(spark, tables), tables, sql) > 0


# A made-up crawl dump: one record lacks its score line, one id has a stray space.
DUMP = (
    "title : Lucky Spin: Slots\n"
    "appId : com.lucky. spin\n"
    "installs : 1,000+\n"
    "ratings : 20\n"
    "reviews : 5\r\n"
    "title : Card Night\n"
    "appId : com.card.night\n"
    "score : 4.5\n"
    "installs : 500+\n"
    "ratings : 9\n"
    "reviews : 2\n"
)


def test_dump_record_missing_field_stays_null(spark):
    dumps = spark.createDataFrame([("GAME_ CASINO.txt", DUMP), ("desktop.ini", "[x]\ntitle : y")],
                                  "file_name string, content string")
    rows = S.parse_crawl_dumps(dumps).orderBy("position").collect()
    assert [(r.position, r.app_id, r.score, r.category, r.reviews) for r in rows] == [
        (1, "com.lucky.spin", None, "GAME_CASINO", 5),
        (2, "com.card.night", 4.5, "GAME_CASINO", 2),
    ]
    assert rows[0].title == "Lucky Spin: Slots"


def test_dump_preamble_and_repeated_field(spark):
    # Made-up dump text with a preamble line, a repeated field and a non-numeric score.
    text = "note : x\ntitle : A\nappId : a.one\nappId : a.two\nscore : n/a\ntitle : B\n"
    rows = S.parse_crawl_dumps(spark.createDataFrame([("X.TXT", text)], "file_name string, content string")) \
        .orderBy("position").collect()
    assert [(r.position, r.title, r.app_id, r.score, r.category) for r in rows] == [
        (1, "A", "a.one", None, "X"), (2, "B", None, None, "X")]


@pytest.mark.parametrize("cats,want", [
    (["GAME_CARD", "GAME_CASINO"], {"CASINO"}),
    (["FAMILY", "GAME_PUZZLE"], {"GAME"}),
    (["EDUCATION", "FAMILY"], {"FAMILY"}),
    (["WATCH_FACE", "PHOTOGRAPHY"], {"PHOTOGRAPHY"}),
    (["WATCH_FACE"], {"WATCH_FACE"}),
    (["FINANCE", "TOOLS"], {"FINANCE", "TOOLS"}),
])
def test_category_rules(spark, cats, want):
    rows = [(i, "app.x", c) for i, c in enumerate(cats, 1)]
    listings = spark.createDataFrame(rows, "listing_seq long, app_id string, category string") \
        .withColumn("title", F.lit("T"))
    got = {r.category for r in C.resolve_category(listings).collect()}
    assert got == want


def test_catalog_name_normalisation(spark):
    from lendlens.functions.text import normalize_catalog_name, normalize_install_name
    df = spark.createDataFrame([("Wi-Fi Tool",), ("Other: Loans",), ("-x",), (None,), ("cash go",)], "t string")
    got = [r[0] for r in df.select(normalize_catalog_name(F.col("t"))).collect()]
    assert got == ["WI", "OTHER", "", None, "CASHGO"]
    got = [r[0] for r in df.select(normalize_install_name(F.col("t"))).collect()]
    assert got == ["WI-FITOOL", "OTHER:LOANS", "-X", None, "CASHGO"]


def test_crawl_folder_reads_file_names_and_skips_other_files(spark, tmp_path):
    folder = tmp_path / "dumps"
    folder.mkdir()
    (folder / "GAME_ CASINO.txt").write_text(DUMP)
    (folder / "A+B.txt").write_text("title : X\nappId : x.y\n")
    (folder / "desktop.ini").write_text("[x]\n")
    files = S.read_crawl_folder(spark, str(folder))
    assert sorted(r.file_name for r in files.collect()) == ["A+B.txt", "GAME_ CASINO.txt", "desktop.ini"]
    rows = S.parse_crawl_dumps(files).orderBy("category", "position").collect()
    assert [(r.category, r.position, r.app_id) for r in rows] == [
        ("A+B", 1, "x.y"), ("GAME_CASINO", 1, "com.lucky.spin"), ("GAME_CASINO", 2, "com.card.night")]


def test_only_one_trailing_carriage_return_is_dropped(spark):
    """A made-up dump whose lines end in one and in two carriage returns."""
    dump = spark.createDataFrame([("GAME.txt", "title : a\r\nappId : x\r\r\ntitle : b\r\r")], "file_name string, content string")
    rows = S.parse_crawl_dumps(dump).orderBy("position").collect()
    assert [(r.title, r.app_id) for r in rows] == [("a", "x\r"), ("b\r", None)]

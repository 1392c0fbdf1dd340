"""Install-log operators: de-duplication, name repair, catalog enrichment, app dimension.

The install log is by far the largest table and its app popularity is
skewed (one messenger app holds about a tenth of all rows). Every per-app
fact is therefore computed as a partial aggregate into one per-app table,
which is then joined back to the installs once: the aggregate combines
map-side, and the join is either a size-checked broadcast of the per-app
table or a shuffle join whose hot key adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.text import contains_any, normalize_install_name
from lendlens.operators.loans import TEST_ACCOUNTS, exclude_accounts, first_row_per_key

# Words in an app id or name that mark a loan app (English and Chinese).
LOAN_KEYWORDS = ("loan", "cash", "credit", "貸款", "借錢")
GAMBLING_CATEGORY = "CASINO"

INSTALL_COLUMNS = ("row_seq", "user_id", "app_id", "name", "create_time")
STORE_FIGURES = ("score", "installs", "ratings", "reviews")
CLEAN_COLUMNS = ("row_seq", "user_id", "app_id", "create_time", "name", "category") + STORE_FIGURES


def raw_installs(log: DataFrame, exclude: Sequence[int] = TEST_ACCOUNTS) -> DataFrame:
    """The install log without test accounts, ``package_id`` called ``app_id``."""
    return exclude_accounts(log, exclude).withColumnRenamed("package_id", "app_id")


def dedupe_installs(log: DataFrame, exclude: Sequence[int] = TEST_ACCOUNTS, **also: Column) -> DataFrame:
    """First sighting (smallest ``row_seq``) of each app on each user's device, and aggregates over all its rows."""
    return first_row_per_key(raw_installs(log, exclude), ["user_id", "app_id"], **also).select(*INSTALL_COLUMNS, *also)


def with_normalized_name(installs: DataFrame) -> DataFrame:
    return installs.withColumn("name_norm", normalize_install_name(F.col("name")))


def catalog_lookup(catalog_per_app: DataFrame) -> DataFrame:
    """Per-app catalog columns renamed for joining to installs."""
    return catalog_per_app.select(
        "app_id", F.col("name").alias("catalog_name"), "category", *STORE_FIGURES,
        F.lit(True).alias("listed"))


def fill_name_from_catalog(installs: DataFrame, catalog_per_app: DataFrame) -> DataFrame:
    """Normalised install name, or the catalog name where the device reported none."""
    joined = with_normalized_name(installs).join(
        catalog_lookup(catalog_per_app).select("app_id", "catalog_name"), "app_id", "left")
    return joined.select(
        "row_seq", "user_id", "app_id",
        F.coalesce("name_norm", "catalog_name").alias("name"),
        (F.col("name_norm").isNull() & F.col("catalog_name").isNotNull()).alias("filled"))


def fill_name_from_peers(filled: DataFrame) -> DataFrame:
    """Names still missing take the first device-reported name of the same app."""
    device = F.col("name").isNotNull() & ~F.col("filled")
    peers = (filled.filter(device).groupBy("app_id")
             .agg(F.min(F.struct("row_seq", "name")).alias("_peer")))
    joined = filled.join(peers, "app_id", "left")
    source = (F.when(F.col("name").isNotNull() & ~F.col("filled"), F.lit("device"))
              .when(F.col("filled"), F.lit("catalog"))
              .when(F.col("_peer.name").isNotNull(), F.lit("peer")))
    return joined.select("row_seq", "user_id", "app_id",
                         F.coalesce("name", "_peer.name").alias("name"), source.alias("source"))


def app_facts(installs: DataFrame, *keys: str) -> DataFrame:
    """Per installed app (and ``keys``): its earliest named install, earliest position and number of installs."""
    norm = with_normalized_name(installs)
    device = F.min(F.when(F.col("name_norm").isNotNull(), F.struct("row_seq", "name_norm"))).alias("device")
    return norm.groupBy(*keys, "app_id").agg(device, F.min("row_seq").alias("first_seq"),
                                             F.count(F.lit(1)).alias("install_rows"))


def merged_app_facts(facts: DataFrame) -> DataFrame:
    """One row per app from the ``app_facts`` of separate installs."""
    return facts.groupBy("app_id").agg(F.min("device").alias("device"), F.min("first_seq").alias("first_seq"),
                                       F.sum("install_rows").alias("install_rows"))


def named_apps(facts: DataFrame, catalog_per_app: DataFrame) -> DataFrame:
    """One row per installed app: its canonical name, catalog columns and install facts.

    The canonical name is the normalised name of the app's earliest install
    that has one; failing that, the catalog name. So a device-reported name
    beats the catalog's.
    """
    joined = facts.join(catalog_lookup(catalog_per_app), "app_id", "left")
    return joined.select(
        "app_id", F.coalesce("device.name_norm", "catalog_name").alias("name"), "category",
        *STORE_FIGURES, "first_seq", "install_rows", F.coalesce("listed", F.lit(False)).alias("listed"))


def app_table(installs: DataFrame, catalog_per_app: DataFrame) -> DataFrame:
    return named_apps(app_facts(installs), catalog_per_app)


def clean_installs(installs: DataFrame, apps: DataFrame) -> DataFrame:
    """Each install with its app's canonical name, category and store figures (one join)."""
    facts = apps.select("app_id", "name", "category", *STORE_FIGURES)
    return installs.drop("name").join(facts, "app_id", "left").select(*CLEAN_COLUMNS)


def enrich_installs(installs: DataFrame, catalog_per_app: DataFrame) -> DataFrame:
    """Installs with the category and store figures of their catalog row; unmatched stay."""
    facts = catalog_lookup(catalog_per_app).select("app_id", "category", *STORE_FIGURES)
    return installs.join(facts, "app_id", "left").select(*CLEAN_COLUMNS)


def app_dimension(apps: DataFrame) -> DataFrame:
    return apps.select("app_id", "name", "category", "first_seq")


def flag_risky_apps(dimension: DataFrame, loan_keywords: Sequence[str] = LOAN_KEYWORDS) -> DataFrame:
    """Gambling apps (category CASINO) and loan apps (a keyword in the id or name)."""
    return dimension.select(
        "app_id", "name", "category",
        F.coalesce(F.col("category") == GAMBLING_CATEGORY, F.lit(False)).alias("is_gambling"),
        (contains_any(F.col("app_id"), loan_keywords) | contains_any(F.col("name"), loan_keywords))
        .alias("is_loan"))


def user_app_features(installs: DataFrame, flags: DataFrame) -> DataFrame:
    """Per user: installed apps, categorised, game, casino and loan apps."""
    joined = installs.select("user_id", "app_id").join(
        flags.select("app_id", "category", "is_gambling", "is_loan"), "app_id", "left")
    return (joined.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("apps"),
        F.count("category").alias("categorised_apps"),
        F.count_if(F.col("category") == "GAME").alias("game_apps"),
        F.count_if(F.col("is_gambling")).alias("casino_apps"),
        F.count_if(F.col("is_loan")).alias("loan_apps")))


def installs_before(installs: DataFrame, first_orders: DataFrame) -> DataFrame:
    """Installs created on a day before the user's first order; rows without a time are left out.

    ``first_orders`` has one row per user, so a user with very many installs
    only enlarges the install side, which adaptive execution splits.
    """
    firsts = first_orders.select("user_id", "first_order_date")
    return (installs.join(firsts, "user_id", "inner")
            .filter(F.to_date("create_time") < F.col("first_order_date")))


def coverage_after_inference(apps: DataFrame, accepted: DataFrame) -> DataFrame:
    """Install rows and apps without a category before and after inference from accepted matches.

    ``accepted`` holds one row per uncategorised app that took a matched app's
    category; every other app keeps what it had.
    """
    inferred = accepted.select("app_id", F.lit(True).alias("_inferred"))
    t = apps.select("app_id", "category", "install_rows").join(inferred, "app_id", "left")
    before = F.col("category").isNull()
    took = F.coalesce(F.col("_inferred"), F.lit(False))
    after = before & ~took

    def rows_if(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("install_rows")).otherwise(F.lit(0))), F.lit(0)).cast("bigint")

    return t.agg(
        rows_if(F.lit(True)).alias("rows"),
        rows_if(before).alias("uncategorised_rows_before"),
        rows_if(after).alias("uncategorised_rows_after"),
        rows_if(took).alias("inferred_rows"),
        F.count(F.lit(1)).alias("apps"),
        F.count_if(before).alias("uncategorised_apps_before"),
        F.count_if(after).alias("uncategorised_apps_after"),
        F.count_if(took).alias("inferred_apps"))


def category_coverage(apps: DataFrame) -> DataFrame:
    """Install rows and apps without a category, from the per-app table's install counts."""
    rows = F.sum("install_rows")
    uncategorised = F.sum(F.when(F.col("category").isNull(), F.col("install_rows")).otherwise(F.lit(0)))
    return apps.agg(
        F.coalesce(rows, F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(uncategorised, F.lit(0)).cast("bigint").alias("uncategorised_rows"),
        F.try_divide(uncategorised.cast("double"), rows).alias("uncategorised_share"),
        F.count(F.lit(1)).alias("apps"),
        F.count_if(F.col("category").isNull()).alias("uncategorised_apps"))


def nameless_apps(apps: DataFrame) -> DataFrame:
    return (apps.filter(F.col("name").isNull())
            .select("app_id", F.col("install_rows").alias("installs"), "listed"))

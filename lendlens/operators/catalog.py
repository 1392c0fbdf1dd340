"""App-catalog operators: one ordered listing table, category rules, the clean catalog.

An app can be listed in several categories, in both crawls. The category
rules give all listings of such an app one label; afterwards the first
listing of each (app, category) is the catalog row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.text import normalize_catalog_name
from lendlens.operators.ordering import with_sequence

# Category rules in priority order: (keyword found in a category, ignoring case; resulting label).
CATEGORY_RULES = (
    ("casino", "CASINO"),
    ("game", "GAME"),
    ("family", "FAMILY"),
    ("personalization", "PERSONALIZATION"),
    ("photography", "PHOTOGRAPHY"),
    ("communication", "COMMUNICATION"),
)

UNION_COLUMNS = ("crawl", "listing_seq", "app_id", "title", "score", "installs", "ratings", "reviews",
                 "category")
CATALOG_COLUMNS = ("listing_seq", "name", "app_id", "score", "installs", "ratings", "reviews", "category")


def union_crawls(dumps: DataFrame, store: DataFrame) -> DataFrame:
    """Stack both crawls; ``listing_seq`` numbers them dump file, position, then store ``row_seq``."""
    c1 = dumps.withColumns({"crawl": F.lit(1), "row_seq": F.lit(None).cast("bigint")})
    c2 = store.withColumns({"crawl": F.lit(2), "file_name": F.lit(None).cast("string"),
                            "position": F.lit(None).cast("int")})
    both = c1.unionByName(c2)
    numbered = with_sequence(both, ["crawl", "file_name", "position", "row_seq"], "listing_seq")
    return numbered.select(*UNION_COLUMNS)


def rule_index(category: Column, rules: Sequence[tuple[str, str]] = CATEGORY_RULES) -> Column:
    """1-based index of the first rule whose keyword the category contains; null when none."""
    low = F.lower(category)
    expr = None
    for i, (keyword, _) in enumerate(rules, start=1):
        hit = low.contains(keyword)
        expr = F.when(hit, F.lit(i)) if expr is None else expr.when(hit, F.lit(i))
    return expr


def resolve_category(listings: DataFrame, rules: Sequence[tuple[str, str]] = CATEGORY_RULES) -> DataFrame:
    """Every listing of an app takes the label of the highest-priority rule any of its listings hits.

    The per-app rule is a partial aggregate joined back on ``app_id``, so an
    app with very many listings never lands whole in one task. Listings
    without an ``app_id`` belong to no app and keep their category.
    """
    per_app = (listings.filter(F.col("app_id").isNotNull())
               .groupBy("app_id").agg(F.min(rule_index(F.col("category"), rules)).alias("_rule"))
               .filter(F.col("_rule").isNotNull()))
    label = F.col("category")
    for i, (_, name) in reversed(list(enumerate(rules, start=1))):
        label = F.when(F.col("_rule") == i, F.lit(name)).otherwise(label)
    return (listings.join(per_app, "app_id", "left")
            .withColumn("category", label)
            .select(*listings.columns))


def first_listing_per_app_category(listings: DataFrame) -> DataFrame:
    """The first listing (smallest ``listing_seq``) of each (app, category)."""
    others = [c for c in listings.columns if c not in ("app_id", "category", "listing_seq")]
    first = F.min(F.struct("listing_seq", *others)).alias("_f")
    return (listings.groupBy("app_id", "category").agg(first)
            .select("app_id", "category", "_f.*").select(*listings.columns))


def build_catalog(resolved: DataFrame) -> DataFrame:
    """Resolved listings to catalog rows: one per (app, category), names normalised."""
    first = first_listing_per_app_category(resolved)
    return first.withColumn("name", normalize_catalog_name(F.col("title"))).select(*CATALOG_COLUMNS)


def catalog_row_per_app(catalog: DataFrame) -> DataFrame:
    """Each app's catalog row with the smallest ``listing_seq`` (one row per app)."""
    others = [c for c in catalog.columns if c not in ("app_id", "listing_seq")]
    return (catalog.filter(F.col("app_id").isNotNull()).groupBy("app_id")
            .agg(F.min(F.struct("listing_seq", *others)).alias("_f"))
            .select("app_id", "_f.*"))


def multi_listed(listings: DataFrame) -> DataFrame:
    """Listings of apps that occur in two or more listings (null ids left out)."""
    apps = (listings.filter(F.col("app_id").isNotNull()).groupBy("app_id").count()
            .filter(F.col("count") >= 2).select("app_id"))
    return listings.join(apps, "app_id", "left_semi")


def listings_per_app(listings: DataFrame) -> DataFrame:
    """For each app with two or more listings: how many of them have a category."""
    return (listings.filter(F.col("app_id").isNotNull()).groupBy("app_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.count("category").alias("listings"))
            .filter(F.col("_n") >= 2).select("app_id", "listings"))


def category_combinations(listings: DataFrame, stage: str) -> DataFrame:
    """Per app with two or more rows: its categories joined by ',' in listing order, repeats kept."""
    ordered = F.sort_array(F.collect_list(F.struct("listing_seq", "category")))
    return (listings.filter(F.col("app_id").isNotNull()).groupBy("app_id")
            .agg(F.count(F.lit(1)).alias("_n"), ordered.alias("_c"))
            .filter(F.col("_n") >= 2)
            .select(F.lit(stage).alias("stage"), "app_id",
                    F.array_join(F.transform("_c", lambda x: x["category"]), ",").alias("cross_category")))


def sorted_report(df: DataFrame, keys: Sequence[str | tuple[str, bool]]) -> DataFrame:
    """Order a report by keys (``(name, True)`` for descending), nulls last.

    A range-partitioned sort: no single task holds the report."""
    order = []
    for key in keys:
        name, desc = (key, False) if isinstance(key, str) else key
        order.append(F.col(name).desc_nulls_last() if desc else F.col(name).asc_nulls_last())
    return df.orderBy(*order)


def combination_counts(combinations: DataFrame) -> DataFrame:
    return combinations.groupBy("stage", "cross_category").agg(F.count(F.lit(1)).alias("apps"))


def catalog_conflicts(catalog: DataFrame) -> DataFrame:
    """Apps still holding two or more catalog rows: their distinct categories and row count."""
    return (catalog.filter(F.col("app_id").isNotNull()).groupBy("app_id")
            .agg(F.array_join(F.array_sort(F.collect_set("category")), ",").alias("categories"),
                 F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") >= 2))

"""Risk-score and identity operators for borrowers.

Risk providers are 4, 16 and 17; provider 16 gives a rank but no score.
Ranks ascend ORDINARY, NORMAL, GOOD, EXCELLENT. A rank that is missing is
looked up outside and comes back as patch rows, which are appended (not
matched) to the risk table.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.dates import parse_date_text, strip_whitespace, whole_years

RISK_COLUMNS = ("user_id", "provider", "score", "status", "rank", "create_time")


def restrict_to(df: DataFrame, users: DataFrame, col: str = "user_id") -> DataFrame:
    """Rows of ``df`` whose user is in ``users`` (a left semi join; null keys never match)."""
    return df.join(users.select(F.col(col)), col, "left_semi")


def patch_risk_rank(risk: DataFrame, patch: DataFrame) -> DataFrame:
    """Risk rows that have a rank, followed by every patch row; nothing is de-duplicated."""
    kept = risk.filter(F.col("rank").isNotNull()).select(*RISK_COLUMNS)
    return kept.unionByName(patch.select(*RISK_COLUMNS), allowMissingColumns=True)


def borrower_risk(risk: DataFrame, patch: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Borrowers' risk rows with a rank, plus all patch rows (the patch is not limited to borrowers)."""
    return patch_risk_rank(restrict_to(risk, borrowers), patch)


def missing_rank_users(risk: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Distinct borrowers that have a risk row without a rank."""
    return restrict_to(risk.filter(F.col("rank").isNull()), borrowers).select("user_id").distinct()


def score_nulls_by_provider(risk: DataFrame) -> DataFrame:
    return risk.groupBy("provider").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("score").isNull()).alias("null_scores"),
        F.count_if(F.col("rank").isNull()).alias("null_ranks"),
    )


def with_parsed_birthday(certs: DataFrame) -> DataFrame:
    """Add ``birthday_date``: the parsed birthday, null when missing or unreadable."""
    return certs.withColumn("birthday_date", parse_date_text(F.col("birthday")))


def birthday_quarantine(certs: DataFrame) -> DataFrame:
    """Identity rows whose birthday is missing ('null') or cannot be read ('unparsed')."""
    parsed = with_parsed_birthday(certs)
    reason = F.when(F.col("birthday").isNull(), F.lit("null")).otherwise(F.lit("unparsed"))
    return (parsed.filter(F.col("birthday_date").isNull())
            .select("user_id", F.col("birthday").alias("birthday_text"), reason.alias("reason")))


def parsed_certifications(certs: DataFrame) -> DataFrame:
    """Identity rows whose birthday parses, with the birthday as a date."""
    return (with_parsed_birthday(certs).filter(F.col("birthday_date").isNotNull())
            .select("user_id", F.col("birthday_date").alias("birthday"), "gender"))


def user_age(certs: DataFrame, borrowers: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Borrowers' identity rows with a readable birthday and their age in whole years."""
    parsed = parsed_certifications(restrict_to(certs, borrowers))
    return parsed.select("user_id", "birthday", "gender", whole_years(F.col("birthday"), as_of).alias("age"))


def normalize_gender(gender: Column) -> Column:
    """'M' or 'F' from captured gender text ('男' is M, '女' is F); anything else is null."""
    g = F.upper(strip_whitespace(gender))
    g = F.when(g == "男", F.lit("M")).when(g == "女", F.lit("F")).otherwise(g)
    return F.when(g.isin("M", "F"), g)


def earliest_risk(risk: DataFrame) -> DataFrame:
    """Per user, the risk row with the earliest ``create_time``; ties to the smallest
    provider, then a present rank. A partial aggregate, so no user's rows meet in one task."""
    key = F.struct("create_time", "provider", F.col("rank").isNull().alias("no_rank"), "rank", "score",
                   "status")
    return (risk.groupBy("user_id").agg(F.min(key).alias("_r"))
            .select("user_id", F.col("_r.provider").alias("risk_provider"),
                    F.col("_r.score").alias("risk_score"), F.col("_r.rank").alias("risk_rank")))


def earliest_identity(ages: DataFrame) -> DataFrame:
    """Per user, the identity row with the earliest birthday, gender normalised."""
    key = F.struct("birthday", normalize_gender(F.col("gender")).alias("gender"), "age")
    return (ages.groupBy("user_id").agg(F.min(key).alias("_c"))
            .select("user_id", F.col("_c.birthday").alias("birthday"), F.col("_c.age").alias("age"),
                    F.col("_c.gender").alias("gender")))


PROFILE_COLUMNS = ("user_id", "order_count", "total_amount", "max_amount_band", "ever_overdue_orders",
                   "lifetime_days", "risk_provider", "risk_score", "risk_rank", "birthday", "age", "gender")


def borrower_profile(features: DataFrame, risk: DataFrame, ages: DataFrame) -> DataFrame:
    """One wide row per borrower: loan features, earliest risk row, identity.

    The per-user risk and identity tables are one row per user and join
    on ``user_id``; Spark broadcasts them only when their measured size is
    under the broadcast threshold, otherwise it shuffles both sides.
    """
    base = features.select("user_id", "order_count", "total_amount", "max_amount_band",
                           "ever_overdue_orders", "lifetime_days")
    return (base.join(earliest_risk(risk), "user_id", "left")
            .join(earliest_identity(ages), "user_id", "left")
            .select(*PROFILE_COLUMNS))


def id_lines(ids: DataFrame, col: str = "user_id", ids_per_line: int = 100_000) -> DataFrame:
    """Comma-joined id text, one ascending run per line, every id once.

    Ids are spread over ``ceil(n / ids_per_line)`` hash buckets, so a line
    never holds more than about ``ids_per_line`` ids and no task gathers the
    whole list; lines are ordered by their first id.
    """
    distinct = ids.select(col).filter(F.col(col).isNotNull()).distinct()
    buckets = max(1, math.ceil(distinct.count() / ids_per_line))
    return (distinct.groupBy(F.pmod(F.xxhash64(col), F.lit(buckets)).alias("_bucket"))
            .agg(F.sort_array(F.collect_list(col)).alias("_ids"))
            .select(F.array_join(F.col("_ids").cast("array<string>"), ",").alias("value"),
                    F.col("_ids")[0].alias("_first"))
            .orderBy("_first").select("value"))

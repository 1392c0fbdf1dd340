"""Default-risk operators: whole loans, labels split by an observation date, default rates, and a default model.

A loan is a user's orders with one chain key: the original order and all its
extensions. Its latest order tells how the loan stands.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from lendlens.operators.loans import overdue_days

BAD_DAYS = 6
SEVERE_DAYS = 12

MODEL_INPUTS = ("loans", "repaid_loans", "total_amount", "max_amount", "late_loans", "over_6_days_loans",
                "lifetime_days")
# Weight of the squared coefficients in the model's loss; Spark halves the value that it is given.
PENALTY = 0.005

UNCATEGORISED = "UNCATEGORISED"
LOAN_APP = "LOAN_APP"


def day_column(value: str | dt.date) -> Column:
    return F.lit(dt.date.fromisoformat(value) if isinstance(value, str) else value)


def money_or_zero(amount: str) -> Column:
    return F.coalesce(F.col(amount), F.lit(0).cast("decimal(18,2)"))


def latest_order(when: Column | None = None) -> Column:
    """The latest order of a group (latest date, then largest ``row_seq``), among those where ``when`` holds."""
    order = F.struct("created_date", "row_seq", "due_date", "repaid_date", "device_money", "overdue_days",
                     "status")
    return F.max(order if when is None else F.when(when, order))


def by_loan(orders: DataFrame, as_of: str | dt.date) -> GroupedData:
    """``orders`` with their lateness, grouped by loan."""
    return overdue_days(orders, as_of).groupBy("user_id", F.coalesce("leng_order_no", "order_no").alias("loan"))


def loan_vintages(orders: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per month of first lending: loans, extended loans, money lent, and how many went bad.

    ``orders`` holds one row per order number. A loan's outcome is the lateness of
    its latest order; ``bad_rate`` is null in a month whose outcomes are all unknown.
    """
    loans = by_loan(orders, as_of).agg(
        F.min("created_date").alias("lent"), F.count("leng_order_no").alias("extensions"), latest_order().alias("last"))
    days = F.col("last.overdue_days")
    counts = loans.groupBy(F.trunc("lent", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col("extensions") > 0).alias("extended_loans"),
        F.sum(money_or_zero("last.device_money")).alias("amount"),
        F.count(days).alias("known_loans"),
        F.count_if(days > BAD_DAYS).alias("bad_loans"),
        F.count_if(days > SEVERE_DAYS).alias("severe_loans"))
    return counts.withColumn("bad_rate", F.try_divide(F.col("bad_loans").cast("double"), F.col("known_loans")))


def grade(days: Column) -> Column:
    """``severe``, ``bad`` or ``good`` by the days past due; null if they are unknown."""
    return F.when(days > SEVERE_DAYS, "severe").when(days > BAD_DAYS, "bad").when(days.isNotNull(), "good")


def label_window(orders: DataFrame, observed: str | dt.date, until: str | dt.date, as_of: str | dt.date) -> DataFrame:
    """Per borrower known on the day ``observed``: features from earlier orders, a label from later loans.

    ``orders`` holds one row per order number. Features read only orders created
    before ``observed``, and repayments only as far as they were known then. The
    label reads only loans first lent from ``observed`` to before ``until``, so no
    order feeds both. It is null without such loans or if none has an outcome.
    """
    day = day_column(observed)
    known = F.col("created_date") < day
    loans = by_loan(orders.filter(F.col("user_id").isNotNull()), as_of).agg(
        F.min("created_date").alias("lent"), F.max(F.when(known, F.col("created_date"))).alias("last_known"),
        latest_order(known).alias("seen"), latest_order().alias("last"))
    is_seen = F.col("lent") < day
    late = F.datediff(F.least(F.coalesce("seen.repaid_date", day), day), F.col("seen.due_date"))
    is_target = (F.col("lent") >= day) & (F.col("lent") < day_column(until))
    first, worst = F.min(F.when(is_seen, F.col("lent"))), F.col("worst_days")
    users = loans.groupBy("user_id").agg(
        F.count_if(is_seen).alias("loans"),
        F.count_if(F.col("seen.repaid_date") < day).alias("repaid_loans"),
        F.sum(F.when(is_seen, money_or_zero("seen.device_money"))).alias("total_amount"),
        F.max("seen.device_money").alias("max_amount"),
        F.count_if(is_seen & (late > 0)).alias("late_loans"),
        F.count_if(is_seen & (late > BAD_DAYS)).alias("over_6_days_loans"),
        first.alias("first_order_date"),
        F.datediff(F.max("last_known"), first).alias("lifetime_days"),
        F.count_if(is_target).alias("target_loans"),
        F.max(F.when(is_target, F.col("last.overdue_days"))).alias("worst_days"))
    return users.filter(F.col("loans") > 0).withColumn("label", grade(worst))


def as_of_join(left: DataFrame, right: DataFrame, key: str, day: str) -> DataFrame:
    """``left`` with the columns of the latest row of ``right`` that has the same ``key`` and no later ``day``.

    ``right`` has at most one row per key and day. Both sides are sorted once per key and
    read in order, so a key with many rows on both sides isn't multiplied. The columns are
    null where there is no earlier row.
    """
    facts = [c for c in right.columns if c not in (key, day)]
    rows = right.select(key, day, F.struct(*facts).alias("fact")).unionByName(
        left.select(key, day, F.struct("*").alias("own")), allowMissingColumns=True)
    so_far = Window.partitionBy(key).orderBy(day, F.col("own").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    latest = rows.withColumn("fact", F.last("fact", ignorenulls=True).over(so_far))
    return latest.filter(F.col("own").isNotNull()).select("own.*", *[F.col("fact")[c].alias(c) for c in facts])


def latest_risk_by_day(risk: DataFrame) -> DataFrame:
    """The last score of each user and day; of equal times, the least provider, then rank, then the highest score."""
    late = -F.unix_micros(F.col("create_time").cast("timestamp"))
    low = F.coalesce(-F.col("score"), F.lit(float("inf")))
    order = F.struct(late.alias("late"), "provider", "rank", low.alias("low"), "score")
    days = risk.groupBy("user_id", F.to_date("create_time").alias("lent_date")).agg(F.min(order).alias("r"))
    return days.select("user_id", "lent_date", F.col("r.provider").alias("risk_provider"),
                       F.col("r.score").alias("risk_score"), F.col("r.rank").alias("risk_rank"))


def apps_by_day(installs: DataFrame, flags: DataFrame) -> DataFrame:
    """Per user and day: how many different apps, loan apps and casino apps they had installed before it.

    ``installs`` has (user_id, app_id, create_time). A day has a row if apps were first
    installed on the day before; counts hold until the user's next row.
    """
    firsts = installs.groupBy("user_id", "app_id").agg(F.date_add(F.min(F.to_date("create_time")), 1).alias("lent_date"))
    added = firsts.join(flags.select("app_id", "is_loan", "is_gambling"), "app_id", "left").groupBy(
        "user_id", "lent_date").agg(F.count(F.lit(1)).alias("apps"), F.count_if("is_loan").alias("loan_apps"),
                                    F.count_if("is_gambling").alias("casino_apps"))
    so_far = Window.partitionBy("user_id").orderBy("lent_date").rowsBetween(Window.unboundedPreceding, 0)
    return added.select("user_id", "lent_date", *[F.sum(c).over(so_far).alias(c) for c in added.columns[2:]])


def history_by_day(orders: DataFrame, days: DataFrame) -> DataFrame:
    """What was known of a user's earlier loans on each of ``days`` (user_id, lent_date).

    Each earlier loan counts by its latest order created before the day, and
    repayments only as far as they had been made.
    """
    day = F.col("lent_date")
    seen = orders.select("user_id", F.coalesce("leng_order_no", "order_no").alias("loan"), "created_date", "row_seq",
                         "due_date", "repaid_date", "device_money").join(days.distinct(), "user_id").filter(
        F.col("created_date") < day).groupBy("user_id", "lent_date", "loan").agg(
        F.max(F.struct("created_date", "row_seq", "due_date", "repaid_date", "device_money")).alias("seen"))
    late = F.datediff(F.least(F.coalesce("seen.repaid_date", day), day), F.col("seen.due_date"))
    return seen.groupBy("user_id", "lent_date").agg(
        F.count(F.lit(1)).alias("loans"), F.count_if(F.col("seen.repaid_date") < day).alias("repaid_loans"),
        F.sum(money_or_zero("seen.device_money")).alias("total_amount"), F.count_if(late > 0).alias("late_loans"),
        F.count_if(late > BAD_DAYS).alias("over_6_days_loans"))


def features_at_lending(orders: DataFrame, risk: DataFrame, installs: DataFrame, flags: DataFrame,
                        as_of: str | dt.date) -> DataFrame:
    """One row per loan: what was known of the borrower on the day it was lent, and how it ended.

    Orders, scores and installs from after that day reach only ``overdue_days`` and
    ``label``. ``orders`` holds one row per order number, ``flags`` one row per app.
    """
    first = F.min(F.struct("created_date", "row_seq", "device_money"))
    loans = by_loan(orders, as_of).agg(first.alias("first"), latest_order().alias("last")).select(
        "user_id", F.col("loan").alias("loan_no"), F.col("first.created_date").alias("lent_date"),
        F.col("first.device_money").alias("amount"), F.col("last.overdue_days").alias("overdue_days"))
    history = history_by_day(orders, loans.select("user_id", "lent_date"))
    known = as_of_join(loans, latest_risk_by_day(risk), "user_id", "lent_date")
    known = as_of_join(known, apps_by_day(installs, flags), "user_id", "lent_date").join(
        history, ["user_id", "lent_date"], "left")
    counts = lambda *names: [F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in names]
    return known.select(
        "user_id", "loan_no", "lent_date", "amount", *counts("loans", "repaid_loans"),
        F.coalesce("total_amount", F.lit(0)).cast("decimal(28,2)").alias("total_amount"),
        *counts("late_loans", "over_6_days_loans"), "risk_provider", "risk_score", "risk_rank",
        *counts("apps", "loan_apps", "casino_apps"), "overdue_days", grade(F.col("overdue_days")).alias("label"))


def bad_borrowers(good_bad: DataFrame) -> DataFrame:
    """(user_id, is_bad) of every borrower with a known outcome, from the ``good_bad_orders`` counts."""
    return (good_bad.filter((F.col("good_orders") > 0) | (F.col("bad_orders") > 0))
            .select("user_id", (F.col("bad_orders") > 0).alias("is_bad")))


def _rate(bad: Column, borrowers: Column) -> Column:
    return F.try_divide(bad.cast("double"), borrowers)


def rates_by_rank(outcomes: DataFrame, first_risk: DataFrame) -> DataFrame:
    """Borrowers and their default rate per provider and risk rank; those without a risk row form one row.

    ``outcomes`` comes from ``bad_borrowers``; ``first_risk`` has one row per user.
    """
    ranked = outcomes.join(first_risk, "user_id", "left")
    counts = ranked.groupBy(F.col("risk_provider").alias("provider"), F.col("risk_rank").alias("rank")).agg(
        F.count(F.lit(1)).alias("borrowers"), F.count_if("is_bad").alias("bad_borrowers"))
    return counts.withColumn("bad_rate", _rate(F.col("bad_borrowers"), F.col("borrowers")))


def app_groups(categories: DataFrame, flags: DataFrame) -> DataFrame:
    """(app_id, app_group): the category of each app, and ``LOAN_APP`` as a second group of loan apps."""
    named = categories.select("app_id", F.coalesce("category", F.lit(UNCATEGORISED)).alias("app_group"))
    loan_apps = flags.filter("is_loan").select("app_id", F.lit(LOAN_APP).alias("app_group"))
    return named.unionByName(loan_apps)


def rates_by_app_group(outcomes: DataFrame, held: DataFrame, groups: DataFrame) -> DataFrame:
    """Default rate of the borrowers who hold an app of each group, and of all who hold none.

    ``held`` has (user_id, app_id), repeats allowed. Holders are reduced to one row
    per user and group before they are counted, so a popular app isn't gathered anywhere.
    """
    everyone = outcomes.agg(F.count(F.lit(1)).alias("all"), F.count_if("is_bad").alias("all_bad"))
    holders = held.join(groups, "app_id").select("user_id", "app_group").distinct().join(outcomes, "user_id")
    counts = holders.groupBy("app_group").agg(
        F.count(F.lit(1)).alias("borrowers"), F.count_if("is_bad").alias("bad_borrowers"))
    bad, borrowers = F.col("bad_borrowers"), F.col("borrowers")
    return counts.join(F.broadcast(everyone)).select(  # one row of totals
        "app_group", "borrowers", "bad_borrowers", _rate(bad, borrowers).alias("bad_rate"),
        _rate(F.col("all_bad") - bad, F.col("all") - borrowers).alias("other_bad_rate"))


def _model_inputs(table: DataFrame, inputs: Sequence[str]) -> list[Column]:
    return [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in inputs]


def fit_default_model(table: DataFrame, inputs: Sequence[str] = MODEL_INPUTS) -> PipelineModel | None:
    """Logistic model of a bad or severe label, on standardised inputs; None unless both outcomes occur.

    ``table`` comes from ``label_window``; rows without a label are left out.
    """
    bad = F.col("label").isin("bad", "severe").cast("double").alias("is_bad")
    training = table.filter(F.col("label").isNotNull()).select(*_model_inputs(table, inputs), bad)
    if training.select("is_bad").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(inputs), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="scaled", withMean=True, withStd=True),
        LogisticRegression(featuresCol="scaled", labelCol="is_bad", regParam=2 * PENALTY, standardization=False,
                           maxIter=1000, tol=1e-12),
    ]).fit(training)


def score_defaults(table: DataFrame, model: PipelineModel, inputs: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """(user_id, default_probability) of every row, labelled or not."""
    scored = model.transform(table.select("user_id", *_model_inputs(table, inputs)))
    return scored.select("user_id", vector_to_array("probability")[1].alias("default_probability"))

"""The loan book over time: how fast loans are repaid, and what is outstanding on each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlens.operators.default_risk import BAD_DAYS, SEVERE_DAYS, by_loan, day_column, latest_order, money_or_zero
from lendlens.operators.loans import STATUS_OVERDUE_OPEN, STATUS_REPAID

STATUS_NOT_DUE = 11
OPEN = [STATUS_NOT_DUE, STATUS_OVERDUE_OPEN]


def repayment_curve(orders: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per month of lending and day after the due date: the estimated share of loans repaid by then.

    ``orders`` holds one row per order number. A loan counts by its latest order.
    Open loans are unfinished on ``as_of``, not unpaid: they count as at risk up to that
    day and then leave (a Kaplan-Meier estimate), so recent months aren't made to look
    worse than they are. Days on which no loan was repaid have no row.
    """
    loans = by_loan(orders, as_of).agg(F.min("created_date").alias("lent"), latest_order().alias("last"))
    repaid = (F.col("last.status") == STATUS_REPAID) & F.col("last.repaid_date").isNotNull()
    end = F.when(repaid, F.col("last.repaid_date")).when(F.col("last.status").isin(OPEN), day_column(as_of))
    # From here on there is a row for each month and day, however many loans there are.
    days = loans.filter(end.isNotNull()).groupBy(
        F.trunc("lent", "month").alias("month"), F.datediff(end, "last.due_date").alias("days_after_due")).agg(
        F.count_if(repaid).alias("repaid"), F.count(F.lit(1)).alias("ended"))
    month = Window.partitionBy("month").orderBy("days_after_due")
    at_risk = F.sum("ended").over(month.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    left = F.product(1 - F.col("repaid") / F.col("at_risk")).over(month.rowsBetween(Window.unboundedPreceding, 0))
    return days.withColumn("at_risk", at_risk).filter(F.col("repaid") > 0).select(
        "month", "days_after_due", "repaid", "at_risk", (1 - left).alias("repaid_share"))


def loan_book_by_day(orders: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per calendar day up to ``as_of``: orders and money outstanding, and how much of it was late.

    ``orders`` holds one row per order number; extensions are orders of their own. Each
    order only adds to the day on which it enters a state and takes off on the day it
    leaves, so the work doesn't grow with the days that it stays open.
    """
    repaid = (F.col("status") == STATUS_REPAID) & F.col("repaid_date").isNotNull()
    # The first day on which the order isn't open any more.
    end = F.when(repaid, F.col("repaid_date")).when(F.col("status").isin(OPEN), F.date_add(day_column(as_of), 1))
    kept = orders.withColumn("end", end).filter(F.col("end").isNotNull())
    states = {"open": F.col("created_date")} | {
        name: F.greatest("created_date", F.date_add("due_date", days + 1))
        for name, days in (("overdue", 0), ("bad", BAD_DAYS), ("severe", SEVERE_DAYS))}
    change = lambda day, name, sign: F.struct(day.alias("day"), F.lit(name).alias("state"), F.lit(sign).alias("sign"))
    changes = kept.select(money_or_zero("device_money").alias("money"), F.explode(F.flatten(F.array(*[
        F.when(start < F.col("end"), F.array(change(start, name, 1), change(F.col("end"), name, -1)))
        .otherwise(F.array().cast("array<struct<day:date,state:string,sign:int>>"))
        for name, start in states.items()]))).alias("c")).select("money", "c.*")

    def net(name: str, value: Column) -> Column:
        return F.sum(F.when(F.col("state") == name, F.col("sign") * value).otherwise(0 * value))

    columns = {f"{name}_orders": net(name, F.lit(1)) for name in ("open", "overdue")}
    columns |= {f"{name}_amount": net(name, F.col("money")) for name in states}
    by_day = changes.groupBy("day").agg(*[column.alias(name) for name, column in columns.items()])
    days = kept.agg(F.min("created_date").alias("first")).filter(F.col("first") <= day_column(as_of)).select(
        F.explode(F.sequence("first", day_column(as_of))).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per calendar day
    total = lambda name, kind: F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast(kind).alias(name)
    book = days.join(by_day, "day", "left").select("day", *[
        total(name, "bigint" if name.endswith("orders") else "decimal(28,2)")
        for name in ("open_orders", "open_amount", "overdue_orders", "overdue_amount", "bad_amount", "severe_amount")])
    return book.withColumn("bad_share", F.try_divide(F.col("bad_amount").cast("double"), F.col("open_amount").cast("double")))

"""Loan-order operators: cleaning, extension chains, lateness and per-borrower aggregates.

Vocabulary of the order table:

* ``is_passive_leng = 1`` - this order was extended (rolled over) later.
* ``is_leng = 1`` - this order is an extension of an earlier one.
* ``leng_order_no`` - on an extension, the order number of the chain's root.
* ``status`` 10 is repaid, 12 is overdue and still open.

A chain is a root (an extended order that is not itself an extension) and
every extension that names it. Because every link names the root directly,
``coalesce(leng_order_no, order_no)`` is the chain key of every row, and
chain membership is a single equi-join of that key against the roots.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accounts used for testing the lending app; they are not real borrowers.
TEST_ACCOUNTS = (330696, 196761, 196519)

STATUS_REPAID = 10
STATUS_OVERDUE_OPEN = 12

# Right-closed contract-amount bands of the largest loan: upper edges and labels.
AMOUNT_BAND_EDGES = (5000, 10000, 15000, 20000, 25000)
AMOUNT_BAND_LABELS = ("5000以內", "5000-10000", "10000-15000", "15000-20000", "20000-25000", "25000以上")

ORDER_COLUMNS = ("row_seq", "user_id", "order_no", "leng_order_no", "is_passive_leng", "is_leng",
                 "status", "device_money", "created_date", "due_date", "repaid_date")


def _date(value: str | dt.date) -> Column:
    return F.lit(dt.date.fromisoformat(value) if isinstance(value, str) else value)


def exclude_accounts(df: DataFrame, ids: Iterable[int] = TEST_ACCOUNTS, col: str = "user_id") -> DataFrame:
    """Drop the rows of the given accounts; a null id is kept (it is no test account)."""
    return df.filter(~F.coalesce(F.col(col).isin(list(ids)), F.lit(False)))


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: str = "row_seq", **also: Column) -> DataFrame:
    """Keep, for every key, the whole row with the smallest ``order`` value.

    Written as a ``min`` over a struct led by the order column, so Spark
    aggregates partially before the shuffle: a key that holds a large share of
    the rows is reduced to one row per map task instead of being sent whole to
    one reducer, as a window would. ``also`` names aggregates over all rows of the key.
    """
    others = [c for c in df.columns if c not in keys and c != order]
    picked = F.min(F.struct(F.col(order).alias(order), *[F.col(c) for c in others])).alias("_first")
    return (df.groupBy(*keys).agg(picked, *[column.alias(name) for name, column in also.items()])
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [order, *others]], *also)
            .select(*df.columns, *also))


def unique_orders(orders: DataFrame) -> DataFrame:
    """One row per ``order_no``: re-exported copies collapse to the smallest ``row_seq``."""
    return first_row_per_key(orders, ["order_no"])


ROOT_COLUMNS = ("order_no", "row_seq", "is_passive_leng", "leng_order_no")


def extension_roots(orders: DataFrame) -> DataFrame:
    """Order numbers of original loans that were extended (``root_order_no``).

    ``orders`` holds one row per order number; only the columns in
    ``ROOT_COLUMNS`` are read.
    """
    return (orders.filter((F.col("is_passive_leng") == 1) & F.col("leng_order_no").isNull())
            .select(F.col("order_no").alias("root_order_no")).distinct())


def roots_of_raw(orders: DataFrame) -> DataFrame:
    """Roots straight from raw orders: the de-duplication runs on a four-column projection, so the
    shuffle it needs is narrow even though the full order rows are de-duplicated separately."""
    return extension_roots(unique_orders(orders.select(*ROOT_COLUMNS)))


def is_final_link() -> Column:
    """The last extension of a chain: names a root, was not extended further, is an extension."""
    return (F.col("leng_order_no").isNotNull() & (F.col("is_passive_leng") == 0)
            & (F.col("is_leng") == 1))


def mark_chains(orders: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Add ``chain_root`` (the root this row belongs to, else null) and ``is_root``.

    A row belongs to a chain when its ``order_no`` is a root or its
    ``leng_order_no`` is a root. Roots have no ``leng_order_no``, so both tests
    are one lookup of ``coalesce(leng_order_no, order_no)`` in the root set: a
    single left join instead of an OR inside the join condition, which would
    plan as a nested loop.
    """
    roots = extension_roots(orders) if roots is None else roots
    keyed = orders.withColumn("_chain_key", F.coalesce("leng_order_no", "order_no"))
    joined = keyed.join(roots, keyed["_chain_key"] == roots["root_order_no"], "left")
    return (joined
            .withColumn("chain_root", F.col("root_order_no"))
            .withColumn("is_root", F.col("chain_root").isNotNull() & F.col("leng_order_no").isNull())
            .drop("_chain_key", "root_order_no"))


def extension_chain_members(orders: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Every row of an extension chain with its role: ``root``, ``middle`` or ``final``."""
    marked = mark_chains(orders, roots).filter(F.col("chain_root").isNotNull())
    role = (F.when(F.col("is_root"), F.lit("root"))
            .when(is_final_link(), F.lit("final"))
            .otherwise(F.lit("middle")))
    return marked.select("order_no", "user_id", F.col("chain_root").alias("root_order_no"), role.alias("role"))


def collapse_extensions(orders: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Replace each extended loan chain by its final link; all other orders stay.

    Extensions naming a root that is not in the table are ordinary orders. A
    chain whose final link is missing leaves no row.
    """
    marked = mark_chains(orders, roots)
    keep = F.col("chain_root").isNull() | is_final_link()
    return marked.filter(keep).select(*orders.columns)


def collapse_extensions_as_coded(orders: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """The double-counting collapse: roots dropped, final links counted twice.

    Each final link of a present root is emitted with ``copy`` 1 and 2; every
    other non-root row once with ``copy`` 1. Expressed as an explode, so no
    second scan or union is needed.
    """
    marked = mark_chains(orders, roots).filter(~F.col("is_root"))
    copies = F.when(F.col("chain_root").isNotNull() & is_final_link(), F.array(F.lit(1), F.lit(2))) \
        .otherwise(F.array(F.lit(1)))
    return marked.select(*orders.columns, F.explode(copies).alias("copy"))


def overdue_days(orders: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Add ``overdue_days``: days past due on ``as_of`` for open overdue loans,
    days from due to repayment (negative when early) for repaid ones, else null."""
    days = (F.when(F.col("status") == STATUS_OVERDUE_OPEN, F.datediff(_date(as_of), F.col("due_date")))
            .when(F.col("status") == STATUS_REPAID, F.datediff(F.col("repaid_date"), F.col("due_date"))))
    return orders.withColumn("overdue_days", days.cast("int"))


def overdue_flags(orders: DataFrame) -> DataFrame:
    """0/1 late flags from ``overdue_days``; null when the days are null.

    ``over_6_days`` is 7 to 11 days and ``over_12_days`` 13 and more, so a loan
    exactly 12 days late is in neither bucket.
    """
    d = F.col("overdue_days")
    return orders.withColumns({
        "is_overdue": (d > 0).cast("int"),
        "over_6_days": ((d > 6) & (d < 12)).cast("int"),
        "over_12_days": (d > 12).cast("int"),
    })


def label_orders(orders: DataFrame, as_of: str | dt.date) -> DataFrame:
    return orders.transform(overdue_days, as_of).transform(overdue_flags)


def amount_band(amount: Column, edges: Sequence[float] = AMOUNT_BAND_EDGES,
                labels: Sequence[str] = AMOUNT_BAND_LABELS) -> Column:
    """Right-closed band label of an amount; a null amount has no band."""
    expr = None
    for edge, label in zip(edges, labels):
        expr = (F.when(amount <= edge, F.lit(label)) if expr is None
                else expr.when(amount <= edge, F.lit(label)))
    return expr.when(amount.isNotNull(), F.lit(labels[len(edges)]))


def _money() -> Column:
    return F.coalesce(F.col("device_money"), F.lit(0).cast("decimal(18,2)"))


def _sum_when(cond: Column) -> Column:
    """Sum of amounts (null as 0) over qualifying rows; null when no row qualifies."""
    return F.sum(F.when(cond, _money()))


def order_count_aggs() -> list[Column]:
    return [
        F.count("order_no").alias("order_count"),
        F.max("device_money").alias("max_amount"),
        F.count_if(F.col("status") == STATUS_REPAID).alias("repaid_orders"),
        F.count_if(F.col("status") == STATUS_OVERDUE_OPEN).alias("open_overdue_orders"),
        F.count_if(F.col("is_overdue") == 1).alias("ever_overdue_orders"),
        F.count_if(F.col("is_overdue") == 0).alias("never_overdue_orders"),
        F.count_if(F.col("over_6_days") == 1).alias("over_6_days_orders"),
        F.count_if(F.col("over_12_days") == 1).alias("over_12_days_orders"),
    ]


def money_aggs() -> list[Column]:
    return [
        F.sum(_money()).alias("total_amount"),
        _sum_when(F.col("status") == STATUS_REPAID).alias("repaid_amount"),
        _sum_when(F.col("status") == STATUS_OVERDUE_OPEN).alias("open_overdue_amount"),
        _sum_when(F.col("is_overdue") == 1).alias("ever_overdue_amount"),
        _sum_when(F.col("is_overdue") == 0).alias("never_overdue_amount"),
        F.count("order_no").alias("_orders"),
    ]


def lifetime_aggs() -> list[Column]:
    """First order: earliest date, ties to the smallest ``row_seq``; last: latest, ties to the largest."""
    key = F.struct("created_date", "row_seq")
    return [
        F.min_by(F.struct("created_date", "device_money"), key).alias("_first"),
        F.max_by(F.struct("created_date", "device_money"), key).alias("_last"),
    ]


ORDER_COUNT_COLUMNS = ("user_id", "order_count", "max_amount", "max_amount_band", "repaid_orders",
                       "open_overdue_orders", "ever_overdue_orders", "never_overdue_orders",
                       "over_6_days_orders", "over_12_days_orders")
MONEY_COLUMNS = ("user_id", "total_amount", "avg_amount", "repaid_amount", "open_overdue_amount",
                 "ever_overdue_amount", "never_overdue_amount")
LIFETIME_COLUMNS = ("user_id", "first_order_date", "first_order_amount", "last_order_date",
                    "last_order_amount", "lifetime_days")
FEATURE_COLUMNS = ORDER_COUNT_COLUMNS + MONEY_COLUMNS[1:] + LIFETIME_COLUMNS[1:]


def _finish(df: DataFrame) -> DataFrame:
    """Derived columns computed once per user after the single aggregate."""
    cols = {}
    if "max_amount" in df.columns:
        cols["max_amount_band"] = amount_band(F.col("max_amount"))
    if "_orders" in df.columns:
        cols["avg_amount"] = F.try_divide(F.col("total_amount").cast("double"), F.col("_orders"))
    if "_first" in df.columns:
        cols.update({
            "first_order_date": F.col("_first.created_date"),
            "first_order_amount": F.col("_first.device_money"),
            "last_order_date": F.col("_last.created_date"),
            "last_order_amount": F.col("_last.device_money"),
            "lifetime_days": F.datediff(F.col("_last.created_date"), F.col("_first.created_date")).cast("int"),
        })
    return df.withColumns(cols)


def _per_user(orders: DataFrame, aggs: list[Column], columns: Sequence[str]) -> DataFrame:
    # Orders of an unknown user are no borrower's; they cannot form a feature row.
    grouped = orders.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(*aggs)
    return _finish(grouped).select(*columns)


def user_order_counts(labelled: DataFrame) -> DataFrame:
    """Per borrower: orders, largest amount and its band, counts by repayment state and lateness."""
    return _per_user(labelled, order_count_aggs(), ORDER_COUNT_COLUMNS)


def user_money_totals(labelled: DataFrame) -> DataFrame:
    """Per borrower: total and average amount, and sums by repayment state and lateness."""
    return _per_user(labelled, money_aggs(), MONEY_COLUMNS)


def user_lifetime(orders: DataFrame) -> DataFrame:
    """Per borrower: first and last order date and amount, and the days between them."""
    return _per_user(orders, lifetime_aggs(), LIFETIME_COLUMNS)


def borrower_features(labelled: DataFrame) -> DataFrame:
    """Counts, money and lifetime features in one aggregate: one shuffle on ``user_id``."""
    return _per_user(labelled, order_count_aggs() + money_aggs() + lifetime_aggs(), FEATURE_COLUMNS)


def good_bad_orders(labelled: DataFrame) -> DataFrame:
    """Open-ended lateness classes: good (<= 6 days), bad (> 6), severe (> 12, also bad)."""
    d = F.col("overdue_days")
    zero = F.lit(0).cast("decimal(18,2)")

    def amount(cond: Column) -> Column:
        return F.sum(F.when(cond, _money()).otherwise(zero))

    aggs = [
        F.count_if(d <= 6).alias("good_orders"), amount(d <= 6).alias("good_amount"),
        F.count_if(d > 6).alias("bad_orders"), amount(d > 6).alias("bad_amount"),
        F.count_if(d > 12).alias("severe_orders"), amount(d > 12).alias("severe_amount"),
    ]
    cols = ("user_id", "good_orders", "good_amount", "bad_orders", "bad_amount", "severe_orders",
            "severe_amount")
    return _per_user(labelled, aggs, cols)


def borrower_label(labelled: DataFrame) -> DataFrame:
    """Per borrower: the worst lateness of their orders and the good/bad target.

    ``label`` is ``severe`` when some order is more than 12 days late, ``bad``
    when more than 6, else ``good`` (the classes of ``good_bad_orders``);
    ``is_bad`` is 1 for bad and severe, 0 for good. A borrower none of whose
    orders has a lateness (neither repaid nor open and overdue) gets nulls.
    """
    worst = F.col("worst_overdue_days")
    label = F.when(worst > 12, F.lit("severe")).when(worst > 6, F.lit("bad")).when(worst.isNotNull(), F.lit("good"))
    grouped = labelled.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("overdue_days").alias("orders_with_lateness"),
        F.max("overdue_days").alias("worst_overdue_days"))
    return grouped.select("user_id", "orders", "orders_with_lateness", "worst_overdue_days", label.alias("label"),
                          F.when(worst.isNotNull(), (worst > 6).cast("int")).alias("is_bad"))


def first_order_dates(orders: DataFrame) -> DataFrame:
    """Each borrower's first order date, from one per-user aggregate."""
    return (orders.filter(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.min("created_date").alias("first_order_date")))


def borrower_cohort(orders: DataFrame, first_before: str | dt.date, orders_before: str | dt.date) -> DataFrame:
    """Orders placed before ``orders_before`` by users whose first order precedes ``first_before``.

    The first-order date comes from a per-user aggregate joined back, not a
    window, so a user with very many orders is still reduced map-side.
    """
    firsts = (orders.filter(F.col("user_id").isNotNull()).groupBy("user_id")
              .agg(F.min("created_date").alias("first_order_date"))
              .filter(F.col("first_order_date") < _date(first_before)))
    recent = orders.filter(F.col("created_date") < _date(orders_before))
    return (recent.join(firsts, "user_id", "inner")
            .select("user_id", "order_no", "created_date", "device_money", "status", "first_order_date"))


def order_summary(orders: DataFrame) -> DataFrame:
    """Latest order date, exact borrower count, row count and distinct order count."""
    return orders.agg(
        F.max("created_date").alias("latest_order_date"),
        F.count_distinct("user_id").alias("borrowers"),
        F.count(F.lit(1)).alias("order_rows"),
        F.count_distinct("order_no").alias("distinct_orders"),
    )


def borrowers(orders: DataFrame) -> DataFrame:
    """Distinct non-null ``user_id`` values with any order."""
    return orders.select("user_id").filter(F.col("user_id").isNotNull()).distinct()

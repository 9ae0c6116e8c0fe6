"""Monthly history of live accounts with the facts known at each time, for forecasts of churn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import whole_months
from .retention import first_churn

WINDOW_MONTHS = 3
FACTS = ("active_mrr", "usage_3m", "errors_3m", "tickets_3m")


def _next_month(date: str, plus: int = 0) -> Column:
    """The first snapshot after a date, or one ``plus`` months later."""
    return F.add_months(F.trunc(date, "month"), 1 + plus)


def _steps(facts: DataFrame, start: Column, end: Column, values: dict[str, Column]) -> DataFrame:
    """``values`` from snapshot ``start`` on, taken back from snapshot ``end`` on, per account and month."""
    on = F.struct(start.alias("month"), *[v.alias(name) for name, v in values.items()])
    off = F.struct(end.alias("month"), *[(-v).alias(name) for name, v in values.items()])
    steps = facts.select("account_id", F.inline(F.array(on, off))).where("month IS NOT NULL")
    return steps.groupBy("account_id", "month").agg(*[F.sum(name).alias(name) for name in values])


def churn_training_panel(
    accounts: DataFrame,
    subscriptions: DataFrame,
    feature_usage: DataFrame,
    support_tickets: DataFrame,
    churn_events: DataFrame,
    as_of: Column,
) -> DataFrame:
    """One row per month and account that had signed up and not churned before it.

    Facts dated on or after a snapshot change nothing in its row but ``churned``: whether the
    account churns within three months, NULL while that isn't known. Each fact enters the account's
    totals at the first snapshot that knows it, and usage, errors and tickets leave them three
    months later; so facts are added up once and not once for each snapshot.
    """
    usage = feature_usage.groupBy("subscription_id", F.trunc("usage_date", "month").alias("day")).agg(
        F.sum("usage_count").alias("uses"), F.sum("error_count").alias("errors")
    )
    usage = usage.join(subscriptions.select("subscription_id", "account_id"), "subscription_id")
    zero = lambda c: F.coalesce(c, F.lit(0))
    steps = [
        _steps(subscriptions.where("start_date IS NOT NULL"), _next_month("start_date"), _next_month("end_date"),
               {"active_mrr": zero(F.col("mrr_amount"))}),
        _steps(usage, _next_month("day"), _next_month("day", WINDOW_MONTHS),
               {"usage_3m": zero(F.col("uses")), "errors_3m": zero(F.col("errors"))}),
        _steps(support_tickets, _next_month("submitted_at"), _next_month("submitted_at", WINDOW_MONTHS), {"tickets_3m": F.lit(1)}),
    ]
    lives = accounts.select("account_id", "signup_date").join(first_churn(churn_events), "account_id", "left")
    lives = lives.withColumn("as_of", as_of).withColumn("last", F.trunc(F.least("as_of", "churn_date"), "month"))
    rows = lives.withColumn("month", _next_month("signup_date")).where("month <= last")
    for step in steps:
        rows = rows.unionByName(step, allowMissingColumns=True)
    # At most one row per account and month, whatever the number of its facts.
    life = ("signup_date", "churn_date", "as_of", "last")
    rows = rows.groupBy("account_id", "month").agg(*[F.max(c).alias(c) for c in life], *[F.sum(c).alias(c) for c in FACTS])
    account = Window.partitionBy("account_id")
    by_month = account.orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select(
        "account_id",
        "month",
        F.lead("month").over(by_month).alias("next"),
        *[F.max(c).over(account).alias(c) for c in life],
        *[zero(F.sum(c).over(so_far)).alias(c) for c in FACTS],
    )
    # Totals hold until the next step. Only now do they become a row for each month, which no task has to keep.
    rows = rows.withColumns(
        {
            "month": F.greatest("month", _next_month("signup_date")),
            "until": F.least(F.add_months("next", -1), "last"),
        }
    ).where("signup_date IS NOT NULL AND month <= until")
    rows = rows.withColumn("month", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))))
    horizon = F.add_months("month", WINDOW_MONTHS)
    churned = F.when(horizon <= F.col("as_of"), F.coalesce(F.col("churn_date") < horizon, F.lit(False)).cast("int"))
    return rows.select(
        "account_id",
        F.col("month").alias("snapshot_month"),
        whole_months(F.col("signup_date"), F.col("month")).cast("int").alias("tenure_months"),
        F.col("active_mrr").cast("decimal(22,2)").alias("active_mrr"),
        *[F.col(c).cast("bigint").alias(c) for c in FACTS[1:]],
        churned.alias("churned"),
    )

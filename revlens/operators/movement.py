"""Each account's recurring revenue over time: what changed it, and how much of it lasts.

An account's MRR is a step function of the month. It is kept as its steps, one row for each month
in which the account's subscriptions start or end, so no table of accounts times months is built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .periods import every_period
from .revenue import MONEY


def _money(amount: Column) -> Column:
    """An amount in full precision, 0 where there is none."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY)


def account_steps(subscriptions: DataFrame) -> DataFrame:
    """``account_id``, ``month``, MRR ``before`` and ``after``, and ``started``, the month if a subscription starts in it.

    A subscription counts from the month of its start until the month before that of its end, as in
    the monthly MRR report; those without a start never do. Totals per account and month are formed
    before anything is sorted, so even an account with very many subscriptions has one row a month.
    """
    steps = subscriptions.where("start_date IS NOT NULL").selectExpr(
        "account_id",
        "inline(array(struct(trunc(start_date, 'month') AS month, mrr_amount AS step, trunc(start_date, 'month') AS started), "
        "struct(trunc(end_date, 'month') AS month, -mrr_amount AS step, CAST(NULL AS DATE) AS started)))",
    )
    steps = steps.where("month IS NOT NULL").groupBy("account_id", "month").agg(
        _money(F.sum("step")).alias("step"), F.max("started").alias("started")
    )
    so_far = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = F.sum("step").over(so_far).cast(MONEY)
    return steps.withColumn("after", after).withColumn("before", (F.col("after") - F.col("step")).cast(MONEY))


def mrr_bridge(subscriptions: DataFrame) -> DataFrame:
    """What leads from each month's opening MRR to its closing MRR, by the kind of each account's change.

    New business comes from accounts that never paid before, reactivation from those that did but
    stopped; expansion and contraction from paying accounts; churn from accounts that stop paying.
    """
    earlier = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    steps = account_steps(subscriptions).withColumn("peak", _money(F.max("after").over(earlier)))
    before, after = F.col("before"), F.col("after")
    starts = (before == 0) & (after > 0)
    kinds = {
        "new_mrr": F.when(starts & (F.col("peak") == 0), after),
        "reactivation_mrr": F.when(starts & (F.col("peak") > 0), after),
        "expansion_mrr": F.when((before > 0) & (after > before), after - before),
        "contraction_mrr": F.when((after > 0) & (after < before), before - after),
        "churned_mrr": F.when((before > 0) & (after == 0), before),
    }
    by_month = steps.groupBy("month").agg(
        F.sum("step").alias("step"),
        F.max("started").alias("first"),
        F.max("started").alias("last"),
        *[F.sum(amount).alias(kind) for kind, amount in kinds.items()],
    )
    months = every_period(by_month, "month", "first", "last", "MONTH")
    # One row per month.
    closing = F.sum("step").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return months.withColumn("closing", _money(closing)).select(
        F.col("month").alias("month_start"),
        (F.col("closing") - _money(F.col("step"))).cast(MONEY).alias("opening_mrr"),
        *[_money(F.col(kind)).alias(kind) for kind in kinds],
        F.col("closing").alias("closing_mrr"),
    )


def revenue_retention_by_cohort(subscriptions: DataFrame) -> DataFrame:
    """How much of the MRR that accounts start with remains in each later month.

    A cohort is the accounts that first pay in one month. Net retention counts all they pay later,
    gross retention at most what each account paid at first.
    """
    whole = Window.partitionBy("account_id")
    start = F.min(F.when(F.col("after") > 0, F.struct(F.col("month").alias("cohort"), F.col("after").alias("mrr")))).over(whole)
    steps = account_steps(subscriptions).withColumn("start", start)
    kept = F.least("after", "start.mrr") - F.least("before", "start.mrr")
    first = F.col("month") == F.col("start.cohort")
    totals = steps.groupBy(F.col("start.cohort").alias("cohort_month"), "month").agg(
        F.sum("step").alias("mrr"),
        F.sum(kept).alias("kept_mrr"),
        F.count_if(first).alias("accounts"),
        F.sum(F.when(first, F.col("after"))).alias("starting_mrr"),
        F.max("started").alias("started"),
    )
    # From here on at most one row for each two months.
    last = F.max("started").over(Window.partitionBy())
    totals = totals.withColumn("last", last).withColumn("first", F.col("cohort_month")).drop("started")
    totals = totals.where("cohort_month IS NOT NULL AND month >= cohort_month")
    ages = every_period(totals, "month", "first", "last", "MONTH", keys=("cohort_month",))
    cohort = Window.partitionBy("cohort_month")
    so_far = cohort.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = lambda c: _money(F.sum(c).over(so_far))
    months = lambda c: F.year(c) * 12 + F.month(c)
    out = ages.select(
        "cohort_month",
        (months("month") - months("cohort_month")).cast("int").alias("months_since_start"),
        F.sum("accounts").over(cohort).alias("accounts"),
        F.sum("starting_mrr").over(cohort).cast(MONEY).alias("starting_mrr"),
        running("mrr").alias("mrr"),
        running("kept_mrr").alias("kept_mrr"),
    )
    share = lambda c: 100 * F.col(c).cast("double") / F.col("starting_mrr").cast("double")
    return out.select("*", share("mrr").alias("net_retention_pct"), share("kept_mrr").alias("gross_retention_pct"))

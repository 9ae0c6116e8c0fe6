"""Recurring-revenue movement and revenue cards.

Monthly MRR is computed without a per-month scan: a subscription is active in month
``m`` exactly when ``month(start) <= m < month(end)``, so each row emits ``+mrr`` at its
start month and ``-mrr`` at its end month. Those deltas are summed per month (a partial
aggregation down to one row per month) and a running sum over the month spine gives
the active MRR. The spine holds one row per month, so its window is tiny at any scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import exact_mean, pct_half_up, ratio_half_up
from .periods import every_period

MONEY = "decimal(22,2)"


def _month(c: str) -> Column:
    return F.trunc(F.col(c), "month")


def monthly_mrr(subscriptions: DataFrame) -> DataFrame:
    """Active, new and churned MRR for every month from the first to the last start month.

    active: ``start < next month`` and (open or ``end >= next month``); rows without a
    start are never active. new: starts in the month. churned: ends in the month.
    Empty sums are 0.
    """
    subs = subscriptions.select(
        _month("start_date").alias("sm"), _month("end_date").alias("em"), F.col("mrr_amount").alias("mrr")
    )
    # Each subscription emits a start event and an end event; one pass over the table.
    events = F.array(
        F.struct(F.col("sm").alias("m"), F.col("mrr").alias("delta"), F.col("mrr").alias("new"),
                 F.lit(None).cast("decimal(12,2)").alias("churned"), F.col("sm").alias("started")),
        F.struct(F.col("em").alias("m"), F.when(F.col("sm").isNotNull(), -F.col("mrr")).alias("delta"),
                 F.lit(None).cast("decimal(12,2)").alias("new"), F.col("mrr").alias("churned"),
                 F.lit(None).cast("date").alias("started")),
    )
    movement = (
        subs.select(F.inline(events))
        .filter(F.col("m").isNotNull())
        .groupBy("m")
        .agg(F.sum("delta").alias("delta"), F.sum("new").alias("new"), F.sum("churned").alias("churned"),
             F.min("started").alias("first"), F.max("started").alias("last"))
    )
    # Ends before the first start month belong to rows without a start and change no active MRR.
    months = every_period(movement, "m", "first", "last", "MONTH")
    by_month = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast(MONEY)
    return months.select(
        F.col("m").alias("month_start"),
        F.coalesce(F.sum("delta").over(by_month), zero).cast(MONEY).alias("active_mrr"),
        F.coalesce(F.col("new"), zero).cast(MONEY).alias("new_mrr"),
        F.coalesce(F.col("churned"), zero).cast(MONEY).alias("churned_mrr"),
    )


def _with_movement(mm: DataFrame, rounded: bool) -> DataFrame:
    w = Window.orderBy("month_start")
    prev = F.lag("active_mrr").over(w)
    change = F.col("active_mrr") - prev
    if rounded:
        growth = pct_half_up(change, prev, 2)
    else:
        growth = F.when(prev != 0, change.cast("double") / prev.cast("double") * 100.0)
    return mm.select(
        "month_start",
        "active_mrr",
        "new_mrr",
        "churned_mrr",
        (F.col("new_mrr") - F.col("churned_mrr")).cast("decimal(23,2)").alias("net_new_mrr"),
        growth.alias("mom_growth_pct"),
    )


def mrr_waterfall(subscriptions: DataFrame) -> DataFrame:
    """Monthly MRR plus net new MRR and growth on the previous month (2 places, half up)."""
    return _with_movement(monthly_mrr(subscriptions), rounded=True)


def mrr_trend(subscriptions: DataFrame) -> DataFrame:
    """The monthly waterfall with unrounded growth (NULL for the first month or a zero base)."""
    return _with_movement(monthly_mrr(subscriptions), rounded=False)


def headline_kpis(subscriptions: DataFrame) -> DataFrame:
    """Over open subscriptions: MRR, ARR, distinct accounts and MRR per such account, in whole units."""
    open_mrr = F.when(F.col("end_date").isNull(), F.col("mrr_amount"))
    open_acc = F.when(F.col("end_date").isNull(), F.col("account_id"))
    agg = subscriptions.agg(F.sum(open_mrr).alias("m"), F.count_distinct(open_acc).alias("n"))
    return agg.select(
        F.round(F.col("m"), 0).cast("decimal(22,0)").alias("current_mrr"),
        F.round(F.col("m") * 12, 0).cast("decimal(24,0)").alias("current_arr"),
        F.col("n").alias("active_accounts"),
        F.round(F.try_divide(F.col("m"), F.col("n")), 0).cast("decimal(22,0)").alias("arpa"),
    )


def executive_kpis(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Headline cards: MRR, ARR, open subscriptions, customers, churn rate, MRR per unchurned customer."""
    subs = subscriptions.agg(
        F.sum(F.when(F.col("end_date").isNull(), F.col("mrr_amount"))).alias("m"),
        F.count_if(F.col("end_date").isNull()).alias("open_subs"),
    )
    accs = accounts.agg(
        F.count_if(F.col("churn_flag") == 0).alias("active"),
        F.count(F.lit(1)).alias("total"),
        (exact_mean("churn_flag") * 100).alias("rate"),
    )
    return subs.crossJoin(accs).select(
        F.col("m").cast(MONEY).alias("current_mrr"),
        (F.col("m") * 12).cast("decimal(24,2)").alias("arr"),
        F.col("open_subs").alias("active_subscriptions"),
        F.col("active").alias("active_customers"),
        F.col("total").alias("total_customers"),
        F.col("rate").alias("churn_rate_pct"),
        F.when(F.col("active") > 0, F.col("m").cast("double") / F.col("active")).alias("arpa"),
    )


def revenue_kpis(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Revenue cards: MRR, ARR and ARPA as the executive cards, plus total new, churned and net new MRR."""
    ex = executive_kpis(accounts, subscriptions)
    mm = monthly_mrr(subscriptions).agg(
        F.sum("new_mrr").alias("new_mrr"), F.sum("churned_mrr").alias("churned_mrr")
    )
    return ex.crossJoin(mm).select(
        F.col("current_mrr").alias("mrr"),
        "arr",
        F.col("new_mrr").cast("decimal(32,2)").alias("new_mrr"),
        F.col("churned_mrr").cast("decimal(32,2)").alias("churned_mrr"),
        (F.col("new_mrr") - F.col("churned_mrr")).cast("decimal(33,2)").alias("net_new_mrr"),
        "arpa",
    )


def mrr_by_period(subscriptions: DataFrame) -> DataFrame:
    """Active MRR pooled by calendar month of year, across years."""
    return (
        monthly_mrr(subscriptions)
        .groupBy(F.month("month_start").alias("period_month"))
        .agg(F.sum("active_mrr").cast("decimal(24,2)").alias("mrr"))
    )


def subscription_status(subscriptions: DataFrame) -> DataFrame:
    """Open ('Active', including repaired reversed rows) against ended subscriptions."""
    status = F.when(F.col("end_date").isNull(), F.lit("Active")).otherwise(F.lit("Ended"))
    return subscriptions.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("subs"))


def cancellation_trend(subscriptions: DataFrame) -> DataFrame:
    """Ended subscriptions per calendar month of year of their end date."""
    return (
        subscriptions.filter(F.col("end_date").isNotNull())
        .groupBy(F.month("end_date").alias("period_month"))
        .agg(F.count(F.lit(1)).alias("cancelled"))
    )


def _open_with_account(subscriptions: DataFrame, accounts: DataFrame, account_cols: list[str]) -> DataFrame:
    open_subs = subscriptions.filter(F.col("end_date").isNull()).select("account_id", "mrr_amount")
    # Pre-aggregate open MRR per account so the join is one-to-one even for an account
    # that holds a large share of all subscriptions.
    per_account = open_subs.groupBy("account_id").agg(
        F.sum("mrr_amount").alias("mrr"), F.count("mrr_amount").alias("n")
    )
    return per_account.join(accounts.select("account_id", *account_cols), "account_id")


def current_mrr_by_period(subscriptions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Current MRR split by calendar month of the account's signup (NULL month for unknown signup)."""
    j = _open_with_account(subscriptions, accounts, ["signup_date"])
    return j.groupBy(F.month("signup_date").alias("period_month")).agg(F.sum("mrr").cast(MONEY).alias("mrr"))


def revenue_by_plan(subscriptions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Current MRR per account plan (the account's ``plan_tier``, not the subscription's)."""
    j = _open_with_account(subscriptions, accounts, ["plan_tier"])
    return j.groupBy("plan_tier").agg(F.sum("mrr").cast(MONEY).alias("revenue"))


def plan_change_churn(subscriptions: DataFrame) -> DataFrame:
    """Subscription churn and mean MRR per upgrade/downgrade flag combination."""
    return subscriptions.groupBy("upgrade_flag", "downgrade_flag").agg(
        F.count(F.lit(1)).alias("subs"),
        pct_half_up(F.sum("churn_flag"), F.count("churn_flag"), 1).alias("churn_pct"),
        ratio_half_up(F.sum("mrr_amount"), F.count("mrr_amount"), 0).cast("decimal(16,0)").alias("avg_mrr"),
    )


def billing_churn(subscriptions: DataFrame) -> DataFrame:
    """Subscription churn per billing frequency (byte comparison) and auto-renew flag."""
    return subscriptions.groupBy("billing_frequency", "auto_renew_flag").agg(
        F.count(F.lit(1)).alias("subs"),
        pct_half_up(F.sum("churn_flag"), F.count("churn_flag"), 1).alias("churn_pct"),
    )


def mrr_by_plan_month(subscriptions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly active, new and churned MRR per account plan, over the same month spine as :func:`monthly_mrr`.

    Start and end deltas are summed per (account, month) first, so an account with many
    subscriptions meets the join to its plan as one row per month; then per (plan, month).
    Every plan gets every month of the spine (empty sums are 0).
    """
    subs = subscriptions.select(
        "account_id", _month("start_date").alias("sm"), _month("end_date").alias("em"), F.col("mrr_amount").alias("mrr")
    )
    spine = subs.agg(F.min("sm").alias("lo"), F.max("sm").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    events = F.array(
        F.struct(F.col("sm").alias("m"), F.col("mrr").alias("delta"), F.col("mrr").alias("new"),
                 F.lit(None).cast("decimal(12,2)").alias("churned")),
        F.struct(F.col("em").alias("m"), F.when(F.col("sm").isNotNull(), -F.col("mrr")).alias("delta"),
                 F.lit(None).cast("decimal(12,2)").alias("new"), F.col("mrr").alias("churned")),
    )
    per_account = (
        subs.select("account_id", F.inline(events))
        .filter(F.col("m").isNotNull())
        .groupBy("account_id", "m")
        .agg(F.sum("delta").alias("delta"), F.sum("new").alias("new"), F.sum("churned").alias("churned"))
    )
    per_plan = (
        per_account.join(accounts.select("account_id", "plan_tier"), "account_id")
        .groupBy("plan_tier", "m")
        .agg(F.sum("delta").alias("delta"), F.sum("new").alias("new"), F.sum("churned").alias("churned"))
    )
    plans = accounts.select("plan_tier").distinct()
    # Plans times months: both small, bounded by the plan list and the month range.
    grid = F.broadcast(plans).crossJoin(spine)
    joined = grid.join(per_plan, (grid.plan_tier == per_plan.plan_tier) & (grid.month_start == per_plan.m), "left")
    by_month = Window.partitionBy(grid.plan_tier).orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast(MONEY)
    return joined.select(
        grid.plan_tier.alias("plan_tier"),
        "month_start",
        F.coalesce(F.sum("delta").over(by_month), zero).cast(MONEY).alias("active_mrr"),
        F.coalesce(F.col("new"), zero).cast(MONEY).alias("new_mrr"),
        F.coalesce(F.col("churned"), zero).cast(MONEY).alias("churned_mrr"),
    )

"""Cohort retention, customer lifetime and customer cards.

Offsets are fanned out with ``explode`` over a literal array (7 rows per account), never
a join between two large inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import exact_mean, pct_half_up, ratio_half_up, whole_months

OFFSETS = (0, 1, 2, 3, 6, 9, 12)


def first_churn(churn_events: DataFrame) -> DataFrame:
    """Earliest churn date per account (reactivations do not reset it)."""
    return churn_events.groupBy("account_id").agg(F.min("churn_date").alias("churn_date"))


def account_lifetimes(accounts: DataFrame, churn_events: DataFrame, as_of: Column) -> DataFrame:
    """Per account: signup, plan, flag, and whole months from signup to first churn (else ``as_of``)."""
    j = accounts.select("account_id", "signup_date", "plan_tier", "churn_flag").join(
        first_churn(churn_events), "account_id", "left"
    )
    end = F.coalesce(F.col("churn_date"), as_of)
    return j.withColumn("life_months", whole_months(F.col("signup_date"), end))


def cohort_retention(accounts: DataFrame, churn_events: DataFrame, as_of: Column, offsets=OFFSETS) -> DataFrame:
    """Signup-month cohorts at month offsets, with account-level eligibility.

    At offset k an account is eligible when ``signup + k months <= as_of`` and retained
    when also its whole-month life is at least k.
    """
    life = account_lifetimes(accounts.filter(F.col("signup_date").isNotNull()), churn_events, as_of)
    fan = life.select(
        F.trunc("signup_date", "month").alias("cohort_month"),
        "signup_date",
        "life_months",
        F.explode(F.array(*[F.lit(k) for k in offsets])).alias("k"),
    ).filter(F.add_months(F.col("signup_date"), F.col("k")) <= as_of)
    return fan.groupBy("cohort_month", F.col("k").cast("int").alias("months_since_signup")).agg(
        F.count(F.lit(1)).alias("cohort_size"),
        pct_half_up(F.count_if(F.col("life_months") >= F.col("k")), F.count(F.lit(1)), 1).alias("retained_pct"),
    ).select("cohort_month", "months_since_signup", "cohort_size", "retained_pct")


def cohort_retention_days(account_features: DataFrame, as_of: Column, offsets=OFFSETS) -> DataFrame:
    """Signup-month cohorts with day-based lifetimes and whole-cohort denominators.

    life = ``max(days / 30.4, 0)`` compared as ``10 * days >= 304 * k`` in integers.
    A cell exists when ``cohort month + k months <= as_of``.
    """
    a = account_features.filter(F.col("signup_date").isNotNull()).select(
        F.trunc("signup_date", "month").alias("cohort_month"),
        F.greatest(F.datediff(F.coalesce(F.col("churn_date"), as_of), F.col("signup_date")), F.lit(0)).alias("days"),
    )
    fan = a.select("cohort_month", "days", F.explode(F.array(*[F.lit(k) for k in offsets])).alias("k"))
    fan = fan.filter(F.add_months(F.col("cohort_month"), F.col("k")) <= as_of)
    return fan.groupBy("cohort_month", F.col("k").cast("int").alias("months_since_signup")).agg(
        F.count(F.lit(1)).alias("cohort_size"),
        (F.count_if(F.col("days") * 10 >= F.col("k") * 304) * 100.0 / F.count(F.lit(1))).alias("retained_pct"),
    ).select("cohort_month", "cohort_size", "months_since_signup", "retained_pct")


def survival_by_plan(accounts: DataFrame, churn_events: DataFrame, as_of: Column) -> DataFrame:
    """Share of each plan's customers still there after every month of life (product-limit estimate).

    Customers who haven't churned by ``as_of`` count as long as they were watched. Those who churned
    before they signed up are left out.
    """
    j = accounts.where(F.col("signup_date") <= as_of).select("account_id", "signup_date", "plan_tier")
    j = j.join(first_churn(churn_events), "account_id", "left")
    j = j.withColumn("churn_date", F.when(F.col("churn_date") <= as_of, F.col("churn_date")))
    j = j.where("churn_date IS NULL OR churn_date >= signup_date")
    life = whole_months(F.col("signup_date"), F.coalesce("churn_date", as_of)).cast("int")
    ended = j.groupBy("plan_tier", life.alias("month")).agg(
        F.count(F.lit(1)).alias("ended"), F.count("churn_date").alias("churned")
    )
    # One row per plan and month of life from here on; months in which no life ended are filled in.
    later = Window.partitionBy("plan_tier").orderBy("month")
    gap = ended.withColumn("previous", F.coalesce(F.lag("month").over(later), F.lit(-1)))
    months = gap.select("plan_tier", F.explode(F.sequence(F.col("previous") + 1, "month")).alias("t"), "month", "ended", "churned")
    own = F.col("t") == F.col("month")
    months = months.select(
        "plan_tier",
        F.col("t").alias("month"),
        F.when(own, F.col("ended")).otherwise(0).alias("ended"),
        F.when(own, F.col("churned")).otherwise(0).alias("churned"),
    )
    at_risk = F.sum("ended").over(later.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    months = months.withColumn("at_risk", at_risk)
    stay = F.product(1 - F.col("churned") / F.col("at_risk")).over(later.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return months.select("plan_tier", "month", "at_risk", "churned", (100 * stay).alias("survival_pct"))


def lifetime_by_plan(accounts: DataFrame, churn_events: DataFrame, as_of: Column) -> DataFrame:
    """Mean whole-month lifetime per plan (negatives kept), 1 place; ``accounts`` counts the whole plan."""
    life = account_lifetimes(accounts, churn_events, as_of)
    return life.groupBy("plan_tier").agg(
        ratio_half_up(F.sum("life_months"), F.count("life_months"), 1).alias("avg_life_months"),
        F.count(F.lit(1)).alias("accounts"),
    )


def customer_kpis(
    accounts: DataFrame, churn_events: DataFrame, as_of: Column, signup_from=None, signup_to=None
) -> DataFrame:
    """Customer cards: totals, new in an optional signup range, active, churned, churn rate, mean lifetime."""
    life = account_lifetimes(accounts, churn_events, as_of)
    s = F.col("signup_date")
    in_range = s.isNotNull()
    if signup_from is not None:
        in_range = in_range & (s >= F.lit(str(signup_from)).cast("date"))
    if signup_to is not None:
        in_range = in_range & (s <= F.lit(str(signup_to)).cast("date"))
    return life.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(in_range).alias("new"),
        F.count_if(F.col("churn_flag") == 0).alias("active"),
        F.count_if(F.col("churn_flag") == 1).alias("churned"),
        (exact_mean("churn_flag") * 100.0).alias("churn_rate_pct"),
        exact_mean("life_months").alias("avg_lifetime_months"),
    )


def customer_growth(accounts: DataFrame) -> DataFrame:
    """New customers per calendar month of year of signup."""
    return (
        accounts.filter(F.col("signup_date").isNotNull())
        .groupBy(F.month("signup_date").alias("period_month"))
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )


def customer_distribution(accounts: DataFrame) -> DataFrame:
    """Accounts per industry, per plan and per status, in one (dimension, value, customers) table."""
    status = F.when(F.col("churn_flag") == 0, "Active").when(F.col("churn_flag") == 1, "Churned")
    # One scan: each account contributes one row per dimension.
    fan = accounts.select(
        F.inline(
            F.array(
                F.struct(F.lit("industry").alias("dimension"), F.col("industry").alias("value")),
                F.struct(F.lit("plan_tier").alias("dimension"), F.col("plan_tier").alias("value")),
                F.struct(F.lit("status").alias("dimension"), status.alias("value")),
            )
        )
    )
    return fan.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("customers"))


def customer_churn_by_cohort(accounts: DataFrame, churn_events: DataFrame) -> DataFrame:
    """Per signup-month cohort: accounts, accounts flagged churned, accounts with a churn
    record, and the flag-based churn rate (1 place), to show where flag and record disagree.

    Accounts without a signup date form the NULL cohort.
    """
    logged = churn_events.select("account_id").distinct().withColumn("_logged", F.lit(1))
    j = accounts.select("account_id", "signup_date", "churn_flag").join(logged, "account_id", "left")
    return j.groupBy(F.trunc("signup_date", "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("churn_flag") == 1).alias("flagged_churned"),
        F.count_if(F.col("_logged") == 1).alias("with_churn_record"),
        pct_half_up(F.sum("churn_flag"), F.count("churn_flag"), 1).alias("churn_pct"),
    )

"""Feature adoption, product usage cards, event reach and early activation.

Usage reaches an account only through its subscription. Distinct-account counts are
exact (``count_distinct``, planned as a two-level partial aggregation) unless the
function name says ``approx``; the approximate variants use HyperLogLog++ sketches that
merge map-side, for event logs too large to de-duplicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import exact_mean, pct_half_up
from .periods import every_period

# Relative standard deviation of the approximate distinct counts: 1%, so a 5% error is five deviations.
APPROX_RSD = 0.01


def usage_with_account(feature_usage: DataFrame, subscriptions: DataFrame, cols: list[str]) -> DataFrame:
    """Usage rows with their subscription's account (an inner join on ``subscription_id``)."""
    return feature_usage.select("subscription_id", *cols).join(
        subscriptions.select("subscription_id", "account_id"), "subscription_id"
    )


def feature_adoption(feature_usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per feature and beta flag (NULLs kept as groups): accounts, usage, errors, error rate (2 places)."""
    u = usage_with_account(feature_usage, subscriptions, ["feature_name", "is_beta_feature", "usage_count", "error_count"])
    g = u.groupBy("feature_name", "is_beta_feature").agg(
        F.count_distinct("account_id").alias("accounts_using"),
        F.sum("usage_count").alias("total_usage"),
        F.sum("error_count").alias("total_errors"),
    )
    return g.select(
        "feature_name",
        "is_beta_feature",
        "accounts_using",
        F.col("total_usage").cast("bigint").alias("total_usage"),
        F.col("total_errors").cast("bigint").alias("total_errors"),
        pct_half_up(F.col("total_errors"), F.col("total_usage"), 2).alias("error_rate_pct"),
    )


def feature_adoption_rank(adoption: DataFrame) -> DataFrame:
    """Dense rank of feature rows by accounts using them (one row per feature and beta flag)."""
    # One row per feature and flag: a global window over a few dozen rows.
    w = Window.orderBy(F.col("accounts_using").desc())
    return adoption.select(
        "feature_name", "accounts_using", "total_usage", "error_rate_pct",
        F.dense_rank().over(w).cast("int").alias("adoption_rank"),
    )


def feature_summary(feature_usage: DataFrame, subscriptions: DataFrame, k: int | None = None) -> DataFrame:
    """Per non-NULL feature name (no beta split): accounts, usage, errors, unrounded error rate."""
    u = usage_with_account(feature_usage, subscriptions, ["feature_name", "usage_count", "error_count"])
    g = u.filter(F.col("feature_name").isNotNull()).groupBy("feature_name").agg(
        F.count_distinct("account_id").alias("accounts_using"),
        F.coalesce(F.sum("usage_count"), F.lit(0)).cast("bigint").alias("total_usage"),
        F.coalesce(F.sum("error_count"), F.lit(0)).cast("bigint").alias("total_errors"),
    )
    out = g.select(
        "feature_name", "accounts_using", "total_usage", "total_errors",
        F.when(F.col("total_usage") != 0, F.col("total_errors") * 100.0 / F.col("total_usage")).alias("error_rate_pct"),
    )
    if k is not None:
        out = out.orderBy(F.col("accounts_using").desc(), F.col("feature_name").asc()).limit(k)
    return out


def most_used_features(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` features with the largest total usage, ties by name."""
    return (
        summary.select("feature_name", "total_usage", "accounts_using", "error_rate_pct")
        .orderBy(F.col("total_usage").desc(), F.col("feature_name").asc())
        .limit(k)
    )


def product_kpis(feature_usage: DataFrame) -> DataFrame:
    """Usage rows, distinct subscriptions, usage, distinct features, errors and unrounded error rate."""
    g = feature_usage.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("subscription_id").alias("active_users"),
        F.sum("usage_count").cast("bigint").alias("total_usage"),
        F.count_distinct("feature_name").alias("features_used"),
        F.sum("error_count").cast("bigint").alias("total_errors"),
    )
    return g.select(
        "*",
        F.when(F.col("total_usage") != 0, F.col("total_errors") * 100.0 / F.col("total_usage")).alias("error_rate_pct"),
    )


def approx_feature_reach(feature_usage: DataFrame, subscriptions: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per non-NULL feature: estimated distinct accounts and exact total usage."""
    u = usage_with_account(feature_usage, subscriptions, ["feature_name", "usage_count"])
    return (
        u.filter(F.col("feature_name").isNotNull())
        .groupBy("feature_name")
        .agg(
            F.approx_count_distinct("account_id", rsd).alias("accounts_using"),
            F.coalesce(F.sum("usage_count"), F.lit(0)).cast("bigint").alias("total_usage"),
        )
    )


def _reach(events: DataFrame, approx: bool, rsd: float) -> tuple[DataFrame, Column]:
    count = (lambda c: F.approx_count_distinct(c, rsd)) if approx else F.count_distinct
    per_type = events.groupBy("event_type").agg(count("account_id").alias("accounts"))
    total = events.agg(count("account_id").alias("n")).scalar()
    return per_type, total


def event_funnel(product_events: DataFrame) -> DataFrame:
    """Distinct accounts per event type (NULL a type of its own) and their share, 1 place."""
    per_type, total = _reach(product_events, False, APPROX_RSD)
    return per_type.select("event_type", "accounts", pct_half_up(F.col("accounts"), total, 1).alias("pct_of_accounts"))


def event_reach(product_events: DataFrame) -> DataFrame:
    """As the funnel, unrounded; rows without a type form no row but count in the denominator."""
    per_type, total = _reach(product_events, False, APPROX_RSD)
    return per_type.filter(F.col("event_type").isNotNull()).select(
        "event_type", "accounts", (F.col("accounts") * 100.0 / total).alias("pct_of_accounts")
    )


def approx_event_reach(product_events: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """As the funnel with estimated distinct counts (HyperLogLog++), unrounded."""
    per_type, total = _reach(product_events, True, rsd)
    return per_type.select("event_type", "accounts", (F.col("accounts") * 100.0 / total).alias("pct_of_accounts"))


def _activation(
    product_events: DataFrame, accounts: DataFrame, days: int, exclude_types: tuple[str, ...] = ()
) -> DataFrame:
    # Earliest event per account first: a partial aggregation, so an account with a
    # large share of all events reaches the join as one row.
    excluded = F.coalesce(F.col("event_type").isin(*exclude_types), F.lit(False))
    first = product_events.filter(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.min(F.when(~excluded, F.col("event_ts")) if exclude_types else F.col("event_ts")).alias("first_ts")
    )
    j = first.join(accounts.select("account_id", "signup_date", "churn_flag"), "account_id")
    deadline = F.col("signup_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(days))
    active = F.coalesce(F.col("first_ts") <= deadline, F.lit(False))
    return j.select(F.when(active, 1).otherwise(0).cast("int").alias("active_first_14d"), "churn_flag")


def early_activation_churn(
    product_events: DataFrame, accounts: DataFrame, days: int = 14, exclude_types: tuple[str, ...] = ()
) -> DataFrame:
    """Churn split by whether any event came within ``days`` of signup (inclusive, no lower bound).

    Events of ``exclude_types`` don't count as activity; accounts that have no others are inactive.
    """
    a = _activation(product_events, accounts, days, exclude_types)
    return a.groupBy("active_first_14d").agg(
        F.count(F.lit(1)).alias("accounts"),
        pct_half_up(F.sum("churn_flag"), F.count("churn_flag"), 1).alias("churn_pct"),
    )


def early_activation(product_events: DataFrame, account_features: DataFrame, days: int = 14) -> DataFrame:
    """As :func:`early_activation_churn`, unrounded, counting only accounts with a known flag."""
    a = _activation(product_events, account_features, days)
    return a.groupBy("active_first_14d").agg(
        F.count("churn_flag").alias("accounts"),
        (exact_mean("churn_flag") * 100.0).alias("churn_pct"),
    )



def feature_adoption_trend(feature_usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per non-NULL feature name and usage month: distinct accounts and total usage.

    Rows without a usage date form no month. Distinct accounts are exact, planned as a
    partial aggregation on (feature, month, account) first.
    """
    u = usage_with_account(feature_usage, subscriptions, ["feature_name", "usage_date", "usage_count"])
    return (
        u.filter(F.col("feature_name").isNotNull() & F.col("usage_date").isNotNull())
        .groupBy("feature_name", F.trunc("usage_date", "month").alias("usage_month"))
        .agg(
            F.count_distinct("account_id").alias("accounts_using"),
            F.coalesce(F.sum("usage_count"), F.lit(0)).cast("bigint").alias("total_usage"),
        )
    )


def active_account_trend(product_events: DataFrame) -> DataFrame:
    """Distinct accounts active on each day, in the 7 and in the 30 days that end with it.

    An account counts in a window from a day of activity until the window has left its last such
    day behind. These spans are merged where they overlap, and only their ends are added up, so
    events aren't copied to every window that holds them.
    """
    days = product_events.where("event_ts IS NOT NULL").select("account_id", F.col("event_ts").cast("date").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("account_id").orderBy("day"))
    days = days.withColumn("next", following)
    steps = [F.struct(F.col("day").alias("at"), F.col("day").alias("event_day"), *[F.lit(1).alias(f"w{n}") for n in (1, 7, 30)])]
    for width in (1, 7, 30):
        # A span ends after its width, or where the next one of the account takes over.
        end = F.least(F.date_add("day", width), "next")
        parts = [F.lit(-1 if n == width else 0).alias(f"w{n}") for n in (1, 7, 30)]
        steps.append(F.struct(end.alias("at"), F.lit(None).cast("date").alias("event_day"), *parts))
    totals = days.select(F.inline(F.array(*steps))).groupBy("at").agg(
        F.min("event_day").alias("first"), F.max("event_day").alias("last"), *[F.sum(f"w{n}").alias(f"w{n}") for n in (1, 7, 30)]
    )
    every = every_period(totals, "at", "first", "last", "DAY")
    # One row per day.
    so_far = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = every.select(F.col("at").alias("day"), *[F.sum(f"w{n}").over(so_far).alias(f"active_{n}d") for n in (1, 7, 30)])
    return active.where("active_30d > 0").withColumn("stickiness_pct", 100 * F.col("active_1d") / F.col("active_30d"))

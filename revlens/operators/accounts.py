"""Per-account views: the SQL-style account 360 and the report/model feature frame.

Each fact table is aggregated to one row per account *before* it is joined, so the
joins never multiply rows and every join is one-to-one on ``account_id``. The
aggregations are partial (map-side), so an account with a third of all rows still
reaches the shuffle as one partial row per task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import exact_mean, whole_months


def as_of_date(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """One row: the data's own today, the later of the last subscription start and last signup."""
    last_start = subscriptions.agg(F.max("start_date").alias("d"))
    last_signup = accounts.agg(F.max("signup_date").alias("d"))
    both = last_start.unionByName(last_signup)
    return both.agg(F.max("d").alias("as_of"))


def as_of_column(as_of, accounts: DataFrame, subscriptions: DataFrame) -> Column:
    """``as_of`` as a DATE column: a given date (or text), or the data's own today as a scalar subquery."""
    if as_of is None:
        return as_of_date(accounts, subscriptions).scalar()
    if isinstance(as_of, Column):
        return as_of.cast("date")
    if isinstance(as_of, (_dt.date, _dt.datetime)):
        return F.lit(as_of.isoformat()[:10]).cast("date")
    return F.lit(str(as_of)).cast("date")


def subscription_rollup(subscriptions: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Per account: subscriptions, open MRR and (with ``as_of``) summed whole subscription months."""
    aggs = [
        F.count(F.lit(1)).alias("total_subs"),
        # Ended subscriptions give 0, so only accounts whose open ones all lack an amount have NULL.
        F.sum(F.when(F.col("end_date").isNull(), F.col("mrr_amount")).otherwise(0)).alias("current_mrr"),
    ]
    if as_of is not None:
        months = whole_months(F.col("start_date"), F.coalesce(F.col("end_date"), as_of))
        aggs.append(F.sum(months).alias("lifetime_mrr_months"))
    return subscriptions.groupBy("account_id").agg(*aggs)


def usage_rollup(feature_usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per account: usage and error sums and distinct feature names, through the subscription."""
    owner = subscriptions.select("subscription_id", "account_id")
    joined = feature_usage.select("subscription_id", "feature_name", "usage_count", "error_count").join(
        owner, "subscription_id"
    )
    # Distinct features per account: de-duplicate (account, feature) first, which is a
    # partial aggregation bounded by the number of features.
    per_feature = joined.groupBy("account_id", "feature_name").agg(
        F.sum("usage_count").alias("u"), F.sum("error_count").alias("e")
    )
    return per_feature.groupBy("account_id").agg(
        F.sum("u").alias("total_usage"),
        F.sum("e").alias("total_errors"),
        F.count("feature_name").alias("features_used"),
    )


def ticket_rollup(support_tickets: DataFrame) -> DataFrame:
    """Per account: tickets, mean CSAT and resolution time over rated rows, escalations."""
    return support_tickets.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        exact_mean("satisfaction_score").alias("avg_csat"),
        exact_mean("resolution_time_hours").alias("avg_resolution_hrs"),
        F.sum("escalation_flag").cast("bigint").alias("escalations"),
    )


def churn_rollup(churn_events: DataFrame, reason: str = "least") -> DataFrame:
    """Per account: earliest churn date and one reason.

    ``reason='least'`` takes the alphabetically least reason (SQL definition);
    ``reason='first'`` the reason of the event with the lowest ``line_no`` (report definition).
    """
    if reason == "least":
        r = F.min("reason_code")
    else:
        r = F.min_by("reason_code", F.struct(F.col("line_no"), F.col("churn_event_id")))
    return churn_events.groupBy("account_id").agg(F.min("churn_date").alias("churn_date"), r.alias("reason_code"))


_ACCOUNT_COLS_360 = [
    "account_id", "account_name", "industry", "country", "signup_date",
    "referral_source", "plan_tier", "seats", "churn_flag",
]
_ACCOUNT_COLS = [
    "account_id", "account_name", "industry", "country", "signup_date",
    "referral_source", "plan_tier", "seats", "is_trial", "churn_flag",
]


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def _assemble(accounts: DataFrame, account_cols: list[str], parts: list[DataFrame]) -> DataFrame:
    out = accounts.select(*account_cols)
    for p in parts:
        out = out.join(p, "account_id", "left")
    return out


def account_360(
    accounts: DataFrame,
    subscriptions: DataFrame,
    feature_usage: DataFrame,
    support_tickets: DataFrame,
    churn_events: DataFrame,
    as_of: Column,
) -> DataFrame:
    """One row per account with subscription, usage, support and churn facts (SQL definitions).

    Usage, error, feature, ticket and escalation counts default to 0; subscription
    facts, means, churn date and reason stay NULL when the account has none. ``current_mrr``
    is 0 when all subscriptions have ended.
    """
    out = _assemble(
        accounts,
        _ACCOUNT_COLS_360,
        [
            subscription_rollup(subscriptions, as_of),
            usage_rollup(feature_usage, subscriptions),
            ticket_rollup(support_tickets),
            churn_rollup(churn_events, "least"),
        ],
    )
    return out.select(
        *_ACCOUNT_COLS_360,
        F.col("total_subs").cast("bigint").alias("total_subs"),
        F.col("current_mrr").cast("decimal(22,2)").alias("current_mrr"),
        F.col("lifetime_mrr_months").cast("bigint").alias("lifetime_mrr_months"),
        _zero("total_usage"),
        _zero("total_errors"),
        _zero("features_used"),
        _zero("tickets"),
        "avg_csat",
        "avg_resolution_hrs",
        _zero("escalations"),
        "churn_date",
        "reason_code",
    )


def account_features(
    accounts: DataFrame,
    subscriptions: DataFrame,
    feature_usage: DataFrame,
    support_tickets: DataFrame,
    churn_events: DataFrame,
) -> DataFrame:
    """One row per account with the report and model facts (report definitions).

    Differs from :func:`account_360`: keeps ``is_trial``, has no lifetime column,
    zero-fills ``total_subs`` and ``current_mrr``, and takes the reason of the account's
    first churn event in file order.
    """
    out = _assemble(
        accounts,
        _ACCOUNT_COLS,
        [
            subscription_rollup(subscriptions),
            usage_rollup(feature_usage, subscriptions),
            ticket_rollup(support_tickets),
            churn_rollup(churn_events, "first"),
        ],
    )
    return out.select(
        *_ACCOUNT_COLS,
        _zero("total_subs"),
        F.coalesce(F.col("current_mrr"), F.lit(0)).cast("decimal(22,2)").alias("current_mrr"),
        _zero("total_usage"),
        _zero("total_errors"),
        _zero("features_used"),
        _zero("tickets"),
        "avg_csat",
        "avg_resolution_hrs",
        _zero("escalations"),
        "churn_date",
        "reason_code",
    )

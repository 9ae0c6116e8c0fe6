"""Event-table operators: activity windows, the numbered event log and arrival lag.

Numbering and arrival order are global orders; both use the distributed helpers in
:mod:`revlens.operators.ranking` instead of a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranking import ordered_index, running_max_before


def _seat_weight() -> Column:
    return F.pow(F.greatest(F.coalesce(F.col("seats"), F.lit(5)), F.lit(1)).cast("double"), 0.7)


def account_activity_windows(accounts: DataFrame, churn_events: DataFrame, as_of: Column) -> DataFrame:
    """Per account with a signup date: the span it can be active in and its seat-based weight.

    window_end is the first churn date, else ``as_of + 90 days``; an end not after the
    start becomes signup + 30 days. weight = ``max(coalesce(seats, 5), 1) ^ 0.7``,
    normalised to sum to 1 (the total is a scalar subquery, not a global window).
    """
    first = churn_events.groupBy("account_id").agg(F.min("churn_date").alias("churn_date"))
    a = accounts.filter(F.col("signup_date").isNotNull()).select("account_id", "signup_date", "seats")
    j = a.join(first, "account_id", "left")
    end = F.coalesce(F.col("churn_date"), F.date_add(as_of, 90))
    end = F.when(end > F.col("signup_date"), end).otherwise(F.date_add(F.col("signup_date"), 30))
    raw_w = _seat_weight()
    total = a.agg(F.sum(_seat_weight()).alias("t")).scalar()
    return j.select(
        "account_id",
        F.col("signup_date").alias("window_start"),
        end.alias("window_end"),
        (raw_w / total).alias("weight"),
    )


def distinct_events(product_events: DataFrame) -> DataFrame:
    """One row per ``event_id`` (repeated deliveries are identical copies)."""
    return product_events.dropDuplicates(["event_id"])


def assemble_event_log(product_events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Product events (one per id, no 'signup', with a time) plus one 'signup' per account,
    renumbered 1..N by time, account, type and original id (signup events first)."""
    feed = distinct_events(product_events).filter(
        F.col("event_ts").isNotNull() & ~F.coalesce(F.col("event_type") == "signup", F.lit(False))
    ).select(F.col("event_id").alias("source_id"), "account_id", "event_ts", "event_type")
    signups = accounts.filter(F.col("signup_date").isNotNull()).select(
        F.lit(None).cast("bigint").alias("source_id"),
        "account_id",
        F.col("signup_date").cast("timestamp_ntz").alias("event_ts"),
        F.lit("signup").alias("event_type"),
    )
    order = [
        F.col("event_ts").asc_nulls_first(),
        F.col("account_id").asc_nulls_first(),
        F.col("event_type").asc_nulls_first(),
        F.col("source_id").asc_nulls_first(),
    ]
    numbered = ordered_index(feed.unionByName(signups), order, "event_id")
    return numbered.select("event_id", "account_id", "event_ts", "event_type")


def late_arrival_audit(product_events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per event day, events that arrived more than ``late_after_seconds`` behind the feed.

    Arrival order is ``event_id`` order; an event's lag is the latest ``event_ts`` seen
    among earlier ids minus its own. ``max_lag_seconds`` is truncated to whole seconds.
    """
    ev = distinct_events(product_events).filter(F.col("event_ts").isNotNull()).select("event_id", "event_ts")
    seen = running_max_before(ev, "event_id", "event_ts", "_seen")
    lag_us = F.timestamp_diff("MICROSECOND", F.col("event_ts"), F.col("_seen"))
    late = seen.select(F.to_date("event_ts").alias("day"), lag_us.alias("lag_us")).filter(
        F.col("lag_us") > late_after_seconds * 1_000_000
    )
    return late.groupBy("day").agg(
        F.count(F.lit(1)).alias("late_events"),
        F.call_function("div", F.max("lag_us"), F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"),
    )

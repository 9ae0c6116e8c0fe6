"""Support-ticket reports: priority mix and satisfaction bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import exact_mean, pct_half_up, ratio_half_up
from .ranking import prefix_before


def ticket_priority_mix(support_tickets: DataFrame) -> DataFrame:
    """Per priority: tickets, escalation % (1 place), first response (whole minutes), CSAT (2 places)."""
    return support_tickets.groupBy("priority").agg(
        F.count(F.lit(1)).alias("tickets"),
        pct_half_up(F.sum("escalation_flag"), F.count("escalation_flag"), 1).alias("escalation_pct"),
        ratio_half_up(F.sum("first_response_time_minutes"), F.count("first_response_time_minutes"), 0).alias(
            "avg_first_response_min"
        ),
        ratio_half_up(F.sum("satisfaction_score"), F.count("satisfaction_score"), 2).alias("avg_csat"),
    )


def support_by_priority(support_tickets: DataFrame) -> DataFrame:
    """The priority mix, unrounded."""
    return support_tickets.groupBy("priority").agg(
        F.count(F.lit(1)).alias("tickets"),
        (exact_mean("escalation_flag") * 100.0).alias("escalation_pct"),
        exact_mean("first_response_time_minutes").alias("avg_first_response_min"),
        exact_mean("satisfaction_score").alias("avg_csat"),
    )


def ticket_csat_bands(support_tickets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Tickets per CSAT band ('Poor' < 3, 'Average' < 4, 'Good' < 5, 'Excellent' = 5, 'Unrated'),
    and how many belong to churned accounts."""
    s = F.col("satisfaction_score")
    band = (
        F.when(s.isNull(), "Unrated")
        .when(s < 3, "Poor")
        .when(s < 4, "Average")
        .when(s < 5, "Good")
        .otherwise("Excellent")
    )
    # Pre-aggregate tickets per (account, band) so a hot account meets the join as a few rows.
    per_acc = support_tickets.groupBy("account_id", band.alias("csat_band")).agg(F.count(F.lit(1)).alias("n"))
    j = per_acc.join(accounts.select("account_id", "churn_flag"), "account_id")
    return j.groupBy("csat_band").agg(
        F.sum("n").cast("bigint").alias("tickets"),
        F.sum(F.when(F.col("churn_flag") == 1, F.col("n")).otherwise(0)).cast("bigint").alias("churned_account_tickets"),
    )


def ticket_resolution_percentiles(support_tickets: DataFrame, probabilities=(0.5, 0.9)) -> DataFrame:
    """Exact, linearly interpolated percentiles of resolution hours per priority.

    For n sorted values of a priority, percentile p sits at position h = (n - 1) * p + 1
    and interpolates between the values at floor(h) and ceil(h). Values are counted per
    (priority, value) with a partial aggregation and located with a distributed prefix
    sum, so no task ever holds all values of one priority. Columns: priority, tickets
    (with a resolution time), p50_hours, p90_hours for the default probabilities.
    """
    vals = support_tickets.select("priority", F.col("resolution_time_hours").cast("double").alias("v")).filter(
        F.col("v").isNotNull()
    )
    counts = vals.groupBy("priority", "v").agg(F.count(F.lit(1)).alias("c"))
    cum = prefix_before(counts, ["priority", "v"], "c", "before")
    per = counts.groupBy("priority").agg(F.sum("c").alias("n"))
    # One row per priority: a window over the priority list only.
    earlier = Window.orderBy("priority").rowsBetween(Window.unboundedPreceding, -1)
    start = per.select("priority", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    j = cum.join(F.broadcast(start), "priority")
    within = F.col("before") - F.col("start")
    aggs = [F.first("n").alias("tickets")]

    def at(pos):
        """The (priority, value) row whose run of equal values covers position ``pos``."""
        return (within < pos) & (within + F.col("c") >= pos)

    for p in probabilities:
        h = (F.col("n") - 1) * p + 1
        lo, hi = F.floor(h), F.ceil(h)
        tag = f"{int(round(p * 100))}"
        aggs += [
            F.max(F.when(at(lo), F.col("v"))).alias(f"_lo{tag}"),
            F.max(F.when(at(hi), F.col("v"))).alias(f"_hi{tag}"),
            F.max(F.when(at(lo), h - lo)).alias(f"_f{tag}"),
        ]
    g = j.groupBy("priority").agg(*aggs)
    cols = ["priority", F.col("tickets").cast("bigint").alias("tickets")]
    for p in probabilities:
        tag = f"{int(round(p * 100))}"
        lo_v, hi_v, frac = F.col(f"_lo{tag}"), F.col(f"_hi{tag}"), F.col(f"_f{tag}")
        cols.append((lo_v + frac * (hi_v - lo_v)).alias(f"p{tag}_hours"))
    return g.select(*cols)


def support_backlog_by_month(support_tickets: DataFrame) -> DataFrame:
    """Tickets open at the end of each month of the submission span, for every priority.

    Each ticket is one more in the month it was submitted and one fewer in the month it was
    closed; a running sum gives the backlog.
    """
    tickets = support_tickets.where("submitted_at IS NOT NULL").selectExpr(
        "priority", "cast(trunc(submitted_at, 'MM') AS date) AS opened", "cast(trunc(closed_at, 'MM') AS date) AS closed"
    )
    span = tickets.agg(F.min("opened").alias("first"), F.max("opened").alias("last"))  # one row
    months = tickets.select("priority").distinct().crossJoin(F.broadcast(span)).selectExpr(
        "priority", "explode(sequence(first, last, interval 1 month)) AS month_start", "0 AS change"
    )
    moves = tickets.selectExpr("priority", "stack(2, opened, 1, closed, -1) AS (month_start, change)")
    within = moves.where("month_start IS NOT NULL").crossJoin(F.broadcast(span)).where("month_start <= last")
    # One row per month and priority reaches the window.
    change = within.select("priority", "month_start", "change").union(months.select("priority", "month_start", "change"))
    change = change.groupBy("month_start", "priority").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("priority").orderBy("month_start")
    return change.select("month_start", "priority", F.sum("change").over(so_far).cast("bigint").alias("open_tickets"))

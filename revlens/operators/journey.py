"""What customers do on their way in and on their way out: first product steps, signals before churn."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ranking import ensure_checkpoint_dir, medians
from .retention import first_churn

FIRST_STEPS = ("signup", "login", "project_created", "teammate_invited", "dashboard_viewed")
SIGNALS = ("usage", "errors", "tickets")


def onboarding_funnel(product_events: DataFrame, days: int = 14, steps: tuple[str, ...] = FIRST_STEPS) -> DataFrame:
    """Per signup month and step: accounts that take the steps up to it in order, and how fast.

    The first step is an account's earliest event of its type. Each further one is its earliest
    event of that type at or after the step before, within ``days`` of the first. Every step reads
    only events of its type and leaves one row per account, which is saved for the next.
    """
    ensure_checkpoint_dir(product_events.sparkSession)
    events = product_events.where("account_id IS NOT NULL AND event_ts IS NOT NULL").select("account_id", "event_ts", "event_type")
    first = events.where(F.col("event_type") == steps[0]).groupBy("account_id").agg(F.min("event_ts").alias("at"))
    reached = [first.selectExpr("account_id", "at AS signed_up", "CAST(NULL AS TIMESTAMP_NTZ) AS previous", "at").checkpoint()]
    for step in steps[1:]:
        # New expressions keep the join and the grouping apart, so that Spark can split an account with very many events.
        before = reached[-1].select(F.concat("account_id", F.lit("")).alias("_account"), "signed_up", F.col("at").alias("previous"))
        later = events.where(F.col("event_type") == step).join(before, F.col("account_id") == F.col("_account"))
        in_time = F.col("event_ts").between(F.col("previous"), F.col("signed_up") + F.make_dt_interval(F.lit(days)))
        taken = later.where(in_time).groupBy(F.concat("account_id", F.lit("")).alias("account_id"))
        taken = taken.agg(F.min("signed_up").alias("signed_up"), F.min("previous").alias("previous"), F.min("event_ts").alias("at"))
        reached.append(taken.checkpoint())
    seconds = F.expr("CAST(CAST(at - previous AS INTERVAL SECOND) AS DECIMAL(18, 6))")
    month = F.trunc("signed_up", "month").alias("signup_month")
    every = reduce(DataFrame.union, [r.select(month, F.lit(i).alias("step"), seconds.alias("wait")) for i, r in enumerate(reached, 1)])
    # From here on one row per month and step.
    counts = every.groupBy("signup_month", "step").agg(F.count("*").alias("accounts"))
    types = F.explode(F.array(*[F.struct(F.lit(i).alias("step"), F.lit(s).alias("event_type")) for i, s in enumerate(steps, 1)]))
    rows = counts.where("step = 1").select("signup_month", F.col("accounts").alias("signups"), types.alias("s"))
    rows = rows.select("signup_month", "signups", "s.*").join(counts, ["signup_month", "step"], "left")
    rows = rows.join(medians(every, ["signup_month", "step"], "wait"), ["signup_month", "step"], "left")
    accounts = F.coalesce("accounts", F.lit(0))
    return rows.select(
        "signup_month",
        "step",
        "event_type",
        accounts.alias("accounts"),
        (100 * accounts / F.col("signups")).alias("pct_of_signups"),
        (F.col("median") / 3600).alias("median_hours"),
    )


def _daily_signals(subscriptions: DataFrame, feature_usage: DataFrame, support_tickets: DataFrame) -> DataFrame:
    """Usage, errors and tickets by account and day; facts are added up before they meet their account."""
    used = feature_usage.groupBy("subscription_id", F.col("usage_date").alias("day")).agg(
        F.sum("usage_count").alias("usage"), F.sum("error_count").alias("errors")
    )
    used = used.join(subscriptions.select("subscription_id", "account_id"), "subscription_id").drop("subscription_id")
    asked = support_tickets.groupBy("account_id", F.col("submitted_at").cast("date").alias("day")).agg(F.count("*").alias("tickets"))
    return used.unionByName(asked, allowMissingColumns=True)


def signals_before_churn(
    accounts: DataFrame,
    subscriptions: DataFrame,
    feature_usage: DataFrame,
    support_tickets: DataFrame,
    churn_events: DataFrame,
    months: int = 6,
) -> DataFrame:
    """Mean usage, errors and tickets in each of the last months before customers leave, and those of their peers.

    Peers never churned, have the same plan and signed up in the same month; they are measured in
    the same days as the leaver. Leavers and peers never meet one by one: both are added up by
    plan, signup month, day and date of churn, and a window's total is the difference of two
    running totals.
    """
    ensure_checkpoint_dir(accounts.sparkSession)
    group = ["plan_tier", "signup_month"]
    edge = lambda k: F.add_months("churn_date", -k)
    gone = first_churn(churn_events).withColumn("gone", F.lit(True))
    people = accounts.select("account_id", "plan_tier", "signup_date").join(gone, "account_id", "left")
    people = people.where(F.col("signup_date").isNotNull() & (F.col("gone").isNull() | (F.col("signup_date") <= edge(months))))
    people = people.select("account_id", "plan_tier", F.trunc("signup_date", "month").alias("signup_month"), "churn_date")
    sizes = people.groupBy(*group, "churn_date").agg(F.count("*").alias("n")).checkpoint()
    daily = _daily_signals(subscriptions, feature_usage, support_tickets).join(people, "account_id")
    # No larger than the calendar allows, however many accounts there are.
    daily = daily.groupBy(*group, "churn_date", "day").agg(*[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in SIGNALS]).checkpoint()
    peers = sizes.where("churn_date IS NULL").select(*group, F.col("n").alias("peers"))
    leavers = sizes.where("churn_date IS NOT NULL").join(peers, group)

    own = daily.join(leavers, [*group, "churn_date"]).where((F.col("day") < F.col("churn_date")) & (F.col("day") >= edge(months)))
    passed: Column = sum(((F.col("day") < edge(k)).cast("int") for k in range(months)), F.lit(0))
    own = own.groupBy(passed.alias("months_before")).agg(*[F.sum(s).alias(s) for s in SIGNALS])

    edges = leavers.select("*", F.posexplode(F.array(*[edge(k) for k in range(months + 1)])).alias("k", "day"))
    running = Window.partitionBy(*group).orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    known = edges.unionByName(daily.where("churn_date IS NULL"), allowMissingColumns=True)
    known = known.select(*group, "churn_date", "n", "peers", "k", *[F.coalesce(F.sum(s).over(running), F.lit(0)).alias(s) for s in SIGNALS])
    # An edge ends the window before it and begins the one after it.
    ends = [F.struct((F.col("k") + i).alias("months_before"), F.lit(sign).alias("sign")) for i, sign in ((1, 1), (0, -1))]
    known = known.where("k IS NOT NULL").select("*", F.inline(F.array(*ends))).where(F.col("months_before").between(1, months))
    known = known.groupBy(*group, "churn_date", "n", "peers", "months_before").agg(*[F.sum(F.col(s) * F.col("sign")).alias(s) for s in SIGNALS])
    theirs = known.groupBy("months_before").agg(
        F.sum("n").alias("leavers"), *[F.sum(F.col(s) * F.col("n") / F.col("peers")).alias(f"peer_{s}") for s in SIGNALS]
    )
    every = accounts.sparkSession.range(1, months + 1).select(F.col("id").cast("int").alias("months_before"))
    rows = every.join(own, "months_before", "left").join(theirs, "months_before", "left")
    mean = lambda c: (F.coalesce(F.col(c), F.lit(0)) / F.col("leavers")).cast("double").alias(c)
    means = [mean(c) for s in SIGNALS for c in (s, f"peer_{s}")]
    return rows.select("months_before", F.coalesce("leavers", F.lit(0)).alias("leavers"), *means)

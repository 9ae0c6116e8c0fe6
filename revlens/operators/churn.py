"""Account churn reports over the account tables and views.

Rates are ``100 * mean(churn_flag)`` over non-NULL flags. Rounded variants round the
exact ratio half up (see :func:`revlens.functions.numeric.ratio_half_up`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import exact_mean, pct_half_up
from .ranking import ntile_counts


def churn_pct(places: int | None = 1) -> Column:
    """``100 * mean(churn_flag)``, NULL flags ignored; rounded half up unless ``places`` is None."""
    if places is None:
        return exact_mean("churn_flag") * 100.0
    return pct_half_up(F.sum("churn_flag"), F.count("churn_flag"), places)


def logo_churn(accounts: DataFrame) -> DataFrame:
    """Share of accounts flagged as churned, 2 places."""
    return accounts.agg(churn_pct(2).alias("logo_churn_pct"))


def churn_by_plan_ranked(accounts: DataFrame) -> DataFrame:
    """Churn per plan, ranked on the unrounded rate; ties share a rank, NULL rates rank last."""
    per_plan = accounts.groupBy("plan_tier").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("churn_flag").cast("bigint").alias("churned"),
        churn_pct(1).alias("churn_pct"),
        # With these widths the quotient keeps 19 decimals, enough to tell rates of any two plans apart.
        F.try_divide(F.sum("churn_flag").cast("decimal(18,0)"), F.count("churn_flag").cast("decimal(18,0)")).alias("_rate"),
    )
    # One row per plan: a global window over a handful of rows.
    w = Window.orderBy(F.col("_rate").desc_nulls_last())
    return per_plan.select(
        "plan_tier", "accounts", "churned", "churn_pct", F.rank().over(w).cast("int").alias("churn_rank")
    )


def churn_by_industry_referral(accounts: DataFrame, min_size: int = 10, k: int = 20) -> DataFrame:
    """Segments of at least ``min_size`` accounts; the ``k`` with highest rounded churn."""
    seg = (
        accounts.groupBy("industry", "referral_source")
        .agg(F.count(F.lit(1)).alias("accounts"), churn_pct(1).alias("churn_pct"))
        .filter(F.col("accounts") >= min_size)
    )
    return seg.orderBy(
        F.col("churn_pct").desc_nulls_last(), F.col("industry").asc_nulls_first(), F.col("referral_source").asc_nulls_first()
    ).limit(k)


def _reason_counts(churn_events: DataFrame) -> DataFrame:
    return churn_events.groupBy("reason_code").agg(
        F.count(F.lit(1)).alias("events"), F.sum("refund_amount_usd").alias("refunds")
    )


def top_churn_reasons(churn_events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent reasons; their share is of all events, taken before the limit."""
    per = _reason_counts(churn_events)
    total = churn_events.agg(F.count(F.lit(1)).alias("n")).scalar()
    return per.select(
        "reason_code",
        "events",
        pct_half_up(F.col("events"), total, 1).alias("pct_of_churn"),
        F.round(F.col("refunds"), 0).cast("decimal(22,0)").alias("refunds_usd"),
    ).orderBy(F.col("events").desc(), F.col("reason_code").asc_nulls_first()).limit(k)


def churn_reasons(churn_events: DataFrame, k: int | None = None) -> DataFrame:
    """Every reason with its events, refunds (0 when all NULL) and unrounded share of all events."""
    per = _reason_counts(churn_events)
    total = churn_events.agg(F.count(F.lit(1)).alias("n")).scalar()
    out = per.select(
        "reason_code",
        "events",
        F.coalesce(F.col("refunds"), F.lit(0)).cast("decimal(22,2)").alias("refunds"),
        (F.col("events") * 100.0 / total).alias("pct_of_churn"),
    )
    if k is not None:
        out = out.orderBy(F.col("events").desc(), F.col("reason_code").asc_nulls_first()).limit(k)
    return out


def churn_reason_breakdown(churn_events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Churn events and refunds by reason, account plan and account industry."""
    # Aggregate events per (account, reason) first, so a hot account meets the join as few rows.
    per_acc = churn_events.groupBy("account_id", "reason_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("refund_amount_usd").alias("r")
    )
    j = per_acc.join(accounts.select("account_id", "plan_tier", "industry"), "account_id")
    return j.groupBy("reason_code", "plan_tier", "industry").agg(
        F.sum("n").cast("bigint").alias("churn_events"), F.sum("r").cast("decimal(22,2)").alias("refunds")
    )


def _by_dimension(af: DataFrame, dim: str, with_mrr: bool) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("accounts"), churn_pct(None).alias("churn_pct")]
    if with_mrr:
        aggs.append(F.coalesce(F.sum("current_mrr"), F.lit(0)).cast("decimal(22,2)").alias("mrr"))
    return af.filter(F.col(dim).isNotNull()).groupBy(dim).agg(*aggs)


def churn_by_plan(account_features: DataFrame) -> DataFrame:
    """Accounts, unrounded churn rate and current MRR per account plan."""
    return _by_dimension(account_features, "plan_tier", True)


def churn_by_industry(account_features: DataFrame) -> DataFrame:
    """Accounts, unrounded churn rate and current MRR per industry, highest churn first."""
    return _by_dimension(account_features, "industry", True).orderBy(F.col("churn_pct").desc_nulls_last(), "industry")


def churn_by_referral(account_features: DataFrame) -> DataFrame:
    """Accounts and unrounded churn rate per referral source."""
    return _by_dimension(account_features, "referral_source", False)


def churn_kpis(accounts: DataFrame, churn_events: DataFrame, monthly: DataFrame) -> DataFrame:
    """Churn cards: rate, churned customers, churned MRR, events, refunds and reactivations."""
    a = accounts.agg(churn_pct(None).alias("rate"), F.count_if(F.col("churn_flag") == 1).alias("churned"))
    c = churn_events.agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("refund_amount_usd").alias("refunds"),
        F.sum("is_reactivation").alias("react"),
    )
    m = monthly.agg(F.sum("churned_mrr").alias("cm"))
    return a.crossJoin(c).crossJoin(m).select(
        F.col("rate").alias("churn_rate_pct"),
        F.col("churned").alias("churned_customers"),
        F.col("cm").cast("decimal(32,2)").alias("churned_mrr"),
        F.col("events").alias("churn_events"),
        F.col("refunds").cast("decimal(22,2)").alias("refunds"),
        F.col("react").cast("bigint").alias("reactivations"),
    )


def feature_breadth_churn(account_360: DataFrame) -> DataFrame:
    """Churn by distinct features used: '0', '1-5', '6-10', '11+'."""
    n = F.col("features_used")
    band = F.when(n == 0, "0").when(n <= 5, "1-5").when(n <= 10, "6-10").otherwise("11+")
    return account_360.groupBy(band.alias("feature_breadth")).agg(
        F.count(F.lit(1)).alias("accounts"), churn_pct(1).alias("churn_pct")
    )


def error_quartile_churn(account_360: DataFrame, n: int = 4) -> DataFrame:
    """Churn by equal-count tile of total errors (ties by account id); the first tiles take the remainder."""
    tiled = ntile_counts(
        account_360.select("account_id", "total_errors", "churn_flag"),
        order_cols=["total_errors", "account_id"],
        n=n,
        tile_col="error_quartile",
    )
    return tiled.groupBy("error_quartile").agg(
        F.count(F.lit(1)).alias("accounts"), churn_pct(1).alias("churn_pct")
    )


def csat_band_churn(account_360: DataFrame) -> DataFrame:
    """Churn and mean resolution time by band of the account's mean CSAT."""
    c = F.col("avg_csat")
    band = (
        F.when(c.isNull(), "no tickets")
        .when(c < 3, "CSAT < 3")
        .when(c < 4, "CSAT 3-4")
        .otherwise("CSAT 4+")
    )
    return account_360.groupBy(band.alias("csat_band")).agg(
        F.count(F.lit(1)).alias("accounts"),
        churn_pct(1).alias("churn_pct"),
        # Decimals, so that a mean such as 0.35 is not rounded as the binary number just below it.
        F.round(F.avg(F.col("avg_resolution_hrs").cast("decimal(24,10)")), 1).cast("double").alias("avg_resolution_hrs"),
    )


def top_accounts_by_mrr(account_360: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the highest current MRR (NULL last), churned ones included."""
    return (
        account_360.select("account_id", "account_name", "industry", "plan_tier", "current_mrr", "churn_flag")
        .orderBy(F.col("current_mrr").desc_nulls_last(), F.col("account_id").asc())
        .limit(k)
    )


def _point(p: Column) -> Column:
    """1 when the signal holds; a NULL comparison scores 0."""
    return F.when(p, 1).otherwise(0)


def at_risk_accounts(
    account_360: DataFrame, usage: int = 500, csat: float = 3, tickets: int = 5, k: int = 25
) -> DataFrame:
    """Paying, unchurned accounts scored one point per risk signal; the ``k`` riskiest."""
    score = (
        _point(F.col("total_usage") < usage)
        + _point(F.col("avg_csat") < csat)
        + _point(F.col("tickets") >= tickets)
        + _point(F.col("escalations") > 0)
    )
    return (
        account_360.filter((F.col("churn_flag") == 0) & (F.col("current_mrr") > 0))
        .select(
            "account_id", "account_name", "plan_tier", "current_mrr", "total_usage", "tickets", "avg_csat",
            score.cast("int").alias("risk_score"),
        )
        .orderBy(F.col("risk_score").desc(), F.col("current_mrr").desc(), F.col("account_id").asc())
        .limit(k)
    )


def kpi_summary(account_features: DataFrame, support_tickets: DataFrame) -> DataFrame:
    """Nine headline figures as (kpi, value) rows, unrounded."""
    a = account_features.agg(
        F.count(F.lit(1)).cast("double").alias("Accounts"),
        F.count_if(F.col("churn_flag") == 0).cast("double").alias("Active accounts"),
        F.sum("current_mrr").cast("double").alias("Current MRR"),
        (F.sum("current_mrr") * 12).cast("double").alias("Current ARR"),
        exact_mean(F.when(F.col("current_mrr") > 0, F.col("current_mrr"))).alias("ARPA (active)"),
        (exact_mean("churn_flag") * 100.0).alias("Logo churn %"),
    )
    t = support_tickets.agg(
        exact_mean("satisfaction_score").alias("Avg CSAT"),
        exact_mean("resolution_time_hours").alias("Avg resolution hrs"),
        F.count(F.lit(1)).cast("double").alias("Tickets"),
    )
    names = [
        "Accounts", "Active accounts", "Current MRR", "Current ARR", "ARPA (active)",
        "Logo churn %", "Avg CSAT", "Avg resolution hrs", "Tickets",
    ]
    return a.crossJoin(t).unpivot([], names, "kpi", "value")


def churn_feedback_phrases(churn_events: DataFrame) -> DataFrame:
    """Two-word phrases in churn feedback, and how much more often they go with each reason than with all.

    Words are runs of letters, marks and digits, lower-cased; a phrase counts once for each churn event.
    """
    told = churn_events.where("feedback_text IS NOT NULL")
    words = F.transform(F.regexp_extract_all("feedback_text", F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)), F.lower)
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat(a, F.lit(" "), b))
    # The last word has no neighbour, so its phrase is NULL.
    phrases = told.select("reason_code", F.explode(F.array_distinct(F.array_compact(pairs))).alias("phrase"))
    events = phrases.groupBy("phrase", "reason_code").agg(F.count("*").alias("events"))
    everywhere = events.groupBy("phrase").agg(F.sum("events").alias("with_phrase"))
    of_reason = told.groupBy("reason_code").agg(F.count("*").alias("of_reason"))
    share = 100 * F.col("events") / F.col("of_reason")
    overall = 100 * F.col("with_phrase") / told.agg(F.count("*")).scalar()
    return events.join(everywhere, "phrase").join(of_reason, "reason_code").select(
        "phrase", "reason_code", "events", share.alias("share_pct"), (share / overall).alias("lift")
    )


def erasure_due(accounts: DataFrame, churn_events: DataFrame, as_of: Column, months: int = 24) -> DataFrame:
    """``account_id`` of former customers whose last churn is at least ``months`` months before ``as_of``.

    Accounts without a date of churn are never due.
    """
    last = churn_events.groupBy("account_id").agg(F.max("churn_date").alias("last_churn"))
    gone = accounts.where("churn_flag = 1").select("account_id").join(last, "account_id")
    return gone.where(F.col("last_churn") <= F.add_months(as_of, -months)).select("account_id")

"""Runnable reports: each takes a Spark session and the folder of raw exports.

Every function here builds one lazy plan over the whole input tables (raw exports are
cleaned inside the same plan) and returns it as a DataFrame; the caller decides on the
action (show, write, collect a summary). Thresholds default to the documented values
and can be overridden by keyword.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import accounts as acc_ops
from ..operators import churn, journey, movement, product, quality, rejects, retention, revenue, support
from ..operators.cleaning import dedup_export, drop_orphans, typed_only
from ..schemas import ACCOUNTS, CHURN_EVENTS, EXPORT_SPECS, FEATURE_USAGE, SUBSCRIPTIONS, SUPPORT_TICKETS
from .tables import DomainTables


def _as_of(t: DomainTables, as_of=None):
    return acc_ops.as_of_column(as_of, t.accounts, t.subscriptions)


def _account_360(t: DomainTables, as_of=None) -> DataFrame:
    t.materialize("accounts", "subscriptions")
    return acc_ops.account_360(
        t.accounts, t.subscriptions, t.feature_usage, t.support_tickets, t.churn_events, _as_of(t, as_of)
    )


def _account_features(t: DomainTables) -> DataFrame:
    t.materialize("accounts", "subscriptions")
    return acc_ops.account_features(
        t.accounts, t.subscriptions, t.feature_usage, t.support_tickets, t.churn_events_in_order
    )


# ---------------------------------------------------------------- cleaned tables


def clean_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed, deduplicated row per account."""
    return typed_only(DomainTables.open(spark, source_dir).accounts, ACCOUNTS)


def clean_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, deduplicated, repaired subscription periods of known accounts."""
    return typed_only(DomainTables.open(spark, source_dir).subscriptions, SUBSCRIPTIONS)


def clean_feature_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed usage records of surviving subscriptions."""
    return typed_only(DomainTables.open(spark, source_dir).feature_usage, FEATURE_USAGE)


def clean_support_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, repaired tickets of known accounts."""
    return typed_only(DomainTables.open(spark, source_dir).support_tickets, SUPPORT_TICKETS)


def clean_churn_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed churn records of known accounts."""
    return typed_only(DomainTables.open(spark, source_dir).churn_events, CHURN_EVENTS)


def issue_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows removed or changed by each cleaning rule, plus the two churn audits."""
    t = DomainTables.open(spark, source_dir)
    return quality.issue_log(t.raw, t.clean)


# ---------------------------------------------------------------- checks


def _six(t: DomainTables) -> dict[str, DataFrame]:
    return {s.name: t.typed(s.name) for s in EXPORT_SPECS} | {"product_events": t.product_events}


def dq_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each cleaned table and of the event feed as given."""
    return quality.dq_row_counts(_six(DomainTables.open(spark, source_dir)))


def dq_flagged_no_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts flagged as churned that have no churn record."""
    t = DomainTables.open(spark, source_dir)
    return quality.dq_flagged_no_event(t.accounts, t.churn_events)


def dq_event_no_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts with a churn record whose churn flag is 0."""
    t = DomainTables.open(spark, source_dir)
    return quality.dq_event_no_flag(t.accounts, t.churn_events)


def dq_bad_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reversed subscription intervals, counted on deduplicated, orphan-free rows before the repair."""
    t = DomainTables.open(spark, source_dir)
    unrepaired = drop_orphans(t.subscriptions_typed, t.accounts, "account_id", "account_id")
    return quality.dq_bad_date_range(unrepaired)


def dq_bad_ticket_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets closed before submission, counted on deduplicated, orphan-free rows before the repair."""
    t = DomainTables.open(spark, source_dir)
    unrepaired = drop_orphans(t.support_tickets_typed, t.accounts, "account_id", "account_id")
    return quality.dq_bad_ticket_dates(unrepaired)


def dq_paying_zero_mrr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-trial subscriptions whose MRR is missing or not positive."""
    return quality.dq_paying_zero_mrr(DomainTables.open(spark, source_dir).subscriptions)


def dq_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key, foreign-key, NOT NULL and text-length violations of the typed rows, every rule listed."""
    t = DomainTables.open(spark, source_dir)
    typed = {s.name: quality.typed_before_dedup(t.raw[s.name], s) for s in EXPORT_SPECS}
    typed["product_events"] = t.product_events
    return quality.dq_constraints(typed)


def sql_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six data checks as one (check_name, value) report on the cleaned tables."""
    return quality.sql_quality_checks(_six(DomainTables.open(spark, source_dir)))


# ---------------------------------------------------------------- views


def as_of_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The data's own today: the latest subscription start or signup."""
    t = DomainTables.open(spark, source_dir)
    return acc_ops.as_of_date(t.accounts, t.subscriptions)


def account_360(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """One row per account with subscription, usage, support and churn facts (SQL definitions)."""
    return _account_360(DomainTables.open(spark, source_dir), as_of)


def account_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per account with the report and model facts (report definitions)."""
    return _account_features(DomainTables.open(spark, source_dir))


def monthly_mrr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active, new and churned MRR for every month from the first to the last start month."""
    return revenue.monthly_mrr(DomainTables.open(spark, source_dir).subscriptions)


def churn_reason_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn events and refunds by reason, account plan and industry."""
    t = DomainTables.open(spark, source_dir)
    return churn.churn_reason_breakdown(t.churn_events, t.accounts)


def feature_adoption(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts, usage, errors and error rate per feature and beta flag."""
    t = DomainTables.open(spark, source_dir)
    return product.feature_adoption(t.feature_usage, t.subscriptions)


# ---------------------------------------------------------------- the SQL business queries


def headline_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current MRR and ARR, accounts with an open subscription and MRR per such account."""
    return revenue.headline_kpis(DomainTables.open(spark, source_dir).subscriptions)


def logo_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of accounts flagged as churned."""
    return churn.logo_churn(DomainTables.open(spark, source_dir).accounts)


def churn_by_plan_ranked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account churn per plan, ranked from the highest unrounded rate."""
    return churn.churn_by_plan_ranked(DomainTables.open(spark, source_dir).accounts)


def churn_by_industry_referral(spark: SparkSession, source_dir: str, min_size: int = 10, k: int = 20) -> DataFrame:
    """Churn of industry and referral segments of at least ``min_size`` accounts, top ``k``."""
    return churn.churn_by_industry_referral(DomainTables.open(spark, source_dir).accounts, min_size, k)


def mrr_waterfall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly MRR movement with net new MRR and growth on the previous month."""
    return revenue.mrr_waterfall(DomainTables.open(spark, source_dir).subscriptions)


def top_churn_reasons(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent churn reasons with their share of all events and refunds."""
    return churn.top_churn_reasons(DomainTables.open(spark, source_dir).churn_events, k)


def plan_change_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscription churn and mean MRR per upgrade/downgrade combination."""
    return revenue.plan_change_churn(DomainTables.open(spark, source_dir).subscriptions)


def billing_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscription churn per billing frequency and auto-renew flag."""
    return revenue.billing_churn(DomainTables.open(spark, source_dir).subscriptions)


def cohort_retention(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Signup-month cohort retention at month offsets, eligibility per account."""
    t = DomainTables.open(spark, source_dir)
    return retention.cohort_retention(t.accounts, t.churn_events, _as_of(t, as_of))


def lifetime_by_plan(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Mean whole-month customer lifetime per plan."""
    t = DomainTables.open(spark, source_dir)
    return retention.lifetime_by_plan(t.accounts, t.churn_events, _as_of(t, as_of))


def feature_adoption_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature rows dense-ranked by the number of accounts using them."""
    return product.feature_adoption_rank(feature_adoption(spark, source_dir))


def feature_breadth_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account churn by the number of distinct features used."""
    return churn.feature_breadth_churn(account_360(spark, source_dir))


def error_quartile_churn(spark: SparkSession, source_dir: str, n: int = 4) -> DataFrame:
    """Account churn by equal-count tile of total product errors."""
    return churn.error_quartile_churn(account_360(spark, source_dir), n)


def csat_band_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account churn and resolution time by band of mean satisfaction score."""
    return churn.csat_band_churn(account_360(spark, source_dir))


def ticket_priority_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket volume, escalation, first response and satisfaction per priority, rounded."""
    return support.ticket_priority_mix(DomainTables.open(spark, source_dir).support_tickets)


def top_accounts_by_mrr(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the highest current MRR."""
    return churn.top_accounts_by_mrr(account_360(spark, source_dir), k)


def at_risk_accounts(spark: SparkSession, source_dir: str, **thresholds) -> DataFrame:
    """Paying, unchurned accounts scored on usage, satisfaction, tickets and escalations."""
    return churn.at_risk_accounts(account_360(spark, source_dir), **thresholds)


def event_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct accounts per event type and their share of all accounts with events."""
    return product.event_funnel(DomainTables.open(spark, source_dir).product_events)


def early_activation_churn(spark: SparkSession, source_dir: str, days: int = 14) -> DataFrame:
    """Account churn split by activity within ``days`` of signup."""
    t = DomainTables.open(spark, source_dir)
    return product.early_activation_churn(t.product_events, t.accounts, days)


def early_engagement_churn(spark: SparkSession, source_dir: str, days: int = 14) -> DataFrame:
    """Account churn split by activity other than signing up within ``days`` of signup."""
    t = DomainTables.open(spark, source_dir)
    return product.early_activation_churn(t.product_events, t.accounts, days, exclude_types=("signup",))


# ---------------------------------------------------------------- pipeline reports


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nine headline figures as (kpi, value) rows."""
    t = DomainTables.open(spark, source_dir)
    return churn.kpi_summary(_account_features(t), t.support_tickets)


def churn_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts, churn rate and current MRR per plan, unrounded."""
    return churn.churn_by_plan(account_features(spark, source_dir))


def churn_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts, churn rate and current MRR per industry, highest churn first."""
    return churn.churn_by_industry(account_features(spark, source_dir))


def churn_by_referral(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts and churn rate per referral source."""
    return churn.churn_by_referral(account_features(spark, source_dir))


def mrr_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly MRR waterfall with unrounded growth."""
    return revenue.mrr_trend(DomainTables.open(spark, source_dir).subscriptions)


def churn_reasons(spark: SparkSession, source_dir: str, k: int | None = None) -> DataFrame:
    """Every churn reason with events, refunds and share of all events."""
    return churn.churn_reasons(DomainTables.open(spark, source_dir).churn_events, k)


def feature_summary(spark: SparkSession, source_dir: str, k: int | None = None) -> DataFrame:
    """Adoption per feature name, without the beta split."""
    t = DomainTables.open(spark, source_dir)
    return product.feature_summary(t.feature_usage, t.subscriptions, k)


def support_by_priority(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ticket priority mix, unrounded."""
    return support.support_by_priority(DomainTables.open(spark, source_dir).support_tickets)


def support_backlog_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets still open at each month end, per priority."""
    return support.support_backlog_by_month(DomainTables.open(spark, source_dir).support_tickets)


def cohort_retention_days(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Signup-month cohort retention from day-based lifetimes over whole cohorts."""
    t = DomainTables.open(spark, source_dir)
    return retention.cohort_retention_days(_account_features(t), _as_of(t, as_of))


def event_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct accounts per event type and share of all accounts with events, unrounded."""
    return product.event_reach(DomainTables.open(spark, source_dir).product_events)


def early_activation(spark: SparkSession, source_dir: str, days: int = 14) -> DataFrame:
    """Churn split by early activity, unrounded, counting only known churn flags."""
    t = DomainTables.open(spark, source_dir)
    return product.early_activation(t.product_events, _account_features(t), days)


def approx_event_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct accounts per event type for very large event logs."""
    return product.approx_event_reach(DomainTables.open(spark, source_dir).product_events)


def approx_feature_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct accounts per feature with exact total usage."""
    t = DomainTables.open(spark, source_dir)
    return product.approx_feature_reach(t.feature_usage, t.subscriptions)


# ---------------------------------------------------------------- dashboard cards


def executive_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline cards: MRR, ARR, open subscriptions, customers, churn rate, ARPA."""
    t = DomainTables.open(spark, source_dir)
    return revenue.executive_kpis(t.accounts, t.subscriptions)


def mrr_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active MRR pooled by calendar month of year."""
    return revenue.mrr_by_period(DomainTables.open(spark, source_dir).subscriptions)


def mrr_by_plan_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly active, new and churned MRR per account plan."""
    t = DomainTables.open(spark, source_dir)
    return revenue.mrr_by_plan_month(t.subscriptions, t.accounts)


def feature_adoption_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct accounts and usage per feature and usage month."""
    t = DomainTables.open(spark, source_dir)
    return product.feature_adoption_trend(t.feature_usage, t.subscriptions)


def customer_churn_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag-based churn against churn-record coverage per signup-month cohort."""
    t = DomainTables.open(spark, source_dir)
    return retention.customer_churn_by_cohort(t.accounts, t.churn_events)


def subscription_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open against ended subscriptions."""
    return revenue.subscription_status(DomainTables.open(spark, source_dir).subscriptions)


def customer_kpis(spark: SparkSession, source_dir: str, signup_from=None, signup_to=None, as_of=None) -> DataFrame:
    """Customer cards: totals, new in a signup range, active, churned, churn rate, lifetime."""
    t = DomainTables.open(spark, source_dir)
    return retention.customer_kpis(t.accounts, t.churn_events, _as_of(t, as_of), signup_from, signup_to)


def customer_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """New customers per calendar month of year of signup."""
    return retention.customer_growth(DomainTables.open(spark, source_dir).accounts)


def customer_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per industry, plan and status in one table."""
    return retention.customer_distribution(DomainTables.open(spark, source_dir).accounts)


def product_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usage rows, distinct subscriptions, usage, features, errors and error rate."""
    return product.product_kpis(DomainTables.open(spark, source_dir).feature_usage)


def most_used_features(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` features with the highest total usage."""
    return product.most_used_features(feature_summary(spark, source_dir), k)


def revenue_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue cards: MRR, ARR, total new, churned and net new MRR, ARPA."""
    t = DomainTables.open(spark, source_dir)
    return revenue.revenue_kpis(t.accounts, t.subscriptions)


def cancellation_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ended subscriptions per calendar month of year of their end."""
    return revenue.cancellation_trend(DomainTables.open(spark, source_dir).subscriptions)


def current_mrr_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current MRR by calendar month of the account's signup."""
    t = DomainTables.open(spark, source_dir)
    return revenue.current_mrr_by_period(t.subscriptions, t.accounts)


def revenue_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current MRR per account plan."""
    t = DomainTables.open(spark, source_dir)
    return revenue.revenue_by_plan(t.subscriptions, t.accounts)


def churn_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn cards: rate, churned customers, churned MRR, events, refunds, reactivations."""
    t = DomainTables.open(spark, source_dir)
    return churn.churn_kpis(t.accounts, t.churn_events, revenue.monthly_mrr(t.subscriptions))


def ticket_resolution_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median and 90th-percentile resolution hours per ticket priority."""
    return support.ticket_resolution_percentiles(DomainTables.open(spark, source_dir).support_tickets)


def ticket_csat_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets per satisfaction band and how many belong to churned accounts."""
    t = DomainTables.open(spark, source_dir)
    return support.ticket_csat_bands(t.support_tickets, t.accounts)


# ---------------------------------------------------------------- revenue and customers over time


def mrr_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly MRR from opening to closing by new, expansion, reactivation, contraction and churn."""
    return movement.mrr_bridge(DomainTables.open(spark, source_dir).subscriptions)


def revenue_retention_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net and gross revenue retention of each starting cohort, month by month."""
    return movement.revenue_retention_by_cohort(DomainTables.open(spark, source_dir).subscriptions)


def survival_by_plan(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Share of customers still there after each month of life, per plan."""
    t = DomainTables.open(spark, source_dir)
    return retention.survival_by_plan(t.accounts, t.churn_events, _as_of(t, as_of))


def active_account_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily, weekly and monthly active accounts and their ratio."""
    return product.active_account_trend(DomainTables.open(spark, source_dir).product_events)


# ---------------------------------------------------------------- customers coming and leaving


def onboarding_funnel(spark: SparkSession, source_dir: str, days: int = 14) -> DataFrame:
    """How many new accounts take the first product steps in order, and how fast, per signup month."""
    return journey.onboarding_funnel(DomainTables.open(spark, source_dir).product_events, days)


def signals_before_churn(spark: SparkSession, source_dir: str, months: int = 6) -> DataFrame:
    """Usage, errors and tickets in the months before customers leave, against comparable customers who stayed."""
    t = DomainTables.open(spark, source_dir).materialize("accounts", "subscriptions")
    return journey.signals_before_churn(t.accounts, t.subscriptions, t.feature_usage, t.support_tickets, t.churn_events, months)


def churn_feedback_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phrases of churn feedback and the reasons they go with."""
    return churn.churn_feedback_phrases(DomainTables.open(spark, source_dir).churn_events)


def emptied_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values of the raw exports that cleaning turns into nothing, so that the source can be corrected."""
    t = DomainTables(spark, source_dir).materialize("accounts", "subscriptions")
    tables = [
        rejects.emptied_values(dedup_export(t.raw[s.name], s), getattr(t, s.name), s).select(F.lit(s.name).alias("table_name"), "*")
        for s in EXPORT_SPECS
    ]
    return reduce(DataFrame.union, tables)

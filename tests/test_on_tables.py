"""Invariants and brute-force comparisons on the given tables (TEST_DATA_DIR)."""

import os

import pandas as pd
import pytest

from revlens.plans import batch, jobs


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def test_clean_keys_unique_and_views_one_row_per_account(spark, folder):
    for name, key in [("clean_accounts", "account_id"), ("clean_subscriptions", "subscription_id"),
                      ("clean_feature_usage", "usage_id"), ("clean_support_tickets", "ticket_id"),
                      ("clean_churn_events", "churn_event_id")]:
        df = getattr(jobs, name)(spark, folder)
        n, k = df.count(), df.select(key).distinct().count()
        assert n == k and df.filter(df[key].isNull()).count() == 0
    n_acc = jobs.clean_accounts(spark, folder).count()
    v = jobs.account_360(spark, folder)
    assert v.count() == n_acc == v.select("account_id").distinct().count()


def test_monthly_mrr_matches_brute_force(spark, folder):
    subs = jobs.clean_subscriptions(spark, folder).toPandas()
    got = jobs.monthly_mrr(spark, folder).toPandas().set_index("month_start")
    starts = subs["start_date"].dropna()
    months = pd.date_range(pd.Timestamp(min(starts)).replace(day=1), pd.Timestamp(max(starts)).replace(day=1), freq="MS")
    assert len(got) == len(months)
    s = subs.assign(start=pd.to_datetime(subs["start_date"]), end=pd.to_datetime(subs["end_date"]),
                    mrr=subs["mrr_amount"].astype(float))
    for m in months:
        nxt = m + pd.offsets.MonthBegin(1)
        active = s[(s.start < nxt) & (s.end.isna() | (s.end >= nxt))].mrr.sum()
        churned = s[(s.end >= m) & (s.end < nxt)].mrr.sum()
        row = got.loc[m.date()]
        assert abs(float(row.active_mrr) - active) < 0.005 and abs(float(row.churned_mrr) - churned) < 0.005


def test_event_reports_match_brute_force(spark, folder):
    ev = pd.read_parquet(os.path.join(folder, "product_events.parquet"))
    funnel = {r.event_type: r.accounts for r in jobs.event_funnel(spark, folder).collect()}
    expected = ev.dropna(subset=["account_id"]).groupby("event_type", dropna=False)["account_id"].nunique()
    assert {(None if pd.isna(k) else k): v for k, v in expected.items()} == funnel
    approx = {r.event_type: r.accounts for r in jobs.approx_event_reach(spark, folder).collect()}
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in funnel.items())


def test_late_arrival_matches_brute_force(spark, folder):
    ev = pd.read_parquet(os.path.join(folder, "product_events.parquet")).drop_duplicates("event_id")
    ev = ev.dropna(subset=["event_ts"]).sort_values("event_id")
    seen = ev["event_ts"].cummax().shift(1)
    lag = (seen - ev["event_ts"]).dt.total_seconds()
    late = ev.assign(lag=lag)[lag > 3600]
    expected = late.groupby(late.event_ts.dt.date).agg(n=("event_id", "size"), m=("lag", "max"))
    got = {r.day: (r.late_events, r.max_lag_seconds) for r in batch.late_arrival_audit(spark, folder).collect()}
    assert got == {d: (int(r.n), int(r.m // 1)) for d, r in expected.iterrows()}


def test_event_log_numbering(spark, folder):
    log = batch.assemble_event_log(spark, folder).toPandas()
    assert sorted(log.event_id) == list(range(1, len(log) + 1))
    ordered = log.sort_values("event_id")
    assert ordered.event_ts.is_monotonic_increasing
    n_accounts = jobs.clean_accounts(spark, folder).filter("signup_date IS NOT NULL").count()
    assert (log.event_type == "signup").sum() == n_accounts

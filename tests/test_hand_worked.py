"""Reports over a small hand-worked data set whose answers were worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from revlens.plans import jobs

from .fixtures import write_case

D = dt.date


@pytest.fixture(scope="module")
def case(spark, tmp_path_factory):
    return write_case(spark, str(tmp_path_factory.mktemp("hand_worked")))


def rows(df, key=None):
    out = [r.asDict() for r in df.collect()]
    return {r[key]: r for r in out} if key else out


def test_as_of_date(spark, case):
    assert jobs.as_of_date(spark, case).collect()[0]["as_of"] == D(2024, 4, 1)


def test_mrr_waterfall(spark, case):
    got = rows(jobs.mrr_waterfall(spark, case), "month_start")
    months = [D(2024, m, 1) for m in (1, 2, 3, 4)]
    assert sorted(got) == months
    assert [got[m]["active_mrr"] for m in months] == [Decimal(x) for x in ("150.00", "300.00", "300.00", "100.00")]
    assert [got[m]["new_mrr"] for m in months] == [Decimal(x) for x in ("150.00", "200.00", "30.00", "0.00")]
    assert [got[m]["churned_mrr"] for m in months] == [Decimal(x) for x in ("0.00", "50.00", "30.00", "200.00")]
    assert [got[m]["mom_growth_pct"] for m in months] == [None, 100.0, 0.0, -66.67]


def test_headline_against_report_kpis(spark, case):
    q1 = jobs.headline_kpis(spark, case).collect()[0]
    assert (q1.current_mrr, q1.current_arr, q1.active_accounts, q1.arpa) == (Decimal(140), Decimal(1680), 2, Decimal(70))
    kpi = {r.kpi: r.value for r in jobs.kpi_summary(spark, case).collect()}
    assert kpi["Current MRR"] == 140.0 and kpi["ARPA (active)"] == 140.0 and kpi["Accounts"] == 4.0


def test_account_views_differ_where_documented(spark, case):
    v1 = rows(jobs.account_360(spark, case), "account_id")
    v2 = rows(jobs.account_features(spark, case), "account_id")
    assert len(v1) == len(v2) == 4
    assert v1["A2"]["reason_code"] == "budget" and v2["A2"]["reason_code"] == "pricing"
    assert v1["A4"]["current_mrr"] is None and v2["A4"]["current_mrr"] == Decimal("0.00")
    assert v1["A4"]["total_subs"] is None and v2["A4"]["total_subs"] == 0
    assert v1["A1"]["current_mrr"] == Decimal("140.00") and v1["A1"]["total_usage"] == 40


def test_cohort_retention(spark, case):
    got = {(r.cohort_month, r.months_since_signup): r.retained_pct for r in jobs.cohort_retention(spark, case).collect()}
    assert got == {
        (D(2024, 1, 1), 0): 100.0, (D(2024, 1, 1), 1): 50.0, (D(2024, 1, 1), 2): 50.0,
        (D(2024, 2, 1), 0): 100.0, (D(2024, 2, 1), 1): 100.0,
        (D(2024, 4, 1), 0): 100.0,
    }


def test_cohort_retention_days(spark, case):
    got = {(r.cohort_month, r.months_since_signup): r.retained_pct for r in jobs.cohort_retention_days(spark, case).collect()}
    assert got[(D(2024, 1, 1), 3)] == 0.0 and got[(D(2024, 2, 1), 2)] == 0.0
    assert got[(D(2024, 1, 1), 1)] == 50.0 and got[(D(2024, 4, 1), 0)] == 100.0


def test_lifetime_by_plan(spark, case):
    got = rows(jobs.lifetime_by_plan(spark, case), "plan_tier")
    assert got["Pro"]["avg_life_months"] == 1.5 and got["Basic"]["avg_life_months"] == 0.0


def test_feature_grains(spark, case):
    v5 = jobs.feature_adoption(spark, case).collect()
    r7 = rows(jobs.feature_summary(spark, case), "feature_name")
    assert len(v5) == 3 and len(r7) == 2
    assert r7["feature_2"]["error_rate_pct"] is None
    assert {r.error_rate_pct for r in v5 if r.feature_name == "feature_1"} == {10.0}


def test_csat_bands_and_risk(spark, case):
    bands = rows(jobs.csat_band_churn(spark, case), "csat_band")
    assert (bands["CSAT < 3"]["accounts"], bands["CSAT < 3"]["churn_pct"], bands["CSAT < 3"]["avg_resolution_hrs"]) == (1, 0.0, 15.0)
    assert (bands["no tickets"]["accounts"], bands["no tickets"]["churn_pct"], bands["no tickets"]["avg_resolution_hrs"]) == (3, 66.7, 5.0)
    risk = jobs.at_risk_accounts(spark, case).collect()
    assert [(r.account_id, r.risk_score) for r in risk] == [("A1", 3)]


def test_events(spark, case):
    funnel = rows(jobs.event_funnel(spark, case), "event_type")
    assert (funnel["login"]["accounts"], funnel["login"]["pct_of_accounts"]) == (2, 100.0)
    assert (funnel["api_call"]["accounts"], funnel["api_call"]["pct_of_accounts"]) == (1, 50.0)
    act = rows(jobs.early_activation_churn(spark, case), "active_first_14d")
    assert (act[1]["accounts"], act[1]["churn_pct"]) == (1, 0.0)
    assert (act[0]["accounts"], act[0]["churn_pct"]) == (1, 100.0)


def test_quality_checks(spark, case):
    assert jobs.dq_flagged_no_event(spark, case).collect()[0][0] == 1
    assert jobs.dq_event_no_flag(spark, case).collect()[0][0] == 1
    assert jobs.dq_paying_zero_mrr(spark, case).collect()[0][0] == 1
    checks = {r.check_name: r.value for r in jobs.sql_quality_checks(spark, case).collect()}
    assert checks["row_count_subscriptions"] == 6 and checks["bad_date_range"] == 0

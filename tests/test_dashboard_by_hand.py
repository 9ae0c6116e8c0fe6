"""Every dashboard report on a few rows, with values worked out by hand."""

import tempfile

import pytest

from revlens.plans import jobs

from .fixtures import write_case


@pytest.fixture(scope="module")
def case(spark):
    return write_case(spark, tempfile.mkdtemp(prefix="revlens-case-"))


def plain(value):
    return float(value) if value is not None and not isinstance(value, (str, int)) else value


EXPECTED = {
    # Open: S1 (100), S4 (0) and S6 (40); A2 and A4 of four accounts have churned.
    "executive_kpis": {(140, 1680, 3, 2, 4, 50, 70)},
    # January S1 + S2; February and March S1 + S3; April S1.
    "mrr_by_period": {(1, 150), (2, 300), (3, 300), (4, 100)},
    "subscription_status": {("Active", 3), ("Ended", 3)},
    # Lives of 2, 0, 1 and 0 whole months.
    "customer_kpis": {(4, 4, 2, 2, 50, 0.75)},
    "customer_growth": {(1, 2), (2, 1), (4, 1)},
    "customer_distribution": {
        ("industry", "Unknown", 4), ("plan_tier", "Pro", 2), ("plan_tier", "Basic", 2),
        ("status", "Active", 2), ("status", "Churned", 2),
    },
    "product_kpis": {(3, 3, 40, 2, 6, 15)},
    "most_used_features": {("feature_1", 40, 1, 10), ("feature_2", 0, 1, None)},
    # New: 150 in January, 200 in February, 30 in March; ended: 50, 30 and 200.
    "revenue_kpis": {(140, 1680, 380, 280, 100, 70)},
    "cancellation_trend": {(2, 1), (3, 1), (4, 1)},
    "current_mrr_by_period": {(1, 140), (2, 0)},
    "revenue_by_plan": {("Pro", 140)},
    "churn_kpis": {(50, 2, 280, 3, None, None)},
    "ticket_csat_bands": {("Poor", 1, 0), ("Unrated", 2, 1)},
}


@pytest.mark.parametrize("name", EXPECTED)
def test_dashboard_report(spark, case, name):
    rows = getattr(jobs, name)(spark, case).collect()
    assert {tuple(map(plain, r)) for r in rows} == EXPECTED[name]
    assert len(rows) == len(EXPECTED[name])

"""A small hand-worked data set written as raw text exports, built inside the tests.

Rows are invented for the tests. Columns not listed are empty. Each row's export
line number is its position plus 2 (line 1 is the header).
"""

from __future__ import annotations

import os

from revlens.schemas import ALL_SPECS, PRODUCT_EVENTS

ACCOUNTS = [
    {"account_id": "A1", "signup_date": "2024-01-15", "plan_tier": "Pro", "churn_flag": "0"},
    {"account_id": "A2", "signup_date": "2024-01-31", "plan_tier": "Basic", "churn_flag": "1"},
    {"account_id": "A3", "signup_date": "2024-02-10", "plan_tier": "Pro", "churn_flag": "0"},
    {"account_id": "A4", "signup_date": "2024-04-01", "plan_tier": "Basic", "churn_flag": "1"},
]
SUBSCRIPTIONS = [
    {"subscription_id": "S1", "account_id": "A1", "start_date": "2024-01-15", "mrr_amount": "100", "is_trial": "0"},
    {"subscription_id": "S2", "account_id": "A2", "start_date": "2024-01-31", "end_date": "2024-02-29", "mrr_amount": "50", "is_trial": "0"},
    {"subscription_id": "S3", "account_id": "A3", "start_date": "2024-02-10", "end_date": "2024-04-01", "mrr_amount": "200", "is_trial": "0"},
    {"subscription_id": "S4", "account_id": "A3", "start_date": "2024-04-01", "mrr_amount": "0", "is_trial": "0"},
    {"subscription_id": "S5", "account_id": "A1", "start_date": "2024-03-05", "end_date": "2024-03-20", "mrr_amount": "30", "is_trial": "0"},
    {"subscription_id": "S6", "account_id": "A1", "mrr_amount": "40", "is_trial": "0"},
]
FEATURE_USAGE = [
    {"usage_id": "U1", "subscription_id": "S1", "feature_name": "feature_1", "usage_count": "10", "error_count": "1", "is_beta_feature": "0"},
    {"usage_id": "U2", "subscription_id": "S5", "feature_name": "feature_1", "usage_count": "30", "error_count": "3", "is_beta_feature": "1"},
    {"usage_id": "U3", "subscription_id": "S3", "feature_name": "feature_2", "usage_count": "0", "error_count": "2", "is_beta_feature": "0"},
]
SUPPORT_TICKETS = [
    {"ticket_id": "T1", "account_id": "A1", "resolution_time_hours": "10", "satisfaction_score": "2", "escalation_flag": "1"},
    {"ticket_id": "T2", "account_id": "A1", "resolution_time_hours": "20", "escalation_flag": "0"},
    {"ticket_id": "T3", "account_id": "A2", "resolution_time_hours": "5", "escalation_flag": "0"},
]
CHURN_EVENTS = [
    {"churn_event_id": "C1", "account_id": "A2", "churn_date": "2024-02-29", "reason_code": "pricing"},
    {"churn_event_id": "C2", "account_id": "A2", "churn_date": "2024-03-10", "reason_code": "budget"},
    {"churn_event_id": "C3", "account_id": "A3", "churn_date": "2024-04-01", "reason_code": "support"},
]
PRODUCT_EVENT_ROWS = [
    (1, "A1", "2024-01-29 00:00:00", "login"),
    (2, "A2", "2024-02-14 00:00:01", "login"),
    (3, "A2", "2024-02-20 09:00:00", "api_call"),
]

HAND_WORKED = {
    "accounts": ACCOUNTS,
    "subscriptions": SUBSCRIPTIONS,
    "feature_usage": FEATURE_USAGE,
    "support_tickets": SUPPORT_TICKETS,
    "churn_events": CHURN_EVENTS,
}


def raw_frame(spark, name, rows):
    """Rows as a raw text export: every declared column as text, plus line_no."""
    spec = next(s for s in ALL_SPECS if s.name == name)
    data = [tuple(r.get(c) for c in spec.columns) + (i + 2,) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, spec.raw_schema)


def write_case(spark, folder, tables=None, events=None):
    """Write raw exports (and the event feed) as Parquet tables into ``folder``."""
    tables = tables or HAND_WORKED
    events = PRODUCT_EVENT_ROWS if events is None else events
    for name, rows in tables.items():
        raw_frame(spark, name, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    ev = spark.createDataFrame(
        [(i, a, ts, t) for i, a, ts, t in events], "event_id bigint, account_id string, event_ts string, event_type string"
    ).selectExpr("event_id", "account_id", "to_timestamp_ntz(event_ts) AS event_ts", "event_type")
    ev.select(*PRODUCT_EVENTS.columns).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "product_events.parquet"))
    return folder

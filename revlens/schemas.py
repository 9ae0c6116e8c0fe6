"""Fixed schemas of the raw text exports and of the typed tables.

Raw exports are all text plus ``line_no`` (the export line, which gives file order).
Typed tables follow the relational model: the first column is the primary key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import LongType, StringType, StructField, StructType, _parse_datatype_string


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    typed_ddl: str  # Spark DDL of the typed table, in column order

    @property
    def typed_schema(self) -> StructType:
        return _parse_datatype_string(self.typed_ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.typed_schema.fields]

    @property
    def raw_schema(self) -> StructType:
        """All business columns as text, plus the export line number."""
        fields = [StructField(c, StringType(), True) for c in self.columns]
        return StructType(fields + [StructField("line_no", LongType(), True)])


ACCOUNTS = TableSpec(
    "accounts",
    "account_id",
    "account_id STRING, account_name STRING, industry STRING, country STRING, signup_date DATE, "
    "referral_source STRING, plan_tier STRING, seats INT, is_trial TINYINT, churn_flag TINYINT",
)
SUBSCRIPTIONS = TableSpec(
    "subscriptions",
    "subscription_id",
    "subscription_id STRING, account_id STRING, start_date DATE, end_date DATE, plan_tier STRING, "
    "seats INT, mrr_amount DECIMAL(12,2), arr_amount DECIMAL(12,2), is_trial TINYINT, "
    "upgrade_flag TINYINT, downgrade_flag TINYINT, churn_flag TINYINT, billing_frequency STRING, "
    "auto_renew_flag TINYINT",
)
FEATURE_USAGE = TableSpec(
    "feature_usage",
    "usage_id",
    "usage_id STRING, subscription_id STRING, usage_date DATE, feature_name STRING, usage_count INT, "
    "usage_duration_secs INT, error_count INT, is_beta_feature TINYINT",
)
SUPPORT_TICKETS = TableSpec(
    "support_tickets",
    "ticket_id",
    "ticket_id STRING, account_id STRING, submitted_at TIMESTAMP_NTZ, closed_at TIMESTAMP_NTZ, "
    "resolution_time_hours DECIMAL(10,2), priority STRING, first_response_time_minutes DECIMAL(10,2), "
    "satisfaction_score DECIMAL(3,1), escalation_flag TINYINT",
)
CHURN_EVENTS = TableSpec(
    "churn_events",
    "churn_event_id",
    "churn_event_id STRING, account_id STRING, churn_date DATE, reason_code STRING, "
    "refund_amount_usd DECIMAL(12,2), preceding_upgrade_flag TINYINT, preceding_downgrade_flag TINYINT, "
    "is_reactivation TINYINT, feedback_text STRING",
)
PRODUCT_EVENTS = TableSpec(
    "product_events",
    "event_id",
    "event_id BIGINT, account_id STRING, event_ts TIMESTAMP_NTZ, event_type STRING",
)

# The five raw text exports, parents first.
EXPORT_SPECS = (ACCOUNTS, SUBSCRIPTIONS, FEATURE_USAGE, SUPPORT_TICKETS, CHURN_EVENTS)
ALL_SPECS = EXPORT_SPECS + (PRODUCT_EVENTS,)
SPEC_BY_NAME = {s.name: s for s in ALL_SPECS}

# Foreign keys: (child table, column, parent table, parent key).
FOREIGN_KEYS = (
    ("subscriptions", "account_id", "accounts", "account_id"),
    ("feature_usage", "subscription_id", "subscriptions", "subscription_id"),
    ("support_tickets", "account_id", "accounts", "account_id"),
    ("churn_events", "account_id", "accounts", "account_id"),
)

# Declared maximum text lengths, in characters, per table and column.
TEXT_LIMITS = {
    "accounts": {"account_id": 20, "account_name": 120, "industry": 50, "country": 50,
                 "referral_source": 50, "plan_tier": 30},
    "subscriptions": {"subscription_id": 20, "account_id": 20, "plan_tier": 30, "billing_frequency": 20},
    "feature_usage": {"usage_id": 20, "subscription_id": 20, "feature_name": 60},
    "support_tickets": {"ticket_id": 20, "account_id": 20, "priority": 20},
    "churn_events": {"churn_event_id": 20, "account_id": 20, "reason_code": 50},
    "product_events": {"account_id": 20, "event_type": 40},
}

"""An account with a large share of all rows is split over tasks where children meet their parents."""

from revlens.operators.cleaning import dedup_export, drop_orphans, type_accounts, type_subscriptions
from revlens.plans import jobs
from revlens.schemas import ACCOUNTS, SUBSCRIPTIONS

from .fixtures import raw_frame, write_case


def test_orphan_check_splits_a_hot_account(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        accounts = raw_frame(spark, "accounts", [{"account_id": f"A{i}"} for i in range(300)])
        rows = [{"subscription_id": f"S{i}", "account_id": f"A{i % 900 if i % 3 else 1}"} for i in range(30_000)]
        subs = raw_frame(spark, "subscriptions", rows)
        kept = drop_orphans(
            type_subscriptions(dedup_export(subs, SUBSCRIPTIONS)),
            type_accounts(dedup_export(accounts, ACCOUNTS)),
            "account_id",
            "account_id",
        )
        kept.collect()
        assert "skew=true" in kept._jdf.queryExecution().executedPlan().toString()
        assert kept.count() == sum(int(r["account_id"][1:]) < 300 for r in rows)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def test_current_mrr_of_ended_and_unpriced_subscriptions(spark, scratch_dir):
    subs = [
        {"subscription_id": "S1", "account_id": "ENDED", "start_date": "2024-01-01", "end_date": "2024-02-01", "mrr_amount": "10"},
        {"subscription_id": "S2", "account_id": "UNPRICED", "start_date": "2024-01-01"},
        {"subscription_id": "S3", "account_id": "BOTH", "start_date": "2024-01-01"},
        {"subscription_id": "S4", "account_id": "BOTH", "start_date": "2024-01-01", "end_date": "2024-02-01"},
        {"subscription_id": "S5", "account_id": "OPEN", "start_date": "2024-01-01", "mrr_amount": "12.5"},
    ]
    accounts = [{"account_id": a} for a in ("ENDED", "UNPRICED", "BOTH", "OPEN", "NONE")]
    empty = {name: [] for name in ("feature_usage", "support_tickets", "churn_events")}
    folder = write_case(spark, scratch_dir, {"accounts": accounts, "subscriptions": subs} | empty, events=[])
    got = {r.account_id: r.current_mrr for r in jobs.account_360(spark, folder).collect()}
    assert {k: None if v is None else float(v) for k, v in got.items()} == {
        "ENDED": 0, "UNPRICED": None, "BOTH": 0, "OPEN": 12.5, "NONE": None
    }

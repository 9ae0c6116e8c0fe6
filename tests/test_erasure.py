"""Former customers leave every published table, and later loads don't bring them back."""

from revlens.plans import batch

from .fixtures import write_case


def test_erased_accounts_stay_away(spark, scratch_dir):
    accounts = [{"account_id": a, "churn_flag": f, "signup_date": "2020-01-01"} for a, f in zip(["A1", "A2", "A3", "A4", "a1"], "11110", strict=True)]
    case = {
        "accounts": accounts,
        "subscriptions": [{"subscription_id": f"S{i}", "account_id": f"A{i}"} for i in (1, 2)],
        "feature_usage": [{"usage_id": f"U{i}", "subscription_id": f"S{1 + i % 2}"} for i in range(5)],
        "support_tickets": [{"ticket_id": "T1", "account_id": "a1"}],
        "churn_events": [
            {"churn_event_id": "C1", "account_id": "A1", "churn_date": "2022-06-30"},  # the last day that counts
            {"churn_event_id": "C2", "account_id": "A2", "churn_date": "2021-01-01"},
            {"churn_event_id": "C3", "account_id": "A2", "churn_date": "2022-07-01"},
            {"churn_event_id": "C4", "account_id": "A3"},
            {"churn_event_id": "C5", "account_id": "a1", "churn_date": "2020-02-01"},  # not flagged
        ],
    }
    events = [(1, "A1", "2021-01-01 00:00:00", "login"), (2, "A2", "2021-01-01 00:00:00", "login"), (3, None, None, "x"), (4, "zz", None, "x")]
    folder = write_case(spark, f"{scratch_dir}/raw", case, events=[events[0], *events])
    erase = lambda: {
        r.table_name: (r.rows_removed, r.rows_kept)
        for r in batch.customer_data_erasure(spark, folder, as_of="2024-06-30", database="erasure").collect()
    }
    want = {
        "accounts": (1, 4), "subscriptions": (1, 1), "feature_usage": (3, 2), "support_tickets": (0, 1), "churn_events": (1, 4), "product_events": (2, 3),
    }
    assert erase() == want
    left = {name: spark.table(f"erasure.{name}").count() for name in want}
    assert left == {name: kept for name, (_, kept) in want.items()}
    # The same requests again change nothing, and neither does a new load of the same exports.
    assert erase() == want
    assert {r.table_name: r.rows_written for r in batch.publish_tables(spark, folder, database="erasure").collect()} == left
    assert [r.account_id for r in spark.table("erasure.erased_accounts").collect()] == ["A1"]
    # Other databases have records of their own.
    assert {r.table_name: r.rows_written for r in batch.publish_tables(spark, folder, database="complete").collect()}["accounts"] == 5

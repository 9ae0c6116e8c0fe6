"""Sinks read back what they wrote; streams survive a restart without repeats."""

import os

from revlens.plans import batch
from revlens.streaming import events as streams

from .fixtures import write_case


def test_relational_load_parents_first(spark, scratch_dir):
    folder = write_case(spark, scratch_dir, events=[(1, "A1", "2024-01-29 00:00:00", "login"), (1, "A1", "2024-01-29 00:00:00", "login")])
    got = {r.table_name: r.rows_written for r in batch.load_relational_database(
        spark, folder, url="jdbc:derby:memory:revlens_test;create=true").collect()}
    assert got == {"accounts": 4, "subscriptions": 6, "feature_usage": 3, "support_tickets": 3, "churn_events": 3, "product_events": 1}


def test_event_ingest_restart_writes_once(spark, scratch_dir):
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    first = [(1, "A1", "2024-01-01 10:00:00", "login"), (2, None, "2024-01-01 11:00:00", "login"),
             (3, "A2", None, "api_call"), (1, "A1", "2024-01-01 10:00:00", "login")]
    second = [(4, "A2", "2024-01-02 09:00:00", "login"), (1, "A1", "2024-01-01 10:00:00", "login")]

    def drop(rows, name):
        spark.createDataFrame(rows, "event_id bigint, account_id string, event_ts string, event_type string").selectExpr(
            "event_id", "account_id", "to_timestamp_ntz(event_ts) AS event_ts", "event_type"
        ).coalesce(1).write.parquet(os.path.join(feed, name))

    out = os.path.join(scratch_dir, "ingest")
    args = (os.path.join(out, "events"), os.path.join(out, "quarantine"), os.path.join(out, "checkpoint"))
    drop(first, "part1")
    streams.ingest_event_stream(spark, os.path.join(feed, "*"), *args)
    drop(second, "part2")
    streams.ingest_event_stream(spark, os.path.join(feed, "*"), *args)  # restart from saved progress
    table = sorted(r.event_id for r in streams.read_event_table(spark, args[0]).collect())
    assert table == [1, 4]
    assert spark.read.parquet(args[1]).count() == 2


def test_daily_activity_counts_late_events_once(spark, scratch_dir):
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)

    def drop(rows, name):
        spark.createDataFrame(rows, "event_id bigint, account_id string, event_ts string, event_type string").selectExpr(
            "event_id", "account_id", "to_timestamp_ntz(event_ts) AS event_ts", "event_type"
        ).coalesce(1).write.parquet(os.path.join(feed, name))

    work = os.path.join(scratch_dir, "daily")
    drop([(1, "A1", "2024-01-05 10:00:00", "login"), (2, "A2", "2024-01-05 11:00:00", "login")], "p1")
    streams.daily_activity_stream(spark, os.path.join(feed, "*"), work)
    # A late event for 5 January and a repeat of event 1 arrive in the next file.
    drop([(3, "A1", "2024-01-05 12:00:00", "api_call"), (1, "A1", "2024-01-05 10:00:00", "login"),
          (4, "A3", "2024-01-09 08:00:00", "login")], "p2")
    streams.daily_activity_stream(spark, os.path.join(feed, "*"), work)
    got = {str(r.day): (r.events, r.active_accounts) for r in streams.read_daily_activity(spark, work).collect()}
    assert got == {"2024-01-05": (3, 2), "2024-01-09": (1, 1)}


def test_reports_read_ingested_tables_like_raw_exports(spark, scratch_dir):
    from revlens.plans import jobs

    raw = write_case(spark, os.path.join(scratch_dir, "raw"))
    clean = os.path.join(scratch_dir, "clean")
    rows = {r.table_name: r.rows_out for r in batch.ingest_clean_tables(spark, raw, clean).collect()}
    assert rows == {"accounts": 4, "subscriptions": 6, "feature_usage": 3, "support_tickets": 3, "churn_events": 3}
    assert batch.ingest_clean_tables(spark, raw, clean).collect() == batch.ingest_clean_tables(spark, raw, clean).collect()
    for report in ("account_features", "mrr_waterfall", "cohort_retention", "event_funnel", "kpi_summary"):
        a = sorted(map(tuple, getattr(jobs, report)(spark, raw).collect()), key=str)
        b = sorted(map(tuple, getattr(jobs, report)(spark, clean).collect()), key=str)
        assert a == b, report


def test_materialized_tables_give_the_same_reports(spark, scratch_dir):
    from revlens.operators import accounts as acc_ops
    from revlens.plans.tables import DomainTables

    raw = write_case(spark, os.path.join(scratch_dir, "raw"))
    plain = DomainTables(spark, raw)
    written = DomainTables(spark, raw).materialize("accounts", "subscriptions")
    assert "accounts" in written._materialized and not plain._materialized

    def view(t):
        return sorted(map(tuple, acc_ops.account_360(
            t.accounts, t.subscriptions, t.feature_usage, t.support_tickets, t.churn_events,
            acc_ops.as_of_column(None, t.accounts, t.subscriptions)).collect()), key=str)

    assert view(plain) == view(written)

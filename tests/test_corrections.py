"""Cases that earlier versions got wrong, with results worked out by hand."""

import os

from revlens.operators import churn, product, support
from revlens.operators.cleaning import drop_orphans
from revlens.plans import batch, jobs
from revlens.schemas import SUBSCRIPTIONS
from revlens.streaming import events as streams

from .fixtures import write_case


def test_close_churn_rates_rank_apart(spark):
    rows = spark.sql(
        "SELECT 'A' AS plan_tier, int(id = 0) AS churn_flag FROM range(2000) UNION ALL SELECT 'B', int(id = 0) FROM range(2001)"
    )
    assert {r.plan_tier: r.churn_rank for r in churn.churn_by_plan_ranked(rows).collect()} == {"A": 1, "B": 2}


def test_resolution_means_round_half_up(spark):
    rows = spark.createDataFrame([(5.0, h, 0) for h in (0.7, 0.1, 0.25)], "avg_csat double, avg_resolution_hrs double, churn_flag int")
    assert churn.csat_band_churn(rows).first().avg_resolution_hrs == 0.4


def test_logo_churn_reads_only_what_it_needs(spark, scratch_dir):
    plan = jobs.logo_churn(spark, write_case(spark, scratch_dir))._jdf.queryExecution().executedPlan().toString()
    read = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert {c.split(":")[0] for c in read.split(",")} == {"account_id", "churn_flag", "line_no"}


def test_one_event_from_the_future_loses_no_other(spark, scratch_dir):
    feed, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "out")
    args = [os.path.join(out, x) for x in ("events", "quarantine", "checkpoint")]
    days = ["2024-01-01", "2030-01-01", "2024-01-02", "2024-01-03"]
    for number, day in enumerate(days):
        one = spark.sql(f"SELECT bigint({number}) AS event_id, 'A1' AS account_id, timestamp_ntz'{day} 10:00:00' AS event_ts, 'login' AS event_type")
        one.write.parquet(os.path.join(feed, str(number)))
        streams.ingest_event_stream(spark, os.path.join(feed, "*"), *args)
    streams.daily_activity_stream(spark, os.path.join(feed, "*"), os.path.join(out, "daily"))
    assert sorted(r.event_id for r in streams.read_event_table(spark, args[0]).collect()) == [0, 1, 2, 3]
    assert sorted(str(r.day) for r in streams.read_daily_activity(spark, os.path.join(out, "daily")).collect()) == sorted(days)


def test_empty_feed_gives_empty_tables(spark, scratch_dir):
    folder = write_case(spark, os.path.join(scratch_dir, "raw"), events=[])
    assert batch.streaming_daily_activity(spark, folder, os.path.join(scratch_dir, "daily")).count() == 0
    assert batch.product_event_stream_ingest(spark, folder, os.path.join(scratch_dir, "ingest")).count() == 0


def test_backlog_counts_what_is_open_at_month_end(spark):
    rows = [("High", "2024-01-05", "2024-01-09"), ("High", "2024-01-31", "2024-03-01"), ("Low", "2024-03-02", None), ("Low", None, None)]
    tickets = spark.createDataFrame(rows, "priority string, submitted_at string, closed_at string").selectExpr(
        "priority", "to_timestamp_ntz(submitted_at) AS submitted_at", "to_timestamp_ntz(closed_at) AS closed_at"
    )
    got = {(str(r.month_start)[:7], r.priority): r.open_tickets for r in support.support_backlog_by_month(tickets).collect()}
    high, low = {"2024-01": 1, "2024-02": 1, "2024-03": 0}, {"2024-01": 0, "2024-02": 0, "2024-03": 1}
    assert got == {(m, p): n for p, months in (("High", high), ("Low", low)) for m, n in months.items()}


def test_accounts_are_totalled_before_their_rows_are_shuffled(spark):
    tickets = spark.sql("SELECT 'A1' AS account_id, id FROM range(1000)")
    known = drop_orphans(tickets, spark.sql("SELECT 'A1' AS account_id"), "account_id", "account_id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        totals = known.groupBy("account_id").count()
        plan = totals._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    above_join = plan.split("Join")[0]
    assert "partial_count" in above_join.split("Exchange hashpartitioning")[1]
    assert [tuple(r) for r in totals.collect()] == [("A1", 1000)]


def test_signing_up_alone_is_no_engagement(spark):
    accounts = spark.sql("SELECT account_id, DATE'2024-01-01' AS signup_date, flag AS churn_flag FROM VALUES ('A1', 1), ('A2', 0) AS t(account_id, flag)")
    events = spark.sql(
        "SELECT account_id, to_timestamp_ntz(at) AS event_ts, event_type FROM VALUES ('A1', '2024-01-01', 'signup'), "
        "('A2', '2024-01-01', 'signup'), ('A2', '2024-01-03', 'login') AS t(account_id, at, event_type)"
    )
    got = product.early_activation_churn(events, accounts, exclude_types=("signup",)).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 100.0), (1, 1, 0.0)]


def test_clean_tables_and_issue_log_are_written(spark, scratch_dir):
    folder, out = write_case(spark, os.path.join(scratch_dir, "raw")), os.path.join(scratch_dir, "out")
    batch.write_clean_subscriptions(spark, folder, os.path.join(out, "subscriptions"))
    written = spark.read.parquet(os.path.join(out, "subscriptions"))
    assert written.columns == SUBSCRIPTIONS.columns and written.count() == 6
    log = batch.write_issue_log(spark, folder, os.path.join(out, "log"))
    assert sorted(map(tuple, log.collect())) == sorted(map(tuple, jobs.issue_log(spark, folder).collect()))


def test_views_read_the_published_tables(spark, scratch_dir):
    folder = write_case(spark, scratch_dir)
    rows = {r.view_name: r.rows for r in batch.register_bi_views(spark, folder, database="revlens_views").collect()}
    assert rows == {"account_360": 4, "monthly_mrr": 4, "churn_reason_breakdown": 3, "feature_adoption": 3}
    assert all(folder not in f for f in spark.table("account_360").inputFiles())

"""Published tables survive new sessions; the nightly run writes everything, also a second time."""

import os
import subprocess
import sys

from revlens.plans import batch
from revlens.sources.raw import read_raw_csv

from .fixtures import write_case

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

PUBLISH = """
import sys
from pyspark.sql import SparkSession
from revlens.plans import batch
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config(
    "spark.sql.shuffle.partitions", "2").config("spark.sql.warehouse.dir", sys.argv[2]).getOrCreate()
for _ in range(2):
    batch.publish_tables(spark, sys.argv[1])
print("rows", spark.table("revlens.accounts").count(), spark.table("revlens.subscriptions").count())
"""


def test_a_new_session_publishes_to_the_same_warehouse(spark, scratch_dir):
    folder = write_case(spark, os.path.join(scratch_dir, "raw"))
    for _ in range(2):
        ran = subprocess.run(
            [sys.executable, "-c", PUBLISH, folder, os.path.join(scratch_dir, "warehouse")],
            cwd=scratch_dir, env={**os.environ, "PYTHONPATH": ROOT}, capture_output=True, text=True, timeout=300,
        )
        assert "rows 4 6" in ran.stdout, ran.stderr[-2000:]


def test_readers_keep_the_version_they_started_with(spark, scratch_dir):
    folder = write_case(spark, os.path.join(scratch_dir, "raw"))
    batch.publish_tables(spark, folder, database="versions")
    before = spark.table("versions.churn_events")
    write_case(spark, folder, {"accounts": [{"account_id": "A9"}], "churn_events": []} | {
        name: [] for name in ("subscriptions", "feature_usage", "support_tickets")}, events=[])
    rows = {r.table_name: r.rows_written for r in batch.publish_tables(spark, folder, database="versions").collect()}
    assert rows == {"accounts": 1, "subscriptions": 0, "feature_usage": 0, "support_tickets": 0, "churn_events": 0, "product_events": 0}
    assert before.count() == 3 and spark.table("versions.churn_events").count() == 0


def test_nightly_run_writes_everything_twice(spark, scratch_dir):
    folder = write_case(spark, os.path.join(scratch_dir, "raw"))
    out = os.path.join(scratch_dir, "out")
    first = {tuple(r) for r in batch.analytics_batch_run(spark, folder, out).collect()}
    assert {("clean_tables/accounts", 4), ("view/account_360", 4), ("reports/account_360", 4), ("quality_checks", 11)} <= first
    assert {tuple(r) for r in batch.analytics_batch_run(spark, folder, out).collect()} == first


def test_written_tables_have_their_declared_columns(spark, scratch_dir):
    folder = write_case(spark, os.path.join(scratch_dir, "raw"))
    out = os.path.join(scratch_dir, "out")
    batch.ingest_clean_tables(spark, folder, out)
    for name in ("accounts", "subscriptions", "feature_usage", "support_tickets", "churn_events"):
        assert "line_no" not in spark.read.parquet(os.path.join(out, name)).columns


def test_a_csv_export_may_bring_its_line_numbers(spark, scratch_dir):
    path = os.path.join(scratch_dir, "accounts.csv")
    with open(path, "w") as file:
        file.write("account_id,line_no,industry\nA1,7,Fintech\nA1,3,Edtech\n")
    rows = read_raw_csv(spark, path, "accounts").select("line_no", "industry").collect()
    assert {tuple(r) for r in rows} == {(7, "Fintech"), (3, "Edtech")}

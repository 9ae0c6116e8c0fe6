"""Cleaning rules on dirty rows made up for the tests."""

from decimal import Decimal

from pyspark.sql import functions as F

from revlens.functions.coerce import to_date_strict, to_flag, to_whole
from revlens.functions.numeric import pct_half_up, ratio_half_up, whole_months
from revlens.functions.text import clean_cell, title_case
from revlens.operators.cleaning import dedup_export
from revlens.plans import jobs
from revlens.schemas import ACCOUNTS, EXPORT_SPECS
from revlens.sources.raw import read_raw_export

from .fixtures import write_case


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr("v")).collect()]


def test_text_helpers(spark):
    assert one_col(spark, ["", " nan ", "NaN", "None", "NULL", "N/A", "\t x　"], clean_cell) == [
        None, None, None, None, "NULL", "N/A", "x"
    ]
    assert one_col(spark, ["DevTools", "dev-tools b2b", "pro", None], title_case) == ["Devtools", "Dev-Tools B2B", "Pro", None]


def test_white_space_is_that_of_unicode(spark):
    chars = spark.range(0x10000).where(~F.col("id").between(0xD800, 0xDFFF))  # without surrogates
    cells = chars.selectExpr("decode(unhex(lpad(hex(id), 4, '0')), 'UTF-16BE') AS u").selectExpr("concat(u, 'a', u, 'b', u, u) AS c")
    assert cells.where(clean_cell("c") != F.expr(r"regexp_replace(c, r'(?U)^\s+|\s+$', '')")).count() == 0
    assert cells.where(clean_cell("c") != F.col("c")).count() == 25


def test_only_keys_are_cleaned_before_rows_are_shuffled(spark, scratch_dir):
    rows = [{"account_id": " A1 ", "account_name": " First "}, {"account_id": "A1", "account_name": "Second"}]
    raw = read_raw_export(spark, write_case(spark, f"{scratch_dir}/raw", {s.name: [] for s in EXPORT_SPECS} | {"accounts": rows}), "accounts")
    kept = dedup_export(raw, ACCOUNTS)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    after, before = plan.split("Exchange hashpartitioning", 1)
    assert "trim(account_name" in after and "trim(account_id" in before and "trim(account_name" not in before
    assert "SortAggregate" not in plan  # it would sort whole rows for an aggregate of each column
    assert [(r.account_id, r.account_name) for r in kept.collect()] == [("A1", "First")]


def test_coercions(spark):
    assert one_col(spark, ["TRUE", "y", "1.0", "No", "t", "2", None], to_flag) == [1, 1, 1, 0, None, None, None]
    assert one_col(spark, ["3.0", "1e3", "abc", "1,000", "2.5", "nan"], to_whole) == [3, 1000, None, None, None, None]
    assert [str(d) if d else None for d in one_col(spark, ["2024-02-29", "2024-02-30", "31/12/2022", "2023-1-5"], to_date_strict)] == [
        "2024-02-29", None, None, None
    ]


def test_exact_rounding(spark):
    df = spark.createDataFrame([(569, 2000), (57, 200), (-2, 3), (1, 0), (2, 3)], "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 2, 100)).collect()]
    assert got == [28.45, 28.5, -66.67, None, 66.67]
    got1 = [r[0] for r in df.select(pct_half_up(F.col("n"), F.col("d"), 1)).collect()]
    assert got1 == [28.5, 28.5, -66.7, None, 66.7]


def test_whole_months(spark):
    df = spark.createDataFrame([("2024-01-31", "2024-02-29"), ("2024-01-15", "2024-03-14"), ("2024-03-14", "2024-01-15")], "a string, b string")
    got = [r[0] for r in df.select(whole_months(F.to_date("a"), F.to_date("b"))).collect()]
    assert got == [0, 1, -1]


DIRTY = {
    "accounts": [
        {"account_id": " A1 ", "account_name": "First", "industry": "dev-tools b2b", "country": "us", "signup_date": "2024-01-15",
         "plan_tier": " PRO ", "seats": "1e2", "is_trial": "no", "churn_flag": "FALSE"},
        {"account_id": "A1", "account_name": "First", "industry": "dev-tools b2b", "country": "us", "signup_date": "2024-01-15",
         "plan_tier": "PRO", "seats": "1e2", "is_trial": "no", "churn_flag": "FALSE"},  # equal after trimming
        {"account_id": "account_id", "account_name": "account_name"},  # stray header row
        {"account_id": "A1", "account_name": "Later copy", "signup_date": "2024-02-30"},  # later line of a key
        {"account_id": "A2", "industry": None, "signup_date": "31/12/2022", "seats": "1,000", "churn_flag": "Y"},
        {"account_id": "", "account_name": "no key one"},
        {"account_id": "nan", "account_name": "no key two"},
    ],
    "subscriptions": [
        {"subscription_id": "S1", "account_id": "A1", "start_date": "2024-03-01", "end_date": "2024-02-01", "mrr_amount": "-5"},
        {"subscription_id": "S2", "account_id": "A9", "start_date": "2024-03-01", "mrr_amount": "$1,200.00"},  # orphan
        {"subscription_id": "S3", "account_id": "A2", "start_date": "2024-03-01", "end_date": "2024-03-01", "mrr_amount": "1e2"},
    ],
    "feature_usage": [
        {"usage_id": "U1", "subscription_id": "S1", "feature_name": "Feature_3", "usage_count": "-1", "error_count": "-1"},
        {"usage_id": "U2", "subscription_id": "S2", "feature_name": "feature_3", "usage_count": "4"},  # parent was an orphan
    ],
    "support_tickets": [
        {"ticket_id": "T1", "account_id": "A1", "submitted_at": "2024-03-02 10:00:00", "closed_at": "2024-03-01 10:00:00",
         "satisfaction_score": "5.04", "priority": "critical"},
        {"ticket_id": "T2", "account_id": "A2", "submitted_at": "2024-02-30 10:00:00", "satisfaction_score": "4.5"},
    ],
    "churn_events": [
        {"churn_event_id": "C1", "account_id": "A2", "churn_date": "2024-03-05", "reason_code": "Pricing",
         "feedback_text": 'line one\nsaid "too expensive", sadly'},
        {"churn_event_id": "C2", "account_id": "A1", "churn_date": "2024-03-06"},
    ],
}


def test_clean_tables_and_issue_log(spark, scratch_dir):
    folder = write_case(spark, scratch_dir, DIRTY, events=[])
    acc = {r.account_id: r for r in jobs.clean_accounts(spark, folder).collect()}
    assert set(acc) == {"A1", "A2"}
    a1, a2 = acc["A1"], acc["A2"]
    assert (a1.account_name, a1.industry, a1.country, a1.plan_tier, a1.seats, a1.is_trial, a1.churn_flag) == (
        "First", "Dev-Tools B2B", "us", "Pro", 100, 0, 0
    )
    assert (a2.industry, a2.country, a2.signup_date, a2.seats, a2.churn_flag) == ("Unknown", "Unknown", None, None, 1)

    subs = {r.subscription_id: r for r in jobs.clean_subscriptions(spark, folder).collect()}
    assert set(subs) == {"S1", "S3"}
    assert subs["S1"].end_date is None and subs["S1"].mrr_amount is None
    assert subs["S3"].end_date is not None and subs["S3"].mrr_amount == Decimal("100.00")

    usage = jobs.clean_feature_usage(spark, folder).collect()
    assert [(u.usage_id, u.usage_count, u.error_count, u.feature_name) for u in usage] == [("U1", None, -1, "Feature_3")]

    tickets = {t.ticket_id: t for t in jobs.clean_support_tickets(spark, folder).collect()}
    assert tickets["T1"].closed_at is None and tickets["T1"].satisfaction_score is None and tickets["T1"].priority == "Critical"
    assert tickets["T2"].submitted_at is None and tickets["T2"].satisfaction_score == Decimal("4.5")
    assert tickets["T2"].priority == "Unknown"

    churn = {c.churn_event_id: c for c in jobs.clean_churn_events(spark, folder).collect()}
    assert churn["C1"].reason_code == "pricing" and churn["C2"].reason_code == "unknown"
    assert churn["C1"].feedback_text == 'line one\nsaid "too expensive", sadly'

    log = {(r.table_name, r.issue): r["count"] for r in jobs.issue_log(spark, folder).collect()}
    assert log[("accounts", "duplicate header rows removed")] == 1
    assert log[("accounts", "exact duplicate rows removed")] == 1
    # Later line of A1, and the second of the two NULL-key rows.
    assert log[("accounts", "duplicate key removed")] == 2
    assert log[("accounts", "missing key removed")] == 1
    assert log[("subscriptions", "end_date before start_date (set to NULL)")] == 1
    assert log[("subscriptions", "negative MRR (set to NULL)")] == 1
    assert log[("subscriptions", "orphan removed")] == 1
    assert log[("feature_usage", "negative usage_count (set to NULL)")] == 1
    assert log[("feature_usage", "orphan removed")] == 1
    assert log[("support_tickets", "closed before submitted (set to NULL)")] == 1
    assert log[("support_tickets", "CSAT outside 1-5 (set to NULL)")] == 1
    assert log[("accounts", "churn event but flag = 0")] == 1
    assert ("accounts", "flagged churned but no churn event") not in log
    assert all(v > 0 for v in log.values())

    assert jobs.dq_bad_date_range(spark, folder).collect()[0][0] == 1
    assert jobs.dq_bad_ticket_dates(spark, folder).collect()[0][0] == 1
    cons = {(r.tbl, r.rule): r.violations for r in jobs.dq_constraints(spark, folder).collect()}
    assert cons[("accounts", "primary_key_null")] == 2
    assert cons[("accounts", "primary_key_repeat")] == 2
    assert cons[("subscriptions", "foreign_key_missing")] == 1
    assert cons[("product_events", "not_null")] == 0


def test_csv_exports_read_like_parquet(spark, scratch_dir):
    """Headed CSV exports (odd headers, quoted line breaks) clean to the same rows as the Parquet form."""
    import os

    from revlens.plans.tables import DomainTables

    folder = os.path.join(scratch_dir, "csv")
    os.makedirs(folder)
    # Made-up exports; the header of the accounts file has padded, upper-case names.
    with open(os.path.join(folder, "Accounts_2024.csv"), "w", encoding="utf-8") as fh:
        fh.write(" Account ID ,Account Name,Plan Tier,Churn Flag,Signup Date\n")
        fh.write("A1,First,pro,1,2024-01-15\nA1,Later copy,basic,0,2024-01-16\nA2,Second,BASIC,no,2024-02-01\n")
    with open(os.path.join(folder, "churn_events.csv"), "w", encoding="utf-8") as fh:
        fh.write('churn_event_id,account_id,reason_code,feedback_text\nC1,A1,Pricing,"two\nlines, quoted ""x"""\n')
    for stem, header in [("subscriptions", "subscription_id,account_id"), ("feature_usage", "usage_id,subscription_id"),
                         ("support_tickets", "ticket_id,account_id")]:
        with open(os.path.join(folder, f"{stem}.csv"), "w", encoding="utf-8") as fh:
            fh.write(header + "\n")
    t = DomainTables(spark, folder, source_format="csv")
    acc = {r.account_id: (r.account_name, r.plan_tier, r.churn_flag) for r in t.typed("accounts").collect()}
    assert acc == {"A1": ("First", "Pro", 1), "A2": ("Second", "Basic", 0)}
    churn = t.typed("churn_events").collect()
    assert [(c.reason_code, c.feedback_text) for c in churn] == [("pricing", 'two\nlines, quoted "x"')]

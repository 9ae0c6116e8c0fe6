import os
from collections import Counter

import pytest

from revlens.operators import rejects
from revlens.plans import batch, jobs
from revlens.schemas import ACCOUNTS, EXPORT_SPECS

from .fixtures import raw_frame, write_case


def test_every_removed_row_has_its_reason(spark, scratch_dir):
    accounts = [
        {"account_id": "A1", "industry": "Fintech"},  # line 2
        {"account_id": " A1 ", "industry": "Fintech"},  # the same once trimmed
        {"account_id": "A1", "industry": "Edtech"},  # the key with other cells
        {"account_id": "A1", "industry": "Edtech"},  # equal to a row that goes itself
        {c: c for c in ("account_id", "industry")},
        {"account_id": "nan", "industry": "a"},
        {"account_id": None, "industry": "b"},
        {"account_id": "", "industry": "a"},
    ]
    subs = [{"subscription_id": "S1", "account_id": "A1"}, {"subscription_id": "S2", "account_id": "A2"}, {"subscription_id": "S3"}]
    usage = [{"usage_id": "U1", "subscription_id": "S2"}]
    case = {"accounts": accounts, "subscriptions": subs, "feature_usage": usage, "support_tickets": [], "churn_events": []}
    folder = write_case(spark, f"{scratch_dir}/raw", case, events=[])
    got = {(r.table_name, r.line_no): (r.issue, r.first_line_no) for r in batch.write_rejected_rows(spark, folder, f"{scratch_dir}/out").collect()}
    assert got == {
        ("accounts", 3): ("exact duplicate rows removed", 2),
        ("accounts", 4): ("duplicate key removed", 2),
        ("accounts", 5): ("exact duplicate rows removed", 2),
        ("accounts", 6): ("duplicate header rows removed", None),
        ("accounts", 7): ("missing key removed", None),
        ("accounts", 8): ("duplicate key removed", None),
        ("accounts", 9): ("exact duplicate rows removed", None),
        ("subscriptions", 3): ("orphan removed", None),
        ("subscriptions", 4): ("orphan removed", None),
        ("feature_usage", 2): ("orphan removed", None),
    }
    saved = spark.read.parquet(f"{scratch_dir}/out/accounts").where("line_no = 3").first()
    assert saved.account_id == " A1 "


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_rejected_and_kept_rows_make_the_export(spark, data_root, scratch_dir, data):
    folder = os.path.join(data_root, data)
    rows = batch.write_rejected_rows(spark, folder, scratch_dir).collect()
    removed = Counter(r.table_name for r in rows)
    for spec in EXPORT_SPECS:
        kept = getattr(jobs, f"clean_{spec.name}")(spark, folder).count()
        assert removed[spec.name] + kept == spark.read.parquet(f"{folder}/{spec.name}.parquet").count()
    issues = {r.issue for r in rows} | {"orphan removed"}
    log = {(r.table_name, r.issue): r["count"] for r in jobs.issue_log(spark, folder).collect() if r.issue in issues}
    assert Counter((r.table_name, r.issue) for r in rows) == log


def test_only_suspect_rows_are_saved_to_find_rejected_ones(spark, monkeypatch):
    kept = []

    def saved(df, save=rejects.saved):
        kept.append(save(df))
        return kept[-1]

    monkeypatch.setattr(rejects, "saved", saved)
    rows = [{"account_id": f"A{i}"} for i in range(50)] + [{"account_id": "A7"}]
    got = rejects.rejected_rows(raw_frame(spark, "accounts", rows), ACCOUNTS).select("line_no", "issue", "first_line_no").collect()
    assert [tuple(r) for r in got] == [(52, "exact duplicate rows removed", 9)]
    assert [df.count() for df in kept] == [2, 2]

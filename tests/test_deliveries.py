import csv
import os

import pytest

from revlens.plans import jobs
from revlens.plans.deliveries import DeliveredTables

from .fixtures import write_case

ACCOUNTS = [{"account_id": a} for a in ("A1", "A2", "A1", "A3")]
SUBSCRIPTIONS = [
    {"subscription_id": "S1", "account_id": "A3", "mrr_amount": "1"},  # its account comes with the second delivery
    {"subscription_id": "S2", "account_id": "A1", "mrr_amount": "2"},
    {"subscription_id": "S1", "account_id": "A1", "mrr_amount": "3"},  # repeats a key that is still waiting
    {"subscription_id": "S3", "account_id": "A9", "mrr_amount": "4"},
]
USAGE = [{"usage_id": f"U{i}", "subscription_id": s} for i, s in enumerate(("S1", "S2", "S3", "S1"))]


def write_parts(folder, rows, first):
    """Each row in a part file of its own."""
    os.makedirs(folder)
    for i, row in enumerate(rows):
        with open(f"{folder}/part-{i}.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, [*row, "line_no"])
            writer.writeheader()
            writer.writerow(row | {"line_no": first + i})
    return folder


def test_deliveries_add_up_to_one_load(spark, scratch_dir):
    case = {"accounts": ACCOUNTS, "subscriptions": SUBSCRIPTIONS, "feature_usage": USAGE, "support_tickets": [], "churn_events": []}
    deliveries = {
        n: {name: write_parts(f"{scratch_dir}/{n}/{name}", rows[cut], 2 + cut.start) for name, rows in case.items() if rows}
        for n, cut in ((1, slice(0, 2)), (2, slice(2, 4)))
    }
    tables = DeliveredTables(spark, f"{scratch_dir}/clean")

    def load(n):
        return {r.table_name: (r.rows_read, r.rows_total) for r in tables.load(n, deliveries.get(n, {})).collect()}

    first = load(1)
    assert first["accounts"] == (2, 2) and first["subscriptions"] == (2, 1) and first["feature_usage"] == (2, 1)
    assert first["churn_events"] == (0, 0)
    written = {p: os.stat(p).st_mtime_ns for d, _, fs in os.walk(f"{scratch_dir}/clean") for p in (f"{d}/{f}" for f in fs)}
    second = load(2)
    # S1 enters with its account, and its usage with it; S3 and its usage go on waiting.
    assert second["accounts"] == (2, 3) and second["subscriptions"] == (2, 2) and second["feature_usage"] == (2, 3)
    assert all(os.stat(p).st_mtime_ns == t for p, t in written.items())
    assert load(2) == second and load(1) == first
    whole = write_case(spark, f"{scratch_dir}/whole", case, events=[])
    for name in ("accounts", "subscriptions", "feature_usage"):
        want = getattr(jobs, f"clean_{name}")(spark, whole)
        assert tables.table(name).schema.names == want.schema.names
        assert sorted(map(str, tables.table(name).collect())) == sorted(map(str, want.collect()))
    assert {r.rows_read for r in tables.load(5, {}).collect()} == {0}
    with pytest.raises(ValueError):
        tables.load(3, {})

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from revlens.operators.panel import churn_training_panel
from revlens.plans import forecast
from revlens.plans.tables import DomainTables

from .fixtures import write_case

D = dt.date.fromisoformat


def month(d, plus):
    n = d.year * 12 + d.month - 1 + plus
    return dt.date(n // 12, n % 12 + 1, 1)


def case(seed=4):
    draw = random.Random(seed)
    day = lambda: D("2024-01-01") + dt.timedelta(draw.randrange(360))
    text = lambda d: None if d is None else str(d)
    accounts = [{"account_id": f"A{i}", "signup_date": text(day() if i else None)} for i in range(25)]
    subs = [{"subscription_id": f"S{i}", "account_id": f"A{draw.randrange(25)}", "start_date": text(day()),
             "end_date": text(draw.choice([None, D("2024-12-31"), day()])), "mrr_amount": draw.choice([None, "10", "7.5"])} for i in range(60)]
    usage = [{"usage_id": f"U{i}", "subscription_id": f"S{draw.randrange(60)}", "usage_date": text(day()),
              "usage_count": draw.choice([None, "3", "8"]), "error_count": "1"} for i in range(300)]
    tickets = [{"ticket_id": f"T{i}", "account_id": f"A{draw.randrange(25)}", "submitted_at": f"{day()} 23:00:00"} for i in range(80)]
    churn = [{"churn_event_id": f"C{i}", "account_id": f"A{i}", "churn_date": text(day())} for i in range(12)]
    return {"accounts": accounts, "subscriptions": subs, "feature_usage": usage, "support_tickets": tickets, "churn_events": churn}


def panel(t, as_of, cut=None):
    """The panel by account and month; with ``cut``, facts dated from then on are missing."""
    known = lambda c: F.lit(True) if cut is None else F.col(c) < F.lit(cut)
    subs = t.subscriptions.withColumns(
        {"mrr_amount": F.when(known("start_date"), F.col("mrr_amount")), "end_date": F.when(known("end_date"), F.col("end_date"))}
    )
    rows = churn_training_panel(
        t.accounts, subs, t.feature_usage.where(known("usage_date")), t.support_tickets.where(known("submitted_at")),
        t.churn_events, F.lit(as_of).cast("date"),
    ).collect()
    return {(r.account_id, r.snapshot_month): tuple(r)[2:] for r in rows}


def test_panel_matches_its_rules_and_knows_no_future(spark, scratch_dir):
    t = DomainTables.open(spark, write_case(spark, scratch_dir, case(), events=[]))
    t.materialize("accounts", "subscriptions", "feature_usage", "support_tickets", "churn_events")
    got = panel(t, "2024-12-15")
    subs, usage, tickets = t.subscriptions.collect(), t.feature_usage.collect(), t.support_tickets.collect()
    churned = {r.account_id: r.churn_date for r in t.churn_events.collect()}
    want = {}
    for a in t.accounts.collect():
        m = a.signup_date and month(a.signup_date, 1)
        while m and m <= D("2024-12-15") and not (a.account_id in churned and churned[a.account_id] < m):
            mine = {s.subscription_id for s in subs if s.account_id == a.account_id}
            recent = [u for u in usage if u.subscription_id in mine and month(m, -3) <= u.usage_date < m]
            last = churned.get(a.account_id)
            want[a.account_id, m] = (
                (m.year - a.signup_date.year) * 12 + m.month - a.signup_date.month - (a.signup_date.day > 1),
                sum(s.mrr_amount or 0 for s in subs if s.account_id == a.account_id and s.start_date < m and (s.end_date is None or s.end_date >= m)),
                sum(u.usage_count or 0 for u in recent),
                sum(u.error_count or 0 for u in recent),
                sum(x.account_id == a.account_id and month(m, -3) <= x.submitted_at.date() < m for x in tickets),
                int(last is not None and last < month(m, 3)) if month(m, 3) <= D("2024-12-15") else None,
            )
            m = month(m, 1)
    assert got == want
    cut = D("2024-07-01")
    known = panel(t, "2024-12-15", cut)
    assert all(known[k] == v for k, v in got.items() if k[1] <= cut)


def test_forecast_learns_from_the_past_only(spark, data_root, scratch_dir):
    got = forecast.churn_forecast_run(spark, os.path.join(data_root, "sf0.01"), scratch_dir, trees=10)
    rows = got.agg(F.min("snapshot_month"), F.min("churn_probability"), F.max("churn_probability")).first()
    last = spark.read.parquet(f"{scratch_dir}/panel").agg(F.max("snapshot_month")).first()[0]
    assert rows[0] == month(last, -12) and 0 <= rows[1] < rows[2] <= 1
    assert spark.read.json(f"{scratch_dir}/test_auc").first().auc == pytest.approx(0.75, abs=0.2)
    assert os.path.isdir(f"{scratch_dir}/model/stages")


def test_one_outcome_gives_no_forecast(spark, scratch_dir):
    folder = write_case(spark, f"{scratch_dir}/raw")
    assert forecast.churn_forecast_run(spark, folder, f"{scratch_dir}/out").count() == 0


def test_training_rows_are_dealt_in_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(forecast, "TASK_ROWS", 100)
    known = spark.range(2000).select(F.col("id").cast("string").alias("account_id"), F.lit("2024-01-01").cast("date").alias("snapshot_month"))
    dealt = forecast._for_training(known.coalesce(1))
    assert dealt.count() == 2000 and dealt.rdd.getNumPartitions() == 20


def test_categories_are_one_number_each_for_the_model(spark):
    columns = ", ".join([*(f"{c} string" for c in forecast.CATEGORIES), "label double", *(f"{c} double" for c in forecast.NUMBERS)])
    rows = [(f"{i % 9}", "a", None, f"land {i}", float(i % 9 == 0), *[float(i)] * len(forecast.NUMBERS)) for i in range(90)]
    known = spark.createDataFrame(rows, columns)
    model = forecast._pipeline(trees=1, depth=2).fit(known)
    assert model.stages[-1].numFeatures == len(forecast.NUMBERS) + len(forecast.CATEGORIES)
    assert model.transform(known.limit(1).withColumn("country", F.lit("elsewhere"))).count() == 1


def test_months_are_made_after_the_totals(spark, scratch_dir):
    panel = forecast.churn_training_panel(spark, write_case(spark, scratch_dir))
    plan = panel._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("sequence(") < plan.index("Window ")

"""Reports over time against a plain reading of their rules, on random rows and on rows worked by hand."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revlens.operators import movement, product, retention, revenue

D = dt.date.fromisoformat
SUBS = "subscription_id string, account_id string, start_date date, end_date date, mrr_amount decimal(12,2)"


def month(d, plus=0):
    n = d.year * 12 + d.month - 1 + plus
    return dt.date(n // 12, n % 12 + 1, 1)


def random_subscriptions(seed=2):
    draw = random.Random(seed)
    rows = []
    for i in range(400):
        start = D("2023-01-01") + dt.timedelta(draw.randrange(700))
        end = start + dt.timedelta(draw.randrange(300)) if draw.random() < 0.7 else None
        amount = draw.choice([None, Decimal(0), Decimal(10), Decimal(25), Decimal("99.90")])
        rows.append((f"S{i}", f"A{draw.randrange(60)}", None if draw.random() < 0.05 else start, end, amount))
    return rows


def monthly(rows):
    """MRR of every account in every month from the first to the last start month."""
    starts = [month(r[2]) for r in rows if r[2]]
    months = [min(starts)]
    while months[-1] < max(starts):
        months.append(month(months[-1], 1))
    out = {m: defaultdict(Decimal) for m in months}
    for _, account, start, end, amount in rows:
        for m in months:
            if start and start < month(m, 1) and (end is None or end >= month(m, 1)):
                out[m][account] += amount or 0
    return out


def test_bridge_explains_every_change(spark):
    rows = random_subscriptions()
    subs = spark.createDataFrame(rows, SUBS)
    got = {r.month_start: r for r in movement.mrr_bridge(subs).collect()}
    active = {r.month_start: r.active_mrr for r in revenue.monthly_mrr(subs).collect()}
    table, seen, before = monthly(rows), set(), defaultdict(Decimal)
    assert list(table) == sorted(got) == sorted(active)
    for m, now in table.items():
        want = defaultdict(Decimal)
        for a in now.keys() | before.keys():
            p, b = before[a], now[a]
            if p == 0 and b > 0:
                want["reactivation_mrr" if a in seen else "new_mrr"] += b
            elif p > 0 and b == 0:
                want["churned_mrr"] += p
            elif b != p:
                want["expansion_mrr" if b > p else "contraction_mrr"] += abs(b - p)
            if b > 0:
                seen.add(a)
        r = got[m]
        kinds = ("new_mrr", "reactivation_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr")
        assert {k: r[k] for k in kinds} == {k: want[k] for k in kinds}
        assert r.opening_mrr == sum(before.values()) and r.closing_mrr == sum(now.values()) == active[m]
        assert r.opening_mrr + r.new_mrr + r.reactivation_mrr + r.expansion_mrr - r.contraction_mrr - r.churned_mrr == r.closing_mrr
        before = now


def test_bridge_by_hand(spark):
    rows = [  # pays 10 in January, 30 in February, nothing in March, 5 from April
        ("S1", "A", D("2024-01-31"), D("2024-03-01"), Decimal(10)),
        ("S2", "A", D("2024-02-29"), D("2024-03-31"), Decimal(20)),
        ("S3", "A", D("2024-04-01"), None, Decimal(5)),
    ]
    got = [tuple(map(str, r)) for r in movement.mrr_bridge(spark.createDataFrame(rows, SUBS)).orderBy("month_start").collect()]
    assert got == [
        ("2024-01-01", "0.00", "10.00", "0.00", "0.00", "0.00", "0.00", "10.00"),
        ("2024-02-01", "10.00", "0.00", "0.00", "20.00", "0.00", "0.00", "30.00"),
        ("2024-03-01", "30.00", "0.00", "0.00", "0.00", "0.00", "30.00", "0.00"),
        ("2024-04-01", "0.00", "0.00", "5.00", "0.00", "0.00", "0.00", "5.00"),
    ]
    assert movement.mrr_bridge(spark.createDataFrame([], SUBS)).count() == 0
    assert movement.revenue_retention_by_cohort(spark.createDataFrame([], SUBS)).count() == 0


def test_cohort_revenue_retention(spark):
    rows = random_subscriptions(3)
    table = monthly(rows)
    start = {}
    for m, now in table.items():
        for a, v in now.items():
            if v > 0:
                start.setdefault(a, (m, v))
    want = {}
    for cohort in {m for m, _ in start.values()}:
        mine = {a: v for a, (m, v) in start.items() if m == cohort}
        for k, m in enumerate(m for m in table if m >= cohort):
            now = [(table[m][a], v) for a, v in mine.items()]
            want[cohort, k] = (len(mine), sum(mine.values()), sum(b for b, _ in now), sum(min(p) for p in now))
    got = movement.revenue_retention_by_cohort(spark.createDataFrame(rows, SUBS)).collect()
    assert {(r.cohort_month, r.months_since_start): (r.accounts, r.starting_mrr, r.mrr, r.kept_mrr) for r in got} == want
    assert len(got) == len(want)
    for r in got:
        assert r.gross_retention_pct <= min(100, r.net_retention_pct)
        assert r.net_retention_pct == pytest.approx(float(100 * r.mrr / r.starting_mrr))


def test_survival_with_unfinished_lives(spark):
    accounts = [
        ("A", D("2024-01-31"), "Pro"),  # churns after 1 month
        ("B", D("2024-01-01"), "Pro"),  # still there after 4 months
        ("C", D("2024-03-15"), "Pro"),  # leaves the risk set after 1 month without churning
        ("D", D("2024-02-10"), "Pro"),  # churns after 2 months
        ("E", D("2024-02-10"), "Pro"),  # churned before it signed up: left out
        ("F", D("2024-06-01"), "Pro"),  # signs up later: left out
        ("G", D("2024-05-01"), "Basic"),  # its churn is not known yet
        ("H", None, "Basic"),
    ]
    churned = [("A", D("2024-03-01")), ("A", D("2024-02-29")), ("D", D("2024-04-10")), ("E", D("2024-02-01")), ("G", D("2024-05-30"))]
    churned[0] = ("A", D("2024-03-31"))
    churned[1] = ("A", D("2024-03-01"))
    got = retention.survival_by_plan(
        spark.createDataFrame(accounts, "account_id string, signup_date date, plan_tier string"),
        spark.createDataFrame(churned, "account_id string, churn_date date"),
        F.lit("2024-05-01").cast("date"),
    )
    rows = {(r.plan_tier, r.month): (r.at_risk, r.churned, round(r.survival_pct, 6)) for r in got.collect()}
    assert rows == {
        ("Pro", 0): (4, 0, 100.0),
        ("Pro", 1): (4, 1, 75.0),
        ("Pro", 2): (2, 1, 37.5),
        ("Pro", 3): (1, 0, 37.5),
        ("Pro", 4): (1, 0, 37.5),
        ("Basic", 0): (1, 0, 100.0),
    }


def test_active_accounts_in_sliding_windows(spark):
    draw = random.Random(6)
    rows = []
    for i in range(300):
        day = D("2024-01-01") + dt.timedelta(draw.choice([draw.randrange(40), draw.randrange(40), 120 + draw.randrange(20)]))
        rows.append((i, draw.choice("ABCDEFGHIJ"), f"{day} {draw.randrange(24):02}:59:59", "login"))
    rows += rows[:50] + [(999, "Z", None, "login")]
    events = spark.createDataFrame(rows, "event_id long, account_id string, ts string, event_type string")
    got = product.active_account_trend(events.selectExpr("account_id", "to_timestamp_ntz(ts) AS event_ts")).collect()
    active = defaultdict(set)
    for _, a, ts, _ in rows:
        if ts:
            active[D(ts[:10])].add(a)
    want = {}
    day = min(active)
    while day <= max(active):
        n = [len(set().union(*(active.get(day - dt.timedelta(k), set()) for k in range(w)))) for w in (1, 7, 30)]
        if n[2]:
            want[day] = (*n, 100 * n[0] / n[2])
        day += dt.timedelta(1)
    assert {r.day: tuple(r)[1:] for r in got} == want and len(got) == len(want)

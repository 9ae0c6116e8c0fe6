"""First product steps and signals before churn, against plain readings of their rules."""

import datetime as dt
import random
from collections import defaultdict
from statistics import mean, median

import pytest

from revlens.operators import churn, journey
from revlens.plans import jobs

from .fixtures import write_case

D = dt.date.fromisoformat
T = dt.datetime.fromisoformat


def slow_funnel(events):
    by_account = defaultdict(list)
    for account, at, kind in events:
        if account and at:
            by_account[account].append((at, kind))
    waits, months = defaultdict(list), set()
    for rows in by_account.values():
        start = previous = min((at for at, kind in rows if kind == "signup"), default=None)
        if start is None:
            continue
        month = start.date().replace(day=1)
        months.add(month)
        waits[month, 1].append(None)
        for step, kind in enumerate(journey.FIRST_STEPS[1:], 2):
            at = min((at for at, k in rows if k == kind and previous <= at <= start + dt.timedelta(14)), default=None)
            if at is None:
                break
            waits[month, step].append((at - previous).total_seconds() / 3600)
            previous = at
    return {
        (m, s): (len(w := waits[m, s]), 100 * len(w) / len(waits[m, 1]), median(w) if w and s > 1 else None) for m in months for s in range(1, 6)
    }


def test_funnel_follows_each_account(spark):
    draw = random.Random(4)
    kinds = [*journey.FIRST_STEPS, "api_call", None]
    events = [
        (f"A{draw.randrange(90)}", T("2024-01-20") + dt.timedelta(minutes=draw.randrange(60 * 24 * 30)), draw.choice(kinds)) for _ in range(2500)
    ]
    # One account has most events; others stop exactly at the limit or a second after it.
    events += [("A0", T("2024-01-01") + dt.timedelta(minutes=i), draw.choice(kinds)) for i in range(3000)]
    events += [("B1", T("2023-05-31"), "signup"), ("B1", T("2023-06-14"), "login"), ("B1", T("2023-06-14"), "project_created")]
    events += [("B2", T("2023-05-01"), "signup"), ("B2", T("2023-05-15 00:00:01"), "login"), ("B3", T("2023-05-01"), "login")]
    events += [(None, T("2023-01-01"), "signup"), ("B4", None, "signup")]
    events += events[::7]
    frame = spark.createDataFrame(events, "account_id string, event_ts timestamp_ntz, event_type string")
    rows = journey.onboarding_funnel(frame).collect()
    got = {(r.signup_month, r.step): (r.accounts, r.pct_of_signups, r.median_hours) for r in rows}
    want = slow_funnel(events)
    assert got.keys() == want.keys() and len(rows) == len(got)
    for key, (accounts, share, hours) in want.items():
        assert got[key] == (accounts, pytest.approx(share), pytest.approx(hours) if hours is not None else None)
    assert got[D("2023-05-01"), 3][0] == 1
    assert journey.onboarding_funnel(frame.limit(0)).count() == 0


def back(d, months):
    n = d.year * 12 + d.month - 1 - months
    day = d.day
    while True:
        try:
            return dt.date(n // 12, n % 12 + 1, day)
        except ValueError:
            day -= 1


def test_signals_compare_leavers_with_their_peers(spark):
    draw = random.Random(6)
    day = lambda: D("2023-01-01") + dt.timedelta(draw.randrange(700))
    accounts = [(f"A{i}", draw.choice(["Pro", "Basic"]), None if i % 20 == 0 else D(f"2023-0{draw.randrange(1, 4)}-1{i % 10}")) for i in range(80)]
    accounts.append(("alone", "Rare", D("2022-01-01")))
    churned = [(f"A{i}", draw.choice([D("2023-08-31"), D("2024-03-31"), day(), None])) for i in range(0, 60, 2)] + [("alone", D("2024-01-01"))]
    subs = [(f"S{i}", f"A{i % 80}") for i in range(160)]
    usage = [(f"S{draw.randrange(160)}", day(), draw.choice([None, 1, 5]), draw.choice([None, 0, 2])) for _ in range(6000)]
    usage += [(f"S{i}", None, 1000, 1000) for i in range(160)]
    tickets = [(f"A{draw.randrange(80)}", dt.datetime.combine(day(), dt.time(23, 59))) for _ in range(2000)]
    owner, facts = dict(subs), defaultdict(list)
    for s, d, n, e in usage:
        if d:
            facts[owner[s]].append((d, n or 0, e or 0, 0))
    for a, at in tickets:
        facts[a].append((at.date(), 0, 0, 1))
    last = defaultdict(list)
    for a, d in churned:
        last[a].append(d)
    leavers = []
    for a, plan, signup in accounts:
        d = min((x for x in last[a] if x), default=None) if a in last else None
        peers = [b for b, p, s in accounts if not last.get(b) and p == plan and s and signup and (s.year, s.month) == (signup.year, signup.month)]
        if d and signup and signup <= back(d, 6) and peers:
            leavers.append((a, d, peers))
    assert len(leavers) > 8
    total = lambda a, lo, hi, i: sum(f[i] for f in facts[a] if lo <= f[0] < hi)
    args = (
        spark.createDataFrame(accounts, "account_id string, plan_tier string, signup_date date"),
        spark.createDataFrame(subs, "subscription_id string, account_id string"),
        spark.createDataFrame(usage, "subscription_id string, usage_date date, usage_count int, error_count int"),
        spark.createDataFrame(tickets, "account_id string, submitted_at timestamp_ntz"),
        spark.createDataFrame(churned, "account_id string, churn_date date"),
    )
    rows = journey.signals_before_churn(*args).collect()
    assert sorted(r.months_before for r in rows) == [1, 2, 3, 4, 5, 6]
    for r in rows:
        k = r.months_before
        assert r.leavers == len(leavers)
        for i, name in enumerate(journey.SIGNALS, 1):
            assert r[name] == pytest.approx(mean(total(a, back(d, k), back(d, k - 1), i) for a, d, _ in leavers))
            assert r[f"peer_{name}"] == pytest.approx(mean(mean(total(p, back(d, k), back(d, k - 1), i) for p in ps) for _, d, ps in leavers))
    nobody = journey.signals_before_churn(*args[:4], args[4].limit(0)).collect()
    assert [(r.leavers, r.usage, r.peer_tickets) for r in nobody] == [(0, None, None)] * 6


def test_feedback_phrases_and_their_reasons(spark):
    # Feedback made up for the test.
    rows = [
        ("pricing", "Too EXPENSIVE, too expensive!"),
        ("pricing", "too\nexpensive"),
        ("support", "Too expensive - café 2go"),
        ("support", "slow"),
        ("support", ""),
        ("support", None),
    ]
    found = churn.churn_feedback_phrases(spark.createDataFrame(rows, "reason_code string, feedback_text string")).collect()
    got = {(r.phrase, r.reason_code): (r.events, r.share_pct, r.lift) for r in found}
    overall = 100 * 3 / 5
    assert got == {
        ("too expensive", "pricing"): (2, 100.0, pytest.approx(100 / overall)),
        ("expensive too", "pricing"): (1, 50.0, pytest.approx(2.5)),
        ("too expensive", "support"): (1, pytest.approx(100 / 3), pytest.approx(100 / 3 / overall)),
        ("expensive café", "support"): (1, pytest.approx(100 / 3), pytest.approx(5 / 3)),
        ("café 2go", "support"): (1, pytest.approx(100 / 3), pytest.approx(5 / 3)),
    }


def test_values_that_cleaning_empties(spark, scratch_dir):
    case = {
        "accounts": [{"account_id": "A1", "seats": " many ", "signup_date": "2024-02-30"}, {"account_id": "A1", "seats": "lost"}],
        "subscriptions": [
            {"subscription_id": "S1", "account_id": "A1", "mrr_amount": "$5", "start_date": "2024-02-01", "end_date": "2024-01-01"},
            {"subscription_id": "S2", "account_id": "A1", "mrr_amount": "$5", "seats": "nan"},
            {"subscription_id": "S3", "account_id": "A9", "mrr_amount": "$5"},
        ],
        "feature_usage": [{"usage_id": "U1", "subscription_id": "S1", "usage_count": "-3", "error_count": "-3"}],
        "support_tickets": [{"ticket_id": "T1", "account_id": "A1", "satisfaction_score": "9"}],
        "churn_events": [],
    }
    folder = write_case(spark, f"{scratch_dir}/raw", case, events=[])
    assert {tuple(r) for r in jobs.emptied_values(spark, folder).collect()} == {
        ("accounts", "seats", "many", 1, 2),
        ("accounts", "signup_date", "2024-02-30", 1, 2),
        ("subscriptions", "mrr_amount", "$5", 2, 2),
        ("subscriptions", "end_date", "2024-01-01", 1, 2),
        ("feature_usage", "usage_count", "-3", 1, 2),
        ("support_tickets", "satisfaction_score", "9", 1, 2),
    }

import random
from collections import defaultdict

import pytest

from revlens.llm import mixing
from revlens.llm.mixing import mix

SCHEMA = "doc_id long, text string, source string, size string"


def targets(sizes, weights, most):
    """Share all words by weight again and again until no source is above its bound."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed = {}
    while True:
        left = sum(sizes.values()) - sum(fixed.values())
        free = [s for s in order if s not in fixed]
        share = {s: left * weight[s] / sum(weight[t] for t in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return share | fixed
        fixed |= {s: most * sizes[s] for s in over}


def corpus(seed=1):
    draw = random.Random(seed)
    rows = []
    for source, docs in (("b", 400), ("a", 60), (None, 90), ("é", 30), ("z", 3), ("A", 5000), ("none", 4)):
        for _ in range(docs):
            words = 0 if source == "none" else draw.choice([1, 5, 20, 60, 300])
            rows.append((len(rows), "w x " * words, source, "x"))
    return rows + [(len(rows), None, "a", "x"), (None, "one two", "a", "x"), (None, "one two", "a", "x")]


def test_sources_reach_their_targets(spark):
    rows = corpus()
    table = spark.createDataFrame(rows, SCHEMA)
    got = mix(table, weights=(5, 2, 1)).collect()
    assert len(got) == len(rows)
    source_of = {i: s for i, _, s, _ in rows}
    sizes, taken, target, small = defaultdict(int), defaultdict(int), {}, {}
    for r in got:
        source = source_of[r.doc_id] if r.doc_id is not None else "a"
        sizes[source] += r.size
        taken[source] += r.taken
        target[source] = r.target
        assert r.taken == r.size * r.copies and r.copies <= 3
    want = targets(sizes, (5, 2, 1), 3)
    assert target == pytest.approx(want)
    for source in sizes:
        assert abs(taken[source] - want[source]) <= max(10, 0.01 * want[source]), source
    again = mix(table.repartition(7), weights=(5, 2, 1)).collect()
    key = lambda r: (r.doc_id is None, r.doc_id, r.taken)
    assert sorted(got, key=key) == sorted(again, key=key)


def test_preferred_documents_are_taken_more_often(spark):
    rows = [(i, "a b c", "s" if i % 2 else "t", float(1 + 3 * (i % 4 < 2))) for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, liked double")
    got = mix(table, weights=(1, 3), preference="liked").collect()
    copies = defaultdict(list)
    for r in got:
        copies[rows[r.doc_id][2], rows[r.doc_id][3]].append(r.copies)
    mean = {k: sum(v) / len(v) for k, v in copies.items()}
    # Source s gives half its words: four times as many of the documents liked four times as much.
    assert mean["s", 4.0] == pytest.approx(0.8, abs=0.04) and mean["s", 1.0] == pytest.approx(0.2, abs=0.04)


def test_large_and_small_documents_alone(spark, monkeypatch):
    rows = [(i, "w " * (i % 7 + 1), "xyz"[i % 3], "") for i in range(3000)]
    table = spark.createDataFrame(rows, SCHEMA)
    for large in (0.0, 1e-3):
        monkeypatch.setattr(mixing, "LARGE", large)
        totals = defaultdict(int)
        for r in mix(table, weights=(3, 2, 1)).collect():
            totals["xyz"[r.doc_id % 3], r.target] += r.taken
        assert all(abs(t - goal) <= 4 for (_, goal), t in totals.items())


def test_empty_table_and_empty_texts(spark):
    assert mix(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = mix(spark.createDataFrame([(1, None, "a", ""), (2, " \n", None, "")], SCHEMA)).collect()
    assert {(r.doc_id, r.size, r.target, r.taken) for r in rows} == {(1, 0, 0.0, 0), (2, 0, 0.0, 0)}

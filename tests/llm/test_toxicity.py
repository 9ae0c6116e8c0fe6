"""Segments against their definition, odd texts, and accuracy on texts the model hasn't seen."""

import random

import numpy as np
import pytest

from revlens.llm.toxicity import log_odds, maximal_segments, score, train

CLEAN = "river level report gauge weather station morning train garden window letter music".split()
TOXIC = "grubwort snarkle vexfool".split()  # made-up insults


def by_definition(scores):
    """Take the run with the highest sum (the first, shortest one), then go on to both sides of it."""
    best = None
    for i in range(len(scores)):
        for j in range(i, len(scores)):
            total = sum(scores[i : j + 1])
            if total > 0 and (best is None or (total, -(j - i)) > (best[2], -(best[1] - best[0]))):
                best = (i, j, total)
    if best is None:
        return []
    i, j, _ = best
    after = [(a + j + 1, b + j + 1, t) for a, b, t in by_definition(scores[j + 1 :])]
    return by_definition(scores[:i]) + [best] + after


def test_segments_match_their_definition():
    draw = np.random.default_rng(4)
    for _ in range(300):
        scores = np.round(draw.normal(-0.2, 1, draw.integers(0, 14)), 6)
        got, want = maximal_segments(scores), by_definition(scores.tolist())
        assert [g[:2] for g in got] == [w[:2] for w in want]
        assert [g[2] for g in got] == pytest.approx([w[2] for w in want])


def test_unproven_differences_have_no_odds():
    odds = log_odds(np.array([40.0, 50.0, 10.0]), np.array([0.0, 50.0, 50.0]), prior=0.01, z=1.64)
    assert odds[0] > 1 and odds[1] == 0 and odds[2] < 0


def made_up(n, seed):
    draw = random.Random(seed)
    for i in range(n):
        words = draw.choices(CLEAN, k=draw.randrange(5, 400))
        if i % 3 == 0:
            at = draw.randrange(len(words))
            words[at:at] = draw.choices(TOXIC, k=6)
        yield seed * 10_000 + i, " ".join(words), int(i % 3 == 0)


def test_toxic_passages_are_found_in_unseen_texts(spark):
    rows = list(made_up(400, 1))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = train(docs, labels)
    fresh = list(made_up(200, 2))
    odd = [(1, None), (2, ""), (3, "river " * 50_000), (4, fresh[0][1]), (4, fresh[0][1]), (None, fresh[0][1].upper())]
    table = spark.createDataFrame([(i, t, "x") for i, t in [r[:2] for r in fresh] + odd], "doc_id long, text string, score string")
    got = score(table, model).collect()
    assert len(got) == len(fresh) + len(odd)
    by_id = {r.doc_id: r for r in got}
    assert sum((by_id[i].score >= 0.7) == bool(t) for i, _, t in fresh) >= 196
    i, text, _ = fresh[0]
    (found,) = by_id[i].toxic_passages
    assert set(text.split()[found.first_word : found.last_word + 1]) <= set(TOXIC)
    assert by_id[1].score < 0.5 and by_id[2].score < 0.5 and by_id[3].score < 0.5
    assert len({r.score for r in got if r.doc_id in (4, None, i)}) == 1


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score for r in score(docs, model).collect()} == {0.5}
    assert score(docs.limit(0), model).count() == 0

import math
import random
from collections import Counter

import numpy as np
import pytest

from revlens.llm import language_model
from revlens.llm.language_model import Shard, build_block, level, score, train


def test_filter_gives_levels_back():
    draw = np.random.default_rng(1)
    keys = draw.integers(0, 2**63, 20_000).astype(np.uint64)
    counts = draw.geometric(0.3, len(keys))
    data = build_block(np.concatenate([keys, keys[:500]]), np.concatenate([counts, np.full(500, 9)]))
    counts[:500] += 9
    shard = Shard(1, 0, data, np.array([0, len(data)]))
    found = shard.levels(keys)
    assert (found >= level(counts)).all()
    assert (found == level(counts)).mean() > 0.98
    assert (shard.levels(draw.integers(0, 2**63, 20_000).astype(np.uint64)) > 0).mean() < 0.01


def words(text):
    return [w.decode() for w in (text or "").encode().lower().split()] + [None]


@pytest.mark.parametrize("small", [False, True])
def test_counts_are_exact_and_the_model_learns_from_pairs(spark, monkeypatch, small):
    if small:  # several shards, and words whose counts are joined instead of sent
        monkeypatch.setattr(language_model, "SHARD_BYTES", 3000)
        monkeypatch.setattr(language_model, "BLOCK", 2000)
        monkeypatch.setattr(language_model, "FREQUENT", 40)
    draw = random.Random(2)
    vocabulary = [f"w{int(draw.paretovariate(0.7))}" for _ in range(3000)] + ["É", "é", "The"]
    song = " ".join(draw.sample([f"song{i}" for i in range(60)], 60))
    texts = [" ".join(draw.choices(vocabulary, k=draw.randrange(120))) for _ in range(150)]
    texts += [f"{a}\n{song}" for a in texts[:8]]
    held = [None, "", " ", "The the É", song, song.upper(), " ".join(sorted(song.split())), "new words only"] * 2
    schema = "doc_id long, text string"
    model = train(spark.createDataFrame(list(enumerate(texts)), schema))
    assert not small or len(model.shards) > 1
    got = sorted(score(spark.createDataFrame(list(enumerate(held)), schema), model).collect(), key=lambda r: r.doc_id)
    counts = Counter(w for t in texts for w in words(t))
    n, v = sum(counts.values()), len(counts)
    for r, text in zip(got, held, strict=True):
        assert (r.n_tokens, r.n_known) == (len(words(text)), sum(counts[w] > 0 for w in words(text)))
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words(text)))
        assert r.score <= 0
    assert got[4].score > got[4].base_score + 20
    assert got[4].score > got[6].score + 20


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a")], "doc_id long, text string")
    assert [r.n_known for r in score(docs, train(docs.limit(0))).collect()] == [0, 0, 0]
    assert score(docs.limit(0), train(docs)).count() == 0
    assert sorted(r.n_known for r in score(docs, train(docs)).collect()) == [2, 3, 3]

import random

import pytest

from revlens.llm import substring_dedup
from revlens.llm.substring_dedup import drop_repeated_passages


def slow(rows, n):
    first, out = {}, {}
    for i, text in sorted(rows):
        found = (text or "").encode().split()
        for at in range(len(found) - n + 1):
            first.setdefault(tuple(found[at : at + n]), (i, at))
    for i, text in rows:
        found, gone = (text or "").encode().split(), set()
        for at in range(len(found) - n + 1):
            if first[tuple(found[at : at + n])] != (i, at):
                gone.update(range(at, at + n))
        out[i] = (b" ".join(w for k, w in enumerate(found) if k not in gone).decode(), len(found), len(gone))
    return out


@pytest.mark.parametrize("n", [5, 20])
def test_passages_match_a_plain_search(spark, monkeypatch, n):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 5000)
    draw = random.Random(n)
    make = lambda k: [draw.choice("a b c d E é the of".split()) + str(draw.randrange(4)) for _ in range(k)]
    shared = [make(draw.randrange(n - 2, 60)) for _ in range(8)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "x " * 3000), (4, "x " * 50), (5, " ".join(shared[0]))]
    for i in range(6, 120):
        parts = [draw.choice([make(draw.randrange(30)), draw.choice(shared)]) for _ in range(draw.randrange(5))]
        rows.append((i, draw.choice([" ", "\n", "\t "]).join(w for p in parts for w in p)))
    draw.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_words int")
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in drop_repeated_passages(docs, n).collect()}
    assert got == slow(rows, n)


def test_empty_table_equal_rows_and_missing_ids(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(2, text), (2, text), (None, text), (3, text)], "doc_id long, text string")
    assert drop_repeated_passages(docs.limit(0)).count() == 0
    got = sorted((r.doc_id or 0, r.n_removed) for r in drop_repeated_passages(docs).collect())
    assert got == [(0, 0), (2, 0), (2, 0), (3, 30)]


def test_windows_that_share_a_triple_are_dealt_again(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 4000)
    draw = random.Random(9)
    # Every window has the same few words between others, so most windows choose one bucket.
    rows = [(i, " ".join(f"a b c w{draw.randrange(10**6)}" for _ in range(60))) for i in range(60)]
    rows += [(100 + i, rows[i][1]) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    large = substring_dedup.large_buckets(docs, 5, 3)
    runs = docs.mapInArrow(substring_dedup._deal(5, 3, large), substring_dedup._RUNS)
    held = [r.n for r in runs.groupBy("bucket").agg({"hashes": "count"}).withColumnRenamed("count(hashes)", "n").collect()]
    sizes = [r[1] for r in runs.selectExpr("bucket", "length(hashes) / 8 AS n").groupBy("bucket").sum("n").collect()]
    assert large and len(held) > 3 and max(sizes) <= 2 * 4000 // 2
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in drop_repeated_passages(docs, 5).collect()}
    assert got == slow(rows, 5)

import random

import numpy as np
import xxhash

from revlens.llm.components import group_roots
from revlens.llm.simhash import _links_at_anchors, anchors, near_duplicates


def slow_fingerprint(text, n):
    words = [w.lower() for w in (text or "").encode().split()]
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_groups(rows, n, bits):
    prints = {i: slow_fingerprint(t, n) for i, t in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= bits and group[j] < group[i]:
                    group[i], changed = group[j], True
    return {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_fingerprints_within_reach_share_an_anchor():
    draw = random.Random(5)
    for _ in range(300):
        a = draw.getrandbits(63)
        b = a
        for bit in draw.sample(range(63), 4):
            b ^= 1 << bit
        assert np.intersect1d(*anchors(np.array([a, b]), 4)).size


def test_dense_anchors_join_the_same_groups():
    draw = np.random.default_rng(4)
    value = draw.integers(0, 2**40, 12)[draw.integers(0, 12, 400)] ^ (1 << draw.integers(0, 40, 400))
    anchor = np.sort(draw.integers(0, 6, 400))
    groups = []
    for dense in (0, 1000):
        a, b = _links_at_anchors(anchor, value, 4, dense)
        names = {v: i for i, v in enumerate(np.unique(value).tolist())}
        ends = (np.array([names[v] for v in x.tolist()]) for x in (a, b))
        groups.append(group_roots(len(names), *ends).tolist())
    assert groups[0] == groups[1]


def test_groups_match_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "one"), (4, "One"), (5, "É é"), (6, "word " * 4000)]
    for i in range(10, 90):
        base = [f"w{draw.randrange(200)}" for _ in range(draw.randrange(3, 400))]
        rows.append((i, " ".join(base)))
        for copy in range(draw.randrange(3)):
            changed = list(base)
            changed[draw.randrange(len(base))] = "changed"
            rows.append((i + 100 * (copy + 1), "\n".join(changed).upper()))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == slow_groups(rows, 4, 4)


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e"), (7, "a b c d e"), (None, "else")], "doc_id long, text string")
    assert sorted(near_duplicates(docs).toPandas()["component_id"].fillna(-1)) == [-1, 7, 7]

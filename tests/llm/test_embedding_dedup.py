import numpy as np

from revlens.llm import embedding_dedup
from revlens.llm.embedding_dedup import near_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def slow(rows, cosine):
    usable = {}
    for i, v, label, _ in rows:
        if label is not None and v and None not in v and np.isfinite(v).all() and any(v):
            v = np.array(v, np.float32).astype(float)
            usable[i] = (v / np.linalg.norm(v), label)
    near = {i: {j for j in usable if i != j and usable[i][1] == usable[j][1] and usable[i][0] @ usable[j][0] >= cosine} for i in usable}
    group = {i: i for i, *_ in rows}
    changed = True
    while changed:
        changed = False
        for i in near:
            for j in near[i]:
                if group[j] < group[i]:
                    group[i], changed = group[j], True
    return {i: (len(near.get(i, ())), group[i], group[i] == i) for i, *_ in rows}


def test_links_match_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "RUN", 50)
    draw = np.random.default_rng(8)
    vectors = draw.standard_normal((150, 32))
    copies = vectors[draw.integers(0, 60, 150)]
    copies = copies + draw.standard_normal(copies.shape) * draw.uniform(0, 0.3, (150, 1))
    exact = np.concatenate([vectors[:20], vectors[:5] * 3])
    rows = [(i, v.tolist(), i % 2, "x") for i, v in enumerate(np.concatenate([vectors, copies, exact]))]
    n = len(rows)
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] * 32]
    rows += [(n + i, v, 1, "x") for i, v in enumerate(odd)] + [(n + 9, rows[0][1], None, "x")]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == slow(rows, 0.98)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0

import numpy as np
import pytest

from revlens.llm.whitening import triangular_factor, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, n string"


def found(spark, vectors, **kw):
    rows = [(i, v, 1, "x") for i, v in enumerate(vectors)]
    return whiten(spark.createDataFrame(rows, SCHEMA), **kw).orderBy("vec_id", "component").collect()


def test_components_match_an_eigenvalue_decomposition(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.standard_normal((300, 12)) @ draw.standard_normal((12, 12)) + 5).astype(np.float32)
    rows = vectors.tolist() + vectors[:40].tolist() * 3  # copies count once, but all are returned
    odd = [None, [], [1.0] * 11, [None] + [1.0] * 11, [float("nan")] * 12, [float("-inf")] * 12]
    got = found(spark, rows + odd)
    x = np.floor(vectors.astype(float) * 256).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == len(rows) * 4 and {r.n for r in got} == {n}
    for k in range(4):
        mine = np.array([r.whitened for r in got[k::4]])
        want = (np.array(x.tolist() + x[:40].tolist() * 3) - sums / n) @ axes[:, k] / np.sqrt(values[k])
        assert min(np.abs(mine - want).max(), np.abs(mine + want).max()) < 1e-9
        assert got[k].explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert got[k].component == k + 1
    assert [r.deviation for r in got[::4]][:300] == [int(((n * v - sums) ** 2).sum()) for v in x]
    assert got[0].identity_error < 1e-10


def test_dependent_and_constant_dimensions_have_no_component(spark):
    draw = np.random.default_rng(4)
    plane = draw.standard_normal((80, 2))
    got = found(spark, np.column_stack([plane, plane[:, :1], np.full(80, 7.0), np.zeros(80)]).tolist())
    assert {r.component for r in got} == {1, 2} and got[0].identity_error < 1e-9
    assert found(spark, [[1.0, 2.0]] * 5) == [] and found(spark, []) == []


def test_values_beyond_64_bits_do_not_fail(spark):
    got = found(spark, [[1e30, 1.0], [-1e30, 2.0], [0.0, 3.0]])
    assert {r.deviation for r in got} == {None} or all(r.deviation is None for r in got if r.vec_id < 2)


def test_nearly_dependent_columns_keep_their_digits():
    """The factor's small singular values survive, which those of the Gram matrix itself would not."""
    draw = np.random.default_rng(5)
    left, _ = np.linalg.qr(draw.standard_normal((500, 6)))
    right, _ = np.linalg.qr(draw.standard_normal((6, 6)))
    spread = 10.0 ** -np.arange(0, 12, 2)
    a = left * spread @ right.T

    def gram_of(r):
        q = np.linalg.solve(r.T, a.T).T
        return q.T @ q

    got = np.linalg.svd(triangular_factor(gram_of, 500, 6), compute_uv=False)
    assert got == pytest.approx(spread, rel=1e-4)

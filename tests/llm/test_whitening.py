import numpy as np
import pytest

from fitspark.llm.whitening import principal_components, whiten


def symmetric(rng):
    yield np.eye(20)
    yield np.diag([3.0, 3, 3, 1, 1, 0, 0, 0])
    yield np.kron(np.eye(9), [[2.0, 1], [1, 2]])
    yield np.ones((5, 5))
    yield np.diag(np.r_[1e9, np.ones(30)])
    for size in (1, 2, 3, 17, 64):
        a = rng.standard_normal((size, 3 * size))
        yield a @ a.T
        yield a[:, :1] @ a[:, :1].T


def test_components_solve_the_eigenvalue_problem():
    for matrix in symmetric(np.random.default_rng(0)):
        values, vectors = principal_components(matrix, 16)
        scale = np.abs(matrix).max()
        want = np.linalg.eigvalsh(matrix)[::-1][:16]
        assert np.allclose(values, want[: len(values)], atol=1e-12 * scale, rtol=0)
        assert (want[len(values) :] < 1e-10 * scale).all()
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * scale
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(1)
    # Whole numbers far from zero, with repeated vectors, which count once.
    points = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) * 20).astype(int) + 10**9
    rows = [(i, p.tolist()) for i, p in enumerate([*points, *points[:50], *[points[0]] * 200])]
    odd = [(-1, None), (-2, []), (-3, [1, None, 2, 3, 4, 5])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>").repartition(5)
    got = whiten(table, components=4).collect()
    assert sorted(r.id for r in got) == list(range(550))
    distinct = np.unique(points, axis=0)
    assert {r.n for r in got} == {len(distinct)}
    assert got[0].sums == distinct.sum(0).tolist()
    placed = {tuple(r.vector): r.whitened for r in got}
    w = np.array([placed[tuple(p)] for p in distinct.tolist()])
    error = np.abs(w.T @ w / len(w) - np.eye(4)).max()
    assert error < 1e-9 and got[0].identity_error < 1e-9
    values = np.linalg.eigvalsh(np.cov(distinct.T, bias=True))[::-1]
    assert got[0].explained == pytest.approx(values[:4] / values.sum())


def test_every_length_is_a_space_of_its_own(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (1, [0.0, 0.0])]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.id, [abs(x) for x in r.whitened], r.n) for r in got) == [(1, [1.0], 2), (1, [1.0], 2), (2, [1.0], 2), (3, [], 1)]


def test_an_empty_table_gives_no_rows(spark):
    assert whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0

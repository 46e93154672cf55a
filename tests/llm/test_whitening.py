import math

import numpy as np
import pytest

from trackjoin.llm import jobs, whitening


def table(spark, vectors):
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, vector array<double>, component string")


def directly(vectors, components, steps=64):
    x = np.floor(steps * np.array(vectors, float)).astype(np.int64)
    once = np.unique(x, axis=0)
    n, sums = len(once), once.sum(0)
    away = once - sums / n
    e, q = np.linalg.eigh(away.T @ away / n)
    e, q = e[::-1], q[:, ::-1]
    return n, ((n * x - sums) ** 2).sum(1), (x - sums / n) @ q[:, :components] / np.sqrt(e[:components]), e / e.sum()


def check(rows, vectors, components):
    n, deviation, values, explained = directly(vectors, components)
    got = {(r["vec_id"], r["component"]): r for r in rows}
    assert len(got) == len(rows) == len(vectors) * components
    for c in range(components):
        column = np.array([got[i, c + 1]["whitened"] for i in range(len(vectors))])
        assert min(abs(column - values[:, c]).max(), abs(column + values[:, c]).max()) < 1e-8
        assert math.isclose(got[0, c + 1]["explained"], explained[c], rel_tol=1e-9)
    assert all(got[i, 1]["deviation"] == d for i, d in enumerate(deviation))
    assert {r["n"] for r in rows} == {n} and max(r["identity_error"] for r in rows) < 1e-12


def test_equals_a_direct_computation(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 9)) @ rng.normal(size=(9, 9)) + 900).tolist()
    vectors += [vectors[0]] * 150
    check(whitening.whiten(table(spark, vectors).repartition(7), 5).collect(), vectors, 5)


def test_job(spark, sf0001):
    vectors = [r[0] for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").orderBy("vec_id").select("embedding").collect()]
    rows = jobs.whiten_vectors(spark, sf0001).collect()
    first = min(r["vec_id"] for r in rows)
    assert len(rows) == 16 * len(vectors) and first >= 0
    n, _, _, explained = directly(vectors, 16)
    assert {r["n"] for r in rows} == {n}
    assert np.allclose(sorted({r["explained"] for r in rows}, reverse=True), explained[:16], rtol=1e-9)
    values = np.array([r["whitened"] for r in sorted(rows, key=lambda r: (r["vec_id"], r["component"]))]).reshape(-1, 16)
    assert abs(values.T @ values / len(values) - np.eye(16)).max() < 1e-6


def test_odd_vectors(spark):
    good = [[1.0, 2.0], [3.0, 5.0], [4.0, -1.0], [4.0, -1.0]]
    odd = [None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0], [1.0, 2.0, 3.0]]
    rows = whitening.whiten(table(spark, good + odd), 16).collect()
    check(rows, good, 2)
    assert whitening.whiten(table(spark, odd[:5])).collect() == []
    same = whitening.whiten(table(spark, [[1.0, 2.0]] * 3)).collect()
    assert [(r["whitened"], r["deviation"], r["explained"]) for r in same] == [(None, 0, 0.0)] * 6


def test_huge_entries(spark):
    rows = whitening.whiten(table(spark, [[1e300, 1.0], [-1e300, 2.0], [5.0, 3.0]]), 2).collect()
    assert len(rows) == 6 and all(math.isfinite(r["whitened"]) for r in rows if r["component"] == 1)
    assert {r["vec_id"]: r["deviation"] for r in rows}[0] is None


@pytest.mark.parametrize("values", [[5.0] * 6, [3, 3, 3, 1, 1, 0], [1 + 1e-9, 1, 1 - 1e-9, 0.5, 1e-6, 1e-9], [1 + 1e-13, 1, 1, 1, 2, 2]])
def test_nearly_equal_eigenvalues(values):
    rng = np.random.default_rng(1)
    q = np.linalg.qr(rng.normal(size=(6, 6)))[0].astype(np.longdouble)
    for _ in range(3):
        q = q + q @ (np.eye(6) - q.T @ q) / 2
    matrix = q @ np.diag(np.array(values, np.longdouble)) @ q.T
    matrix = (matrix + matrix.T) / 2
    e, x = whitening.eigenvectors(matrix)
    assert np.abs(e - np.sort(np.array(values, np.longdouble))[::-1]).max() < 1e-17 * max(values) * 10
    assert np.abs(x.T @ x - np.eye(6)).max() < 1e-17
    assert np.abs(matrix @ x - x * e).max() < 1e-16 * max(values)

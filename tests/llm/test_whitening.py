"""Whitening against a dense eigenvalue solver and exact whole numbers."""

import numpy as np
import pytest

from landfall.llm import whitening

R = np.random.default_rng(5)
TURN = np.linalg.qr(R.normal(size=(40, 40)))[0]


@pytest.mark.parametrize("values", [
    np.arange(40.0), 10.0 ** -np.arange(0, 10, 0.25), np.repeat([5.0, 3.0, 1.0, 0.0], 10), np.ones(40),
    np.eye(40)[0], np.zeros(40)], ids=["even", "steep", "equal", "sphere", "line", "point"])
def test_components_equal_those_of_a_dense_solver(values):
    matrix = TURN * values @ TURN.T
    matrix = (matrix + matrix.T) / 2
    expected = np.sort(values[values > 1e-11 * values.sum()])[::-1][:32]
    found, axes = whitening.leading_components(matrix, 32)
    assert np.allclose(found, expected, rtol=1e-4, atol=1e-13)
    assert np.abs(matrix @ axes - axes * found).max(initial=0) < 1e-12
    assert np.abs(axes.T @ axes - np.eye(len(found))).max(initial=0) < 1e-12


def test_inertia_counts_eigenvalues():
    matrix = R.normal(size=(30, 30))
    matrix += matrix.T
    values = np.linalg.eigvalsh(matrix)
    for below, place in enumerate((values[1:] + values[:-1]) / 2, 1):
        assert whitening.count_below(matrix, place) == below
    assert whitening.count_below(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


def test_whitened_embeddings(spark, tmp_path):
    vectors = (R.normal(size=(300, 5)) @ R.normal(size=(5, 5))).tolist()
    odd = [None, [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5, []]
    rows = [(i, v, "x") for i, v in enumerate(vectors + [vectors[0]] * 50 + odd)]
    schema = "vec_id long, embedding array<float>, n string"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas().sort_values(["vec_id", "component"])

    x = np.floor(64 * np.array([v for _, v, _ in rows[:350]], np.float32).astype(float)).astype(int) + 1_000_000
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    white = found.whitened.to_numpy().reshape(350, 5)
    assert found.component.tolist() == [1, 2, 3, 4, 5] * 350 and set(found.n) == {350}
    assert np.abs(np.cov(white.T, bias=True) - np.eye(5)).max() < 1e-9 and found.identity_error.max() < 1e-9
    assert np.allclose(found.explained[:5], values / values.sum())
    assert found.deviation.tolist()[::5] == ((350 * x - x.sum(0)) ** 2).sum(1).tolist()
    # All five components together keep distances as the inverse covariance weighs them.
    centred = x - x.mean(0)
    assert np.allclose((white ** 2).sum(1), (centred @ np.linalg.inv(np.cov(x.T, bias=True)) * centred).sum(1))


def test_vectors_that_do_not_vary(spark):
    schema = "vec_id long, vector array<long>"
    assert whitening.whiten_vectors(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten_vectors(spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], schema)).count() == 0
    apart = whitening.whiten_vectors(spark.createDataFrame([(1, [3, 4]), (2, [3, 6]), (3, [1]), (4, [3])], schema)).collect()
    assert sorted((r.vec_id, r.component, abs(r.whitened), r.deviation) for r in apart) == [
        (1, 1, 1.0, 4), (2, 1, 1.0, 4), (3, 1, 1.0, 4), (4, 1, 1.0, 4)]


def test_deviations_beyond_a_long_are_null():
    assert whitening._squares(np.array([[10 ** 12, 0]]), np.array([10 ** 12, 0]), 10 ** 4).to_pylist() == [None]
    assert whitening._squares(np.array([[3, 1]]), np.array([10 ** 9, 4]), 1).to_pylist() == [(10 ** 9 - 3) ** 2 + 9]

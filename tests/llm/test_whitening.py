import numpy as np
import pytest

from ledgerspark.llm.whitening import learn_whitening, whiten, whole_numbers


def table(spark, vectors):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").repartition(3)


def test_equals_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(500, 9)) @ rng.normal(size=(9, 9)) * 5).tolist()
    odd = [None, [], [None] + [1.0] * 8, [float("nan")] * 9, [float("inf")] + [0.0] * 8]
    found = whole_numbers(table(spark, vectors + odd))
    model = learn_whitening(found, 4)
    x = np.floor(np.array(vectors) * 64).astype(int) + 1_000_000
    variance, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    variance, axes = variance[::-1], axes[:, ::-1]
    want = (x - x.mean(0)) @ axes[:, :4] / np.sqrt(variance[:4])
    rows = whiten(found, model).orderBy("vec_id").collect()
    got = np.array([r.whitened for r in rows])
    got *= np.sign((got * want).sum(0))
    assert [r.vec_id for r in rows] == list(range(500))
    assert [r.deviation for r in rows] == ((500 * x - x.sum(0)) ** 2).sum(1).tolist()
    assert np.abs(got - want).max() < 1e-9 and np.allclose(model.explained, variance[:4] / variance.sum())
    assert model.identity_error < 1e-9


def test_directions_without_variance_give_no_component(spark):
    rng = np.random.default_rng(3)
    flat = rng.integers(-50, 50, (300, 2)) @ np.array([[1, 0, 2, 5], [0, 1, 1, 5]])
    found = whole_numbers(table(spark, flat.astype(float).tolist()))
    model = learn_whitening(found, 4)
    assert len(model.explained) == 2 and model.identity_error < 1e-6
    assert [r.whitened for r in whiten(found, model).limit(1).collect()][0] != [0, 0]
    same = whole_numbers(table(spark, [[1.0, 2.0]] * 5))
    assert [(r.deviation, r.whitened) for r in whiten(same, learn_whitening(same, 2)).collect()] == [(0, [])] * 5


def test_empty_tables_and_mixed_lengths(spark):
    assert learn_whitening(whole_numbers(table(spark, [None])), 2) is None
    with pytest.raises(ValueError, match="length"):
        learn_whitening(whole_numbers(table(spark, [[1.0], [1.0, 2.0]])), 2)

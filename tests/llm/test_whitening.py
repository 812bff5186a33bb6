import numpy as np
import pytest

from reelstats.llm.eigen import refined_eigenvectors
from reelstats.llm.queries import whitened_components
from reelstats.llm.whitening import fit_whitening, fixed_point, whiten


def spread(values, seed=0):
    """A symmetric matrix with the given eigenvalues."""
    turned = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))[0]
    return turned * values @ turned.T


@pytest.mark.parametrize(
    "values",
    [np.arange(1.0, 41), np.array([5, 5 + 1e-7, 5 + 2e-7, 5 - 1e-6, 3, 3 + 1e-9, 1, 1e-8, 0]), np.repeat([4.0, 2.0, 0.0], 5), 10.0 ** -np.arange(12), np.zeros(3), np.ones(1)],
)
def test_refined_eigenvectors_are_exact_to_double_precision(values):
    matrix = spread(values)
    matrix = (matrix + matrix.T) / 2
    found, vectors = refined_eigenvectors(matrix)
    scale = max(values.max(), 1e-300)
    assert np.abs(found - np.sort(values)[::-1]).max() <= 4e-15 * len(values) * scale
    assert np.abs(matrix @ vectors - vectors * found).max() <= 4e-15 * len(values) * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() <= 1e-14


def made_up_vectors(n, size, offset=1_000_000):
    draw = np.random.default_rng(3)
    return np.floor(draw.normal(size=(n, size)) @ draw.normal(size=(size, size)) * 20).astype(np.int64) + offset


def test_components_match_a_plain_solution(spark):
    rows = made_up_vectors(400, 12)
    repeated = np.concatenate([rows, rows[:1].repeat(300, axis=0)])
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(repeated.tolist())], "vec_id long, embedding array<long>")
    model = fit_whitening(frame.repartition(5), components=8)
    distinct = np.unique(rows, axis=0)
    centred = distinct - distinct.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(distinct))
    assert (model.n, model.sums.tolist()) == (len(distinct), distinct.sum(axis=0).tolist())
    assert np.allclose(model.variances, variances[::-1][:8], rtol=1e-12)
    assert np.allclose(np.abs((model.directions * directions[:, ::-1][:, :8]).sum(axis=0)), 1, atol=1e-13)
    assert model.identity_error < 1e-12
    found = {r.id: r for r in whiten(frame, model).collect()}
    assert len(found) == len(repeated)
    for i, vector in enumerate(repeated.tolist()):
        assert found[i].deviation == sum((model.n * x - s) ** 2 for x, s in zip(vector, model.sums.tolist(), strict=True))
        expected = (np.array(vector) - distinct.mean(axis=0)) @ model.directions / np.sqrt(model.variances)
        assert np.allclose(found[i].whitened, expected, atol=1e-7)


def test_odd_rows_have_defined_results(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0, 1.0]), (None, [0.0, 0.5]), (3, None), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("-inf"), 1.0]), (7, [1.0]), (8, [])]
    schema = "vec_id long, embedding array<float>, id string, whitened int"
    frame = spark.createDataFrame([(*row, "x", 0) for row in rows], schema).withColumn("embedding", fixed_point("embedding", 64))
    found = whitened_components(frame).collect()
    assert sorted((r.vec_id or 0, r.component) for r in found) == [(0, 1), (0, 2), (1, 1), (1, 1), (1, 2), (1, 2), (2, 1), (2, 2)]
    assert {r.n for r in found} == {3} and sum({r.explained for r in found}) == pytest.approx(1)
    assert whitened_components(frame.where("vec_id > 2")).count() == 0
    assert whitened_components(frame.where("vec_id = 1")).count() == 0
    assert whitened_components(frame.limit(0)).count() == 0

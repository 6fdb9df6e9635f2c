import numpy as np
import pytest
from pyspark.sql import functions as F

from newslens.llm.whitening import eigenvectors, fit_whitening, identity_error, whiten


@pytest.mark.parametrize("values", [
    np.linspace(1, 9, 40), 10.0 ** np.linspace(-6, 6, 30), np.ones(8), np.zeros(5), np.array([3.0]), np.zeros(0),
    np.r_[5 + 1e-9 * np.arange(10), 3 + 1e-12 * np.arange(5), np.linspace(0.1, 1, 20)],
    np.r_[5, 5 + 1e-5, 5 + 1e-5 + 1e-10, 5 + 1e-5 + 2e-10, 1, 1, 1, 0, 0]])
def test_eigenvectors_in_double_precision(values):
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
    matrix = (basis * values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigenvectors(matrix)
    scale = np.abs(values).max(initial=0) or 1
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max(initial=0) < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max(initial=0) < 1e-13 * scale
    assert np.abs(found - np.sort(values)[::-1]).max(initial=0) < 1e-14 * scale


def test_whitened_coordinates_match_a_plain_computation(spark):
    draw = np.random.default_rng(2)
    x = (draw.normal(size=(400, 6)) @ draw.normal(size=(6, 6)) * 300).astype(int) + 100_000
    x[7] = x[8]
    rows = [(i, v) for i, v in enumerate(x.tolist())] + [(1000, None), (1001, [1, 2]), (1002, [])]
    vectors = spark.createDataFrame(rows, "id int, vector array<bigint>").withColumn("whitened", F.lit("clash")).repartition(5)
    fitted = fit_whitening(vectors, 3)
    whitened = whiten(vectors, fitted)
    found = {r["id"]: r for r in whitened.collect()}
    total = x.sum(axis=0)
    values, basis = np.linalg.eigh((x - total / 400).T @ (x - total / 400) / 400)
    want = (x - total / 400) @ basis[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    got = np.array([found[i]["whitened"] for i in range(400)])
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    assert [found[i]["deviation"] for i in range(400)] == ((400 * x - total) ** 2).sum(axis=1).tolist()
    assert all(found[i]["whitened"] is None and found[i]["deviation"] is None for i in (1000, 1001, 1002))
    assert fitted.total_variance == pytest.approx(values.sum())
    assert identity_error(whitened.filter("id < 400"), 3) < 1e-9


def test_directions_without_variance_have_no_component(spark):
    schema = "id int, vector array<bigint>"
    line = fit_whitening(spark.createDataFrame([(i, [i, 2 * i, 7]) for i in range(20)], schema), 3)
    assert len(line.variances) == 1
    for rows in ([], [(1, None)], [(1, [])], [(1, [4, 5])]):
        vectors = spark.createDataFrame(rows, schema)
        fitted = fit_whitening(vectors, 3)
        assert len(fitted.variances) == 0 and identity_error(whiten(vectors, fitted), 0) == 0
        assert len(whiten(vectors, fitted).collect()) == len(rows)

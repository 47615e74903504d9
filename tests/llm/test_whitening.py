"""Whitening against dense linear algebra."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.llm import jobs
from quarry.llm.vectors import usable_vectors
from quarry.llm.whitening import bidiagonal, directions_of, fit_whitening, identity_error, squared_singular_values, whitened


@pytest.mark.parametrize("kind", ["random", "repeated", "graded", "deficient", "diagonal"])
def test_small_matrices(kind):
    draw, n = np.random.default_rng(1), 30
    u, v = (np.linalg.qr(draw.normal(size=(n, n)))[0] for _ in range(2))
    values = {
        "random": np.sort(draw.uniform(1, 9, n))[::-1],
        "repeated": np.repeat([5.0, 5.0, 2.0], 10),
        "graded": 10.0 ** -np.linspace(0, 6, n),
        "deficient": np.append(np.linspace(3, 1, 10), np.zeros(20)),
        "diagonal": np.linspace(9, 1, n),
    }[kind]
    r = np.diag(values) if kind == "diagonal" else np.linalg.qr(u * values @ v.T, mode="r")
    diagonal, above, turn = bidiagonal(r)
    found = squared_singular_values(diagonal, above)
    assert np.sqrt(found) == pytest.approx(values, rel=1e-9, abs=1e-13)
    kept = found[found > 1e-20]
    vectors = turn @ directions_of(diagonal, above, kept)
    assert np.abs(vectors.T @ vectors - np.eye(len(kept))).max() < 1e-10
    assert np.abs(r.T @ (r @ vectors) - vectors * kept).max() < 1e-10


def test_rows_of_many_tasks(spark):
    draw = np.random.default_rng(2)
    x = np.rint(draw.normal(size=(3000, 6)) @ draw.normal(size=(6, 6)) * 40) + 1_000_000
    df = spark.createDataFrame([(row.tolist(),) for row in x], "v array<double>").repartition(20)
    model = fit_whitening(df, "v", 4)
    centred = x - x.mean(0)
    variances, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    assert model.count == 3000 and model.variances == pytest.approx(variances[::-1][:4], rel=1e-12)
    assert np.abs(np.abs(model.directions.T @ vectors[:, ::-1][:, :4]) - np.eye(4)).max() < 1e-10
    assert (3000 * model.origin + model.sums == x.sum(0)).all()
    assert identity_error(df, "v", model) < 1e-10
    rows = np.array([r[0] for r in df.select(whitened(model, df["v"])).collect()])
    assert rows.T @ rows / 3000 == pytest.approx(np.eye(4), abs=1e-10)


def test_odd_rows(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    good = [[0.0, 1.0, 2.0], [0.5, -1.0, 2.0], [0.5, -1.0, 2.0], [0.25, 0.5, 2.0]]
    bad = [None, [], [None, 1.0, 2.0], [nan, 1.0, 2.0], [1.0, inf, 2.0], [1.0, 2.0]]
    schema = "vec_id long, embedding array<float>, label int, x string"
    df = spark.createDataFrame([(i, v, 0, "x") for i, v in enumerate(good + bad)], schema)
    assert usable_vectors(df, "embedding").count() == 4
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = jobs.whitened_embeddings(spark, str(tmp_path)).toPandas()
    assert sorted(rows["vec_id"]) == [0, 0, 1, 1, 2, 2, 3, 3]  # the third dimension is constant
    x = np.floor(64 * np.array(good)).astype(int) + 1_000_000
    sums = np.unique(x, axis=0).sum(0)
    assert set(rows["n"]) == {3} and dict(zip(rows["vec_id"], rows["deviation"], strict=True)) == dict(
        enumerate(((3 * x - sums) ** 2).sum(1))
    )
    assert rows.groupby("component")["explained"].first().sum() == pytest.approx(1) and rows["identity_error"].max() < 1e-12
    df.limit(0).write.parquet(str(tmp_path / "none" / "embeddings.parquet"))
    df.where("vec_id IN (1, 2)").write.parquet(str(tmp_path / "same" / "embeddings.parquet"))
    assert jobs.whitened_embeddings(spark, str(tmp_path / "none")).count() == 0
    assert jobs.whitened_embeddings(spark, str(tmp_path / "same")).count() == 0

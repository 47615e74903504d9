"""Nearest neighbours against all inner products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact(ids, vectors, k):
    for i in np.flatnonzero(ids % 20 == 0):
        scores = (vectors * vectors[i]).sum(1)
        order = np.lexsort((ids, -scores))
        order = order[order != i][:k]
        yield int(ids[i]), list(zip(ids[order].tolist(), scores[order].tolist(), strict=True))


@pytest.mark.parametrize("kind", ["open", "groups", "lengths"])
def test_recall_and_scores(spark, kind):
    draw, n = np.random.default_rng(4), 6000
    x = draw.normal(size=(n, 24))
    if kind == "groups":  # a third of all vectors is one and the same, the rest lies in groups
        x = draw.normal(size=(40, 24))[draw.integers(0, 40, n)] + 0.1 * x
        x[: n // 3] = x[0]
    if kind != "lengths":
        x /= np.linalg.norm(x, axis=1, keepdims=True)
    x, ids = x.astype(np.float32).astype(np.float64), draw.permutation(n)
    df = spark.createDataFrame([(int(i), v.tolist(), "x") for i, v in zip(ids, x, strict=True)], SCHEMA).repartition(4)
    rows = nearest_neighbours(df, F.col("vec_id") % 20 == 0).toPandas()
    got = {q: part.sort_values("rank") for q, part in rows.groupby("query_id")}
    shares = []
    for query, nearest in exact(ids, x, 20):
        part = got.pop(query)
        assert part["rank"].tolist() == list(range(1, 21)) and part["vec_id"].nunique() == 20
        true = dict(nearest)
        shares.append(np.mean([i in true for i in part["vec_id"]]))
        pairs = list(zip(-part["score"], part["vec_id"], strict=True))
        assert pairs == sorted(pairs)
        assert all(true.get(i, s) == pytest.approx(s, abs=1e-14) for i, s in zip(part["vec_id"], part["score"], strict=True))
    assert not got and np.mean(shares) > 0.9


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [0.0, 2.0]), (2, None), (3, [0.0, 0.0]), (4, [None, 1.0]), (5, [float("nan"), 1.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = nearest_neighbours(df, F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 0, 1.0), (0, 1, 0, 1.0), (0, 2, 1, 0.0), (0, 2, 1, 0.0)]
    assert nearest_neighbours(df.limit(0), F.col("vec_id") == 0).count() == 0
    assert nearest_neighbours(df, F.col("vec_id") == 99).count() == 0

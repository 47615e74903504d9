"""Sketch-based queries against exact counts, and PageRank against a direct solve."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.jobs import loan_jobs, weblog_jobs
from quarry.operators.graph import pagerank
from quarry.plans import loans as P
from quarry.plans import weblogs


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_clients_within_ten_percent(spark, data_dir, dataset):
    folder = data_dir(dataset)
    exact = {r["product"]: r for r in weblog_jobs.product_hit_counts(spark, folder).collect()}
    approx = {r["product"]: r for r in weblog_jobs.approx_distinct_clients_per_product(spark, folder).collect()}
    assert set(exact) == set(approx)
    for product, row in approx.items():
        assert row["hits"] == exact[product]["hits"]
        assert abs(row["approx_clients"] - exact[product]["clients"]) <= 0.1 * exact[product]["clients"]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_heavy_hitters_meet_their_bounds(spark, data_dir, dataset):
    folder = data_dir(dataset)
    exact = {r["product"]: r["hits"] for r in weblog_jobs.product_hit_counts(spark, folder).collect()}
    total = sum(exact.values())
    found = {r["product"]: r["est_hits"] for r in weblog_jobs.approx_heavy_hitter_products(spark, folder).collect()}
    for product, hits in exact.items():
        if hits >= 0.01 * total:
            assert product in found
        if hits < 0.009 * total:
            assert product not in found
    for product, est in found.items():
        assert abs(est - exact[product]) <= 0.001 * total


def test_heavy_hitters_with_one_dominant_item(spark):
    # A made-up stream where one item holds a third of all rows and a long tail follows.
    items = ["hot"] * 3000 + [f"tail{i}" for i in range(6000)] + ["warm"] * 150
    df = spark.createDataFrame([(i,) for i in items], "item string").repartition(7)
    from quarry.operators.sketches import heavy_hitters

    got = {r["item"]: r["est"] for r in heavy_hitters(df, "item").collect()}
    total = len(items)
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 3000) <= 0.001 * total and abs(got["warm"] - 150) <= 0.001 * total


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_quantiles_meet_rank_bounds(spark, data_dir, dataset):
    folder = data_dir(dataset)
    loans = loan_jobs._loan_data(spark, folder).where(F.col("LoanAmount").isNotNull())
    amounts = loans.select("BusinessType", "LoanAmount").toPandas()
    result = loan_jobs.approx_loan_amount_quantiles(spark, folder).toPandas()
    for _, row in result.iterrows():
        key = row["BusinessType"]
        group = amounts[amounts["BusinessType"].isna()] if pd.isna(key) else amounts[amounts["BusinessType"] == key]
        values = np.sort(group["LoanAmount"].to_numpy())
        n = len(values)
        assert row["loans"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            assert (values < v).sum() <= q * n + 0.01 * n
            assert (values <= v).sum() >= q * n - 0.01 * n


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_lenders_within_five_percent(spark, data_dir, dataset):
    large = loan_jobs.large_loans(spark, data_dir(dataset))
    exact = {
        r["state"]: r["n"]
        for r in P.normalized_large(large).groupBy("state").agg(F.countDistinct("Lender").alias("n")).collect()
    }
    for r in P.approx_distinct_lenders_per_state(large).collect():
        assert abs(r["approx_lenders"] - exact[r["state"]]) <= 0.05 * exact[r["state"]]


def exact_pagerank(edges: pd.DataFrame, damping: float = 0.85) -> dict[str, float]:
    nodes = sorted(set(edges["src"]) | set(edges["dst"]))
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges[["src", "dst", "weight"]].itertuples(index=False):
        m[index[d], index[s]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    m[:, dangling] = 1.0 / n
    a = np.eye(n) - damping * m
    s = np.linalg.solve(a, np.full(n, (1 - damping) / n))
    return dict(zip(nodes, s / s.sum()))


def test_pagerank_small_graph(spark):
    # A made-up graph with a self-loop, a dangling page and parallel weights.
    edges = pd.DataFrame(
        [("/", "/a", 2), ("/a", "/b", 1), ("/b", "/", 1), ("/b", "/b", 3), ("/a", "/dead", 1)],
        columns=["src", "dst", "weight"],
    )
    got = {r["node"]: r["score"] for r in pagerank(spark.createDataFrame(edges)).collect()}
    want = exact_pagerank(edges)
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_page_link_rank_matches_direct_solve(spark, data_dir):
    log = weblog_jobs.access_log(spark, data_dir("sf0.01"))
    edges = weblogs.internal_link_edges(log).toPandas()
    want = exact_pagerank(edges)
    got = {r["path"]: r["score"] for r in weblogs.page_link_rank(log).collect()}
    assert set(got) == set(want)
    assert max(abs(got[k] - v) for k, v in want.items()) < 1e-9


def test_pagerank_needs_a_checkpoint_folder(spark, monkeypatch):
    conf_get = spark.conf.get
    monkeypatch.setattr(type(spark.sparkContext), "getCheckpointDir", lambda self: None)
    def get(key, *default):
        return (default[0] if default else None) if key == "spark.checkpoint.dir" else conf_get(key, *default)

    monkeypatch.setattr(spark.conf, "get", get)
    edges = pd.DataFrame([("/", "/a", 1)], columns=["src", "dst", "weight"])
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        pagerank(spark.createDataFrame(edges))

"""Weighted samples keep their size and totals, and draw each row as often as they should."""

from __future__ import annotations

from collections import Counter

import pytest

from quarry.operators.sampling import weighted_sample
from quarry.plans.loans import release_changes


@pytest.fixture(scope="module")
def rows(spark):
    # One row is certain to be drawn; the row 'many' occurs forty times.
    amounts = [("giant", 5000.0)] + [("many", 7.5)] * 40 + [(f"r{n}", 1.0 + n % 9) for n in range(100)]
    return spark.createDataFrame(amounts, "name string, amount double").repartition(3)


def test_size_totals_and_frequencies(rows):
    total = sum(r["amount"] for r in rows.collect())
    drawn, seeds, size = Counter(), 40, 21
    for seed in range(seeds):
        sample = weighted_sample(rows, "amount", size, seed).collect()
        assert len(sample) == size
        assert sum(r["weight"] * r["amount"] for r in sample) == pytest.approx(total, rel=1e-6)
        drawn.update(r["name"] for r in sample)
        assert max(Counter(r["name"] for r in sample if r["name"] != "many").values()) == 1
    assert drawn["giant"] == seeds
    expected = seeds * (size - 1) * 300 / (total - 5000)
    assert abs(drawn["many"] - expected) < 0.15 * expected


def test_same_seed_same_sample(rows):
    first, again = (weighted_sample(rows.repartition(n), "amount", 20, 9).collect() for n in (2, 7))
    assert sorted(first) == sorted(again)


def test_small_tables_are_returned_whole(rows):
    assert {r["weight"] for r in weighted_sample(rows, "amount", 141, 1).collect()} == {1.0}
    assert weighted_sample(rows.limit(0), "amount", 5, 1).count() == 0


def test_release_changes(spark):
    old = spark.createDataFrame([("a", None), ("a", None), ("b", "x"), ("c", "y")], "p string, q string")
    new = spark.createDataFrame([(None, "a"), ("x", "b"), ("Y", "c")], "q string, p string")
    changes = {(r["p"], r["q"], r["old_copies"], r["new_copies"]) for r in release_changes(old, new).collect()}
    assert changes == {("a", None, 2, 1), ("c", "y", 1, 0), ("c", "Y", 0, 1)}
    assert release_changes(old, old).count() == 0

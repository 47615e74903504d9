"""Bounded-memory summaries: frequent items and approximate distinct counts.

``heavy_hitters`` runs a Misra-Gries summary with ``k`` counters inside every
task (``mapInPandas``), so a task's memory is bounded by ``k`` whatever the
number of distinct items, then merges the per-task summaries with a small
``groupBy``.  Every merged estimate undercounts by at most ``H/(k+1)``, H
being the number of items, and never overcounts (Agarwal et al., "Mergeable
summaries", PODS 2012).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ship the summary code to Python workers by value, so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SUMMARY_SCHEMA = "item string, n bigint, is_total boolean"


def _reduce(counters: dict[str, int], k: int) -> dict[str, int]:
    if len(counters) <= k:
        return counters
    cut = sorted(counters.values(), reverse=True)[k]
    return {item: c - cut for item, c in counters.items() if c > cut}


def _summarise(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[str, int] = {}
        total = 0
        for batch in batches:
            items = batch["item"].dropna()
            total += int(len(batch))
            for item, c in items.value_counts(sort=False).items():
                counters[item] = counters.get(item, 0) + int(c)
            counters = _reduce(counters, k)
        rows = pd.DataFrame(
            {"item": list(counters), "n": list(counters.values()), "is_total": False}
        )
        total_row = pd.DataFrame({"item": [None], "n": [total], "is_total": [True]})
        yield pd.concat([rows, total_row], ignore_index=True).astype({"n": "int64"})

    return run


def frequent_items(df: DataFrame, item: Column | str, k: int) -> tuple[DataFrame, int]:
    """Merged Misra-Gries estimates (``item``, ``est``) and the exact number of rows ``H``.

    Items with true count above ``H/(k+1)`` are always present, and
    ``true - H/(k+1) <= est <= true``.  The input is read once: the per-task
    summaries (at most ``k+1`` rows each) are cached and both results come
    from them.
    """
    col = F.col(item) if isinstance(item, str) else item
    summaries = (
        df.select(col.cast("string").alias("item")).mapInPandas(_summarise(k), _SUMMARY_SCHEMA).cache()
    )
    total = summaries.where("is_total").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")).first()[0]
    est = summaries.where(~F.col("is_total")).groupBy("item").agg(F.sum("n").cast("bigint").alias("est"))
    return est, int(total)


def heavy_hitters(df: DataFrame, item: Column | str, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Items holding at least ``share`` of all rows, with counts good to ``slack`` times the total.

    Every item with a count of ``share*H`` or more is returned; no item under
    ``(share - slack)*H`` is; ``est`` is within ``slack*H`` of the truth.
    """
    k = int(2.0 / slack)
    est, total = frequent_items(df, item, k)
    threshold = total * share - total / (k + 1)
    return est.where(F.col("est") >= F.lit(threshold)).select("item", "est")


def distinct_estimate(df: DataFrame, group: str, value: str, precision: int = 14) -> DataFrame:
    """Rows (``rows``) and estimated distinct non-NULL ``value``s (``distinct``) per ``group``, in one pass.

    Each group keeps a HyperLogLog sketch of ``2 ** precision`` registers at
    most: nearly exact for small groups, within about one percent for large
    ones.  NULL groups are kept as a group.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(value, precision))
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(sketch, F.lit(0)).cast("bigint").alias("distinct")
    )


def approx_distinct(col: Column | str, rsd: float = 0.01) -> Column:
    """HyperLogLog++ estimate of the number of distinct non-NULL values (relative error ``rsd``)."""
    return F.approx_count_distinct(F.col(col) if isinstance(col, str) else col, rsd)


def approx_quantiles(col: Column | str, qs: list[float], accuracy: int = 10000) -> Column:
    """Greenwald-Khanna quantiles: each within ``1/accuracy`` of the target rank."""
    return F.percentile_approx(F.col(col) if isinstance(col, str) else col, qs, accuracy)

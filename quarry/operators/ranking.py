"""Sorting, top-k and top-n-per-group.

``top_k`` keeps the sort and the limit in one plan so that Spark runs it as
``TakeOrderedAndProject``: each task keeps its own k best rows and only those
travel to the final merge.  ``top_n_per_group`` is meant for aggregated input
(one row per group member), where a group is bounded by the number of
distinct members rather than by the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_desc(df: DataFrame, measure: str, key: str | Sequence[str]) -> DataFrame:
    """Order by ``measure`` descending (NULL last), ties by ``key`` ascending (NULL last)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(F.desc_nulls_last(measure), *[F.asc_nulls_last(k) for k in keys])


def top_k(df: DataFrame, measure: str, key: str | Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` rows that come first under ``sort_desc``, in that order."""
    return sort_desc(df, measure, key).limit(k)


def top_n_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..n within each group under ``order``; ``rank_col`` is unique per group."""
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)

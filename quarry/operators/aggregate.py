"""Grouped aggregates shared by the reports.

All of them are plain ``groupBy().agg()`` calls, so Spark plans a partial
aggregate before the shuffle and a final one after it: a key holding a large
share of the rows costs one partial row per input partition, not a hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def sum_by_key(df: DataFrame, key: str | Sequence[str], value: str, alias: str | None = None) -> DataFrame:
    """64-bit sum of ``value`` per key; NULL values skipped, NULL for an all-NULL group.

    A NULL key is a group of its own and keys are compared exactly.
    """
    return df.groupBy(*_cols(key)).agg(F.sum(F.col(value).cast("bigint")).alias(alias or value))


def avg_by_keys(df: DataFrame, keys: str | Sequence[str], value: str, alias: str) -> DataFrame:
    """Unweighted, unrounded mean of the non-NULL ``value`` per key; NULL when there is none."""
    return df.groupBy(*_cols(keys)).agg(F.avg(F.col(value).cast("double")).alias(alias))


def count_by(df: DataFrame, keys: str | Sequence[str], alias: str = "count") -> DataFrame:
    """Rows per key as a bigint, repeated rows each counted."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(alias))


def sum_or_zero(value: Column | str) -> Column:
    """64-bit sum that gives 0 instead of NULL when nothing is summed."""
    c = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(c.cast("bigint")), F.lit(0).cast("bigint"))


def count_if(cond: Column) -> Column:
    """Number of rows for which ``cond`` is true, as a bigint."""
    return F.count(F.when(cond, F.lit(1)))


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d != 0, n.cast("double") / d.cast("double"))

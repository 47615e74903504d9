"""Exact quantiles per group, for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(rows: DataFrame, group: str, value: str, shares: Mapping[str, float]) -> DataFrame:
    """One row per group: for each name in ``shares`` the smallest value with that share of the rows at or below it.

    ``value`` must be positive.  Values are first counted in narrow bins of
    equal ratio; only the one bin that holds a quantile is then sorted, so no
    task orders a whole group.
    """
    counts = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_bin", F.floor(F.log(value) * 50))
    bins = counts.groupBy(group, "_bin").agg(F.sum("_n").alias("_size"))
    upto = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranks = F.array(
        *[F.struct(F.lit(n).alias("name"), F.ceil(F.col("_total") * q).alias("rank")) for n, q in shares.items()]
    )
    wanted = (
        bins.withColumn("_upto", F.sum("_size").over(upto))
        .withColumn("_total", F.sum("_size").over(Window.partitionBy(group)))
        .select(group, "_bin", (F.col("_upto") - F.col("_size")).alias("_before"), "_upto", F.explode(ranks).alias("_want"))
        .where("_want.rank > _before AND _want.rank <= _upto")
    )
    inside = Window.partitionBy(group, "_bin", "_want.name").orderBy(value)
    reached = (
        counts.join(wanted, [group, "_bin"])
        .withColumn("_reach", F.col("_before") + F.sum("_n").over(inside))
        .where("_reach >= _want.rank")
    )
    return reached.groupBy(group).agg(*[F.min(F.when(F.col("_want.name") == n, F.col(value))).alias(n) for n in shares])

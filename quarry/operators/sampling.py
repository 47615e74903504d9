"""Random samples in which large rows are likelier, with weights that keep totals right."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

_SCALE = 1 << 50


def weighted_sample(rows: DataFrame, measure: str, size: int, seed: int) -> DataFrame:
    """``size`` of ``rows``, drawn in proportion to ``measure`` and without repeating a row, with their ``weight``.

    ``measure`` must be finite and above 0.  A row is drawn with chance min(1, c * measure), the chances adding up to ``size``,
    and ``weight`` is one over that chance, so weighted sums estimate sums over all rows without bias.  Up to ``size`` rows are returned whole.
    The same seed gives the same sample, however the rows are partitioned.

    The rows are laid end to end in a random order, each as long as its measure, and points at equal distances pick
    those they fall on.  Lengths are whole numbers, so positions are exact.
    """
    columns = rows.columns
    # Equal rows form one long row, on which as many points fall as copies are drawn.
    groups = cut_lineage(rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies")))
    count, largest = groups.agg(F.sum("_copies"), F.max(measure)).first()
    if (count or 0) <= size:
        return rows.withColumn("weight", F.lit(1.0))
    length = F.greatest(F.lit(1), F.round(F.col(measure) / F.lit(largest) * F.lit(float(_SCALE))).cast("bigint"))
    exact = "decimal(38,0)"
    groups = groups.withColumn("_length", length).withColumn("_span", F.col("_length").cast(exact) * F.col("_copies"))
    rest = int(groups.agg(F.sum(F.col("_span").cast(exact))).first()[0])
    # Rows longer than the distance of the points are certain; there are fewer than ``size``.
    certain, shortest = 0, None
    for row in groups.orderBy(F.desc("_length")).select("_length", "_copies").limit(size).collect():
        if row["_length"] * (size - certain) <= rest:
            break
        certain, shortest, rest = certain + row["_copies"], row["_length"], rest - row["_length"] * row["_copies"]
    points = size - certain
    is_certain = F.lit(False) if shortest is None else F.col("_length") >= shortest

    start = random.Random(seed).randrange(rest)
    place = F.xxhash64(F.lit(seed), F.to_json(F.struct(*columns)))
    others = groups.where(~is_certain).withColumn("_place", place).withColumn("_part", F.shiftright("_place", 48))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # At most 65,536 parts.
    parts = others.groupBy("_part").agg(F.sum(F.col("_span").cast(exact)).cast(exact).alias("_sum")).select(
        "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).cast(exact).alias("_begin")
    )
    within = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = others.withColumn("_end", F.sum(F.col("_span").cast(exact)).over(within).cast(exact)).join(parts, "_part")

    def whole_number(n: int):
        return F.lit(str(n)).cast(exact)

    def points_before(position):
        # Point j lies at (j * rest + start) / points.  The remainder is taken off first, so that the division is exact.
        scaled = (position * F.lit(points) + whole_number(rest - 1 - start)).cast(exact)
        return ((scaled - scaled % whole_number(rest)) / whole_number(rest)).cast("int")

    end = (F.col("_begin") + F.col("_end")).cast(exact)
    drawn = ends.withColumn("_drawn", points_before(end) - points_before((end - F.col("_span")).cast(exact)))
    weight = F.lit(rest / points) / F.col("_length")
    picked = drawn.where("_drawn > 0").select(*columns, weight.alias("weight"), F.col("_drawn").alias("_n"))
    whole = groups.where(is_certain).select(*columns, F.lit(1.0).alias("weight"), F.col("_copies").cast("int").alias("_n"))
    return whole.union(picked).withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("_n")))).drop("_n")

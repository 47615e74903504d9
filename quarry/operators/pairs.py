"""Most frequent co-occurring item pairs, exact.

A few very large groups would yield nearly all pairs, most of them found nowhere
else.  So pairs are counted in the other groups first, and only those found there are
looked up in the large ones.  With ``g`` large groups no other pair is found in more than
``g``, so the answer is complete if its last count is above ``g``.

Otherwise pairs are counted over all groups, in two counts at most.  The support of an item is the number of groups containing it, and a pair is
never found in more groups than either of its items.  So pairs are counted
among the best-supported items first; the n-th best count found there is a
lower bound, and only items with at least that support can be part of a better
pair.  If there are others than those counted, one more count over all items
above the bound gives the answer.

A group of ``k`` items yields up to ``k * (k - 1) / 2`` pairs.  Large groups are
split by a hash of the pair's first item, so their pairs are formed by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

#: A group is split into parts in which about this many items meet all the others.
PART_ITEMS = 256


def _count_pairs(members: DataFrame, group: list[str]) -> DataFrame:
    sizes = members.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / PART_ITEMS).cast("int").alias("parts"))
    sized = members.join(sizes, group)
    a = sized.select(*group, F.col("item").alias("item_a"), F.pmod(F.xxhash64("item"), F.col("parts")).cast("int").alias("part"))
    b = sized.select(*group, F.col("item").alias("item_b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return (
        a.join(b, [*group, "part"])
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("groups"))
    )


def _best_outside_large(sets: DataFrame, group: list[str], n: int, ranked: list[Column]) -> list[Row] | None:
    """The ``n`` best pairs if those of the large groups need not be formed, else None."""
    large = sets.groupBy(*group).agg(F.count(F.lit(1)).alias("items")).where(F.col("items") > PART_ITEMS).select(*group)
    most = large.count()
    pairs = _count_pairs(sets.join(large, group, "left_anti"), group).cache()
    top = pairs.orderBy(*ranked).limit(n).collect()
    if most > 0 and len(top) == n:
        inside = sets.join(large, group, "left_semi")
        likely = pairs.where(F.col("groups") + most >= top[-1]["groups"])
        more = (
            likely.join(inside.withColumnRenamed("item", "item_a"), "item_a")
            .join(inside.withColumnRenamed("item", "item_b"), [*group, "item_b"])
            .select("item_a", "item_b", F.lit(1).cast("bigint").alias("groups"))
        )
        totals = likely.union(more).groupBy("item_a", "item_b").agg(F.sum("groups").alias("groups"))
        top = totals.orderBy(*ranked).limit(n).collect()
    pairs.unpersist()
    # Pairs of the large groups alone are found in no more than all of these.
    return top if most == 0 or (len(top) == n and top[-1]["groups"] > most) else None


def _best_by_support(sets: DataFrame, group: list[str], n: int, ranked: list[Column], start_candidates: int) -> list[Row]:
    """The ``n`` best pairs over all groups, counted among the best-supported items first."""
    support = sets.groupBy("item").agg(F.count(F.lit(1)).alias("s"))

    def best(items: DataFrame) -> DataFrame:
        return _count_pairs(sets.join(items, "item"), group).orderBy(*ranked).limit(n)

    # At most start_candidates rows.
    first = support.orderBy(F.desc("s"), F.asc("item")).limit(start_candidates).select("item")
    counts = best(F.broadcast(first)).collect()
    bound = counts[-1]["groups"] if len(counts) == n else 1
    wanted = support.where(F.col("s") >= bound).select("item")
    if wanted.count() > start_candidates:
        counts = best(wanted).collect()
    return counts


def top_pairs(
    memberships: DataFrame, group: Sequence[str], item: str, n: int = 100, start_candidates: int = 256
) -> DataFrame:
    """The ``n`` unordered item pairs found together in the most groups.

    ``memberships`` holds (group columns..., item) rows, repeats allowed.
    Returns ``item_a < item_b`` (code-point order) and ``groups``, ordered by
    ``groups`` descending, then ``item_a``, then ``item_b``.
    """
    g = list(group)
    sets = memberships.select(*g, F.col(item).alias("item")).where(F.col("item").isNotNull()).distinct().cache()
    ranked = [F.desc("groups"), F.asc("item_a"), F.asc("item_b")]
    counts = _best_outside_large(sets, g, n, ranked)
    if counts is None:
        counts = _best_by_support(sets, g, n, ranked, start_candidates)
    sets.unpersist()
    return sets.sparkSession.createDataFrame(
        counts, f"item_a {sets.schema['item'].dataType.simpleString()}, item_b {sets.schema['item'].dataType.simpleString()}, groups bigint"
    ).orderBy(*ranked)

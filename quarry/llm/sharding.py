"""Deal records to weighted shards by rendezvous hashing of a stable key.

Every shard draws a number for a record from the record's key and the shard's
own number, stretched by the shard's weight; the largest draw wins.  A shard
that is added takes the records it wins and moves no others, and the same key
always lands in the same shard.  Shares follow the weights.

Records with equal keys share a shard; a null key is a key like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, of a record with ``key``; a shard of weight 0 gets nothing."""
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a positive weight")

    def draw(shard: int, weight: float) -> Column:
        # 53 random bits as a number strictly between 0 and 1.
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        uniform = (bits.cast("double") + 0.5) / float(1 << 53)
        return F.struct((F.lit(float(weight)) / -F.log(uniform)).alias("draw"), F.lit(shard).alias("shard"))

    draws = [draw(i, w) for i, w in enumerate(weights) if w > 0]
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def number_within(df: DataFrame, group: str, order: Sequence[str], slices: int = 256) -> DataFrame:
    """Add ``slot``, numbering the rows of each ``group`` from 0 without gaps.

    Each group is numbered in ``slices`` parts, so one group may hold a large
    share of all rows.  The numbering is the same in every run unless rows are
    equal in all of ``order``.
    """
    parts = df.withColumn("_slice", F.pmod(F.xxhash64(*order, F.lit("slot")), F.lit(slices)).cast("int"))
    sizes = parts.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_size"))
    ahead = W.partitionBy(group).orderBy("_slice").rowsBetween(W.unboundedPreceding, -1)
    starts = sizes.select(group, "_slice", F.coalesce(F.sum("_size").over(ahead), F.lit(0)).alias("_start"))
    numbered = parts.withColumn("_place", F.row_number().over(W.partitionBy(group, "_slice").orderBy(*order)) - 1)
    return (
        numbered.join(starts, [group, "_slice"])
        .withColumn("slot", (F.col("_start") + F.col("_place")).cast("long"))
        .drop("_slice", "_start", "_place")
    )


def assign_shards(docs: DataFrame, weights: Sequence[float], id_column: str = "doc_id", column: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row in ``column``, replacing a column of that name."""
    return docs.withColumn(column, rendezvous_shard(F.col(id_column), weights))


def shard_plan(docs: DataFrame, shards: int = 16, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where every document goes: shard, place in it, and its shard once there is one more.

    ``size`` counts the text's UTF-8 bytes and one separator; a null text has
    no bytes.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    sized = docs.select(
        F.col(id_column).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col(id_column), [1.0] * shards).alias("shard"),
        rendezvous_shard(F.col(id_column), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return number_within(sized, "shard", ["doc_id", "text_crc32", "size"]).select(
        F.col("doc_id").alias(id_column), "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )

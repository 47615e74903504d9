"""The latest known value of a key at each of its events: an as-of join over one table of events.

Sorting all events of a key would put a busy client into one task.  So the
values are carried along inside short time slots first, and then from slot to
slot over one row for each key and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_value(
    events: DataFrame, key: str, ts: str, tie: str, value: str, slot_seconds: int = 60, forward: bool = False
) -> DataFrame:
    """``events`` with nulls in ``value`` filled by the same key's last value at or before that time.

    Among several values of one instant the one with the largest ``tie`` counts, also for events with
    a smaller ``tie``.  With ``forward`` the next value at or after that time is taken instead.  Where there is none,
    ``value`` stays null.
    """
    at = F.unix_micros(ts) * F.lit(-1 if forward else 1)
    placed = events.withColumns({"_at": at, "_slot": F.floor(at / F.lit(slot_seconds * 1_000_000))})
    known = F.col(value).isNotNull()
    inside = Window.partitionBy(key, "_slot").orderBy("_at", F.desc(known), tie)
    ends = placed.groupBy(key, "_slot").agg(F.max_by(value, F.when(known, F.struct("_at", tie))).alias("_end"))
    earlier = Window.partitionBy(key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(key, "_slot", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    so_far = F.last(value, ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = placed.withColumn("_here", so_far).join(carried, [key, "_slot"])
    return filled.withColumn(value, F.coalesce("_here", "_carried")).select(*events.columns)

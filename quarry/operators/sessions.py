"""Gap-based sessionisation that holds up when one key owns a large share of the rows.

A session of a key is a maximal run of its events, in time order, in which no
gap between neighbours exceeds ``gap_seconds``.  A window sorted per key would
put every event of a hot key (a crawler) into one task.  Instead:

1. Events are grouped by (key, time slot), with slots ``gap_seconds`` wide and
   aligned to the epoch.  Two events of one slot are less than a gap apart, so
   a slot never splits; each (key, slot) group is reduced by an ordinary
   partially-aggregated ``groupBy`` to its first and last time and its counts.
2. The slot rows of a key are stitched in time order with a window: a slot
   opens a new session when its first event is more than a gap after the last
   event of the previous non-empty slot.  A key has at most one row per slot,
   so this window's groups are bounded by the time span, not by the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _slot(ts: Column, gap_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(gap_seconds * 1_000_000)).cast("bigint")


def session_slots(
    events: DataFrame,
    key: str | Sequence[str],
    ts: str,
    gap_seconds: int = 1800,
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per (key, slot, session): slot bounds, ``session_start`` and the slot's measures.

    ``measures`` maps output names to aggregate expressions evaluated per
    slot (for example ``{"lines": F.count(F.lit(1))}``); they must be
    re-aggregatable by sum to give per-session values.
    """
    keys = [key] if isinstance(key, str) else list(key)
    aggs = [F.min(ts).alias("slot_first"), F.max(ts).alias("slot_last")]
    aggs += [expr.alias(name) for name, expr in (measures or {}).items()]
    slots = events.withColumn("slot", _slot(F.col(ts), gap_seconds)).groupBy(*keys, "slot").agg(*aggs)
    w = Window.partitionBy(*keys).orderBy("slot")
    prev_last = F.lag("slot_last").over(w)
    opens = prev_last.isNull() | (
        (F.unix_micros(F.col("slot_first")) - F.unix_micros(prev_last)) > F.lit(gap_seconds * 1_000_000)
    )
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return slots.withColumn("opens", opens).withColumn(
        "session_start", F.max(F.when(F.col("opens"), F.col("slot_first"))).over(running)
    ).drop("opens")


def sessionize(
    events: DataFrame,
    key: str | Sequence[str],
    ts: str,
    gap_seconds: int = 1800,
    measures: Mapping[str, Column] | None = None,
    firsts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per session: key columns, ``session_start``, ``session_end``, summed measures.

    ``firsts`` maps output names to columns whose value at the session's
    first event is wanted (ties in time broken by the smallest value).
    """
    keys = [key] if isinstance(key, str) else list(key)
    measures = dict(measures or {})
    per_slot = dict(measures)
    for name, col in (firsts or {}).items():
        per_slot[name] = F.min(F.struct(F.col(ts).alias("t"), col.alias("v")))
    slots = session_slots(events, keys, ts, gap_seconds, per_slot)
    aggs = [F.max("slot_last").alias("session_end")]
    aggs += [F.sum(name).cast("bigint").alias(name) for name in measures]
    aggs += [F.min(name).getField("v").alias(name) for name in (firsts or {})]
    return slots.groupBy(*keys, "session_start").agg(*aggs)


def attach_sessions(
    events: DataFrame,
    slots: DataFrame,
    key: str | Sequence[str],
    ts: str,
    gap_seconds: int = 1800,
) -> DataFrame:
    """Add ``session_start`` to every event, given the output of ``session_slots``."""
    keys = [key] if isinstance(key, str) else list(key)
    mapping = slots.select(*keys, "slot", "session_start")
    return events.withColumn("slot", _slot(F.col(ts), gap_seconds)).join(mapping, [*keys, "slot"]).drop("slot")

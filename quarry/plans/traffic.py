"""Watching the traffic: unusual hours, busy address ranges, clients in any period, and returning visitors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import weblog as W
from quarry.functions.network import PREFIX_LENGTHS, address_networks
from quarry.operators.aggregate import count_if
from quarry.plans.visits import client_sessions
from quarry.plans.weblogs import annotated_lines, client_lines
from quarry.session import cut_lineage


def _median(values: Column) -> Column:
    """Median of a short array; the mean of the middle two for an even number of values, NULL for none."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2.0


def traffic_outliers(log: DataFrame, days_around: int = 7, tolerance: float = 5.0) -> DataFrame:
    """Every hour of each day with lines, compared with the same hour of the days around it.

    ``usual`` is the median of those hours and ``margin`` is ``tolerance`` times the largest of their median distance
    from it, its square root and 1.  An hour further than ``margin`` from ``usual`` is an outlier; without
    other days all three are NULL.
    """
    times = annotated_lines(log).where(F.col("event_time").isNotNull())
    counts = times.groupBy(W.utc_trunc("event_time", 3600).alias("hour")).agg(F.count(F.lit(1)).alias("lines"))
    # From here on there is one row for each hour of the log.
    start = F.unix_date("day").cast("bigint") * 86400
    hours = counts.select(W.utc_day("hour").alias("day")).distinct().select(
        F.unix_date("day").alias("day"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("clock"), start.alias("start")
    )
    grid = hours.select("day", "clock", F.timestamp_seconds(F.col("start") + F.col("clock") * 3600).alias("hour"))
    filled = grid.join(counts, "hour", "left").withColumn("lines", F.coalesce("lines", F.lit(0)))
    same_clock = Window.partitionBy("clock").orderBy("day")
    before = F.collect_list("lines").over(same_clock.rangeBetween(-days_around, -1))
    after = F.collect_list("lines").over(same_clock.rangeBetween(1, days_around))
    compared = filled.withColumn("peers", F.concat(before, after)).withColumn("usual", _median(F.col("peers")))
    spread = _median(F.transform("peers", lambda lines: F.abs(lines - F.col("usual"))))
    margin = F.when(F.col("usual").isNotNull(), tolerance * F.greatest(spread, F.sqrt("usual"), F.lit(1.0)))
    return compared.withColumn("margin", margin).select(
        "hour", "lines", "usual", "margin", (F.abs(F.col("lines") - F.col("usual")) > F.col("margin")).alias("outlier")
    )


def return_after_visit(log: DataFrame) -> DataFrame:
    """How many visitors are still away so many hours after a visit, with and without a product seen.

    A Kaplan-Meier estimate: a visit without a later one is followed to the end of the log and then counts as
    cut off, not as lost.
    """
    end = client_lines(log).agg(F.max(F.unix_micros("event_time"))).first()[0]
    # Visits of a client lie half an hour apart or more, so this window is bounded by the log's length.
    following = F.lead("session_start").over(Window.partitionBy("ip").orderBy("session_start"))
    visits = client_sessions(log).withColumn("next_start", following)
    away = F.coalesce(F.unix_micros("next_start"), F.lit(end).cast("bigint")) - F.unix_micros("session_end")
    spans = visits.groupBy(
        (F.col("product_hits") > 0).alias("saw_product"), F.floor(away / F.lit(3_600_000_000)).alias("hours")
    ).agg(count_if(F.col("next_start").isNotNull()).alias("returned"), F.count(F.lit(1)).alias("visits"))
    # One row for each number of hours.
    longer = Window.partitionBy("saw_product").orderBy(F.desc("hours"))
    shorter = Window.partitionBy("saw_product").orderBy("hours")
    at_risk = spans.withColumn("at_risk", F.sum("visits").over(longer)).where("returned > 0")
    stay = F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter)
    return at_risk.select("saw_product", "hours", "at_risk", "returned", stay.alias("still_away"))


def busy_networks(log: DataFrame, percent: int = 1) -> DataFrame:
    """Address ranges with at least ``percent`` of all lines, not counting those of busy ranges within them.

    Counts are exact.  Lines are summed for each address first, so everything after that works on addresses.
    """
    addresses = log.groupBy(W.log_ip("value").alias("ip")).agg(F.count(F.lit(1)).alias("lines"))
    known = cut_lineage(
        addresses.withColumn("networks", address_networks("ip")).where("networks IS NOT NULL").select("networks", "lines")
    )
    total = known.agg(F.sum("lines")).first()[0] or 0
    rows = known.withColumn("own_lines", F.col("lines"))
    busy = F.col("own_lines") * 100 >= F.lit(total * percent)
    levels = []
    for _ in PREFIX_LENGTHS[4]:
        level = rows.groupBy("networks").agg(F.sum("lines").alias("lines"), F.sum("own_lines").alias("own_lines"))
        levels.append(level.where(busy))
        rows = level.select(
            F.slice("networks", F.lit(2), F.size("networks")).alias("networks"),
            "lines",
            F.when(busy, 0).otherwise(F.col("own_lines")).alias("own_lines"),
        )
    network = F.split(F.get("networks", 0), "/")
    return reduce(DataFrame.union, levels).select(
        F.get(network, 0).alias("network"), F.get(network, 1).cast("int").alias("prefix_length"), "lines", "own_lines"
    )


def daily_client_summaries(log: DataFrame, precision: int = 15) -> DataFrame:
    """For each UTC day its number of lines and a sketch of its clients, of ``2 ** precision`` bytes at most."""
    lines = client_lines(log).select("ip", W.utc_day("event_time").alias("day"))
    return lines.groupBy("day").agg(F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg("ip", precision).alias("clients"))


def every_period(summaries: DataFrame, longest: int = 31) -> DataFrame:
    """All periods of up to ``longest`` days that begin and end on a day with a summary: ``first_day, last_day``."""
    days = summaries.select("day")
    ends = days.select(F.col("day").alias("first_day"), F.explode(F.sequence("day", F.date_add("day", longest - 1))).alias("day"))
    return ends.join(days, "day").select("first_day", F.col("day").alias("last_day"))


def clients_in_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Exact lines and estimated distinct clients of each period (``first_day``, ``last_day``), from daily summaries."""
    days = periods.select("*", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    return days.join(summaries, "day").groupBy("first_day", "last_day").agg(
        F.sum("lines").alias("lines"), F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("approx_clients")
    )

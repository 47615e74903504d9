"""Page sequences that many visits share.

Every page request knows the one after it in its visit.  Two common sequences
that begin at neighbouring requests and overlap in all but one page make a
sequence one page longer, so each round joins the common sequences with
themselves, shifted by one request, and drops what is no longer common.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.plans.visits import page_steps
from quarry.session import cut_lineage

VISIT = ("ip", "session_start")


def linked_requests(log: DataFrame) -> DataFrame:
    """Each page request with its visit and the next request of that visit: ``ip, session_start, line_id, next_id, page``."""
    steps, ends = page_steps(log)
    inside = Window.partitionBy("ip", "minute").orderBy("event_time", "line_id")
    onwards = Window.partitionBy("ip").orderBy("minute")
    same_visit = F.lead("session_start").over(onwards) == F.col("session_start")
    minutes = ends.select("ip", "minute", "session_start", F.when(same_visit, F.lead("first").over(onwards)["line_id"]).alias("onward"))
    return steps.withColumn("_next", F.lead("line_id").over(inside)).join(minutes, ["ip", "minute"]).select(
        *VISIT, "line_id", F.coalesce("_next", "onward").alias("next_id"), "page"
    )


def common_visit_paths(log: DataFrame, min_visits: int = 2, one_in: int = 10_000) -> DataFrame:
    """Every sequence of two or more neighbouring pages found in enough visits: ``path, visits, share``.

    Enough are ``min_visits`` visits and one in ``one_in`` of all visits that have a page, of which ``share`` is the part.
    A visit counts once however often it holds the path.  There is one round for each length up to the longest path.
    """
    requests = cut_lineage(linked_requests(log).withColumn("key", F.md5("page")))
    total = requests.select(*VISIT).distinct().count()
    enough = F.count_distinct(*VISIT) * one_in >= total

    def common(found: DataFrame, *about: str) -> DataFrame:
        counts = found.groupBy("key", *about).agg(F.count_distinct(*VISIT).alias("visits"), enough.alias("enough"))
        return cut_lineage(counts.where(F.col("enough") & (F.col("visits") >= min_visits)).drop("enough"))

    known = common(requests, "page").select("key", F.array("page").alias("path"), "visits")
    at = requests.drop("page").join(known, "key", "left_semi")
    levels = [known.limit(0)]
    while True:
        following = at.select(F.col("line_id").alias("next_id"), F.col("key").alias("tail"))
        longer = at.withColumnRenamed("key", "head").join(following, "next_id")
        longer = cut_lineage(longer.withColumn("key", F.md5(F.concat("head", "tail"))))
        counts = common(longer, "head", "tail")
        if counts.isEmpty():
            return reduce(DataFrame.union, levels).select("path", "visits", (F.col("visits") / F.lit(total)).alias("share"))
        heads = known.select(F.col("key").alias("head"), "path")
        tails = known.select(F.col("key").alias("tail"), F.element_at("path", -1).alias("last"))
        known = cut_lineage(
            counts.join(heads, "head").join(tails, "tail").select("key", F.array_append("path", F.col("last")).alias("path"), "visits")
        )
        levels.append(known)
        at = longer.drop("head", "tail").join(counts, "key", "left_semi")

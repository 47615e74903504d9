"""Abandoned carts, kept up to date while the log arrives.

Every micro-batch stores its adds-to-cart and checkouts by event day and then
judges anew the days whose answer it can change: those of its own lines, late
ones included, and those whose waiting time has run out since the last batch.
All steps replace what an earlier try of the same batch wrote, so a restart
neither loses nor doubles anything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions import weblog as W
from quarry.plans.carts import PATIENCE_HOURS, cart_events, without_checkout
from quarry.sources.tables import write_partitioned

EVENTS = "ip string, event_time timestamp, product string, day date, batch bigint"
ABANDONED = "ip string, product string, cart_time timestamp, day date"


def _newest_arrival(batch: DataFrame, folder: str, batch_id: int) -> tuple[int | None, int | None]:
    """Microseconds of the newest arrival before this batch and up to it; the latter is stored for the next batch."""
    spark = batch.sparkSession
    before = None
    if batch_id > 0:
        before = spark.read.schema("newest bigint").parquet(f"{folder}/arrivals/{batch_id - 1}").first()[0]
    newest = F.greatest(F.max(F.unix_micros("arrived_at")), F.lit(before).cast("bigint"))
    path = f"{folder}/arrivals/{batch_id}"
    batch.agg(newest.alias("newest")).write.mode("overwrite").parquet(path)
    return before, spark.read.schema("newest bigint").parquet(path).first()[0]


def _judge_days(batch: DataFrame, folder: str, batch_id: int, hours: int) -> None:
    spark = batch.sparkSession
    before, newest = _newest_arrival(batch, folder, batch_id)
    events = cart_events(batch).withColumns({"day": W.utc_day("event_time"), "batch": F.lit(batch_id).cast("bigint")})
    (
        events.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "batch").parquet(f"{folder}/events")
    )
    stored = spark.read.schema(EVENTS).parquet(f"{folder}/events")
    reach = -(-hours // 24)
    # One row for each day that the batch has lines of.
    own = {r["day"] for r in stored.where(F.col("batch") == batch_id).select("day").distinct().collect()}
    days = {day - dt.timedelta(days=back) for day in own for back in range(reach + 1)}
    if newest is not None:
        wait = hours * 3600
        last = dt.date(1970, 1, 1) + dt.timedelta(seconds=newest // 1_000_000 - wait)
        if before is not None:
            first = dt.date(1970, 1, 1) + dt.timedelta(seconds=before // 1_000_000 - wait)
            days |= {first + dt.timedelta(days=n) for n in range((last - first).days + 1)}
        days = {day for day in days if day <= last}
    judged = spark.createDataFrame([(day,) for day in sorted(days)], "day date")
    needed = {day + dt.timedelta(days=ahead) for day in days for ahead in range(reach + 1)}
    due = F.unix_micros("cart_time") + F.lit(hours * 3_600_000_000) <= F.lit(newest).cast("bigint")
    carts = (
        without_checkout(stored.where(F.col("day").isin(sorted(needed))).select("ip", "event_time", "product"), hours)
        .where(due)
        .withColumn("day", W.utc_day("cart_time"))
        .where(F.col("day").isin(sorted(days)))
    )
    # A row without a client stands for each judged day, so that a day with no abandoned cart left is replaced too.
    write_partitioned(carts.unionByName(judged, allowMissingColumns=True), f"{folder}/abandoned", "day")


def stream_abandoned_carts(
    logs: DataFrame, folder: str, hours: int = PATIENCE_HOURS, once: bool = True
) -> StreamingQuery:
    """Keep the abandoned carts of a log stream in ``folder``, together with the stream's progress.

    A cart is reported once lines have arrived from ``hours`` after it, and withdrawn when a late line shows a
    checkout in that time.  With ``once`` the stream takes what is there and stops; else it looks every ten minutes.
    """
    writer = logs.writeStream.foreachBatch(lambda batch, n: _judge_days(batch, folder, n, hours)).option(
        "checkpointLocation", f"{folder}/progress"
    )
    query = (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 minutes")).start()
    if once:
        query.awaitTermination()
    return query


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """The carts that ``stream_abandoned_carts`` holds for abandoned at present: ``ip, product, cart_time``."""
    return spark.read.schema(ABANDONED).parquet(f"{folder}/abandoned").where("ip IS NOT NULL").drop("day")

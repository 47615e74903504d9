"""The access log's nightly run: take in one day's arrivals and correct the daily traffic figures they touch.

Three tables of one database hold the state:

* ``client_days``: what each client did on an event day, by the date on which
  its lines arrived.  A late line finds here who was counted already.
* ``traffic_history``: the figures of every event day as each run left them.
* ``daily_traffic``: the latest figures of every event day.

A run replaces its own part of the first two tables and the restated days of
the third, so a run that is repeated, or started again after a failure,
doubles nothing.  Lines without an arrival time belong to no run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.weblog import utc_day
from quarry.operators.aggregate import count_if
from quarry.plans.weblogs import client_lines
from quarry.sources.tables import ensure_database, qualified, quote_name

_FIGURES = "lines BIGINT, product_hits BIGINT, clients BIGINT"
TABLES = {
    "client_days": ("ip STRING, lines BIGINT, product_hits BIGINT", "event_day DATE, arrival_day DATE"),
    "traffic_history": (f"event_day DATE, new_lines BIGINT, {_FIGURES}", "arrival_day DATE"),
    "daily_traffic": (_FIGURES, "event_day DATE"),
}


def create_tables(spark: SparkSession, database: str) -> None:
    """Create the state tables that are missing."""
    ensure_database(spark, database)
    for name, (columns, parts) in TABLES.items():
        by = ", ".join(part.split()[0] for part in parts.split(", "))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quote_name(qualified(database, name))} ({columns}, {parts}) "
            f"USING parquet PARTITIONED BY ({by})"
        )


def _replace_parts(df: DataFrame, name: str) -> None:
    """Replace the partitions of table ``name`` that ``df`` has rows for; the others stay."""
    spark, setting = df.sparkSession, "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    # Writes into catalog tables take the mode from the session only.
    spark.conf.set(setting, "dynamic")
    try:
        df.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(setting, before)


def arrival_days(log: DataFrame) -> list[dt.date]:
    """The UTC dates on which lines arrived, oldest first."""
    days = log.where("arrived_at IS NOT NULL").select(utc_day("arrived_at").alias("day")).distinct()
    return [row["day"] for row in days.orderBy("day").collect()]


def refresh_night(log: DataFrame, arrival_day: dt.date, database: str) -> None:
    """Take in the lines that arrived on ``arrival_day`` and restate the event days on which they fall."""
    spark = log.sparkSession
    clients, history, daily = (qualified(database, name) for name in TABLES)
    midnight = int(dt.datetime.combine(arrival_day, dt.time(), dt.timezone.utc).timestamp())
    arrived = (F.col("arrived_at") >= F.timestamp_seconds(F.lit(midnight))) & (
        F.col("arrived_at") < F.timestamp_seconds(F.lit(midnight + 86400))
    )
    new = client_lines(log.where(arrived)).groupBy("ip", utc_day("event_time").alias("event_day")).agg(
        F.count(F.lit(1)).alias("lines"), count_if(F.col("is_hit")).alias("product_hits")
    )
    _replace_parts(new.withColumn("arrival_day", F.lit(arrival_day)), clients)

    # One value per restated calendar day.
    tonight = spark.table(clients).where(F.col("arrival_day") == F.lit(arrival_day))
    days = [row["event_day"] for row in tonight.select("event_day").distinct().collect()]
    if not days:
        return
    known = spark.table(clients).where(F.col("event_day").isin(days) & (F.col("arrival_day") <= F.lit(arrival_day)))
    added = F.when(F.col("arrival_day") == F.lit(arrival_day), F.col("lines")).otherwise(0)
    per_client = known.groupBy("event_day", "ip").agg(
        F.sum(added).alias("new_lines"), F.sum("lines").alias("lines"), F.sum("product_hits").alias("product_hits")
    )
    figures = per_client.groupBy("event_day").agg(
        *[F.sum(c).alias(c) for c in ("new_lines", "lines", "product_hits")], F.count(F.lit(1)).alias("clients")
    )
    _replace_parts(figures.withColumn("arrival_day", F.lit(arrival_day)), history)

    # An older night that is run again must not undo what later ones added.
    latest = Window.partitionBy("event_day").orderBy(F.desc("arrival_day"))
    states = spark.table(history).where(F.col("event_day").isin(days)).withColumn("age", F.row_number().over(latest))
    _replace_parts(states.where("age = 1"), daily)


def refresh_all_nights(log: DataFrame, database: str) -> DataFrame:
    """One run per arrival date of ``log``, oldest first; return the figures as each run left them."""
    create_tables(log.sparkSession, database)
    for day in arrival_days(log):
        refresh_night(log, day, database)
    return log.sparkSession.table(qualified(database, "traffic_history")).select(
        "arrival_day", "event_day", "new_lines", "lines", "product_hits", "clients"
    )

"""Intermediate tables in the cluster's shared folder, and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir

#: Whole texts that Spark hands to Python at a time: a few MB, where its usual 10,000 rows take tens of MB in each process.
TEXTS_AT_ONCE = 1000

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def few_texts_at_once(spark: SparkSession) -> None:
    """From now on Python functions of this session get at most ``TEXTS_AT_ONCE`` rows at a time."""
    if not 0 < int(spark.conf.get(_BATCH_ROWS)) <= TEXTS_AT_ONCE:
        spark.conf.set(_BATCH_ROWS, str(TEXTS_AT_ONCE))


def stored_texts(df: DataFrame, *partition_by: str) -> DataFrame:
    """``stored`` for what Python makes of whole texts, which it gets ``TEXTS_AT_ONCE`` at a time."""
    conf = df.sparkSession.conf
    before = conf.get(_BATCH_ROWS)
    few_texts_at_once(df.sparkSession)
    try:
        return stored(df, *partition_by)
    finally:
        conf.set(_BATCH_ROWS, before)


def stored(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under ``spark.checkpoint.dir`` and read it back.

    What was computed survives the loss of any executor, and later plans start
    from the file.  The folder belongs to the running application.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{spark.sparkContext.applicationId}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark ``df`` for a broadcast join when it has few rows, else leave the join to Spark.

    For tables of a few fixed-width columns, whose row count bounds their size.
    ``df`` should be stored, as its rows are counted first.
    """
    return F.broadcast(df) if df.count() <= max_rows else df

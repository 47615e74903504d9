"""Restart-safe streaming load of both loan extracts into ``loan_data``.

Each extract is read as its own stream from its own landing folder, with
its own checkpoint, so progress is tracked per source.  Every micro-batch is
written with ``foreachBatch`` into a partition named after its source and
batch id, replacing that partition only: a batch replayed after a failure
rewrites the same rows instead of adding them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.loans import LOAN_COLUMNS, LOAN_SCHEMA, conform_large, conform_small
from quarry.sources.tables import ensure_database, qualified
from quarry.streaming.sinks import ensure_batch_table, start_batches

SMALL_SCHEMA = (
    "LoanAmount string, City string, State string, Zip string, NAICSCode string, BusinessType string, "
    "NonProfit string, JobsRetained string, DateApproved string, Lender string"
)
LARGE_SCHEMA = (
    "LoanRange string, BusinessName string, Address string, City string, State string, Zip string, "
    "NAICSCode string, BusinessType string, NonProfit string, JobsRetained string, DateApproved string, "
    "Lender string"
)


def loan_stream(spark: SparkSession, landing_dir: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing folder of extract Parquet files read as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def stream_load_loans(
    spark: SparkSession,
    small_landing: str,
    large_landing: str,
    database: str,
    checkpoint_root: str,
    state: str = "TX",
    once: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Load new small rows and new in-state large rows into ``<database>.loan_data``."""
    ensure_database(spark, database)
    table = qualified(database, "loan_data")
    ensure_batch_table(spark, table, LOAN_SCHEMA)
    small = conform_small(loan_stream(spark, small_landing, SMALL_SCHEMA, max_files_per_trigger))
    large = conform_large(loan_stream(spark, large_landing, LARGE_SCHEMA, max_files_per_trigger), state)
    root = checkpoint_root.rstrip("/")
    return [
        start_batches(small, table, LOAN_COLUMNS, "small", f"{root}/small", once),
        start_batches(large, table, LOAN_COLUMNS, "large", f"{root}/large", once),
    ]

"""Catalog tables: create databases, overwrite, append, replace and read back.

Tables are stored as Parquet through the session catalog.  Names are checked
and quoted before they reach SQL text.  None of the writes is atomic: a reader
that looks while a table is replaced may see it missing.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*\Z")


def quote_name(name: str) -> str:
    """Validate a (possibly database-qualified) identifier and back-quote its parts."""
    parts = name.split(".")
    for part in parts:
        if not _NAME.match(part):
            raise ValueError(f"not a valid table or database name: {name!r}")
    return ".".join(f"`{p}`" for p in parts)


def qualified(database: str, table: str) -> str:
    """``database.table``, validated."""
    quote_name(database)
    quote_name(table)
    return f"{database}.{table}"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if it is missing, optionally at ``location``.

    With Spark's in-memory catalog every application starts with no
    databases, while the warehouse folder keeps the files of earlier
    applications; a new database at the default place would then collide with
    those leftovers.  So, when no location is given and the catalog is
    in-memory, the database gets a folder of its own for this application.
    """
    if spark.catalog.databaseExists(database):
        return
    quote_name(database)
    if location is None and spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "in-memory":
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        app = re.sub(r"[^A-Za-z0-9_-]", "_", spark.sparkContext.applicationId)
        location = f"{warehouse}/{database}-{app}.db"
    ddl = f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}"
    if location is not None:
        ddl += " LOCATION '" + location.replace("'", "\\'") + "'"
    spark.sql(ddl)


def overwrite_table(df: DataFrame, name: str, partition_by: str | None = None) -> None:
    """Create or replace the Parquet table ``name`` (schema included) with the rows of ``df``.

    ``df`` must not read ``name`` itself.  With ``partition_by`` each value of
    that column gets a folder, written by as many tasks as its size asks for.
    """
    quote_name(name)
    writer = (df.hint("rebalance", partition_by) if partition_by else df).write.mode("overwrite").format("parquet")
    (writer.partitionBy(partition_by) if partition_by else writer).saveAsTable(name)


def append_table(df: DataFrame, name: str) -> None:
    """Append ``df`` to the Parquet table ``name``, creating it if missing.

    Columns are matched by name.  A second run appends the rows again.
    """
    quote_name(name)
    df.write.mode("append").format("parquet").saveAsTable(name)


def replace_table(df: DataFrame, name: str) -> None:
    """Drop ``name`` if present (whatever its schema or format) and rebuild it from ``df`` as Parquet."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")
    df.write.mode("overwrite").format("parquet").saveAsTable(name)


def count_rows(df: DataFrame, alias: str = "RecordCount") -> DataFrame:
    """One row holding the number of rows of ``df`` (0 when empty) as a bigint."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def table_count(spark: SparkSession, name: str) -> int:
    """Row count of a stored table, logged as the post-load check."""
    n = spark.table(name).count()
    log.info("%s holds %d rows", name, n)
    return n


def write_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` as Parquet under ``path`` partitioned by ``column``.

    Only the partitions present in ``df`` are replaced; other partitions
    already under ``path`` are left alone (dynamic partition overwrite).
    Rows are gathered by value, and Spark splits a value with many rows over
    as many writer tasks as its size asks for.
    """
    (
        df.hint("rebalance", column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )

"""Session helpers: a configured local session and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Streaming progress and lineage cuts go there so that they survive the
    loss of any executor.  Raises when the session names none.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the session's checkpoint folder and return it without its lineage.

    A reliable ``checkpoint()`` survives the loss of any executor and keeps
    the plans of iterative jobs short.  Raises when the session names no
    checkpoint folder: caching instead would keep the whole lineage in every
    later plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def local_session(app_name: str = "quarry", cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session tuned for small inputs: AQE on, UI off, UTC session time."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )

"""Drop lines that many documents repeat, with an index kept as levelled sorted runs.

Each batch of documents adds one run to the index: a Parquet file set sorted by
line hash, with the number of the batch's documents that hold the line and the
largest of their ids.  When ``fan_in`` runs of one level have gathered, they
are merged into one run of the next level, so a line hash is rewritten only
about log(batches) times.  A batch of documents is filtered by a merge
anti-join of its lines with the runs: a line goes when enough documents hold
it and one of them has a larger id.

A line's key is the line without white space at both ends and with A-Z in
lower case; keys shorter than ``min_chars`` code points are never dropped.
Hashes have 128 bits.  A null text is one empty line.  Documents without an id
keep all lines and are not counted; rows that repeat an id count as one
document.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.expressions import with_value
from quarry.llm.scratch import stored
from quarry.session import checkpoint_dir

_WHITE = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The form in which lines are compared."""
    bare = F.btrim(line, F.lit(_WHITE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _UPPER.lower()))


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def keyed_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """``(doc_id, text_hash, place, h1, h2)`` for each line of ``docs (doc_id, text)`` that is long enough."""
    lines = docs.where("doc_id IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(text_lines(F.col("text"))).alias("place", "line")
    )
    keyed = lines.select("doc_id", "text_hash", "place", line_key(F.col("line")).alias("key"))
    return keyed.where(F.char_length("key") >= min_chars).select(
        "doc_id", "text_hash", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")
    )


class LineRuns:
    """The index: runs by level, each a folder under ``path``."""

    def __init__(self, spark: SparkSession, path: str, fan_in: int = 4):
        self.spark, self.path, self.fan_in = spark, path, fan_in
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Add the lines of one batch; batches have no document in common."""
        counted = lines.groupBy("h1", "h2").agg(
            F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("newest")
        )
        self._put(counted, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        folder = f"{self.path}/level={level}/{uuid.uuid4().hex}"
        run.sortWithinPartitions("h1", "h2").write.parquet(folder)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(self.spark.read.schema(run.schema).parquet(folder))
        if len(self.levels[level]) == self.fan_in:
            full, self.levels[level] = self.levels[level], []
            self._put(merged(full), level + 1)

    def lines(self) -> DataFrame:
        """Every line hash with its totals over all runs."""
        runs = [run for level in self.levels for run in level]
        return runs[0] if len(runs) == 1 else merged(runs)


def merged(runs: list[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, runs)
        .groupBy("h1", "h2")
        .agg(F.sum("documents").alias("documents"), F.max("newest").alias("newest"))
    )


def drop_repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_chars: int = 20,
    min_documents: int = 3,
    batches: int = 4,
) -> DataFrame:
    """``docs`` with repeated lines taken out of the text, ``n_lines`` (before) and ``n_dropped``.

    Lines held by ``min_documents`` or more documents stay only in the document
    with the largest id.  The ids must be ordered by age, newest largest.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    lines = stored(
        keyed_lines(texts, min_chars).withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")),
        "batch",
    )
    index = LineRuns(spark, f"{checkpoint_dir(spark)}/lines-{uuid.uuid4().hex}")
    for batch in range(batches):
        index.add(lines.where(F.col("batch") == batch))
    spread = index.lines().where(F.col("documents") >= min_documents).select("h1", "h2", "newest")
    gone = (
        lines.join(spread, ["h1", "h2"])
        .where(F.col("doc_id") < F.col("newest"))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("place").alias("gone"))
    )
    split = text_lines(F.col("text"))
    dropped = F.coalesce(F.col("gone"), F.array().cast("array<int>"))
    stay = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), dropped)
    kept = F.array_join(with_value(split, lambda lines: F.transform(stay, lambda i: F.get(lines, i))), "\n")
    new = {
        text_column: F.when(F.size(dropped) > 0, kept).otherwise(F.coalesce(F.col("text"), F.lit(""))),
        "n_lines": F.size(split).cast("long"),
        "n_dropped": F.size(dropped).cast("long"),
    }
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(id_column).alias("doc_id"),
        F.col(text_column).alias("text"),
        F.xxhash64(text_column).alias("text_hash"),
    )
    return rows.join(gone, ["doc_id", "text_hash"], "left").select(
        *[new.pop(c).alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns],
        *[column.alias(c) for c, column in new.items()],
    )

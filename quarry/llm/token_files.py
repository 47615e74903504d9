"""Count the tokens of each document in flat token files that have no index.

Such a file is nothing but token identifiers of a fixed width, each document
ended by the end-of-document identifier.  Files are cut into blocks of equal
size, whichever documents they fall into, so many tasks share one large file.
Each task searches its blocks for the separator with vectorised comparisons.
A document that crosses blocks is put together by a prefix scan over one small
row per block: the last separator before a block tells where its first
document began.

Tokens after the last separator of a file form a last document that lacks its
end.  Empty files have no documents.  Files are opened through pyarrow's file
systems, which cover local, shared, HDFS and object storage paths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quarry.llm.scratch import stored

BLOCK_TOKENS = 1 << 21


def file_system(path: str) -> tuple[FileSystem, str]:
    """The pyarrow file system of a path as Spark writes it, and the path in it."""
    return FileSystem.from_uri(path[len("file:") :] if path.startswith("file:/") and path[6:7] != "/" else path)


def _scan(batches: Iterator[pa.RecordBatch], dtype: str, separator: int) -> Iterator[pa.RecordBatch]:
    kind = np.dtype(dtype)
    for batch in batches:
        for file, block, begin, count in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
            system, path = file_system(file)
            with system.open_input_file(path) as source:
                tokens = np.frombuffer(source.read_at(count * kind.itemsize, begin * kind.itemsize), dtype=kind)
            ends = np.flatnonzero(tokens == separator).astype(np.int64) + begin
            yield pa.RecordBatch.from_arrays(
                [pa.array([file]), pa.array([block]), pa.array([begin + count]), pa.array([ends])],
                ["file", "block", "upto", "ends"],
            )


def document_lengths(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
    glob: str = "*",
) -> DataFrame:
    """``(file, place, tokens, ended)``: each document's place in its file, from 0, and tokens without the separator.

    ``dtype`` is the numpy type of an identifier.  Raises when a file's size is
    not a whole number of identifiers.
    """
    width = np.dtype(dtype).itemsize
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(path)
    ).select(F.col("path").alias("file"), "length")
    whole = F.when(F.col("length") % width == 0, F.col("length") / width).otherwise(
        F.raise_error(F.concat(F.lit("not a whole number of tokens: "), F.col("file")))
    )
    blocks = (
        files.where("length > 0")
        .withColumn("size", whole.cast("long"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / block_tokens))))
        .withColumn("begin", F.col("block") * block_tokens)
        .select("file", "block", "begin", F.least(F.lit(block_tokens), F.col("size") - F.col("begin")).alias("count"))
        .repartition(F.col("file"), F.col("block"))
    )
    found = stored(
        blocks.mapInArrow(
            lambda batches: _scan(batches, dtype, separator), "file string, block long, upto long, ends array<long>"
        )
    )
    ahead = W.partitionBy("file").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    before = found.select("file", "block", F.array_max("ends").alias("end"), F.size("ends").alias("number")).select(
        "file",
        "block",
        F.coalesce(F.max("end").over(ahead), F.lit(-1)).alias("last_end"),
        F.coalesce(F.sum("number").over(ahead), F.lit(0)).alias("documents"),
        F.lead("block").over(W.partitionBy("file").orderBy("block")).isNull().alias("last"),
    )
    stitched = found.join(before, ["file", "block"])
    # The last block of a file closes a document that has no separator.
    open_end = F.col("last") & (F.coalesce(F.array_max("ends"), F.col("last_end")) < F.col("upto") - 1)
    ends = F.when(open_end, F.concat("ends", F.array("upto"))).otherwise(F.col("ends"))
    return (
        stitched.select("file", "upto", "last_end", "documents", ends.alias("ends"))
        .select(
            "file",
            "upto",
            "documents",
            F.posexplode(F.arrays_zip(F.col("ends").alias("end"), F.concat(F.array("last_end"), "ends").alias("previous"))),
        )
        .where("col.end IS NOT NULL")
        .select(
            "file",
            (F.col("documents") + F.col("pos")).alias("place"),
            (F.col("col.end") - F.col("col.previous") - 1).alias("tokens"),
            (F.col("col.end") < F.col("upto")).alias("ended"),
        )
    )

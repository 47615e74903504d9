"""The training-data pipeline: from crawled documents to shards, one written table per stage.

``run(spark, data_dir)`` applies the stages of ``STAGES`` in order.  Each stage
takes the documents that the one before it kept.  Null texts count as empty,
rows without an id or with a repeated one are judged by their own texts, and an
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import drop_contaminated
from quarry.llm.jobs import toxicity_model
from quarry.llm.mixing import mix_sources, spread_copies
from quarry.llm.near_duplicates import drop_near_duplicates
from quarry.llm.scratch import few_texts_at_once, stored
from quarry.llm.sharding import assign_shards
from quarry.llm.toxicity import toxicity_score
from quarry.sources import read_table

SHARDS = 16


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.5; documents without an id are judged like all others."""
    model = toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    few_texts_at_once(spark)  # the scores are computed when the result is written
    return docs.where(toxicity_score(spark, model, F.col("text")) < 0.5)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice."""
    return mix_sources(docs, max_repeats=2.0).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the shard that each belongs to; ``mix_order`` sorts a shard into the mixture, copies apart."""
    return assign_shards(spread_copies(docs), [1.0] * SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

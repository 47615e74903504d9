"""Runnable jobs over a folder with the tables ``documents``, ``benchmark``, ``labels`` and ``pages``.

Each takes the session and the folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.collocations import collocations
from quarry.llm.decontamination import find_benchmark_items
from quarry.llm.line_dedup import drop_repeated_lines
from quarry.llm.mixing import mix_sources
from quarry.llm.near_duplicates import near_duplicate_groups
from quarry.llm.neighbours import nearest_neighbours
from quarry.llm.quality import quality_scores, text_features, train_quality
from quarry.llm.samples import labelled_documents, with_labels
from quarry.llm.scratch import stored
from quarry.llm.sharding import shard_plan
from quarry.llm.toxicity import ToxicityModel, toxicity_scores, train_toxicity
from quarry.llm.url_rules import DEFAULT_PATTERNS, judge_urls
from quarry.llm.vectors import usable_vectors
from quarry.llm.whitening import fit_whitening, identity_error, whitened
from quarry.sources import read_table

#: Sites that are blocked or allowed whatever their URLs look like.
SITE_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels no model learns from."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == 0


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items inside documents: one row per document and item."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; 0.3 or more is worth keeping."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    described = stored(text_features(docs.withColumn("has_text", F.col("text").isNotNull()), "doc_id", "has_text"))
    labelled = with_labels(described.where("has_text"), labels.where(~held_out(F.col("doc_id"))), "quality")
    return quality_scores(described, train_quality(labelled, cut=0.3)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The network trained on all labelled documents that are not held out."""
    return train_toxicity(labelled_documents(docs, labels.where(~held_out(F.col("doc_id"))), "toxic"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; 0.5 or more is toxic."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return toxicity_scores(docs, toxicity_model(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, out of 16."""
    return shard_plan(read_table(spark, data_dir, "documents"), 16)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once repeated lines are dropped, as line counts and a digest."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a mixture in which no source is repeated more than twice as often as another."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, max_repeats=2.0).drop("text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is blocked or allowed, and by which rule."""
    return judge_urls(read_table(spark, data_dir, "pages"), SITE_RULES + DEFAULT_PATTERNS)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words that hold together most in each language."""
    return collocations(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 strongest whitened components of every embedding, one row each.

    Entries are first brought to whole numbers (64 steps to a unit), and each
    distinct vector counts once in the statistics.  ``deviation`` is the vector's exact squared distance
    from the mean times ``n`` squared, null where it exceeds 64 bits.
    """
    whole = F.transform("embedding", lambda c: F.try_add(F.floor(c.cast("double") * 64), F.lit(1_000_000)))
    rows = usable_vectors(read_table(spark, data_dir, "embeddings"), "embedding").select("vec_id", whole.alias("x"))
    rows = rows.where(~F.exists("x", lambda x: x.isNull()))  # entries beyond whole numbers of 64 bits
    distinct = stored(rows.select("x").distinct())
    model = fit_whitening(distinct, "x", 16)
    n = model.count
    sums = [n * int(origin) + int(extra) for origin, extra in zip(model.origin, model.sums, strict=True)]
    apart = F.zip_with("x", F.array(*map(F.lit, sums)).cast("array<long>"), lambda x, s: F.lit(n) * x - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, y: F.try_add(total, F.try_multiply(y, y)))
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return rows.select(
        "vec_id", deviation.alias("deviation"), F.posexplode(whitened(model, F.col("x"))).alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(identity_error(distinct, "x", model)).alias("identity_error"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)

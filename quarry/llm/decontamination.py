"""Find benchmark items inside documents: size-partitioned min-hash search, then exact containment.

Texts are compared as sets of five-word shingles of lower-cased words; a word is
a run of ASCII letters and digits and of non-ASCII characters.  An
item counts as contained when a document holds at least ``containment`` of its
shingles.  Items are partitioned by size into classes whose bounds double.
Each item's signature is its shingles with the smallest hashes, one more than
an item of its class may lack: a document that contains the item therefore
holds at least one of them, and none is missed however long the document is.
Document shingles with a hash above all signatures never leave the scan.
Documents that hit a signature are read again and their containment is counted
over all shingles of the item.

Defined results: items with fewer than five words have no shingle and are
never found; null and empty texts contain nothing; repeated items are reported
each under its own id; documents without an id are not reported; rows that
repeat a document id count as one document holding all their shingles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.scratch import broadcast_if_small, stored

SHINGLE_WORDS = 5


def shingles_of(texts: DataFrame, key: str, text: str, size: int = SHINGLE_WORDS) -> DataFrame:
    """``(key, hash)`` for every run of ``size`` words, with repeats.

    The word hashes stay in place while the positions are exploded, so shingles are
    formed in generated code and no row carries more than its hash onwards.
    """
    words = F.transform(F.array_remove(F.split(F.lower(text), r"[\x00-/:-@\[-`{-\x7f]+"), ""), lambda w: F.xxhash64(w))
    return (
        texts.select(key, words.alias("words"))
        .select(
            key, "words", F.explode(F.when(F.size("words") >= size, F.sequence(F.lit(0), F.size("words") - size))).alias("at")
        )
        .select(key, F.xxhash64(*[F.get("words", F.col("at") + i) for i in range(size)]).alias("hash"))
    )


def _signatures(shingles: DataFrame, containment: float) -> DataFrame:
    """``(hash, item_id)`` of each item's smallest hashes; their number depends on the item's size class."""
    listed = shingles.groupBy("item_id").agg(F.array_sort(F.collect_set("hash")).alias("hashes"))
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("hashes").cast("double"))))
    kept = F.least(F.size("hashes"), F.floor(largest * (1 - containment) + 1e-9).cast("int") + 1)
    return listed.select("item_id", F.explode(F.slice("hashes", F.lit(1), kept)).alias("hash"))


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """One row per document and item it contains: both ids, ``shared`` and ``item_shingles`` counts, ``containment``."""
    shingles = stored(
        shingles_of(
            benchmark.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text")), "item_id", "text"
        ).distinct()
    )
    signatures = stored(_signatures(shingles, containment))
    highest = signatures.agg(F.max("hash")).first()[0]
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).where("doc_id IS NOT NULL")
    hits = stored(
        shingles_of(texts, "doc_id", "text")
        .where(F.col("hash") <= F.lit(highest).cast("long"))
        .join(broadcast_if_small(signatures), "hash")
        .select("doc_id", "item_id")
        .distinct()
    )
    suspects = stored(hits.select("doc_id").distinct())
    held = (
        shingles_of(texts.join(broadcast_if_small(suspects), "doc_id"), "doc_id", "text")
        .join(broadcast_if_small(shingles), "hash")
        .distinct()
    )
    sizes = shingles.groupBy("item_id").agg(F.count(F.lit(1)).alias("item_shingles"))
    return (
        held.join(hits, ["doc_id", "item_id"], "left_semi")
        .groupBy("doc_id", "item_id")
        .agg(F.count(F.lit(1)).alias("shared"))
        .join(sizes, "item_id")
        .withColumn("containment", F.col("shared") / F.col("item_shingles"))
        .where(F.col("shared") >= F.col("item_shingles") * containment - 1e-9)
        .select(F.col("doc_id").alias(id_column), F.col("item_id").alias(item_column), "shared", "item_shingles", "containment")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The documents that contain no benchmark item; rows without an id stay."""
    found = stored(find_benchmark_items(docs, benchmark, id_column=id_column, **options).select(id_column).distinct())
    return docs.join(broadcast_if_small(found), id_column, "left_anti")

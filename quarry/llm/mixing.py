"""Mix sources to target weights: temperature, bisection and budgeted block permutations.

A source with the share ``p`` of all tokens gets the weight ``p ** a``,
normalised.  ``a = 1`` keeps the natural mixture and ``a = 0`` gives every
source the same weight.  The exponent is the largest one that meets the target:
either an entropy of the weights, as a share of the largest possible, or a
limit on how often the documents of any source are repeated.  It is found by
bisection over one small row per source.

The budget defaults to the smallest with which no document is left out: the
source that is repeated least is taken once.  To spend its part of the budget
a source gives whole passes over its documents, then one pass in part.  A pass
takes the source's blocks of documents in an order of its own, so a part of a
pass is a fair sample; the last block is taken in part.

Defined results: documents without a source form a source of their own; a
document's tokens are its words and one end mark, so empty texts count too;
repeated rows are documents of their own; an empty table stays empty.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quarry.llm.scratch import broadcast_if_small, stored

STEPS = 30


def word_tokens(text: Column) -> Column:
    """Words parted by single blanks or line ends, and one end mark: a cheap stand-in for a token count."""
    plain = F.coalesce(text, F.lit(""))
    return F.char_length(plain) - F.char_length(F.translate(plain, " \n", "")) + 2


def _measure(sources: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """For each exponent the entropy as a share of the largest, and the repetitions of the most repeated source."""
    row = sources.agg(
        F.count(F.lit(1)),
        *[
            f(F.exp(F.lit(a) * F.log("share")) * extra)
            for a in exponents
            for f, extra in ((F.sum, F.lit(1.0)), (F.sum, F.log("share")))
        ],
        *[f(F.lit(a - 1.0) * F.log("share")) for a in exponents for f in (F.min, F.max)],
    ).first()
    n, k = row[0], len(exponents)
    out = []
    for i, a in enumerate(exponents):
        total, logs = row[1 + 2 * i], row[2 + 2 * i]
        least, most = row[1 + 2 * k + 2 * i], row[2 + 2 * k + 2 * i]
        entropy = math.log(total) - a * logs / total
        out.append((entropy / math.log(n) if n > 1 else 1.0, math.exp(most - least)))
    return out


def find_exponent(sources: DataFrame, min_entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The exponent for ``sources (share)``: the flattest mixture within ``max_repeats``, or the least flat with ``min_entropy``.

    Each pass over the sources halves the range three times.
    """
    if (min_entropy is None) == (max_repeats is None):
        raise ValueError("give either min_entropy or max_repeats")
    low, high = 0.0, 1.0
    for _ in range(STEPS // 3):
        inner = [low + (high - low) * i / 8 for i in range(1, 8)]
        seen = _measure(sources, inner)
        if max_repeats is not None:  # repetitions fall as the exponent grows
            flat_enough = [repeats > max_repeats for _, repeats in seen]
        else:  # entropy falls as the exponent grows
            flat_enough = [entropy >= min_entropy for entropy, _ in seen]
        edges, k = [low, *inner, high], sum(flat_enough)
        low, high = edges[k], edges[k + 1]
    return high if max_repeats is not None else low


def mix_sources(
    docs: DataFrame,
    min_entropy: float | None = None,
    max_repeats: float | None = None,
    budget: float | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    blocks: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """``docs``, each row as often as the mixture takes it, with ``mix_pass`` and ``mix_order``.

    Give ``min_entropy`` (0 to 1) or ``max_repeats``.  ``budget`` is in tokens
    as ``word_tokens`` counts them.  Sorted by ``mix_order`` (0 to 1), every
    stretch of the result holds the sources in their target weights.
    """
    named = [c for c in docs.columns if c not in ("mix_pass", "mix_order")]
    rows = docs.select(
        F.struct(*named).alias("row"),
        F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("source"),
        F.xxhash64(id_column, text_column).alias("key"),
    ).withColumn("block", F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(blocks)).cast("int"))

    counted = rows.withColumn("tokens", word_tokens(F.col("row")[text_column]).cast("long"))
    sizes = stored(counted.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")))
    totals = sizes.groupBy("source").agg(F.sum("tokens").alias("total"))
    everything = totals.agg(F.sum("total")).first()[0]
    if not everything:
        return docs.select(*named, F.lit(0).alias("mix_pass"), F.lit(0.0).alias("mix_order"))
    shares = stored(totals.withColumn("share", F.col("total") / F.lit(everything)))
    exponent = find_exponent(shares, min_entropy, max_repeats)
    weights = shares.withColumn("weight", F.pow("share", F.lit(exponent)))
    norm, fullest = weights.agg(F.sum("weight"), F.max(F.col("total") / F.col("weight"))).first()
    spend = fullest * norm if budget is None else budget
    plan = weights.select("source", "total", (F.lit(spend / norm) * F.col("weight")).alias("spend")).withColumn(
        "passes", F.floor(F.col("spend") / F.col("total") + 1e-9).cast("int")
    )

    # Where each block begins in each pass; one row for each block and pass.
    turns = (
        sizes.join(plan, "source")
        .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), F.col("passes"))))
        .withColumn("turn", F.xxhash64("source", "block", "mix_pass", F.lit(seed)))
    )
    before = W.partitionBy("source", "mix_pass").orderBy("turn", "block").rowsBetween(W.unboundedPreceding, -1)
    starts = stored(
        turns.select(
            "source",
            "block",
            "mix_pass",
            "passes",
            "spend",
            "tokens",
            (F.col("mix_pass") * F.col("total") + F.coalesce(F.sum("tokens").over(before), F.lit(0))).alias("start"),
        ).where((F.col("mix_pass") < F.col("passes")) | (F.col("start") < F.col("spend")))
    )
    # A row's place inside its block is drawn from its key.
    inside = (F.shiftrightunsigned(F.xxhash64("key", F.lit("place")), 11).cast("double") + 0.5) / float(1 << 53)
    return (
        rows.join(broadcast_if_small(starts, 250_000), ["source", "block"])
        .withColumn("position", F.col("start") + starts["tokens"] * inside)
        .where((F.col("mix_pass") < F.col("passes")) | (F.col("position") < F.col("spend")))
        .select("row.*", "mix_pass", F.least(F.col("position") / F.col("spend"), F.lit(1.0)).alias("mix_order"))
    )


def spread_copies(mixed: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """A stored mixture with ``mix_pass``, numbering the copies of a document from 0, and ``mix_order``, 0 to 1.

    Sorted by ``mix_order`` the copies of a document lie apart, and every stretch
    holds the sources as often as the whole does.  Columns of these names are replaced.
    """
    named = [c for c in mixed.columns if c not in ("mix_pass", "mix_order")]
    copies = W.partitionBy("key")
    place = F.shiftrightunsigned(F.xxhash64("key", F.lit("order")), 11).cast("double") / float(1 << 53)
    return (
        mixed.select(F.struct(*named).alias("row"), F.xxhash64(id_column, text_column).alias("key"))
        .withColumn("mix_pass", F.row_number().over(copies.orderBy("key")) - 1)
        .select("row.*", "mix_pass", ((F.col("mix_pass") + place) / F.count(F.lit(1)).over(copies)).alias("mix_order"))
    )

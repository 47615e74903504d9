"""Graph operators on edge lists: PageRank and connected components.

With dangling mass spread like the teleport term (evenly), the PageRank
vector is the normalised solution ``s = x / sum(x)`` of the sparse system
``x = (1-d)/N + d * P^T x`` in which nodes without out-edges pass nothing
on (Langville and Meyer, "Deeper inside PageRank", 2004).  That system needs
no global sum per step, so ``unroll`` steps are chained into one plan - each
a join of the scores with the normalised edges and a ``groupBy`` on the
target - and then checkpointed to the session's checkpoint folder, which
the session must name: lineage stays short, a lost executor recomputes at
most one round, and the driver sees one number per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def _step(x: DataFrame, trans: DataFrame, base: float, damping: float) -> DataFrame:
    # Each node sends its score along its out-edges and its own score back to itself (as "old"),
    # so every node appears in the output and the plan reads the previous scores once.
    joined = x.join(trans, x["node"] == trans["src"], "left")
    own = F.col("x") / F.coalesce(F.col("outdeg"), F.lit(1)).cast("double")
    messages = joined.select(
        F.explode(
            F.array(
                F.struct(F.col("dst").alias("t"), (F.col("x") * F.col("p")).alias("c"), F.lit(0.0).alias("o")),
                F.struct(F.col("node").alias("t"), F.lit(0.0).alias("c"), own.alias("o")),
            )
        ).alias("m")
    ).select("m.*").where(F.col("t").isNotNull())
    return messages.groupBy("t").agg(F.sum("c").alias("c"), F.sum("o").alias("old")).select(
        F.col("t").alias("node"), (F.lit(base) + F.lit(damping) * F.col("c")).alias("x"), "old"
    )


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tol: float = 1e-11,
    max_iter: int = 400,
    unroll: int = 10,
) -> DataFrame:
    """Stationary scores ``(node, score)`` of the damped random walk on ``edges``.

    ``s(v) = (1-d)/N + d * (sum_u s(u) w(u,v)/W(u) + sum_{u dangling} s(u)/N)``.
    Iteration stops when a step changes the scores by less than ``tol`` (L1);
    raises when ``max_iter`` steps do not reach that.  Scores sum to 1.
    """
    spark = edges.sparkSession
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w"))
    e = e.groupBy("src", "dst").agg(F.sum("w").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("out_weight"), F.count(F.lit(1)).alias("outdeg"))
    # Hash-partitioned on the join key once, so each step only shuffles the scores.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    trans = (
        e.join(out_w, "src")
        .select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p"), "outdeg")
        .repartition(parts, "src")
    )
    trans = cut_lineage(trans)
    nodes = cut_lineage(e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    base = (1.0 - damping) / n
    x = nodes.select("node", F.lit(1.0 / n).alias("x"))
    done = 0
    previous = None
    while done < max_iter:
        for _ in range(min(unroll, max_iter - done)):
            x = _step(x.select("node", "x"), trans, base, damping)
            done += 1
        x = cut_lineage(x)
        if previous is not None:
            previous.unpersist()
        previous = x
        delta = x.agg(F.sum(F.abs(F.col("x") - F.col("old")))).first()[0]
        if delta < tol:
            break
    else:
        raise RuntimeError(f"scores still change by {delta} after {max_iter} steps")
    total = x.agg(F.sum("x")).first()[0]
    return x.select(F.col("node"), (F.col("x") / F.lit(total)).alias("score"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node of an undirected edge list; a component is named by its smallest node.

    Alternates the large-star and small-star steps of Kiveris, Lattanzi,
    Mirrokni, Rastogi and Vassilvitskii ("Connected components in MapReduce
    and beyond", 2014) until every component is a star around its smallest node,
    which takes a number of rounds about logarithmic in the nodes.  A hub's edges are never gathered:
    each step takes a minimum per node and joins it back.  Edges with a null
    end are left out.
    """

    def directed(e: DataFrame) -> DataFrame:
        return e.select("u", "v").union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))

    def joined_to_least(near: DataFrame) -> DataFrame:
        least = near.groupBy("u").agg(F.min("v").alias("m"))
        return near.join(least, "u").select("u", "v", F.least("u", "m").alias("m"))

    def clean(e: DataFrame) -> DataFrame:
        return e.where("u <> v").select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()

    def only_stars(e: DataFrame) -> bool:
        # In a star every outer node has one edge, and its centre is no outer node of another.
        ends = e.select(F.lit(1).alias("outer"), F.col("v").alias("node")).union(e.select(F.lit(0), "u").distinct())
        uses = ends.groupBy("node").agg(F.sum("outer").alias("outer"), F.count(F.lit(1)).alias("uses"))
        return uses.where("outer > 0 AND uses > 1").isEmpty()

    e = cut_lineage(clean(edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")))
    while not only_stars(e):
        large = clean(joined_to_least(directed(e)).where("v > u").select(F.col("m").alias("u"), "v"))
        small = joined_to_least(large.select(F.col("v").alias("u"), F.col("u").alias("v")))
        e = cut_lineage(clean(small.select("m", "v").union(small.select("m", "u")).toDF("u", "v")))
    return e.select(F.col("v").alias("node"), F.col("u").alias("component")).union(
        e.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct()
    )

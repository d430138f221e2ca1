"""Connected components of an undirected graph given as an edge DataFrame.

Uses the alternating large-star / small-star algorithm (Kiveris, Lattanzi,
Mirrokni, Rastogi, Vassilvitskii: "Connected Components in MapReduce and
Beyond", SoCC 2014), which needs O(log n) rounds of joins and aggregations.
Each round's edge set is checkpointed to the shared checkpoint folder so the
lineage stays short and a lost executor recomputes only the last round.

When the oriented edge set (larger node -> smaller node) is a forest of stars,
each star is one component and its centre is the component's smallest node;
the loop stops exactly then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.sources import catalog


def _undirected(edges: DataFrame) -> DataFrame:
    """Both orientations of every non-loop edge, as (u, v)."""
    e = edges.where(F.col("a") != F.col("b"))
    return e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's neighbourhood."""
    nbrs = _undirected(edges)
    mins = nbrs.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m"))
    return (
        nbrs.join(mins, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    oriented = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    )
    mins = oriented.groupBy("u").agg(F.min("v").alias("m"))
    moved = oriented.join(mins, "u").where(F.col("v") != F.col("m")).select(
        F.col("v").alias("a"), F.col("m").alias("b")
    )
    return moved.unionByName(mins.select(F.col("u").alias("a"), F.col("m").alias("b"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Every larger node has one smaller neighbour, and no centre is itself a leaf."""
    leaves = edges.select("a", "b")
    stats = leaves.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("a").alias("na")).first()
    if stats["n"] != stats["na"]:
        return False
    centres_as_leaves = leaves.select(F.col("b").alias("a")).distinct().join(leaves.select("a"), "a", "left_semi")
    return centres_as_leaves.limit(1).count() == 0


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", checkpoint: bool = True,
                         max_rounds: int = 200) -> DataFrame:
    """``node, component`` for every node of ``edges``; ``component`` is the component's smallest node.

    The input is read once: its cleaned edge list is checkpointed, and the
    result is checkpointed too, so callers can reuse it without recomputing
    whatever produced the edges.  Raises if the algorithm has not converged
    after ``max_rounds`` rounds (it needs about log2 of the largest
    component's size).
    """
    cleaned = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull()).select(
        F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b")
    ).distinct()
    if checkpoint:
        cleaned = catalog.checkpoint(cleaned)
    nodes = cleaned.select(F.col("a").alias("node")).unionByName(cleaned.select(F.col("b").alias("node"))).distinct()
    current = cleaned.where(F.col("a") != F.col("b"))
    for _ in range(max_rounds):
        if _is_star_forest(current):
            break
        current = _small_star(_large_star(current))
        if checkpoint:
            current = catalog.checkpoint(current)
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # Centres and isolated self-loop nodes label themselves.
    result = nodes.join(labels, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )
    return catalog.checkpoint(result) if checkpoint else result

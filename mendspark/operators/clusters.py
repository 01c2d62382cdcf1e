"""Connected components of a link table, labelled by the smallest id in each component.

Uses the alternating large-star / small-star rounds of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014): each round is a grouped minimum and a join over the edge list, and
the number of rounds grows with the logarithm of the component size, not its diameter.  A hub linked to
a third of all ids is handled by partial aggregation (the minimum) and a skew-split join, never by
gathering its neighbours in one task.  The edge list is written to the shared folder
every round so the lineage stays short and a lost executor only recomputes the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendspark.session import stored


def _both_directions(edges: DataFrame) -> DataFrame:
    return (edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
            .where(F.col("u") != F.col("v")).distinct())


def _large_star(d: DataFrame) -> DataFrame:
    # Link every neighbour larger than u to the smallest member of u's closed neighbourhood.
    m = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return d.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(d: DataFrame) -> DataFrame:
    # Link u and its smaller neighbours to the smallest of them (or u itself).
    lower = d.where(F.col("v") < F.col("u"))
    m = lower.groupBy("u").agg(F.min("v").alias("m"))
    spokes = lower.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    return spokes.unionByName(own)


def _is_star_forest(d: DataFrame) -> bool:
    """True when every non-root has exactly one neighbour and it is a root (no smaller neighbour)."""
    lower = d.where(F.col("v") < F.col("u"))
    smaller_count = lower.groupBy("u").agg(F.count(F.lit(1)).alias("n"))
    multi = smaller_count.where(F.col("n") > 1).limit(1).count()
    if multi:
        return False
    non_roots = smaller_count.select(F.col("u").alias("v"))
    # An edge from a non-root u to a larger v means u is not a leaf of a star.
    bad = d.where(F.col("v") > F.col("u")).join(non_roots.withColumnRenamed("v", "u"), "u").limit(1).count()
    return bad == 0


def connected_components(links: DataFrame, a: str, b: str, max_rounds: int = 64) -> DataFrame:
    """``(id, cluster_id, cluster_size)`` for every id in ``links``; ``cluster_id`` is the smallest id
    reachable through any chain of links.  Ids linked only to themselves form no cluster."""
    d = stored(_both_directions(links.select(F.col(a).alias("u"), F.col(b).alias("v"))), "links")
    for _ in range(max_rounds):
        d = stored(_both_directions(_large_star(d)), "links")
        d = stored(_both_directions(_small_star(d)), "links")
        if _is_star_forest(d):
            break
    else:
        raise RuntimeError("connected components did not converge")
    labels = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("cluster_id"))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select(F.col("u").alias("id"), "cluster_id", "cluster_size")

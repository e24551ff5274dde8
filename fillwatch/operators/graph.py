"""Connected components of an edge list, as DataFrame joins and aggregates.

Uses the alternating large-star / small-star method (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014): every round is a handful of
grouped minimums and joins, and the number of rounds grows with the logarithm
of the component size, not with its diameter.  Each round is checkpointed to
the session's checkpoint folder so the lineage stays short and a lost
executor only repeats one round.

Labels are node keys themselves (strings), so a component's label is its
smallest node in code-point order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillwatch.session import checkpoint_root

MAX_ROUNDS = 200


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )
    return both.where(F.col("u") != F.col("v")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's star."""
    m = e.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (
        e.join(m, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .where(F.col("u") != F.col("v"))
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    smaller = e.where(F.col("v") <= F.col("u"))
    m = smaller.groupBy("u").agg(F.min("v").alias("m"))
    moved = smaller.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    anchor = m.select("u", F.col("m").alias("v"))
    return moved.unionByName(anchor).where(F.col("u") != F.col("v"))


def _symmetric(e: DataFrame) -> DataFrame:
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges(src, dst)`` to ``component``, its smallest node."""
    checkpoint_root(edges.sparkSession)
    e = _undirected(edges).checkpoint(eager=True)
    previous = None
    for _ in range(MAX_ROUNDS):
        e = _symmetric(_large_star(e))
        e = _symmetric(_small_star(e)).checkpoint(eager=True)
        # Converged when every edge points at its component's minimum: the
        # edge set stops changing between rounds.
        signature = e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if signature == previous:
            break
        previous = signature
    else:
        raise RuntimeError("connected components did not converge")
    # After convergence each node u points to its minimum m (u > m) and the
    # minimum points to all; the label of u is min(u, min over v).
    labels = e.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("component"))
    return labels.select(F.col("u").alias("node"), "component")

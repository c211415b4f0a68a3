"""Connected components of a graph given as an edge list.

Alternating large-star / small-star rounds of Kiveris, Lattanzi, Mirrokni, Rastogi and
Vassilvitskii, "Connected Components in MapReduce and Beyond" (SoCC 2014).  The number of
rounds grows with the logarithm of the component size.  Each node's smallest neighbour is
an aggregate that combines before the shuffle and is joined back, so a node with very many
neighbours never has to pass through one task.  Every round is written to the session's
shared checkpoint folder, which keeps plans short and lets a lost executor recompute little.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.functions.lineage import materialise

log = logging.getLogger(__name__)

MAX_ROUNDS = 100


def _with_smallest(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(smallest, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's neighbourhood."""
    return _with_smallest(edges).where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    down = _with_smallest(edges.where("v < u"))
    links = F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))
    return down.select(F.explode(links).alias("e")).select("e.*").where("u != v")


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def is_star_forest(edges: DataFrame) -> bool:
    """True when every component is a star around its smallest node.

    That holds exactly when no node has two smaller neighbours, or a smaller and a
    larger one; one aggregation over the edge list decides it.
    """
    degrees = edges.groupBy("u").agg(F.count_if(F.col("v") < F.col("u")).alias("smaller"), F.count_if(F.col("v") > F.col("u")).alias("larger"))
    offending = degrees.where((F.col("smaller") > 1) | ((F.col("smaller") == 1) & (F.col("larger") > 0)))
    return offending.limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``node, component`` for every node that has an edge to another node.

    ``edges`` has columns ``u`` and ``v`` of one orderable type, each edge in either
    direction or both.  A component is named by its smallest node.
    """
    current = materialise(_symmetric(edges.where("u != v")), "component-edges")
    for round_no in range(max_rounds):
        if is_star_forest(current):
            log.info("components: stars after %d rounds", round_no)
            down = current.where("v < u")
            centres = down.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return down.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)
        current = materialise(_symmetric(_small_star(_symmetric(_large_star(current)))), "component-round")
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")

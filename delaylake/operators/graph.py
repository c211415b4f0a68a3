"""Connected groups of stops, linked by adjacency in any trip's stop list.

Nodes are (agency, stop_id); the label of a component is its smallest stop_id by
binary code points, and stops of different agencies never connect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.functions.components import connected_components
from delaylake.functions.lineage import materialise


def stop_edges(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): every non-NULL stop, and each adjacent pair of stops, in both directions.

    One pass over the feed emits, per list position, the stop itself and the pair
    with its successor in both directions; the result is materialised once.
    """
    polls = decoded.where(F.col("decode_error").isNull())
    stop_lists = F.transform(F.col("entity.trip_update.stop_time_update"), lambda stops: stops["stop_id"])
    lists = polls.select("agency", F.explode(stop_lists).alias("ids")).where(F.col("ids").isNotNull())
    links = F.flatten(F.transform(
        "ids",
        lambda u, i: F.array(
            F.struct(u.alias("u"), F.lit(None).cast("string").alias("v")),
            F.struct(u.alias("u"), F.get(F.col("ids"), i + 1).alias("v")),
            F.struct(F.get(F.col("ids"), i + 1).alias("u"), u.alias("v")),
        ),
    ))
    raw = lists.select("agency", F.explode(links).alias("l")).select("agency", "l.u", "l.v").where(
        F.col("u").isNotNull()
    ).distinct()
    raw = materialise(raw, "stop-graph-edges")
    nodes = raw.select("agency", F.col("u").alias("stop_id")).distinct()
    edges = raw.where(F.col("v").isNotNull() & (F.col("u") != F.col("v")))
    return nodes, edges


def stop_graph_components(decoded: DataFrame) -> DataFrame:
    """(agency, stop_id, component) for every stop; a stop without neighbours is its own component."""
    nodes, edges = stop_edges(decoded)
    labels = connected_components(
        edges.select(F.struct("agency", F.col("u").alias("stop_id")).alias("u"), F.struct("agency", F.col("v").alias("stop_id")).alias("v"))
    ).select("node.agency", "node.stop_id", F.col("component.stop_id").alias("component"))
    return nodes.join(labels, ["agency", "stop_id"], "left").select(
        "agency", "stop_id", F.coalesce("component", "stop_id").alias("component")
    )

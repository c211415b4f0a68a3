"""Stops of every line in running order, merged from the partial stop lists of its trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.functions.lineage import materialise
from delaylake.operators.trips import trip_entities

LINE = ["agency", "route_id", "direction_id"]
#: Each round doubles the length of the chains known.
MAX_ROUNDS = 40


def _chains(steps: DataFrame) -> DataFrame:
    """``line, a, b`` for every b that a chain of steps leads to from a.

    Each line has its own few stops, so its chains number at most their square.
    """
    known, size = materialise(steps.select("line", "a", "b").distinct(), "stop-steps"), -1
    for _ in range(MAX_ROUNDS):
        previous, size = size, known.count()
        if size == previous:
            return known
        onward = known.select("line", F.col("a").alias("b"), F.col("b").alias("c"))
        longer = known.join(onward, ["line", "b"]).select("line", "a", F.col("c").alias("b"))
        known = materialise(known.unionByName(longer).distinct(), "stop-chains")
    raise RuntimeError(f"stop chains still grow after {MAX_ROUNDS} rounds")


def route_stop_order(decoded: DataFrame) -> DataFrame:
    """Position of every stop of a line (agency, route, direction), and whether its lists contradict each other.

    A stop comes after another if more trips list it right after that one than the other way
    round.  Its position is one more than the number of stops before it; stops of parallel
    branches may share one.  ``conflict`` marks stops that come after themselves.
    """
    stops = F.array_distinct(F.filter("tu.stop_time_update.stop_id", lambda s: s.isNotNull()))
    lists = trip_entities(decoded).select(
        F.struct("agency", F.col("tu.trip.route_id").alias("route_id"), F.col("tu.trip.direction_id").alias("direction_id")).alias("fields"),
        F.col("tu.trip.trip_id").alias("trip_id"), stops.alias("stops"),
    ).where("trip_id IS NOT NULL AND fields.route_id IS NOT NULL").withColumn("line", F.to_json("fields"))
    lists = materialise(lists.distinct(), "stop-lists")
    pairs = F.transform(F.slice("stops", 2, F.greatest(F.size("stops") - 1, F.lit(0))), lambda b, i: F.struct(F.get("stops", i).alias("a"), b.alias("b")))
    times = lists.select("line", "trip_id", F.explode(pairs).alias("s")).groupBy("line", "s.a", "s.b").agg(F.count_distinct("trip_id").alias("n"))
    back = times.select("line", F.col("a").alias("b"), F.col("b").alias("a"), F.col("n").alias("back"))
    leading = times.join(back, ["line", "a", "b"], "left").where(F.col("n") > F.coalesce("back", F.lit(0)))
    chains = _chains(leading)
    returns = chains.select("line", F.col("a").alias("b"), F.col("b").alias("a"), F.lit(True).alias("returns"))
    placed = chains.join(returns, ["line", "a", "b"], "left").groupBy("line", F.col("b").alias("stop_id")).agg(
        F.count_if(F.col("returns").isNull()).alias("before"), F.coalesce(F.bool_or(F.col("a") == F.col("b")), F.lit(False)).alias("circle")
    )
    listed = lists.select("fields", "line", F.explode("stops").alias("stop_id")).distinct()
    return listed.join(placed, ["line", "stop_id"], "left").select(
        "fields.*", "stop_id", (F.coalesce("before", F.lit(0)) + 1).alias("position"), F.coalesce("circle", F.lit(False)).alias("conflict")
    )

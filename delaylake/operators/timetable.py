"""What the feeds tell about timetables: travel times, planned arrivals and broken connections.

Trips are followed from poll to poll, cut into runs as in :mod:`delaylake.operators.tracking`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylake.functions.columns import epoch_seconds
from delaylake.operators.tracking import RUN, RUN_BREAK_SECONDS, TRIP, stop_outcomes, with_runs
from delaylake.operators.trips import stop_updates, trip_entities

#: Planned time for a change between two vehicles, and the least time it takes.
SHORTEST_CHANGE, LONGEST_CHANGE = 120, 900


def _joined(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join that keeps one copy of the keys; a missing agency equals itself."""
    named = right.withColumnsRenamed({key: f"right_{key}" for key in keys})
    same = [F.col(key).eqNullSafe(F.col(f"right_{key}")) for key in keys]
    return left.join(named, same).drop(*[f"right_{key}" for key in keys])


def _neighbours(decoded: DataFrame) -> DataFrame:
    """``agency, trip_id, run, from_stop, to_stop`` for stops next to each other in a list of that run.

    Only lists with an arrival time begin a run; one without belongs to the run under way.
    """
    stops = F.col("tu.stop_time_update")
    pairs = F.transform(stops, lambda s, i: F.struct(s.stop_id.alias("from_stop"), F.get(stops, i + 1).stop_id.alias("to_stop")))
    timed = F.exists(stops, lambda s: s.stop_id.isNotNull() & s.arrival.time.isNotNull())
    lists = trip_entities(decoded).select(
        "agency", F.col("tu.trip.trip_id").alias("trip_id"), epoch_seconds("captured_at").alias("poll"),
        F.coalesce(timed, F.lit(False)).alias("timed"), F.filter(pairs, lambda p: p.from_stop != p.to_stop).alias("pairs"),
    ).dropna(subset=["trip_id", "poll"])
    in_time = Window.partitionBy(*TRIP).orderBy("poll")
    before = F.last(F.when(F.col("timed"), F.col("poll")), ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.col("timed") & (F.col("poll") - before > RUN_BREAK_SECONDS)
    runs = lists.withColumn("begins", F.coalesce(begins.cast("int"), F.lit(0))).withColumn("run", F.sum("begins").over(in_time))
    return runs.select(*RUN, F.explode("pairs").alias("p")).select(*RUN, "p.*").distinct()


def segment_travel_times(decoded: DataFrame) -> DataFrame:
    """Travel times between neighbouring stops by route and UTC hour: number of runs, median and 90th percentile.

    A run counts once per segment, if somebody saw it pass both stops.  The percentiles are
    observed values; a segment's times are counted by second, so busy ones stay small.
    """
    segments, outcomes = _neighbours(decoded), stop_outcomes(decoded)
    # A run has few stops, so its outcomes travel as one map.
    passed = outcomes.groupBy(*RUN, "route_id").agg(F.map_from_entries(F.collect_list(F.struct("stop_id", "outcome"))).alias("passed"))
    timed = _joined(segments, passed, RUN).select(
        "agency", "route_id", "from_stop", "to_stop", F.col("passed")[F.col("from_stop")].alias("left"), F.col("passed")[F.col("to_stop")].alias("reached")
    ).dropna(subset=["left", "reached"])
    hour = F.pmod(F.floor(F.col("left") / 3600), F.lit(24)).cast("int")
    seconds = timed.withColumn("seconds", F.col("reached") - F.col("left"))

    def at(share: float) -> Column:
        return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY seconds)").cast("long")

    return seconds.groupBy("agency", "route_id", "from_stop", "to_stop", hour.alias("hour")).agg(
        F.count("*").alias("runs"), at(0.5).alias("median_seconds"), at(0.9).alias("p90_seconds")
    )


def _stated_arrivals(decoded: DataFrame) -> DataFrame:
    """The planned arrival most polls state for each run and stop, with its run's number."""
    arrival = F.col("s.arrival")
    rows = stop_updates(decoded).select(
        *TRIP, "route_id", "captured_at", epoch_seconds("captured_at").alias("poll"), F.col("s.stop_id").alias("stop_id"),
        arrival.time.alias("time"), (arrival.time - arrival.delay).alias("planned"),
    ).dropna(subset=["trip_id", "poll", "stop_id", "time"])
    stated = rows.repartition(*TRIP).groupBy(*TRIP, "stop_id", "captured_at", "poll", "planned").agg(F.min("route_id").alias("route_id"))
    run = Window.partitionBy(*RUN)
    runs = with_runs(stated, "poll").withColumns({"run_start": F.min("poll").over(run), "route_id": F.min("route_id").over(run)})
    of_stop = [*RUN, "run_start", "route_id", "stop_id"]
    values = runs.where("planned IS NOT NULL").groupBy(*of_stop, "planned").agg(F.count("*").alias("polls"), F.max("captured_at").alias("seen"))
    return values.groupBy(*of_stop).agg(F.max(F.struct("polls", "seen", "planned")).alias("best"), F.count("*").alias("versions"))


def planned_timetable(decoded: DataFrame) -> DataFrame:
    """Planned arrival of every run at every stop: predicted time minus delay, as most polls state it.

    Ties go to the value stated last, then to the later one.  ``versions`` counts the
    different values stated.
    """
    return _stated_arrivals(decoded).select(
        *TRIP, "run_start", "stop_id", "route_id", F.col("best.planned").alias("planned_arrival"), F.col("best.polls").alias("polls"), "versions"
    )


def missed_connections(decoded: DataFrame) -> DataFrame:
    """Planned changes between two routes at a stop, and how many of them delays broke.

    A change is planned where the second route is due 2 to 15 minutes after the first.  Calls
    are matched by quarter of an hour and the next one, so a busy stop never meets itself whole.
    """
    planned, outcomes = _stated_arrivals(decoded).drop("route_id"), stop_outcomes(decoded).where("route_id IS NOT NULL")
    calls = _joined(outcomes, planned, [*RUN, "stop_id"]).select(
        "agency", "stop_id", "route_id", F.col("best.planned").alias("planned"), "outcome"
    )
    slot = F.floor(F.col("planned") / LONGEST_CHANGE)
    first = calls.select(
        "agency", "stop_id", F.col("route_id").alias("from_route"), F.col("planned").alias("due"), F.col("outcome").alias("arrived"),
        F.explode(F.array(slot, slot + 1)).alias("slot"),
    )
    second = calls.select("agency", "stop_id", F.col("route_id").alias("to_route"), "planned", "outcome", slot.alias("slot"))
    wait = F.col("planned") - F.col("due")
    changes = _joined(first, second, ["agency", "stop_id", "slot"]).where(
        (F.col("from_route") != F.col("to_route")) & wait.between(SHORTEST_CHANGE, LONGEST_CHANGE)
    )
    change = F.col("outcome") - F.col("arrived")
    return changes.groupBy("agency", "stop_id", "from_route", "to_route").agg(
        F.count("*").alias("connections"), F.count_if(change < SHORTEST_CHANGE).alias("missed"), F.avg(change).alias("mean_change_seconds")
    )

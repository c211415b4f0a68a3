"""Trips followed from poll to poll: how good arrival predictions were, and vehicles
that fell silent under way.

Agencies use their trip ids again on other days, so a trip's polls are cut into runs
wherever it was out of sight for hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylake.functions.columns import entity_fields, epoch_seconds
from delaylake.operators.trips import stop_updates

TRIP = ["agency", "trip_id"]
RUN = [*TRIP, "run"]
#: A trip unseen for longer than this is another day's run.
RUN_BREAK_SECONDS = 6 * 3600
#: A last prediction further ahead than this doesn't tell when the vehicle passed.
PASSED_WITHIN_SECONDS = 300
LEAD_STEP_SECONDS = 300
SILENT_SECONDS = 600


def with_runs(rows: DataFrame, second: str) -> DataFrame:
    """Number the runs of every (agency, trip_id) by the gaps between its rows' ``second``."""
    in_time = Window.partitionBy(*TRIP).orderBy(second)
    breaks = (F.col(second) - F.lag(second).over(in_time) > RUN_BREAK_SECONDS).cast("int")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("breaks", breaks).withColumn("run", F.coalesce(F.sum("breaks").over(so_far), F.lit(0))).drop("breaks")


def arrival_predictions(decoded: DataFrame) -> DataFrame:
    """Predicted arrival at every stop by run and poll, the run's route with it.

    ``last`` is the last prediction made before the vehicle had passed the stop.
    """
    rows = stop_updates(decoded).select(
        "agency", "trip_id", "route_id", "captured_at", epoch_seconds("captured_at").alias("poll"),
        F.col("s.stop_id").alias("stop_id"), F.col("s.arrival.time").alias("arrival"),
    ).dropna(subset=["trip_id", "poll", "stop_id", "arrival"])
    # Dealt by trip once; the grouping and every window below keep that partitioning.
    per_poll = rows.repartition(*TRIP).groupBy(*TRIP, "stop_id", "captured_at", "poll").agg(
        F.max("arrival").alias("arrival"), F.min("route_id").alias("route_id")
    )
    runs = with_runs(per_poll, "poll").withColumn("route_id", F.min("route_id").over(Window.partitionBy(*RUN)))
    at_stop = Window.partitionBy(*RUN, "stop_id")
    last = F.max_by(F.struct("captured_at", "poll", "arrival"), "captured_at").over(at_stop)
    return runs.where("arrival >= poll").withColumn("last", last)


def stop_outcomes(decoded: DataFrame) -> DataFrame:
    """When each run arrived at each stop (``outcome``); stops where nobody saw it pass are left out."""
    judged = arrival_predictions(decoded).where(
        (F.col("captured_at") == F.col("last.captured_at")) & (F.col("arrival") - F.col("poll") <= PASSED_WITHIN_SECONDS)
    )
    return judged.select(*RUN, "route_id", "stop_id", F.col("arrival").alias("outcome"))


def stop_arrival_accuracy(decoded: DataFrame) -> DataFrame:
    """Error of arrival predictions by route and by how far ahead they were made.

    The last prediction before a vehicle passes a stop stands for its arrival; stops
    where nobody saw it pass are left out.  Leads count in steps of five minutes.
    """
    judged = arrival_predictions(decoded).where(
        (F.col("captured_at") < F.col("last.captured_at"))
        & (F.col("last.arrival") - F.col("last.poll") <= PASSED_WITHIN_SECONDS)
    )
    error = F.col("arrival") - F.col("last.arrival")
    lead = F.floor((F.col("last.arrival") - F.col("poll")) / LEAD_STEP_SECONDS) * LEAD_STEP_SECONDS
    return judged.groupBy("agency", "route_id", lead.cast("bigint").alias("lead_from")).agg(
        F.count("*").alias("predictions"),
        F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mean_abs_error"),
    )


STOP_ARRIVAL_ACCURACY_SQL = """
WITH t AS (
  SELECT d.agency, d.captured_at, epoch_us(d.captured_at) // 1000000 AS poll, u.e.trip_update AS tu
  FROM tracked_feeds d, unnest(d.entity) AS u(e)
  WHERE d.decode_error IS NULL AND u.e.trip_update.trip.trip_id IS NOT NULL),
s AS (
  SELECT agency, tu.trip.trip_id AS trip_id, tu.trip.route_id AS route_id, captured_at, poll,
         x.s.stop_id AS stop_id, x.s.arrival.time AS arrival
  FROM t, unnest(t.tu.stop_time_update) AS x(s)
  WHERE x.s.stop_id IS NOT NULL AND x.s.arrival.time IS NOT NULL),
g AS (SELECT *, lag(poll) OVER (PARTITION BY agency, trip_id ORDER BY poll) AS before FROM s),
r AS (
  SELECT *, count(*) FILTER (WHERE poll - before > 21600) OVER (PARTITION BY agency, trip_id ORDER BY poll) AS run
  FROM g),
routes AS (SELECT agency, trip_id, run, min(route_id) AS route_id FROM r GROUP BY ALL),
p AS (
  SELECT agency, trip_id, run, stop_id, captured_at, poll, max(arrival) AS arrival
  FROM r GROUP BY ALL HAVING max(arrival) >= poll),
passed AS (
  SELECT agency, trip_id, run, stop_id, max(captured_at) AS seen, arg_max(arrival, captured_at) AS outcome
  FROM p GROUP BY ALL HAVING arg_max(arrival - poll, captured_at) <= 300)
SELECT p.agency, routes.route_id, CAST(floor((outcome - p.poll) / 300) * 300 AS BIGINT) AS lead_from,
       count(*) AS predictions, avg(p.arrival - outcome) AS mean_error, avg(abs(p.arrival - outcome)) AS mean_abs_error
FROM p
JOIN passed ON p.agency IS NOT DISTINCT FROM passed.agency AND p.trip_id = passed.trip_id AND p.run = passed.run
           AND p.stop_id = passed.stop_id AND p.captured_at < passed.seen
JOIN routes ON p.agency IS NOT DISTINCT FROM routes.agency AND p.trip_id = routes.trip_id AND p.run = routes.run
GROUP BY ALL
"""


def _instant(timestamp: str) -> Column:
    return F.coalesce(F.col(timestamp), epoch_seconds("captured_at"))


def vehicle_position_gaps(decoded: DataFrame, silent_seconds: int = SILENT_SECONDS) -> DataFrame:
    """Vehicles without a position report for over ``silent_seconds`` while their trip was still updated.

    An update counts unless it names another vehicle.  ``next_report`` is NULL where the
    vehicle never reported again in that run of the trip.
    """
    entities = decoded.where(F.col("decode_error").isNull()).select(
        "agency", "captured_at", F.explode(entity_fields("trip_update", "vehicle")).alias("e")
    )
    reports = entities.where(F.col("e.vehicle.position").isNotNull() & F.col("e.vehicle.vehicle.id").isNotNull()).select(
        "agency", F.col("e.vehicle.trip.trip_id").alias("trip_id"), F.col("e.vehicle.vehicle.id").alias("vehicle_id"),
        _instant("e.vehicle.timestamp").alias("instant"), F.lit(True).alias("is_report"),
    )
    updates = entities.where(F.col("e.trip_update").isNotNull()).select(
        "agency", F.col("e.trip_update.trip.trip_id").alias("trip_id"),
        F.col("e.trip_update.vehicle.id").alias("vehicle_id"),
        _instant("e.trip_update.timestamp").alias("instant"), F.lit(False).alias("is_report"),
    )
    seen = reports.unionAll(updates).dropna(subset=["trip_id", "instant"]).distinct()
    runs = with_runs(seen, "instant")

    # Latest update before each row, and of the whole run: those naming no vehicle, and the vehicle's own.
    run, own = Window.partitionBy(*RUN), Window.partitionBy(*RUN, "vehicle_id")
    unnamed = F.when(~F.col("is_report") & F.col("vehicle_id").isNull(), F.col("instant"))
    named = F.when(~F.col("is_report"), F.col("instant"))

    def before(window: Window) -> Window:
        return window.orderBy("instant").rangeBetween(Window.unboundedPreceding, -1)

    timed = runs.withColumns({
        "update_before": F.greatest(F.max(unnamed).over(before(run)), F.max(named).over(before(own))),
        "update_at_last": F.greatest(F.max(unnamed).over(run), F.max(named).over(own)),
    }).where("is_report")
    following = own.orderBy("instant")
    gaps = timed.withColumns({
        "next_report": F.lead("instant").over(following),
        "update_before_next": F.lead("update_before").over(following),
    }).withColumn(
        "last_update", F.when(F.col("next_report").isNull(), F.col("update_at_last")).otherwise(F.col("update_before_next"))
    )
    return gaps.select(
        *TRIP, "vehicle_id", F.col("instant").alias("last_report"), "next_report", "last_update",
        (F.col("last_update") - F.col("instant")).alias("silent_seconds"),
    ).where(F.col("silent_seconds") > silent_seconds)


VEHICLE_POSITION_GAPS_SQL = """
WITH e AS (
  SELECT d.agency, epoch_us(d.captured_at) // 1000000 AS poll, u.e.trip_update AS tu, u.e.vehicle AS v
  FROM tracked_feeds d, unnest(d.entity) AS u(e) WHERE d.decode_error IS NULL),
x AS (
  SELECT agency, v.trip.trip_id AS trip_id, v.vehicle.id AS vehicle_id, coalesce(v.timestamp, poll) AS instant, true AS report
  FROM e WHERE v.trip.trip_id IS NOT NULL AND v.vehicle.id IS NOT NULL AND v.position IS NOT NULL
  UNION
  SELECT agency, tu.trip.trip_id, tu.vehicle.id, coalesce(tu.timestamp, poll), false
  FROM e WHERE tu.trip.trip_id IS NOT NULL),
g AS (SELECT *, lag(instant) OVER (PARTITION BY agency, trip_id ORDER BY instant) AS before FROM x),
r AS (
  SELECT *, count(*) FILTER (WHERE instant - before > 21600) OVER (PARTITION BY agency, trip_id ORDER BY instant) AS run
  FROM g),
p AS (
  SELECT agency, trip_id, run, vehicle_id, instant AS last_report,
         lead(instant) OVER (PARTITION BY agency, trip_id, run, vehicle_id ORDER BY instant) AS next_report
  FROM r WHERE report)
SELECT p.agency, p.trip_id, p.vehicle_id, last_report, next_report, max(u.instant) AS last_update,
       max(u.instant) - last_report AS silent_seconds
FROM p JOIN r u ON u.agency IS NOT DISTINCT FROM p.agency AND u.trip_id = p.trip_id AND u.run = p.run AND NOT u.report
  AND u.instant > last_report AND (next_report IS NULL OR u.instant < next_report)
  AND (u.vehicle_id IS NULL OR u.vehicle_id = p.vehicle_id)
GROUP BY p.agency, p.trip_id, p.vehicle_id, last_report, next_report HAVING max(u.instant) - last_report > 600
"""

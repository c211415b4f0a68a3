"""Where stops lie, from where vehicles were when they arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylake.functions.columns import entity_fields, epoch_seconds
from delaylake.operators.tracking import TRIP, stop_outcomes

#: Reports further apart than this don't tell where a vehicle was between them.
REPORT_GAP_SECONDS = 300


def stop_locations(decoded: DataFrame) -> DataFrame:
    """Median place of the vehicles of each route as they arrived at each stop.

    A place is interpolated between the reports before and after the arrival.  The median
    isn't moved by stray positions.
    """
    vehicles = decoded.where(F.col("decode_error").isNull()).select(
        "agency", "captured_at", F.explode(entity_fields("vehicle")).alias("e")
    )
    reports = vehicles.select(
        "agency", F.col("e.vehicle.trip.trip_id").alias("trip_id"),
        F.coalesce("e.vehicle.timestamp", epoch_seconds("captured_at")).alias("instant"),
        F.col("e.vehicle.position.latitude").cast("double").alias("latitude"),
        F.col("e.vehicle.position.longitude").cast("double").alias("longitude"),
    ).dropna().distinct()
    placed = reports.groupBy(*TRIP, "instant").agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
    report = placed.select(*TRIP, "instant", F.struct("instant", "latitude", "longitude").alias("report"))
    arrivals = stop_outcomes(decoded).select(*TRIP, F.col("outcome").alias("instant"), "route_id", "stop_id")
    in_time = Window.partitionBy(*TRIP).orderBy("instant")
    both = report.unionByName(arrivals, allowMissingColumns=True).withColumns({
        "a": F.last("report", ignorenulls=True).over(in_time.rangeBetween(-REPORT_GAP_SECONDS, 0)),
        "b": F.first("report", ignorenulls=True).over(in_time.rangeBetween(1, REPORT_GAP_SECONDS)),
    }).where(F.col("stop_id").isNotNull() & (F.col("b.instant") - F.col("a.instant") <= REPORT_GAP_SECONDS))
    share = (F.col("instant") - F.col("a.instant")) / (F.col("b.instant") - F.col("a.instant"))

    def between(axis: str):
        return F.median(F.col(f"a.{axis}") + share * (F.col(f"b.{axis}") - F.col(f"a.{axis}"))).alias(axis)

    return both.groupBy("agency", "route_id", "stop_id").agg(F.count("*").alias("calls"), between("latitude"), between("longitude"))


# Runs and arrivals as in the report of prediction accuracy.
STOP_LOCATIONS_SQL = """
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
  SELECT agency, trip_id, run, stop_id, arg_max(arrival, captured_at) AS outcome
  FROM p GROUP BY ALL HAVING arg_max(arrival - poll, captured_at) <= 300),
v AS (
  SELECT DISTINCT d.agency, u.e.vehicle.trip.trip_id AS trip_id,
         coalesce(u.e.vehicle.timestamp, epoch_us(d.captured_at) // 1000000) AS instant,
         u.e.vehicle.position.latitude::DOUBLE AS lat, u.e.vehicle.position.longitude::DOUBLE AS lon
  FROM tracked_feeds d, unnest(d.entity) AS u(e)
  WHERE d.decode_error IS NULL AND trip_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
w AS (SELECT agency, trip_id, instant, avg(lat) AS lat, avg(lon) AS lon FROM v GROUP BY ALL),
n AS (
  SELECT *, lead(instant) OVER o AS next, lead(lat) OVER o AS lat2, lead(lon) OVER o AS lon2
  FROM w WINDOW o AS (PARTITION BY agency, trip_id ORDER BY instant)),
k AS (
  SELECT passed.*, n.lat + (outcome - instant) / (next - instant) * (lat2 - n.lat) AS latitude,
         n.lon + (outcome - instant) / (next - instant) * (lon2 - n.lon) AS longitude
  FROM passed JOIN n ON passed.agency = n.agency AND passed.trip_id = n.trip_id AND outcome >= instant AND outcome < next
  WHERE next - instant <= 300)
SELECT k.agency, routes.route_id, k.stop_id, count(*) AS calls, median(latitude) AS latitude, median(longitude) AS longitude
FROM k JOIN routes ON k.agency = routes.agency AND k.trip_id = routes.trip_id AND k.run = routes.run GROUP BY ALL
"""

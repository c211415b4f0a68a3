"""Where on the map vehicles run late, and where vehicles of one route run bunched together."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylake.functions.columns import EARTH_RADIUS_M, entity_fields, epoch_seconds, haversine_m
from delaylake.operators.trips import trip_entities

TRIP = ["agency", "trip_id"]
#: A position takes the delay of a trip update at most this much older.
DELAY_AGE_SECONDS = 300
CELLS_PER_DEGREE = 100

MEETING_SECONDS = 60
MEETING_METRES = 300
EPISODE_GAP_SECONDS = 600


def _vehicles(decoded: DataFrame) -> DataFrame:
    """Vehicle entities with a place on the map: ``agency, captured_at, v, latitude, longitude``."""
    entities = decoded.where(F.col("decode_error").isNull()).select(
        "agency", "captured_at", F.explode(entity_fields("vehicle")).alias("e")
    )
    placed = entities.select(
        "agency", "captured_at", F.col("e.vehicle").alias("v"),
        F.col("e.vehicle.position.latitude").cast("double").alias("latitude"),
        F.col("e.vehicle.position.longitude").cast("double").alias("longitude"),
    )
    return placed.where("latitude IS NOT NULL AND longitude IS NOT NULL")


def delay_hotspots(decoded: DataFrame) -> DataFrame:
    """Positions, and the mean delay of their trips at that moment, per cell of a hundredth of a degree.

    A trip's delay is the first in its stop list; the largest counts if one poll gives several.
    Delays and positions of a trip are read in one pass over time, not joined pair by pair.
    """
    delays = trip_entities(decoded).select(
        "agency", "captured_at", F.col("tu.trip.trip_id").alias("trip_id"),
        F.get(F.filter("tu.stop_time_update.arrival.delay", lambda d: d.isNotNull()), F.lit(0)).alias("delay"),
    ).where("trip_id IS NOT NULL AND delay IS NOT NULL")
    per_poll = delays.groupBy(*TRIP, "captured_at").agg(F.max("delay").alias("delay"))
    positions = _vehicles(decoded).select("agency", "captured_at", F.col("v.trip.trip_id").alias("trip_id"), "latitude", "longitude")
    both = per_poll.unionByName(positions.where("trip_id IS NOT NULL"), allowMissingColumns=True)
    recent = Window.partitionBy(*TRIP).orderBy(F.unix_micros("captured_at")).rangeBetween(-DELAY_AGE_SECONDS * 1_000_000, 0)
    timed = both.withColumn("known", F.last("delay", ignorenulls=True).over(recent)).where("latitude IS NOT NULL")

    def cell(degrees: str) -> Column:
        return F.floor(F.col(degrees) * CELLS_PER_DEGREE).cast("int")

    return timed.groupBy("agency", cell("latitude").alias("lat_cell"), cell("longitude").alias("lon_cell")).agg(
        F.count("*").alias("positions"), F.count("known").alias("matched"), F.avg("known").alias("mean_delay")
    )


DELAY_HOTSPOTS_SQL = """
WITH e AS (
  SELECT d.agency, d.captured_at, u.e.trip_update AS tu, u.e.vehicle AS v
  FROM tracked_feeds d, unnest(d.entity) AS u(e) WHERE d.decode_error IS NULL),
t AS (
  SELECT agency, tu.trip.trip_id AS trip_id, captured_at,
         max(list_filter(list_transform(tu.stop_time_update, lambda s: s.arrival.delay), lambda d: d IS NOT NULL)[1]) AS delay
  FROM e WHERE tu.trip.trip_id IS NOT NULL GROUP BY ALL HAVING delay IS NOT NULL),
p AS (
  SELECT agency, v.trip.trip_id AS trip_id, captured_at, v.position.latitude::DOUBLE AS lat, v.position.longitude::DOUBLE AS lon
  FROM e WHERE v.trip.trip_id IS NOT NULL AND v.position.latitude IS NOT NULL AND v.position.longitude IS NOT NULL),
m AS (
  SELECT p.*, CASE WHEN epoch_us(p.captured_at) - epoch_us(t.captured_at) <= 300000000 THEN t.delay END AS delay
  FROM p ASOF LEFT JOIN t ON p.agency = t.agency AND p.trip_id = t.trip_id AND p.captured_at >= t.captured_at)
SELECT agency, CAST(floor(lat * 100) AS INT) AS lat_cell, CAST(floor(lon * 100) AS INT) AS lon_cell,
       count(*) AS positions, count(delay) AS matched, avg(delay) AS mean_delay
FROM m GROUP BY ALL
"""


def vehicle_bunching(decoded: DataFrame) -> DataFrame:
    """Episodes in which two vehicles of one route and direction were close together: when, and how close.

    Reports fall into strips of 300 m of latitude and steps of a minute.  One side of the join
    is copied to the neighbouring strips and steps, so a pair across a border meets, and meets once.
    """
    reports = _vehicles(decoded).select(
        "agency", F.col("v.trip.route_id").alias("route_id"), F.col("v.trip.direction_id").alias("direction_id"),
        F.col("v.vehicle.id").alias("vehicle"), F.coalesce("v.timestamp", epoch_seconds("captured_at")).alias("instant"),
        "latitude", "longitude",
    ).where("route_id IS NOT NULL AND vehicle IS NOT NULL").distinct()
    strip = F.floor(F.radians("latitude") * (EARTH_RADIUS_M / (MEETING_METRES * (1 + 1e-9))))
    placed = reports.withColumns({"strip": strip, "step": F.floor(F.col("instant") / MEETING_SECONDS)})

    def around(column: str) -> Column:
        return F.explode(F.array(*[F.col(column) + i for i in (-1, 0, 1)]))

    copies = placed.withColumn("strip", around("strip")).withColumn("step", around("step"))
    a, b = copies.alias("a"), placed.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("agency", "route_id", "strip", "step")]
    distance = haversine_m(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
    close = (F.abs(F.col("a.instant") - F.col("b.instant")) <= MEETING_SECONDS) & (distance <= MEETING_METRES)
    pairs = a.join(b, [*same, F.col("a.direction_id").eqNullSafe(F.col("b.direction_id")), F.col("a.vehicle") < F.col("b.vehicle"), close])
    pair = ["agency", "route_id", "direction_id", "vehicle_a", "vehicle_b"]
    meetings = pairs.select(
        "a.agency", "a.route_id", "a.direction_id", F.col("a.vehicle").alias("vehicle_a"), F.col("b.vehicle").alias("vehicle_b"),
        F.greatest("a.instant", "b.instant").alias("met"), distance.alias("metres"),
    ).groupBy(*pair, "met").agg(F.min("metres").alias("metres"))
    in_time = Window.partitionBy(*pair).orderBy("met")
    new = (F.col("met") - F.lag("met").over(in_time) > EPISODE_GAP_SECONDS).cast("int")
    episodes = meetings.withColumn("new", F.coalesce(new, F.lit(0))).withColumn("episode", F.sum("new").over(in_time))
    return episodes.groupBy(*pair, "episode").agg(
        F.min("met").alias("started"), F.max("met").alias("ended"), F.min("metres").alias("closest_m")
    ).drop("episode")


VEHICLE_BUNCHING_SQL = """
WITH r AS (
  SELECT DISTINCT d.agency, u.e.vehicle.trip.route_id AS route_id, u.e.vehicle.trip.direction_id AS direction_id,
         u.e.vehicle.vehicle.id AS vehicle, coalesce(u.e.vehicle.timestamp, epoch_us(d.captured_at) // 1000000) AS t,
         radians(u.e.vehicle.position.latitude::DOUBLE) AS lat, radians(u.e.vehicle.position.longitude::DOUBLE) AS lon
  FROM tracked_feeds d, unnest(d.entity) AS u(e)
  WHERE d.decode_error IS NULL AND vehicle IS NOT NULL AND route_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
m AS (
  SELECT a.agency, a.route_id, a.direction_id, a.vehicle AS vehicle_a, b.vehicle AS vehicle_b, greatest(a.t, b.t) AS met,
         2 * 6371008.8 * asin(least(1.0, sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS m
  FROM r a JOIN r b ON a.agency = b.agency AND a.route_id = b.route_id AND a.direction_id IS NOT DISTINCT FROM b.direction_id
    AND a.vehicle < b.vehicle AND abs(a.t - b.t) <= 60
  WHERE m <= 300),
g AS (SELECT *, met - lag(met) OVER (PARTITION BY agency, route_id, direction_id, vehicle_a, vehicle_b ORDER BY met) AS gap FROM m),
n AS (
  SELECT *, count(*) FILTER (WHERE gap > 600) OVER (
    PARTITION BY agency, route_id, direction_id, vehicle_a, vehicle_b ORDER BY met) AS episode FROM g)
SELECT agency, route_id, direction_id, vehicle_a, vehicle_b, min(met) AS started, max(met) AS ended, min(m) AS closest_m
FROM n GROUP BY agency, route_id, direction_id, vehicle_a, vehicle_b, episode
"""

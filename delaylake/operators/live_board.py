"""The latest known state of every trip: next stop, expected arrival, delay and vehicle position.

The board is one aggregate that keeps the newest report of each kind per trip, so polls may
arrive in any order and any number of times, in a batch job or as a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.functions.columns import entity_fields, epoch_seconds

TRIP = ["agency", "trip_id"]
BOARD_SCHEMA = (
    "agency string, trip_id string, route_id string, updated_at timestamp, next_stop_id string, expected_arrival bigint, "
    "delay int, position_at timestamp, vehicle_id string, latitude float, longitude float"
)


def _newest(reported: Column, *fields: Column) -> Column:
    """Fields of the latest report; of several in one poll, the first."""
    return F.max(F.when(reported, F.struct("captured_at", (-F.col("place")).alias("place"), *fields)))


def trip_board(decoded: DataFrame) -> DataFrame:
    """One row per (agency, trip_id) named by a trip update, from decoded polls (a table or a stream).

    The next stop is the first listed one whose predicted arrival isn't before the poll.
    """
    entities = decoded.where(F.col("decode_error").isNull()).select(
        "agency", "captured_at", F.posexplode(entity_fields("trip_update", "vehicle")).alias("place", "e")
    )
    update, vehicle = F.col("e.trip_update"), F.col("e.vehicle")
    ahead = F.filter(update.stop_time_update, lambda s: s.arrival.time >= epoch_seconds("captured_at"))
    # An entity may hold a trip update and a vehicle, each of its own trip.
    reports = entities.select(
        "agency", "captured_at", "place",
        F.explode(F.array(
            F.struct(update.trip.trip_id.alias("trip_id"), F.lit(True).alias("is_update")),
            F.struct(vehicle.trip.trip_id.alias("trip_id"), F.lit(False).alias("is_update")),
        )).alias("report"),
        update.trip.route_id.alias("route_id"), F.get(ahead, F.lit(0)).alias("next"),
        vehicle.vehicle.id.alias("vehicle_id"), vehicle.position.latitude.alias("latitude"), vehicle.position.longitude.alias("longitude"),
    ).select("*", "report.*").where(F.col("trip_id").isNotNull())
    is_update = F.col("is_update")
    is_placed = ~is_update & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    stop = [F.col("next.stop_id").alias("next_stop_id"), F.col("next.arrival.time").alias("expected_arrival"), F.col("next.arrival.delay").alias("delay")]
    newest = reports.groupBy(*TRIP).agg(
        _newest(is_update, F.col("route_id"), *stop).alias("trip"),
        _newest(is_placed, F.col("vehicle_id"), F.col("latitude"), F.col("longitude")).alias("position"),
    )
    return newest.where(F.col("trip").isNotNull()).select(
        *TRIP, "trip.route_id", F.col("trip.captured_at").alias("updated_at"), "trip.next_stop_id", "trip.expected_arrival", "trip.delay",
        F.col("position.captured_at").alias("position_at"), "position.vehicle_id", "position.latitude", "position.longitude",
    )


TRIP_BOARD_SQL = """
WITH e AS (
  SELECT d.agency, d.captured_at, epoch_us(d.captured_at) // 1000000 AS poll, i.i AS place,
         d.entity[i.i].trip_update AS tu, d.entity[i.i].vehicle AS v
  FROM tracked_feeds d, range(1, len(d.entity) + 1) AS i(i) WHERE d.decode_error IS NULL),
t AS (
  SELECT agency, tu.trip.trip_id AS trip_id, tu.trip.route_id AS route_id, captured_at,
         list_filter(tu.stop_time_update, lambda s: s.arrival.time >= poll)[1] AS next
  FROM e WHERE tu.trip.trip_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY agency, trip_id ORDER BY captured_at DESC, place) = 1),
p AS (
  SELECT agency, v.trip.trip_id AS trip_id, captured_at, v.vehicle.id AS vehicle_id, v.position.latitude AS latitude,
         v.position.longitude AS longitude
  FROM e WHERE v.trip.trip_id IS NOT NULL AND v.position.latitude IS NOT NULL AND v.position.longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY agency, trip_id ORDER BY captured_at DESC, place) = 1)
SELECT t.agency, t.trip_id, t.route_id, t.captured_at AS updated_at, t.next.stop_id AS next_stop_id,
       t.next.arrival.time AS expected_arrival, t.next.arrival.delay AS delay, p.captured_at AS position_at,
       p.vehicle_id, p.latitude, p.longitude
FROM t LEFT JOIN p ON t.agency = p.agency AND t.trip_id = p.trip_id
"""

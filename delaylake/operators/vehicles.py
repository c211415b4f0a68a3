"""Vehicle positions: flat decoded rows, latest position, segment speeds, and trips
that no vehicle position refers to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.functions.columns import entity_fields, epoch_day, haversine_m, utc_date
from delaylake.functions.lineage import materialise
from delaylake.operators.sequences import with_previous

VEHICLE_COLUMNS = [
    "agency", "captured_at", "entity_id", "trip_id", "route_id", "direction_id", "latitude", "longitude",
    "bearing", "speed", "vehicle_timestamp", "stop_id", "vehicle_id", "vehicle_label",
]


def vehicle_entities(decoded: DataFrame) -> DataFrame:
    """One flat row per entity carrying a vehicle position, from successfully decoded polls."""
    extra = [c for c in ("path",) if c in decoded.columns]
    ents = decoded.where(F.col("decode_error").isNull()).select(
        *extra, "agency", "captured_at", F.explode(entity_fields("id", "vehicle")).alias("e")
    ).where(F.col("e.vehicle").isNotNull())
    v = "e.vehicle"
    return ents.select(
        *extra,
        "agency",
        "captured_at",
        F.col("e.id").alias("entity_id"),
        F.col(f"{v}.trip.trip_id").alias("trip_id"),
        F.col(f"{v}.trip.route_id").alias("route_id"),
        F.col(f"{v}.trip.direction_id").alias("direction_id"),
        F.col(f"{v}.position.latitude").alias("latitude"),
        F.col(f"{v}.position.longitude").alias("longitude"),
        F.col(f"{v}.position.bearing").alias("bearing"),
        F.col(f"{v}.position.speed").alias("speed"),
        F.col(f"{v}.timestamp").alias("vehicle_timestamp"),
        F.col(f"{v}.stop_id").alias("stop_id"),
        F.col(f"{v}.vehicle.id").alias("vehicle_id"),
        F.col(f"{v}.vehicle.label").alias("vehicle_label"),
    )


def decode_vehicle_positions(decoded_payloads: DataFrame) -> DataFrame:
    """Vehicle rows of vehicle-position payloads, with the payload path."""
    vp = decoded_payloads.where(F.col("feed_type") == "vehicle_positions")
    return vehicle_entities(vp).select("path", *VEHICLE_COLUMNS)


def vehicle_latest_position(decoded: DataFrame) -> DataFrame:
    """Per (agency, vehicle): the report with the greatest vehicle timestamp, ties by capture then entity id."""
    rows = vehicle_entities(decoded).where(F.col("vehicle_id").isNotNull() & F.col("vehicle_timestamp").isNotNull())
    # Newest report time per vehicle: a hash aggregate with one row per vehicle, so the
    # filter below broadcasts it (after a size check) and only the tied rows remain.
    newest = rows.groupBy("agency", "vehicle_id").agg(F.max("vehicle_timestamp").alias("newest")).select(
        F.col("agency").alias("n_agency"), F.col("vehicle_id").alias("n_vehicle"), "newest"
    )
    at_newest = rows.join(
        materialise(newest),
        F.col("agency").eqNullSafe(F.col("n_agency")) & (F.col("vehicle_id") == F.col("n_vehicle"))
        & (F.col("vehicle_timestamp") == F.col("newest")),
        "left_semi",
    )
    payload = F.struct("vehicle_timestamp", "captured_at", "trip_id", "route_id", "latitude", "longitude", "stop_id")
    order = F.struct("captured_at", "entity_id")
    latest = at_newest.groupBy("agency", "vehicle_id").agg(F.max_by(payload, order).alias("r"))
    return latest.select("agency", "vehicle_id", "r.*")


VEHICLE_LATEST_POSITION_SQL = """
WITH v AS (
  SELECT d.agency, d.captured_at, e.id AS entity_id, e.vehicle AS v
  FROM decoded_feeds d, unnest(d.entity) AS u(e)
  WHERE d.decode_error IS NULL AND e.vehicle IS NOT NULL),
r AS (
  SELECT agency, v.vehicle.id AS vehicle_id, v.timestamp AS vehicle_timestamp, captured_at,
         v.trip.trip_id AS trip_id, v.trip.route_id AS route_id, v.position.latitude AS latitude,
         v.position.longitude AS longitude, v.stop_id AS stop_id,
         row_number() OVER (PARTITION BY agency, v.vehicle.id
                            ORDER BY v.timestamp DESC, captured_at DESC, entity_id DESC NULLS LAST) AS rn
  FROM v WHERE v.vehicle.id IS NOT NULL AND v.timestamp IS NOT NULL)
SELECT agency, vehicle_id, vehicle_timestamp, captured_at, trip_id, route_id, latitude, longitude, stop_id
FROM r WHERE rn = 1
"""


def vehicle_segment_speeds(decoded: DataFrame) -> DataFrame:
    """Great-circle speed between consecutive distinct-timestamp reports of each vehicle."""
    rows = vehicle_entities(decoded).where(
        F.col("vehicle_id").isNotNull() & F.col("vehicle_timestamp").isNotNull()
        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    report = rows.groupBy("agency", "vehicle_id", "vehicle_timestamp").agg(
        F.max_by(F.struct("latitude", "longitude"), F.struct("captured_at", "entity_id")).alias("p")
    ).select("agency", "vehicle_id", "vehicle_timestamp", "p.latitude", "p.longitude")
    linked = with_previous(
        report, ["agency", "vehicle_id"], ["vehicle_timestamp"], epoch_day("vehicle_timestamp"),
        ["vehicle_timestamp", "latitude", "longitude"],
    ).where(F.col("prev").isNotNull())
    distance = haversine_m(
        F.col("prev.latitude").cast("double"), F.col("prev.longitude").cast("double"),
        F.col("latitude").cast("double"), F.col("longitude").cast("double"),
    )
    seconds = F.col("vehicle_timestamp") - F.col("prev.vehicle_timestamp")
    return linked.select(
        "agency",
        "vehicle_id",
        F.col("prev.vehicle_timestamp").alias("from_timestamp"),
        F.col("vehicle_timestamp").alias("to_timestamp"),
        distance.alias("distance_m"),
        seconds.alias("seconds"),
        (distance / seconds).alias("speed_mps"),
    )


def trips_without_positions(decoded: DataFrame) -> DataFrame:
    """(agency, day, trip) of trip updates that no vehicle position of that agency named that day."""
    ok = decoded.where(F.col("decode_error").isNull()).select("agency", utc_date("captured_at").alias("day"), "entity")
    trips = ok.select("agency", "day", F.explode("entity.trip_update.trip.trip_id").alias("trip_id")).where(
        F.col("trip_id").isNotNull()
    ).distinct()
    seen = ok.select(
        F.col("agency").alias("v_agency"), F.col("day").alias("v_day"),
        F.explode("entity.vehicle.trip.trip_id").alias("v_trip"),
    ).where(F.col("v_trip").isNotNull()).distinct()
    return trips.join(
        seen,
        (F.col("agency") == F.col("v_agency")) & (F.col("day") == F.col("v_day")) & (F.col("trip_id") == F.col("v_trip")),
        "left_anti",
    )


TRIPS_WITHOUT_POSITIONS_SQL = """
WITH e AS (
  SELECT d.agency, CAST(d.captured_at AS DATE) AS day, u.e AS e
  FROM decoded_feeds d, unnest(d.entity) AS u(e) WHERE d.decode_error IS NULL),
t AS (SELECT DISTINCT agency, day, e.trip_update.trip.trip_id AS trip_id FROM e
      WHERE e.trip_update.trip.trip_id IS NOT NULL),
v AS (SELECT DISTINCT agency, day, e.vehicle.trip.trip_id AS trip_id FROM e
      WHERE e.vehicle.trip.trip_id IS NOT NULL)
SELECT * FROM t EXCEPT SELECT * FROM v
"""


VEHICLE_SEGMENT_SPEEDS_SQL = """
WITH v AS (
  SELECT d.agency, d.captured_at, u.e.id AS entity_id, u.e.vehicle AS v
  FROM decoded_feeds d, unnest(d.entity) AS u(e)
  WHERE d.decode_error IS NULL AND u.e.vehicle IS NOT NULL),
r AS (
  SELECT agency, v.vehicle.id AS vehicle_id, v.timestamp AS ts,
         CAST(v.position.latitude AS DOUBLE) AS lat, CAST(v.position.longitude AS DOUBLE) AS lon,
         row_number() OVER (PARTITION BY agency, v.vehicle.id, v.timestamp
                            ORDER BY captured_at DESC, entity_id DESC NULLS LAST) AS rn
  FROM v WHERE v.vehicle.id IS NOT NULL AND v.timestamp IS NOT NULL
    AND v.position.latitude IS NOT NULL AND v.position.longitude IS NOT NULL),
k AS (SELECT * FROM r WHERE rn = 1),
p AS (
  SELECT *, lag(ts) OVER w AS pts, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
  FROM k WINDOW w AS (PARTITION BY agency, vehicle_id ORDER BY ts)),
d AS (
  SELECT agency, vehicle_id, pts AS from_timestamp, ts AS to_timestamp,
         2 * 6371008.8 * asin(least(1.0, sqrt(
            pow(sin((radians(lat) - radians(plat)) / 2), 2)
            + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2)))) AS distance_m,
         ts - pts AS seconds
  FROM p WHERE pts IS NOT NULL)
SELECT *, distance_m / seconds AS speed_mps FROM d
"""

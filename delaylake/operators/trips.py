"""Trip updates of decoded feeds: nested trips, their stops, spans, revisions,
dwell times, headways and stop-to-stop delay changes.

Stop lists stay arrays while they are reshaped (``transform``, ``filter``,
``get``), so per-trip work is a projection inside the scan, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylake.functions.columns import entity_fields, epoch_day, iso_text
from delaylake.operators.sequences import with_previous


def trip_entities(decoded: DataFrame, feed_type: str | None = None) -> DataFrame:
    """(agency, captured_at, entity_id, tu) per trip-update entity of successfully decoded polls."""
    polls = decoded.where(F.col("decode_error").isNull())
    if feed_type is not None:
        polls = polls.where(F.col("feed_type") == feed_type)
    return polls.select("agency", "captured_at", F.explode(entity_fields("id", "trip_update")).alias("e")).where(
        F.col("e.trip_update").isNotNull()
    ).select("agency", "captured_at", F.col("e.id").alias("entity_id"), F.col("e.trip_update").alias("tu"))


def stop_updates(decoded: DataFrame) -> DataFrame:
    """One row per stop update of every trip update, with its trip's fields."""
    trips = trip_entities(decoded)
    return trips.select(
        "agency", "captured_at",
        F.col("tu.trip.trip_id").alias("trip_id"),
        F.col("tu.trip.route_id").alias("route_id"),
        F.explode("tu.stop_time_update").alias("s"),
    )


def nested_trips(decoded: DataFrame) -> DataFrame:
    """One row per trip update with its stop list; optional values NULL, a missing list empty."""
    trips = trip_entities(decoded, "trip_updates")
    stops = F.transform(
        F.coalesce(F.col("tu.stop_time_update"), F.array()),
        lambda s: F.struct(
            s["stop_id"].alias("stop_id"),
            s["arrival"]["delay"].alias("arrival_delay"),
            s["departure"]["delay"].alias("departure_delay"),
            s["arrival"]["time"].alias("arrival_time"),
            s["departure"]["time"].alias("departure_time"),
        ),
    )
    return trips.select(
        F.col("tu.trip.trip_id").alias("trip_id"),
        F.col("tu.trip.route_id").alias("route_id"),
        F.col("tu.trip.direction_id").alias("direction_id"),
        F.col("tu.vehicle.id").alias("vehicle_id"),
        F.col("tu.vehicle.label").alias("vehicle_label"),
        F.col("tu.timestamp").alias("timestamp"),
        stops.alias("stop_time_updates"),
        iso_text("captured_at").alias("ingested_at"),
    )


def unnest_trip_stops(nested: DataFrame) -> DataFrame:
    """One row per stop of each nested trip: trip id, route and the stop as (stop_id, arrival_delay)."""
    stops = F.transform(
        "stop_time_updates",
        lambda s: F.struct(s["stop_id"].alias("stop_id"), s["arrival_delay"].alias("arrival_delay")),
    )
    return nested.select("trip_id", F.col("route_id").alias("route"), F.explode(stops).alias("stop"))


def trip_observation_span(decoded: DataFrame) -> DataFrame:
    """Per (agency, trip): polls reporting it, first and last capture, distinct stops, smallest route."""
    trips = trip_entities(decoded).where(F.col("tu.trip.trip_id").isNotNull())
    rows = trips.select(
        "agency", F.col("tu.trip.trip_id").alias("trip_id"), F.col("tu.trip.route_id").alias("route_id"),
        "captured_at",
        F.transform(F.coalesce(F.col("tu.stop_time_update"), F.array()), lambda s: s["stop_id"]).alias("stops"),
    )
    per_poll = rows.groupBy("agency", "trip_id", "captured_at").agg(
        F.min("route_id").alias("route_id"), F.array_distinct(F.flatten(F.collect_list("stops"))).alias("stops")
    )
    spans = per_poll.groupBy("agency", "trip_id").agg(
        F.min("route_id").alias("route_id"),
        F.count(F.lit(1)).alias("polls"),
        F.min("captured_at").alias("first_seen"),
        F.max("captured_at").alias("last_seen"),
    )
    stops = per_poll.select("agency", "trip_id", F.explode("stops").alias("stop_id")).groupBy(
        "agency", "trip_id"
    ).agg(F.count_distinct("stop_id").alias("distinct_stops"))
    return spans.join(stops, ["agency", "trip_id"], "left").select(
        "agency", "trip_id", "route_id", "polls", "first_seen", "last_seen",
        F.coalesce(F.col("distinct_stops"), F.lit(0)).alias("distinct_stops"),
    )


TRIP_OBSERVATION_SPAN_SQL = """
WITH t AS (
  SELECT d.agency, d.captured_at, u.e.trip_update AS tu
  FROM decoded_feeds d, unnest(d.entity) AS u(e)
  WHERE d.decode_error IS NULL AND u.e.trip_update IS NOT NULL AND u.e.trip_update.trip.trip_id IS NOT NULL),
s AS (
  SELECT t.agency, t.tu.trip.trip_id AS trip_id, x.s.stop_id AS stop_id
  FROM t, unnest(t.tu.stop_time_update) AS x(s))
SELECT agency, tu.trip.trip_id AS trip_id, min(tu.trip.route_id) AS route_id,
       count(DISTINCT captured_at) AS polls, min(captured_at) AS first_seen, max(captured_at) AS last_seen,
       coalesce((SELECT count(DISTINCT s.stop_id) FROM s WHERE s.agency = t.agency AND s.trip_id = t.tu.trip.trip_id), 0)
         AS distinct_stops
FROM t GROUP BY agency, tu.trip.trip_id
"""


def stop_to_stop_delay_change(decoded: DataFrame) -> DataFrame:
    """Arrival delay gained between adjacent stops of each stop list, skipping pairs with a NULL delay."""
    trips = trip_entities(decoded)
    stu = F.coalesce(F.col("tu.stop_time_update"), F.array())
    pairs = F.transform(
        F.slice(stu, 2, F.greatest(F.size(stu) - 1, F.lit(0))),
        lambda later, i: F.struct(F.get(stu, i).alias("a"), later.alias("b")),
    )
    both = F.filter(pairs, lambda p: p["a"]["arrival"]["delay"].isNotNull() & p["b"]["arrival"]["delay"].isNotNull())
    return trips.select(
        "agency", "captured_at", F.col("tu.trip.trip_id").alias("trip_id"),
        F.col("tu.trip.route_id").alias("route_id"), F.explode(both).alias("p"),
    ).select(
        "agency", "captured_at", "trip_id", "route_id",
        F.col("p.a.stop_id").alias("from_stop"), F.col("p.b.stop_id").alias("to_stop"),
        (F.col("p.b.arrival.delay") - F.col("p.a.arrival.delay")).alias("delay_change"),
    )


STOP_TO_STOP_DELAY_CHANGE_SQL = """
WITH t AS (
  SELECT d.agency, d.captured_at, u.e.trip_update AS tu
  FROM decoded_feeds d, unnest(d.entity) AS u(e)
  WHERE d.decode_error IS NULL AND u.e.trip_update IS NOT NULL),
p AS (
  SELECT agency, captured_at, tu.trip.trip_id AS trip_id, tu.trip.route_id AS route_id,
         tu.stop_time_update[i] AS a, tu.stop_time_update[i + 1] AS b
  FROM t, range(1, len(coalesce(tu.stop_time_update, []))) AS r(i))
SELECT agency, captured_at, trip_id, route_id, a.stop_id AS from_stop, b.stop_id AS to_stop,
       b.arrival.delay - a.arrival.delay AS delay_change
FROM p WHERE a.arrival.delay IS NOT NULL AND b.arrival.delay IS NOT NULL
"""


def prediction_revisions(decoded: DataFrame) -> DataFrame:
    """How often each (agency, trip, stop) arrival prediction changed between successive polls."""
    rows = stop_updates(decoded).where(
        F.col("trip_id").isNotNull() & F.col("s.stop_id").isNotNull() & F.col("s.arrival.delay").isNotNull()
    ).select("agency", "trip_id", F.col("s.stop_id").alias("stop_id"), "captured_at",
             F.col("s.arrival.delay").alias("delay"))
    per_poll = rows.groupBy("agency", "trip_id", "stop_id", "captured_at").agg(F.max("delay").alias("delay"))
    # One trip's polls at one stop are few, so a plain window holds them.
    previous = F.lag("delay").over(Window.partitionBy("agency", "trip_id", "stop_id").orderBy("captured_at"))
    changed = per_poll.withColumn("changed", (previous != F.col("delay")).cast("int"))
    return changed.groupBy("agency", "trip_id", "stop_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.min_by("delay", "captured_at").alias("first_delay"),
        F.max_by("delay", "captured_at").alias("last_delay"),
        F.coalesce(F.sum("changed"), F.lit(0)).cast("bigint").alias("revisions"),
    )


PREDICTION_REVISIONS_SQL = """
WITH t AS (
  SELECT d.agency, d.captured_at, u.e.trip_update AS tu
  FROM decoded_feeds d, unnest(d.entity) AS u(e)
  WHERE d.decode_error IS NULL AND u.e.trip_update IS NOT NULL),
s AS (
  SELECT agency, tu.trip.trip_id AS trip_id, x.s.stop_id AS stop_id, captured_at, max(x.s.arrival.delay) AS delay
  FROM t, unnest(t.tu.stop_time_update) AS x(s)
  WHERE tu.trip.trip_id IS NOT NULL AND x.s.stop_id IS NOT NULL AND x.s.arrival.delay IS NOT NULL
  GROUP BY 1, 2, 3, 4),
l AS (SELECT *, lag(delay) OVER (PARTITION BY agency, trip_id, stop_id ORDER BY captured_at) AS prev FROM s)
SELECT agency, trip_id, stop_id, count(*) AS polls, arg_min(delay, captured_at) AS first_delay,
       arg_max(delay, captured_at) AS last_delay,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> delay) AS revisions
FROM l GROUP BY 1, 2, 3
"""


def stop_dwell_times(decoded: DataFrame) -> DataFrame:
    """Predicted dwell (departure time minus arrival time) per agency and stop."""
    rows = stop_updates(decoded).where(
        F.col("s.stop_id").isNotNull() & F.col("s.arrival.time").isNotNull() & F.col("s.departure.time").isNotNull()
    ).select("agency", F.col("s.stop_id").alias("stop_id"),
             (F.col("s.departure.time") - F.col("s.arrival.time")).alias("dwell"))
    return rows.groupBy("agency", "stop_id").agg(
        F.count(F.lit(1)).alias("updates"),
        F.avg("dwell").alias("mean_dwell"),
        F.min("dwell").alias("min_dwell"),
        F.max("dwell").alias("max_dwell"),
    )


STOP_DWELL_TIMES_SQL = """
WITH t AS (
  SELECT d.agency, u.e.trip_update AS tu
  FROM decoded_feeds d, unnest(d.entity) AS u(e)
  WHERE d.decode_error IS NULL AND u.e.trip_update IS NOT NULL),
s AS (
  SELECT agency, x.s.stop_id AS stop_id, x.s.departure.time - x.s.arrival.time AS dwell
  FROM t, unnest(t.tu.stop_time_update) AS x(s)
  WHERE x.s.stop_id IS NOT NULL AND x.s.arrival.time IS NOT NULL AND x.s.departure.time IS NOT NULL)
SELECT agency, stop_id, count(*) AS updates, avg(dwell) AS mean_dwell, min(dwell) AS min_dwell,
       max(dwell) AS max_dwell
FROM s GROUP BY 1, 2
"""


def stop_headways(decoded: DataFrame) -> DataFrame:
    """Gaps between successive trips' latest predicted arrival times at each stop of each route."""
    rows = stop_updates(decoded).where(
        F.col("agency").isNotNull() & F.col("route_id").isNotNull() & F.col("trip_id").isNotNull()
        & F.col("s.stop_id").isNotNull() & F.col("s.arrival.time").isNotNull()
    ).select("agency", "route_id", F.col("s.stop_id").alias("stop_id"), "trip_id", "captured_at",
             F.col("s.arrival.time").alias("arrival_time"))
    key = ["agency", "route_id", "stop_id", "trip_id"]
    per_poll = rows.groupBy(*key, "captured_at").agg(F.max("arrival_time").alias("arrival_time"))
    latest = per_poll.groupBy(*key).agg(F.max_by("arrival_time", "captured_at").alias("arrival_time"))
    linked = with_previous(
        latest, ["agency", "route_id", "stop_id"], ["arrival_time", "trip_id"],
        epoch_day("arrival_time"), ["trip_id", "arrival_time"],
    ).where(F.col("prev").isNotNull())
    return linked.select(
        "agency", "route_id", "stop_id", "trip_id",
        F.col("prev.trip_id").alias("previous_trip_id"),
        "arrival_time",
        (F.col("arrival_time") - F.col("prev.arrival_time")).alias("headway_seconds"),
    )


STOP_HEADWAYS_SQL = """
WITH t AS (
  SELECT d.agency, d.captured_at, u.e.trip_update AS tu
  FROM decoded_feeds d, unnest(d.entity) AS u(e)
  WHERE d.decode_error IS NULL AND u.e.trip_update IS NOT NULL),
s AS (
  SELECT agency, tu.trip.route_id AS route_id, x.s.stop_id AS stop_id, tu.trip.trip_id AS trip_id,
         captured_at, x.s.arrival.time AS arrival_time
  FROM t, unnest(t.tu.stop_time_update) AS x(s)
  WHERE agency IS NOT NULL AND tu.trip.route_id IS NOT NULL AND tu.trip.trip_id IS NOT NULL
    AND x.s.stop_id IS NOT NULL AND x.s.arrival.time IS NOT NULL),
l AS (
  SELECT agency, route_id, stop_id, trip_id, max(arrival_time) AS arrival_time
  FROM (SELECT *, max(captured_at) OVER (PARTITION BY agency, route_id, stop_id, trip_id) AS latest FROM s)
  WHERE captured_at = latest
  GROUP BY 1, 2, 3, 4),
o AS (
  SELECT *, lag(trip_id) OVER w AS previous_trip_id, lag(arrival_time) OVER w AS prev_time
  FROM l WINDOW w AS (PARTITION BY agency, route_id, stop_id ORDER BY arrival_time, trip_id))
SELECT agency, route_id, stop_id, trip_id, previous_trip_id, arrival_time, arrival_time - prev_time AS headway_seconds
FROM o WHERE previous_trip_id IS NOT NULL
"""


NESTED_TRIPS_SQL = """
SELECT u.e.trip_update.trip.trip_id AS trip_id, u.e.trip_update.trip.route_id AS route_id,
       u.e.trip_update.trip.direction_id AS direction_id, u.e.trip_update.vehicle.id AS vehicle_id,
       u.e.trip_update.vehicle.label AS vehicle_label, u.e.trip_update.timestamp AS "timestamp",
       [{'stop_id': s.stop_id, 'arrival_delay': s.arrival.delay, 'departure_delay': s.departure.delay,
         'arrival_time': s.arrival.time, 'departure_time': s.departure.time}
        FOR s IN coalesce(u.e.trip_update.stop_time_update, [])] AS stop_time_updates,
       CASE WHEN epoch_us(d.captured_at) % 1000000 = 0 THEN strftime(d.captured_at, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(d.captured_at, '%Y-%m-%dT%H:%M:%S.%f') END AS ingested_at
FROM decoded_feeds d, unnest(d.entity) AS u(e)
WHERE d.decode_error IS NULL AND d.feed_type = 'trip_updates' AND u.e.trip_update IS NOT NULL
"""

UNNEST_TRIP_STOPS_SQL = f"""
WITH n AS ({NESTED_TRIPS_SQL})
SELECT trip_id, route_id AS route, {{'stop_id': s.s.stop_id, 'arrival_delay': s.s.arrival_delay}} AS stop
FROM n, unnest(n.stop_time_updates) AS s(s)
"""

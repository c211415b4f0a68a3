"""Reports over landed payloads (``feed_payloads``) and decoded feeds (``decoded_feeds``).

Each function reads the tables of a lake folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.operators import (
    alerts,
    envelopes,
    feeds,
    graph,
    hotspots,
    inspection,
    stop_order,
    stop_places,
    timetable,
    tracking,
    trips,
    vehicles,
)
from delaylake.session import fresh_location
from delaylake.sources import tables
from delaylake.sources.feed_decoder import decode_feed_payloads
from delaylake.sources.payloads import feed_scan


def decoded_payloads(spark: SparkSession, root: str) -> DataFrame:
    return decode_feed_payloads(tables.feed_payloads(spark, root))


def decode_feed_payloads_run(spark: SparkSession, root: str) -> DataFrame:
    """Every landed payload decoded: one row per file, failures carried in decode_error."""
    return decoded_payloads(spark, root)


def trip_update_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Landed payload files of the trip-updates feed, as the binary-file listing gives them."""
    return feed_scan(tables.feed_payloads(spark, root), "trip_updates")


def decode_trip_updates(spark: SparkSession, root: str) -> DataFrame:
    """Trip-updates payloads decoded into nested trip entities, field presence kept."""
    return decode_feed_payloads(trip_update_payloads(spark, root))


def flatten_stop_updates(spark: SparkSession, root: str) -> DataFrame:
    """Stop records of every decoded poll, with trip fields repeated and unset values defaulted."""
    return envelopes.flatten_stop_updates(tables.decoded_feeds(spark, root))


def envelope_json(spark: SparkSession, root: str) -> DataFrame:
    """The one-line JSON envelope of every decoded poll, as bronze stores it."""
    return envelopes.envelope_lines(envelopes.build_envelopes(tables.decoded_feeds(spark, root)))


def decode_vehicle_positions(spark: SparkSession, root: str) -> DataFrame:
    payloads = feed_scan(tables.feed_payloads(spark, root), "vehicle_positions")
    return vehicles.decode_vehicle_positions(decode_feed_payloads(payloads))


def decode_service_alerts(spark: SparkSession, root: str) -> DataFrame:
    payloads = feed_scan(tables.feed_payloads(spark, root), "service_alerts")
    return alerts.decode_service_alerts(decode_feed_payloads(payloads))


def decode_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Decode outcome counts per agency, feed type and day; failed paths go to a quarantine folder.

    The outcomes are written once and read twice (quarantine and report), so each
    payload is parsed a single time.
    """
    outcomes_path = fresh_location(spark, "payload-outcomes")
    feeds.payload_outcomes(tables.feed_payloads(spark, root)).write.parquet(outcomes_path)
    outcomes = spark.read.parquet(outcomes_path)
    outcomes.where(F.col("outcome") == "failed").select("path", "length", "decode_error").write.mode(
        "append"
    ).parquet(fresh_location(spark, "payload-quarantine"))
    return feeds.decode_error_report(outcomes)


def duplicate_payloads(spark: SparkSession, root: str) -> DataFrame:
    return feeds.duplicate_payloads(tables.feed_payloads(spark, root))


def feed_staleness(spark: SparkSession, root: str) -> DataFrame:
    return feeds.feed_staleness(tables.decoded_feeds(spark, root))


def poll_cadence_gaps(spark: SparkSession, root: str) -> DataFrame:
    return feeds.poll_cadence_gaps(tables.decoded_feeds(spark, root))


def vehicle_latest_position(spark: SparkSession, root: str) -> DataFrame:
    return vehicles.vehicle_latest_position(tables.decoded_feeds(spark, root))


def vehicle_segment_speeds(spark: SparkSession, root: str) -> DataFrame:
    return vehicles.vehicle_segment_speeds(tables.decoded_feeds(spark, root))


def trips_without_positions(spark: SparkSession, root: str) -> DataFrame:
    return vehicles.trips_without_positions(tables.decoded_feeds(spark, root))


def alerts_by_route_day(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alerts_by_route_day(tables.decoded_feeds(spark, root))


def alert_delay_impact(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_delay_impact(tables.stop_delays(spark, root), tables.decoded_feeds(spark, root))


def nested_trips(spark: SparkSession, root: str) -> DataFrame:
    return trips.nested_trips(tables.decoded_feeds(spark, root))


def unnest_trip_stops(spark: SparkSession, root: str) -> DataFrame:
    return trips.unnest_trip_stops(trips.nested_trips(tables.decoded_feeds(spark, root)))


def trip_observation_span(spark: SparkSession, root: str) -> DataFrame:
    return trips.trip_observation_span(tables.decoded_feeds(spark, root))


def stop_to_stop_delay_change(spark: SparkSession, root: str) -> DataFrame:
    return trips.stop_to_stop_delay_change(tables.decoded_feeds(spark, root))


def prediction_revisions(spark: SparkSession, root: str) -> DataFrame:
    return trips.prediction_revisions(tables.decoded_feeds(spark, root))


def stop_dwell_times(spark: SparkSession, root: str) -> DataFrame:
    return trips.stop_dwell_times(tables.decoded_feeds(spark, root))


def stop_headways(spark: SparkSession, root: str) -> DataFrame:
    return trips.stop_headways(tables.decoded_feeds(spark, root))


def stop_graph_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.stop_graph_components(tables.decoded_feeds(spark, root))


def stop_arrival_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How far arrival predictions were from the vehicle's passing, per route and lead time."""
    return tracking.stop_arrival_accuracy(tables.tracked_feeds(spark, root))


def segment_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """Travel times between neighbouring stops by route and hour of day."""
    return timetable.segment_travel_times(tables.tracked_feeds(spark, root))


def planned_timetable(spark: SparkSession, root: str) -> DataFrame:
    """Planned arrivals of every trip, worked out from predictions and delays."""
    return timetable.planned_timetable(tables.tracked_feeds(spark, root))


def missed_connections(spark: SparkSession, root: str) -> DataFrame:
    """Planned changes between routes at each stop, and how many were missed."""
    return timetable.missed_connections(tables.tracked_feeds(spark, root))


def vehicle_position_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles silent for over ten minutes while their trip still received updates."""
    return tracking.vehicle_position_gaps(tables.tracked_feeds(spark, root))


def delay_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Mean delay of passing trips per map cell."""
    return hotspots.delay_hotspots(tables.tracked_feeds(spark, root))


def vehicle_bunching(spark: SparkSession, root: str) -> DataFrame:
    """Episodes in which two vehicles of one route ran bunched together."""
    return hotspots.vehicle_bunching(tables.tracked_feeds(spark, root))


def route_stop_order(spark: SparkSession, root: str) -> DataFrame:
    """Running order of every line's stops, merged from its trips' partial lists."""
    return stop_order.route_stop_order(tables.decoded_feeds(spark, root))


def stop_locations(spark: SparkSession, root: str) -> DataFrame:
    """Places of each route's stops, from where vehicles were as they arrived."""
    return stop_places.stop_locations(tables.tracked_feeds(spark, root))


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    return inspection.layer_counts(
        tables.decoded_feeds(spark, root), tables.bronze_lines(spark, root), tables.stop_delays(spark, root)
    )

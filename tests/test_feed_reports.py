"""Reports over decoded feeds against reference SQL, and the stop graph against union-find."""

import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from delaylake.operators import alerts, feeds, hotspots, inspection, stop_places, tracking, trips, vehicles
from delaylake.plans import feed_reports as fr
from tests.oracle import assert_same_rows

CASES = [
    (fr.alerts_by_route_day, alerts.ALERTS_BY_ROUTE_DAY_SQL),
    (fr.alert_delay_impact, alerts.ALERT_DELAY_IMPACT_SQL),
    (fr.trips_without_positions, vehicles.TRIPS_WITHOUT_POSITIONS_SQL),
    (fr.vehicle_latest_position, vehicles.VEHICLE_LATEST_POSITION_SQL),
    (fr.vehicle_segment_speeds, vehicles.VEHICLE_SEGMENT_SPEEDS_SQL),
    (fr.trip_observation_span, trips.TRIP_OBSERVATION_SPAN_SQL),
    (fr.stop_to_stop_delay_change, trips.STOP_TO_STOP_DELAY_CHANGE_SQL),
    (fr.prediction_revisions, trips.PREDICTION_REVISIONS_SQL),
    (fr.stop_dwell_times, trips.STOP_DWELL_TIMES_SQL),
    (fr.stop_headways, trips.STOP_HEADWAYS_SQL),
    (fr.nested_trips, trips.NESTED_TRIPS_SQL),
    (fr.unnest_trip_stops, trips.UNNEST_TRIP_STOPS_SQL),
    (fr.feed_staleness, feeds.FEED_STALENESS_SQL),
    (fr.poll_cadence_gaps, feeds.POLL_CADENCE_GAPS_SQL),
    (fr.stop_arrival_accuracy, tracking.STOP_ARRIVAL_ACCURACY_SQL),
    (fr.vehicle_position_gaps, tracking.VEHICLE_POSITION_GAPS_SQL),
    (fr.delay_hotspots, hotspots.DELAY_HOTSPOTS_SQL),
    (fr.vehicle_bunching, hotspots.VEHICLE_BUNCHING_SQL),
    (fr.stop_locations, stop_places.STOP_LOCATIONS_SQL),
    (fr.duplicate_payloads, feeds.DUPLICATE_PAYLOADS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scale, run, sql):
    root = request.getfixturevalue(scale)
    assert_same_rows(run(spark, root), root, sql, rel=1e-7)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_layer_counts_feed_and_silver(spark, request, scale):
    root = request.getfixturevalue(scale)
    df = fr.layer_counts(spark, root).where(F.col("layer") != "bronze")
    assert_same_rows(df, root, inspection.LAYER_COUNTS_FEED_AND_SILVER_SQL)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_stop_graph_components_union_find(spark, request, scale):
    root = request.getfixturevalue(scale)
    feeds_rows = pq.read_table(os.path.join(root, "decoded_feeds.parquet")).to_pylist()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for row in feeds_rows:
        if row["decode_error"] is not None or not row["entity"]:
            continue
        for e in row["entity"]:
            tu = e and e.get("trip_update")
            if not tu:
                continue
            ids = [s["stop_id"] if s else None for s in (tu.get("stop_time_update") or [])]
            for s in ids:
                if s is not None:
                    parent.setdefault((row["agency"], s), (row["agency"], s))
            for a, b in zip(ids, ids[1:]):
                if a is not None and b is not None:
                    union((row["agency"], a), (row["agency"], b))
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    want = set()
    for nodes in members.values():
        label = min(s.encode("utf-8") for _, s in nodes).decode("utf-8")
        want |= {(a, s, label) for a, s in nodes}
    got = {tuple(r) for r in fr.stop_graph_components(spark, root).collect()}
    assert got == want

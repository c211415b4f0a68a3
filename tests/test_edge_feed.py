"""A small hand-checked feed through every layer, and properties of the gold measures."""

import datetime as dt
import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from delaylake import schemas
from delaylake.operators.metrics import route_metrics

UTC = dt.timezone.utc


def stop(stop_id, arrival=None, departure=None):
    return {"stop_id": stop_id, "arrival": arrival, "departure": departure}


def trip(trip_id, route, stops, vehicle=None):
    return {"trip": {"trip_id": trip_id, "route_id": route, "direction_id": None},
            "vehicle": vehicle, "timestamp": None, "stop_time_update": stops}


def entity(eid, trip_update=None):
    return {"id": eid, "trip_update": trip_update, "vehicle": None, "alert": None}


def edge_feed(spark):
    # Made-up polls covering the flattening rules: absent events, time-only arrivals,
    # unset routes, trips without stops and entities without a trip update.
    poll1 = [
        entity("1", trip("1841975", "Blue-N", [stop("905201", {"delay": 714, "time": None}),
                                               stop("905202", {"delay": 600, "time": None}),
                                               stop("905203", {"delay": 550, "time": None})],
                         {"id": "3-door", "label": None})),
        entity("2", trip("t2", "Mixed", [stop("a", {"delay": -30, "time": None}, {"delay": -10, "time": None}),
                                         stop("b", {"delay": None, "time": 1781769700}),
                                         stop("c", None, {"delay": 45, "time": None})])),
        entity("3", trip("t3", "One", [stop("a", {"delay": 5, "time": None})])),
        entity("4", trip("t4", "NoArrival", [stop("a", None, {"delay": 20, "time": None})])),
        entity("5", trip("t5", None, [stop("a", {"delay": 2, "time": None})])),
        entity("6", trip("t6", "NoStops", [])),
        entity("7"),
    ]
    poll2 = [entity("2", trip("t2", "Mixed", [stop("a", {"delay": 90, "time": None})]))]
    rows = [
        ("DEMO", "trip_updates", dt.datetime(2026, 6, 18, 8, 0, 0, 250000, tzinfo=UTC), None, 1, poll1),
        ("DEMO", "trip_updates", dt.datetime(2026, 6, 18, 8, 0, 30, tzinfo=UTC), None, 2, poll2),
        ("DEMO", "trip_updates", dt.datetime(2026, 6, 19, 0, 0, 1, tzinfo=UTC), None, 3, []),
    ]
    return spark.createDataFrame(rows, schemas.DECODED_FEED)


rows = st.lists(
    st.tuples(st.sampled_from(["A", "B", "", None, "a "]), st.one_of(st.none(), st.integers(-600, 3600))),
    min_size=1, max_size=60,
)


@settings(max_examples=12, deadline=None)
@given(rows)
def test_gold_properties(spark, data):
    df = spark.createDataFrame(data, "route_id string, arrival_delay int")
    gold = route_metrics(df.repartition(3)).collect()
    assert sum(r.total_records for r in gold) == sum(1 for _, d in data if d is not None)
    assert {r.route_id for r in gold} == {k for k, _ in data}
    for r in gold:
        if r.total_records:
            assert r.min_arrival_delay - 1e-9 <= r.avg_arrival_delay <= r.max_arrival_delay + 1e-9
        else:
            assert r.avg_arrival_delay is None and r.max_arrival_delay is None
        assert (r.delay_variability is None) == (r.total_records < 2)
    one = {r.route_id: tuple(r)[1:6] for r in route_metrics(df.coalesce(1)).collect()}
    for r in gold:
        for a, b in zip(tuple(r)[1:6], one[r.route_id]):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)

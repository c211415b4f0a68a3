"""Merged stop orders against a plain search of the same graph, and planted orders."""

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from delaylake import schemas
from delaylake.operators.stop_order import route_stop_order


def expected(polls):
    trips, stops = defaultdict(set), defaultdict(set)
    for poll in polls:
        for entity in (poll["entity"] or []) if poll["decode_error"] is None else []:
            update = entity["trip_update"]
            trip = update and update["trip"]
            if not trip or trip["trip_id"] is None or trip["route_id"] is None:
                continue
            line = poll["agency"], trip["route_id"], trip["direction_id"]
            listed = list(dict.fromkeys(s["stop_id"] for s in update["stop_time_update"] or [] if s["stop_id"] is not None))
            stops[line].update(listed)
            for a, b in zip(listed, listed[1:]):
                trips[line, a, b].add(trip["trip_id"])
    rows = []
    for line, listed in stops.items():
        after = {a: {b for b in listed if len(trips.get((line, a, b), ())) > len(trips.get((line, b, a), ()))} for a in listed}
        reach = {}
        for stop in listed:
            found, todo = set(), list(after[stop])
            while todo:
                one = todo.pop()
                if one not in found:
                    found.add(one)
                    todo += after[one]
            reach[stop] = found
        for stop in listed:
            before = sum(stop in reach[o] and o not in reach[stop] for o in listed if o != stop)
            rows.append((*line, stop, before + 1, stop in reach[stop]))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_order_equals_a_plain_search(spark, request, scale):
    path = os.path.join(request.getfixturevalue(scale), "decoded_feeds.parquet")
    found = route_stop_order(spark.read.parquet(path)).collect()
    assert sorted(map(tuple, found), key=repr) == expected(pq.read_table(path).to_pylist())


def test_planted_order_is_recovered_from_partial_lists(spark):
    # Lists made up for the test: parts of one line, and one that runs in a circle.
    lists = [("R", "t1", "abc"), ("R", "t2", "cde"), ("R", "t3", "bcd"), ("R", "t4", "ed"), ("R", "t5", "de"), ("C", "t6", "xy"), ("C", "t7", "yz"), ("C", "t8", "zx")]
    entities = [
        {"id": t, "trip_update": {"trip": {"trip_id": t, "route_id": r}, "stop_time_update": [{"stop_id": s} for s in stops]}} for r, t, stops in lists
    ]
    poll = ("A", "trip_updates", dt.datetime(2026, 3, 2), None, None, entities)
    rows = route_stop_order(spark.createDataFrame([poll, poll], schemas.DECODED_FEED)).collect()
    assert {r.stop_id: (r.position, r.conflict) for r in rows} == {
        **{s: (i, False) for i, s in enumerate("abcde", 1)}, **{s: (1, True) for s in "xyz"}
    }

"""Travel times, planned arrivals and connections against a plain reading of the same polls."""

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from delaylake import schemas
from delaylake.operators import timetable
from delaylake.sources.tables import tracked_feeds


def read_runs(folder):
    """Per run: its first poll second, route, stop lists and predictions, read poll by poll."""
    trips = defaultdict(set)
    for poll in pq.read_table(os.path.join(folder, "tracked_feeds.parquet")).to_pylist():
        for entity in (poll["entity"] or []) if poll["decode_error"] is None and poll["captured_at"] else []:
            update = entity and entity["trip_update"]
            trip = update and update["trip"]
            if trip and trip["trip_id"] is not None:
                stops = [s or {} for s in update["stop_time_update"] or []]
                arrivals = [s.get("arrival") or {} for s in stops]
                listed = tuple((s.get("stop_id"), a.get("time"), a.get("delay")) for s, a in zip(stops, arrivals))
                trips[poll["agency"], trip["trip_id"]].add((poll["captured_at"], trip["route_id"] or "", trip["route_id"] is None, listed))
    for (agency, trip_id), lists in trips.items():
        runs, last = [[]], None
        for seen, route, unset, stops in sorted(lists):
            second = math.floor(seen.timestamp())
            if any(s is not None and t is not None for s, t, _ in stops):
                if last is not None and second - last > 6 * 3600:
                    runs.append([])
                last = second
            runs[-1].append((seen, second, None if unset else route, stops))
        for run in runs:
            timed = [r for r in run if any(s is not None and t is not None for s, t, _ in r[3])]
            if timed:
                yield agency, trip_id, timed[0][1], min((r[2] for r in timed if r[2] is not None), default=None), run


def outcomes(run):
    found = defaultdict(dict)
    for seen, second, _, stops in run:
        for stop, time, _ in stops:
            if stop is not None and time is not None:
                found[stop][seen, second] = max(time, found[stop].get((seen, second), time))
    result = {}
    for stop, polls in found.items():
        ahead = {k: t for k, t in polls.items() if t >= k[1]}
        if ahead and ahead[max(ahead)] - max(ahead)[1] <= 300:
            result[stop] = ahead[max(ahead)]
    return result


def planned(run):
    stated = defaultdict(lambda: defaultdict(set))
    for seen, _, _, stops in run:
        for stop, time, delay in stops:
            if None not in (stop, time, delay):
                stated[stop][time - delay].add(seen)
    best = {stop: max((len(polls), max(polls), value) for value, polls in values.items()) for stop, values in stated.items()}
    return {stop: (value, polls, len(stated[stop])) for stop, (polls, _, value) in best.items()}


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_travel_times(spark, folder):
    times = defaultdict(list)
    for agency, _, _, route, run in read_runs(folder):
        passed = outcomes(run)
        pairs = {(a[0], b[0]) for *_, stops in run for a, b in zip(stops, stops[1:]) if a[0] != b[0]}
        for a, b in pairs:
            if a in passed and b in passed:
                times[agency, route, a, b, passed[a] // 3600 % 24].append(passed[b] - passed[a])
    want = [(*k, len(v), sorted(v)[-(-len(v) // 2) - 1], sorted(v)[-(-9 * len(v) // 10) - 1]) for k, v in times.items()]
    assert want and rows(timetable.segment_travel_times(tracked_feeds(spark, folder))) == sorted(want, key=repr)


def test_planned_arrivals(spark, folder):
    want = [
        (agency, trip, start, stop, route, *found)
        for agency, trip, start, route, run in read_runs(folder) for stop, found in planned(run).items()
    ]
    assert want and rows(timetable.planned_timetable(tracked_feeds(spark, folder))) == sorted(want, key=repr)


def test_connections(spark, folder):
    calls = defaultdict(list)
    for agency, _, _, route, run in read_runs(folder):
        due = planned(run)
        for stop, outcome in outcomes(run).items():
            if route is not None and stop in due:
                calls[agency, stop].append((route, due[stop][0], outcome))
    changes = defaultdict(list)
    for place, at in calls.items():
        for a, due, arrived in at:
            for b, later, outcome in at:
                if a != b and 120 <= later - due <= 900:
                    changes[(*place, a, b)].append(outcome - arrived)
    want = sorted(((*k, len(v), sum(x < 120 for x in v), pytest.approx(sum(v) / len(v))) for k, v in changes.items()), key=lambda r: repr(r[:4]))
    got = sorted(map(tuple, timetable.missed_connections(tracked_feeds(spark, folder)).collect()), key=lambda r: repr(r[:4]))
    assert want and got == want


def test_no_polls_give_no_rows(spark):
    empty = spark.createDataFrame([], schemas.DECODED_FEED)
    for report in (timetable.segment_travel_times, timetable.planned_timetable, timetable.missed_connections):
        assert report(empty).isEmpty()

"""Predictions and silent vehicles on a few polls made up for these tests."""

import datetime as dt

import pytest

from delaylake import schemas
from delaylake.operators import tracking

START = int(dt.datetime(2026, 3, 2, 8, tzinfo=dt.timezone.utc).timestamp())


@pytest.fixture
def polls(spark):
    def build(*rows):
        """Decoded polls from (seconds after START, entity) pairs."""
        made = [
            {"agency": "A", "feed_type": "trip_updates", "entity": [entity],
             "captured_at": dt.datetime.fromtimestamp(START + second, dt.timezone.utc)}
            for second, entity in rows
        ]
        fields = [f.name for f in schemas.DECODED_FEED]
        return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in made], schemas.DECODED_FEED)

    return build


def predicted(arrival, route="R"):
    stop = {"stop_id": "S", "arrival": {"time": START + arrival}}
    return {"id": "1", "trip_update": {"trip": {"trip_id": "T", "route_id": route}, "stop_time_update": [stop]}}


def updated(vehicle=None):
    return {"id": "1", "trip_update": {"trip": {"trip_id": "T"}, "vehicle": vehicle and {"id": vehicle}}}


def reported(vehicle):
    return {"id": "2", "vehicle": {"trip": {"trip_id": "T"}, "vehicle": {"id": vehicle}, "position": {"latitude": 1.0}}}


def test_predictions_are_judged_by_the_last_one_before_the_stop(polls):
    day = 86400
    decoded = polls(
        (0, predicted(900)), (0, predicted(900)), (600, predicted(1000, None)), (900, predicted(1020)),
        (1100, predicted(1020)),  # already passed: says nothing
        (day, predicted(day + 700)),  # the next day's run, whose vehicle nobody saw pass
    )
    rows = [tuple(r) for r in tracking.stop_arrival_accuracy(decoded).orderBy("lead_from").collect()]
    assert rows == [("A", "R", 300, 1, -20.0, 20.0), ("A", "R", 900, 1, -120.0, 120.0)]


def test_silence_counts_while_the_trip_is_updated(polls):
    decoded = polls(
        (0, reported("V")), (100, updated()), (650, updated("V")), (690, updated("W")), (700, reported("V")),
        (1300, updated()), (1301, updated()), (86400, updated()),
    )
    rows = [tuple(r)[1:] for r in tracking.vehicle_position_gaps(decoded).orderBy("last_report").collect()]
    assert rows == [
        ("T", "V", START, START + 700, START + 650, 650),
        ("T", "V", START + 700, None, START + 1301, 601),
    ]


def test_no_polls_give_no_rows(polls, spark):
    empty = spark.createDataFrame([], schemas.DECODED_FEED)
    assert tracking.stop_arrival_accuracy(empty).count() == tracking.vehicle_position_gaps(empty).count() == 0

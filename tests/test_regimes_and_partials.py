"""Periods of steady delay, and gold put together from partial results per date."""

import datetime as dt

from delaylake.operators.metrics import route_metrics
from delaylake.operators.regimes import delay_regime_changes
from delaylake.plans import silver_reports
from delaylake.session import fresh_location
from delaylake.sinks.partials import load_date
from delaylake.sources.tables import read_gold, stop_delays

FIRST = dt.date(2026, 3, 2)


def days(spark, routes):
    rows = [(r, FIRST + dt.timedelta(i), d) for r, delays in routes.items() for i, d in enumerate(delays)]
    return spark.createDataFrame(rows, "route_id string, partition_date date, arrival_delay int")


def test_planted_shifts_are_found_and_steady_routes_stay_whole(spark):
    routes = {
        "late": [10, 12, 9, 11, 10, 95, 99, 93, 97, 180, 182, 181],
        "steady": [40, 45, 38, 44, 41, 39, 43],
        "noisy": [0, 300, 20, 280, 10, 310, 0, 290],
        None: [5, None, 5],
        "short": [0, 0, 900, 900],
    }
    found = {}
    for r in delay_regime_changes(days(spark, routes)).orderBy("first_date").collect():
        found.setdefault(r.route_id, []).append(((r.first_date - FIRST).days, r.days, round(r.mean_delay, 6), r.change and round(r.change, 6)))
        assert r.last_date >= r.first_date
    assert found["late"] == [(0, 5, 10.4, None), (5, 4, 96.0, 85.6), (9, 3, 181.0, 85.0)]
    assert [len(found[r]) for r in ("steady", "noisy", None, "short")] == [1, 1, 1, 1]
    assert found[None] == [(0, 2, 5.0, None)]


def same_gold(found, silver):
    want = {r.route_id: tuple(r)[1:6] for r in route_metrics(silver).collect()}
    rows = found.collect()
    assert len(rows) == len(want) and len({r.calculated_at for r in rows}) <= 1
    for r in rows:
        for a, b in zip(tuple(r)[1:6], want[r.route_id]):
            assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1, abs(b)), r


def test_a_rewritten_date_takes_its_extremes_with_it(spark):
    partials, gold = fresh_location(spark, "t-partials"), fresh_location(spark, "t-partials-gold")
    before, after, other = days(spark, {"A": [5, ], "B": [900]}), days(spark, {"A": [7]}), days(spark, {"A": [1, 2], "C": [None]})
    for rows, date in ((before, FIRST), (other, FIRST + dt.timedelta(1)), (after, FIRST)):
        load_date(rows, date, partials, gold)
    same_gold(read_gold(spark, gold), after.unionByName(other))


def test_preview_shows_the_first_routes_of_gold(spark, sf001):
    rows = silver_reports.gold_preview(spark, sf001).drop("calculated_at").collect()
    gold = route_metrics(stop_delays(spark, sf001)).drop("calculated_at").collect()
    assert rows == sorted(gold, key=lambda r: (r.route_id is not None, (r.route_id or "").encode()))[:20]

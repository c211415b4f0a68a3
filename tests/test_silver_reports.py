"""Silver reports against reference SQL over the stored tables, including the odd copy."""

import math

import pytest

from delaylake.operators import distribution, quality
from delaylake.plans import silver_reports as sr
from tests.oracle import duck


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_approx_distinct_vehicles_within_error(spark, request, scale):
    root = request.getfixturevalue(scale)
    con = duck(root)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in con.sql(distribution.APPROX_DISTINCT_VEHICLES_EXACT_SQL).fetchall()}
    got = {(r.partition_date, r.route_id): (r.vehicles, r.records) for r in sr.approx_distinct_vehicles(spark, root).collect()}
    assert got.keys() == exact.keys()
    for k, (x, n) in exact.items():
        v, records = got[k]
        assert records == n
        assert (v == 0) == (x == 0)
        assert abs(v - x) <= (1 if x < 20 else 0.05 * x)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_route_delay_percentiles_within_rank_error(spark, request, scale):
    root = request.getfixturevalue(scale)
    con = duck(root)
    delays = {}
    for route, d in con.sql("SELECT route_id, arrival_delay FROM stop_delays WHERE arrival_delay IS NOT NULL").fetchall():
        delays.setdefault(route, []).append(d)
    got = {r.route_id: r for r in sr.route_delay_percentiles(spark, root).collect()}
    assert got.keys() == delays.keys()
    for route, values in delays.items():
        values.sort()
        n = len(values)
        r = got[route]
        assert r.total_records == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n, (route, q)


def test_conflicts_are_dealt_to_more_tasks_as_rows_grow(spark, monkeypatch):
    # Made-up rows: 300 vehicles, each on three trips.
    silver = spark.range(900).selectExpr(
        "concat('A', id % 2) AS agency", "concat('2026-03-02T08:00:0', id % 2) AS ingested_at", "concat('v', id % 300) AS vehicle_id", "concat('t', id) AS trip_id"
    )
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 50)
    conflicts = quality.trip_vehicle_conflicts(silver)
    assert conflicts.rdd.getNumPartitions() == 19
    assert [r.trips for r in conflicts.collect()] == [3] * 300

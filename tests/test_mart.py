"""The route mart: full refresh, upsert, diff, failure atomicity, and the end-to-end run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from delaylake.operators.metrics import route_metrics
from delaylake.plans import mart_jobs
from delaylake.session import fresh_location
from delaylake.sinks import mart
from tests.oracle import assert_same_rows

# Gold and mart rows in these tests are made up for the tests.
GOLD = ("route_id STRING, avg_arrival_delay DOUBLE, max_arrival_delay INT, min_arrival_delay INT, "
        "delay_variability DOUBLE, total_records BIGINT, calculated_at TIMESTAMP")
T0 = dt.datetime(2026, 3, 16, 1, 2, 3)


def gold_rows(spark, rows):
    return spark.createDataFrame(rows, GOLD)


def table_rows(spark, table):
    return {r.route_id: r for r in spark.table(table).collect()}


def test_refresh_replaces_everything_and_keeps_nulls(spark):
    table, root = "marts.refresh_test", fresh_location(spark, "mart-test")
    g1 = gold_rows(spark, [("A", 1.5, 3, 0, 2.0, 2, T0), ("B", None, None, None, None, 0, T0), (None, 4.0, 4, 4, None, 1, T0)])
    mart.refresh_mart(spark, g1, root, table)
    mart.refresh_mart(spark, g1, root, table)
    got = table_rows(spark, table)
    assert set(got) == {"A", "B", None}
    assert got["B"].avg_arrival_delay is None and got["B"].total_records == 0
    assert isinstance(got["A"].max_arrival_delay, float) and got["A"].max_arrival_delay == 3.0
    assert len({r.ingested_at for r in got.values()}) == 1 and got["A"].ingested_at is not None
    mart.refresh_mart(spark, gold_rows(spark, []), root, table)
    assert spark.table(table).count() == 0


def test_failed_load_leaves_earlier_rows(spark):
    table, root = "marts.failure_test", fresh_location(spark, "mart-test")
    mart.refresh_mart(spark, gold_rows(spark, [("A", 1.0, 1, 1, None, 1, T0)]), root, table)
    before = sorted(tuple(r) for r in spark.table(table).collect())
    broken = gold_rows(spark, [("X", 1.0, 1, 1, None, 1, T0)]).withColumn(
        "avg_arrival_delay", F.raise_error(F.lit("load failed partway"))
    )
    with pytest.raises(Exception):
        mart.refresh_mart(spark, broken, root, table)
    assert sorted(tuple(r) for r in spark.table(table).collect()) == before


def test_upsert_keeps_other_rows_and_drops_duplicates(spark):
    table, root = "marts.upsert_test", fresh_location(spark, "mart-test")
    old = spark.createDataFrame(
        [("A", 1.0, 1.0, 1.0, None, 1, T0, T0), ("A", 2.0, 2.0, 2.0, None, 1, T0, T0),
         ("K", float("nan"), None, None, None, 0, T0, T0), (None, 9.0, 9.0, 9.0, None, 1, T0, T0)],
        "route_id STRING, avg_arrival_delay DOUBLE, max_arrival_delay DOUBLE, min_arrival_delay DOUBLE, "
        "delay_variability DOUBLE, total_records BIGINT, calculated_at TIMESTAMP, ingested_at TIMESTAMP",
    )
    location = fresh_location(spark, "mart-seed")
    old.write.parquet(location)
    mart.ensure_mart(spark, location, table)
    mart.upsert_mart(spark, gold_rows(spark, [("A", 5.0, 6, 4, 1.0, 2, T0), (None, 7.0, 7, 7, None, 1, T0)]), root, table)
    rows = spark.table(table).collect()
    assert len(rows) == 3
    by = {r.route_id: r for r in rows}
    assert by["A"].avg_arrival_delay == 5.0 and by[None].avg_arrival_delay == 7.0
    assert by["K"].avg_arrival_delay != by["K"].avg_arrival_delay  # NaN kept as it was


def test_diff_statuses(spark):
    m = spark.createDataFrame(
        [("A", 1.0, 1.0, 1.0, None, 1), ("B", 1.0, 1.0, 1.0, None, 1), ("B", 1.0, 1.0, 1.0, None, 1),
         ("C", float("nan"), None, None, None, 0), ("D", 2.0, 2.0, 2.0, None, 1), ("E", 3.0, 3.0, 3.0, None, 1)],
        "route_id STRING, avg_arrival_delay DOUBLE, max_arrival_delay DOUBLE, min_arrival_delay DOUBLE, "
        "delay_variability DOUBLE, total_records BIGINT",
    )
    g = gold_rows(spark, [("A", 1.0, 1, 1, None, 1, T0), ("B", 1.0, 1, 1, None, 1, T0), ("C", None, None, None, None, 0, T0),
                          ("D", 2.0 + 1e-7, 2, 2, None, 1, T0), ("F", 1.0, 1, 1, None, 1, T0)])
    got = {r.route_id: (r.status, r.mart_rows) for r in mart.mart_gold_diff(m, g).collect()}
    assert got == {"A": ("same", 1), "B": ("duplicate", 2), "C": ("changed", 1), "D": ("changed", 1),
                   "E": ("removed", 1), "F": ("added", 0)}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_load_route_mart_from_lake(spark, request, scale):
    root = request.getfixturevalue(scale)
    out = mart_jobs.load_route_mart_run(spark, root)
    sql = """SELECT route_id, avg(arrival_delay) AS avg_arrival_delay, CAST(max(arrival_delay) AS DOUBLE) AS max_arrival_delay,
                    CAST(min(arrival_delay) AS DOUBLE) AS min_arrival_delay, stddev_samp(arrival_delay) AS delay_variability,
                    count(arrival_delay) AS total_records FROM stop_delays GROUP BY route_id"""
    assert_same_rows(out, root, sql)
    assert out.select(F.count_distinct("ingested_at"), F.count_distinct("calculated_at")).first() == (1, 1)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_mart_gold_diff_matches_reference_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same_rows(mart_jobs.mart_gold_diff_run(spark, root), root, mart.MART_GOLD_DIFF_SQL)

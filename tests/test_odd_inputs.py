"""Inputs that real feeds and shared storage bring sooner or later.  All content is made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from delaylake.functions.columns import iso_text
from delaylake.operators.feeds import payload_outcomes
from delaylake.operators.quality import delay_outliers
from delaylake.schemas import DECODED_FEED
from delaylake.session import fresh_location
from delaylake.sinks.mart import upsert_mart
from tests.test_decoder import feed


def test_utc_text_in_the_hour_that_local_clocks_repeat(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        first = int(dt.datetime(2026, 11, 1, 8, 30, tzinfo=dt.timezone.utc).timestamp())
        rows = spark.createDataFrame([(first,), (first + 3600,), (-1,)], "s long").select(iso_text(F.timestamp_seconds("s")))
        assert [r[0] for r in rows.collect()] == ["2026-11-01T08:30:00", "2026-11-01T09:30:00", "1969-12-31T23:59:59"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def polls(spark, *hours):
    rows = [("Bay Area", "trip_updates", dt.datetime(2026, 3, 2, h), None, 0, []) for h in hours]
    return spark.createDataFrame(rows, DECODED_FEED)


def test_outliers_follow_files_added_from_outside(spark):
    root = fresh_location(spark, "shared-silver")

    def add(delays):
        rows = [("r", "t", "s", "2026-03-02T00:00:00", d) for d in delays]
        silver = spark.createDataFrame(rows, "route_id string, trip_id string, stop_id string, ingested_at string, arrival_delay int")
        silver.write.mode("append").parquet(root)

    add([0] * 50 + [100])
    assert delay_outliers(spark.read.parquet(root)).count() == 1
    add([100] * 50)
    assert delay_outliers(spark.read.parquet(root)).count() == 0


def test_the_mart_outlives_its_catalog(spark):
    root, table = fresh_location(spark, "lasting-mart"), "marts.lasting"
    gold = "route_id string, avg_arrival_delay double, max_arrival_delay int, min_arrival_delay int, delay_variability double, total_records long, calculated_at timestamp"
    for route in ("R1", "R2"):
        upsert_mart(spark, spark.createDataFrame([(route, 1.0, 1, 1, 0.0, 1, dt.datetime(2026, 3, 2))], gold), root, table)
        routes = {r.route_id for r in spark.table(table).collect()}
        spark.sql(f"DROP TABLE {table}")  # what a process with a catalog of its own leaves behind
    assert routes == {"R1", "R2"}

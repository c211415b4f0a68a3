"""Dates, hours and ISO texts are computed in UTC whatever the session time zone is."""

from delaylake.plans import feed_reports as fr
from delaylake.plans import silver_reports as sr


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    runs = [
        lambda: fr.nested_trips(spark, sf001).select("trip_id", "ingested_at"),
        lambda: fr.feed_staleness(spark, sf001),
        lambda: fr.trips_without_positions(spark, sf001),
        lambda: sr.route_hourly_delays(spark, sf001),
        lambda: sr.late_records(spark, sf001),
        lambda: sr.latest_stop_predictions(spark, sf001),
    ]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = [rows(run()) for run in runs]
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
        elsewhere = [rows(run()) for run in runs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    for a, b in zip(in_utc, elsewhere):
        assert a == b

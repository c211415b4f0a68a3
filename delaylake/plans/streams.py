"""Streaming jobs run to completion over the tables of a lake folder.

Each run streams a table with ``trigger(availableNow=True)``: every row present
when the run starts is processed, in as many batches as the source gives, and
the stream stops.  Outputs and checkpoints go to fresh folders under the
session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaylake import schemas
from delaylake.operators.live_board import BOARD_SCHEMA
from delaylake.plans.lake_jobs import stored_envelopes
from delaylake.session import fresh_location
from delaylake.sources.tables import read_parquet, read_silver
from delaylake.streaming import jobs
from delaylake.streaming.sources import stream_parquet_table
from delaylake.streaming.versions import read_published


def silver_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    lines = stream_parquet_table(spark, root, "bronze_lines", schemas.BRONZE_LINE)
    out, ck = fresh_location(spark, "silver-stream"), fresh_location(spark, "silver-stream-checkpoint")
    jobs.start_silver_stream(lines, out, ck, available_now=True).awaitTermination()
    return read_silver(spark, out)


def bronze_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    payloads = stream_parquet_table(spark, root, "feed_payloads", schemas.FEED_PAYLOAD)
    out = fresh_location(spark, "bronze-stream")
    quarantine, ck = fresh_location(spark, "payload-quarantine"), fresh_location(spark, "bronze-stream-checkpoint")
    jobs.start_bronze_stream(payloads, out, quarantine, ck, available_now=True).awaitTermination()
    return stored_envelopes(spark, out)


def streaming_route_metrics(spark: SparkSession, root: str) -> DataFrame:
    silver = stream_parquet_table(spark, root, "stop_delays", schemas.SILVER)
    out, ck = fresh_location(spark, "route-metrics-stream"), fresh_location(spark, "route-metrics-checkpoint")
    jobs.start_route_metrics_stream(silver, out, ck, available_now=True).awaitTermination()
    return read_published(spark, out, jobs.ROUTE_METRICS_STREAM_SCHEMA)


def live_trip_board(spark: SparkSession, root: str) -> DataFrame:
    """Next stop, expected arrival, delay and last position of every trip, after all polls have streamed in."""
    polls = stream_parquet_table(spark, root, "tracked_feeds", schemas.DECODED_FEED)
    out, ck = fresh_location(spark, "trip-board"), fresh_location(spark, "trip-board-checkpoint")
    jobs.start_trip_board(polls, out, ck, available_now=True).awaitTermination()
    return read_published(spark, out, BOARD_SCHEMA)


def windowed_route_delays_stream(spark: SparkSession, root: str) -> DataFrame:
    silver = stream_parquet_table(spark, root, "stop_delays", schemas.SILVER)
    out, ck = fresh_location(spark, "windowed-delays"), fresh_location(spark, "windowed-delays-checkpoint")
    jobs.start_windowed_delays(silver, out, ck, available_now=True).awaitTermination()
    return read_parquet(spark, out, jobs.WINDOWED_DELAYS_SCHEMA)

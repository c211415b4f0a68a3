"""Continuous versions of the lake jobs, on Structured Streaming.

* :func:`start_silver_stream`: bronze lines to silver, stateless.  The Parquet
  file sink commits each batch in its own log, so every line is processed exactly
  once across stops and restarts; malformed lines are counted per batch.
* :func:`start_bronze_stream`: landed payloads to bronze envelopes.  Each batch is
  decoded in its tasks; polls already stored are skipped, and files that don't decode
  or name no capture time go to a quarantine partitioned by capture day, so replaying a batch after a failure
  adds nothing twice and each batch reads only its own days of either store.
* :func:`start_route_metrics_stream`: the gold measures kept up to date in the
  query's state store; the complete table is published after every batch.
* :func:`start_trip_board`: next stop, delay and position of every trip, kept and published likewise.
* :func:`start_windowed_delays`: mean arrival delay per route in event-time
  windows; rows later than the watermark are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delaylake.functions.columns import path_date, path_feed_type
from delaylake.functions.measures import delay_measures
from delaylake.operators.envelopes import build_envelopes
from delaylake.operators.live_board import trip_board
from delaylake.operators.silver import silver_by_path_date
from delaylake.sinks.lake import path_exists, write_bronze
from delaylake.sources.bronze import parse_envelopes
from delaylake.sources.feed_decoder import decode_feed_payloads
from delaylake.streaming.versions import publish

MALFORMED_METRICS = "malformed_lines"

ROUTE_METRICS_STREAM_SCHEMA = (
    "route_id STRING, avg_arrival_delay DOUBLE, max_arrival_delay INT, min_arrival_delay INT, "
    "delay_variability DOUBLE, total_records BIGINT"
)
#: Why a payload that decodes can't be filed: its path names no capture time.
NO_CAPTURE_TIME = "no capture time in the path"
QUARANTINE_SCHEMA = "path STRING, decode_error STRING, batch_id BIGINT, day DATE"
WINDOWED_DELAYS_SCHEMA = (
    "window_start TIMESTAMP, window_end TIMESTAMP, route_id STRING, avg_arrival_delay DOUBLE, records BIGINT"
)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def silver_stream(lines: DataFrame) -> DataFrame:
    """Silver rows of streamed (path, value) lines under trip_updates folders, dated by folder."""
    trip_lines = lines.where(path_feed_type("path") == "trip_updates")
    parsed = parse_envelopes(trip_lines).observe(
        MALFORMED_METRICS,
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("parseable")).alias("unparseable"),
        F.count_if(F.col("mistyped")).alias("mistyped"),
    )
    return silver_by_path_date(parsed)


def start_silver_stream(lines: DataFrame, silver_root: str, checkpoint: str, available_now: bool = False,
                        interval: str | None = None, query_name: str | None = None) -> StreamingQuery:
    """Append silver rows, partitioned by date, for every newly arrived bronze line."""
    writer = (
        silver_stream(lines).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("partition_date")
        .outputMode("append")
    )
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, interval).start(silver_root)


def malformed_per_batch(query: StreamingQuery) -> list[dict]:
    """Line counts per completed batch of a silver stream, from the query's progress reports."""
    out = []
    for p in query.recentProgress:
        metrics = (p.observedMetrics or {}).get(MALFORMED_METRICS) if hasattr(p, "observedMetrics") else None
        if metrics is None and isinstance(p, dict):
            metrics = p.get("observedMetrics", {}).get(MALFORMED_METRICS)
        if metrics is not None:
            row = metrics.asDict() if hasattr(metrics, "asDict") else dict(metrics)
            out.append({"batch": p.batchId if hasattr(p, "batchId") else p["batchId"], **row})
    return out


def start_file_log(files: DataFrame, output: str, checkpoint: str, available_now: bool = False,
                   interval: str | None = None) -> StreamingQuery:
    """Append every newly landed file to Parquet, exactly once."""
    writer = files.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start(output)


def _store_batch(bronze_root: str, quarantine_root: str):
    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = decode_feed_payloads(batch).persist()
        try:
            write_bronze(spark, build_envelopes(decoded, dedupe=False), bronze_root)
            reason = F.coalesce("decode_error", F.when(F.col("captured_at").isNull(), NO_CAPTURE_TIME))
            failed = decoded.withColumn("decode_error", reason).where(F.col("decode_error").isNotNull()).select(
                "path", "decode_error", F.lit(batch_id).alias("batch_id"), path_date("path").alias("day")
            )
            days = [r[0] for r in failed.select("day").distinct().collect()]
            if days and path_exists(spark, quarantine_root):
                # Only the quarantine folders of this batch's days are read.
                of_days = F.col("day").isin([d for d in days if d]) | (F.col("day").isNull() if None in days else F.lit(False))
                seen = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_root).where(of_days).select(F.col("path").alias("q_path"))
                failed = failed.join(seen, F.col("path") == F.col("q_path"), "left_anti")
            failed.write.mode("append").partitionBy("day").parquet(quarantine_root)
        finally:
            decoded.unpersist()

    return store


def start_bronze_stream(payloads: DataFrame, bronze_root: str, quarantine_root: str, checkpoint: str,
                        available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Decode newly landed payloads into bronze envelopes, each poll stored once."""
    writer = payloads.writeStream.foreachBatch(_store_batch(bronze_root, quarantine_root)).option(
        "checkpointLocation", checkpoint
    )
    return _trigger(writer, available_now, interval).start()


def _start_published(table: DataFrame, output: str, checkpoint: str, available_now: bool, interval: str | None) -> StreamingQuery:
    """Publish the complete table after every batch; readers always find a whole version."""
    writer = table.writeStream.outputMode("complete").foreachBatch(lambda batch, batch_id: publish(batch, output, batch_id))
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now, interval).start()


def start_trip_board(decoded: DataFrame, output: str, checkpoint: str, available_now: bool = False,
                     interval: str | None = None) -> StreamingQuery:
    """Keep the board of all trips up to date as polls arrive, in any order; publish it per batch."""
    return _start_published(trip_board(decoded), output, checkpoint, available_now, interval)


def start_route_metrics_stream(silver: DataFrame, output: str, checkpoint: str, available_now: bool = False,
                               interval: str | None = None) -> StreamingQuery:
    """Keep route metrics over every silver row seen so far; publish the complete table per batch."""
    metrics = silver.groupBy("route_id").agg(*delay_measures("arrival_delay"))
    return _start_published(metrics, output, checkpoint, available_now, interval)


def windowed_delays(silver: DataFrame, window: str = "15 minutes", watermark: str = "1 hour") -> DataFrame:
    """Mean arrival delay and count per route and event-time window of the trip update time."""
    events = silver.where(F.col("arrival_delay").isNotNull() & (F.col("timestamp") > 0)).select(
        "route_id", "arrival_delay", F.timestamp_seconds("timestamp").alias("event_time")
    ).withWatermark("event_time", watermark)
    grouped = events.groupBy(F.window("event_time", window).alias("w"), "route_id").agg(
        F.avg("arrival_delay").alias("avg_arrival_delay"), F.count("arrival_delay").alias("records")
    )
    return grouped.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "route_id", "avg_arrival_delay", "records",
    )


def start_windowed_delays(silver: DataFrame, output: str, checkpoint: str, window: str = "15 minutes",
                          watermark: str = "1 hour", available_now: bool = False,
                          interval: str | None = None) -> StreamingQuery:
    """Append each closed window's route means to Parquet once the watermark passes it."""
    writer = (
        windowed_delays(silver, window, watermark).writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start(output)

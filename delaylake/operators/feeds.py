"""Reports over landed payloads and decoded feed messages.

Payload-level reports (decode outcome, repeated payloads) read the binary files;
poll-level reports (staleness, capture gaps) read the decoded-feed table, whose
rows are polls.  Repeated payloads are compared by SHA-256 digest and length, so
only digests, never payload bytes, cross a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from delaylake.functions.columns import (
    epoch_seconds,
    path_agency,
    path_capture_instant,
    path_date,
    path_feed_type,
    utc_date,
)
from delaylake.operators.sequences import with_previous
from delaylake.sources.feed_decoder import decode_payload

CHECKED_PAYLOAD = StructType([
    StructField("path", StringType(), True),
    StructField("length", LongType(), True),
    StructField("decode_error", StringType(), True),
])


def _check_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        errors = [decode_payload(content)[0] if content else None for content in batch.column("content").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("path"), batch.column("length"), pa.array(errors, pa.string())],
            names=["path", "length", "decode_error"],
        )


def check_payloads(payloads: DataFrame) -> DataFrame:
    """(path, length, decode_error) of every payload: the decoder's own verdict, without its rows."""
    return payloads.select("path", "length", "content").mapInArrow(_check_batches, CHECKED_PAYLOAD)


def payload_outcomes(payloads: DataFrame) -> DataFrame:
    """Each payload file with its agency, feed type, day and outcome: empty, failed or decoded."""
    checked = check_payloads(payloads)
    outcome = (
        F.when(F.col("length") == 0, F.lit("empty"))
        .when(F.col("decode_error").isNotNull(), F.lit("failed"))
        .otherwise(F.lit("decoded"))
    )
    return checked.select(
        "path",
        path_agency("path").alias("agency"),
        path_feed_type("path").alias("feed_type"),
        path_date("path").alias("day"),
        "length",
        "decode_error",
        outcome.alias("outcome"),
    )


def decode_error_report(outcomes: DataFrame) -> DataFrame:
    """Per agency, feed type and day: files, empty, failed and decoded files, and bytes."""
    return outcomes.groupBy("agency", "feed_type", "day").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("outcome") == "empty").alias("empty"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
        F.count_if(F.col("outcome") == "decoded").alias("decoded"),
        F.sum("length").cast("bigint").alias("bytes"),
    )


def duplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Non-empty payloads byte-identical to the previous capture of the same agency and feed type."""
    files = payloads.select(
        "path",
        path_agency("path").alias("agency"),
        path_feed_type("path").alias("feed_type"),
        path_capture_instant("path").alias("captured_at"),
        "length",
        F.sha2(F.col("content"), 256).alias("digest"),
    )
    linked = with_previous(
        files, ["agency", "feed_type"], ["captured_at", "path"], utc_date("captured_at"),
        ["path", "captured_at", "length", "digest"],
    )
    same = (F.col("length") > 0) & (F.col("prev.length") == F.col("length")) & (F.col("prev.digest") == F.col("digest"))
    return linked.where(same).select(
        "path",
        F.col("prev.path").alias("previous_path"),
        "agency",
        "feed_type",
        (epoch_seconds("captured_at") - epoch_seconds("prev.captured_at")).alias("gap_seconds"),
    )


DUPLICATE_PAYLOADS_SQL = """
WITH f AS (
  SELECT path, regexp_extract(path, '^landing/([^/]+)/', 1) AS agency,
         regexp_extract(path, '^landing/[^/]+/([^/]+)/', 1) AS feed_type,
         strptime(regexp_extract(path, '(\\d{4}-\\d{2}-\\d{2}/\\d{2}-\\d{2}-\\d{2})\\.pb$', 1), '%Y-%m-%d/%H-%M-%S') AS captured,
         length, content
  FROM feed_payloads),
l AS (
  SELECT *, lag(path) OVER w AS previous_path, lag(content) OVER w AS previous_content,
         lag(captured) OVER w AS previous_captured
  FROM f WINDOW w AS (PARTITION BY agency, feed_type ORDER BY captured, path))
SELECT path, previous_path, agency, feed_type,
       CAST(epoch(captured) - epoch(previous_captured) AS BIGINT) AS gap_seconds
FROM l WHERE length > 0 AND previous_path IS NOT NULL AND content = previous_content
"""


def feed_staleness(decoded: DataFrame, stale_after: int = 300) -> DataFrame:
    """Lag of each feed's header timestamp behind its capture, per agency, feed type and day."""
    polls = decoded.where(F.col("decode_error").isNull() & F.col("feed_timestamp").isNotNull()).select(
        "agency", "feed_type", utc_date("captured_at").alias("day"),
        (epoch_seconds("captured_at") - F.col("feed_timestamp")).alias("lag"),
    )
    return polls.groupBy("agency", "feed_type", "day").agg(
        F.count(F.lit(1)).alias("polls"),
        F.avg("lag").alias("mean_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
        F.count_if(F.col("lag") > stale_after).alias("stale_polls"),
    )


FEED_STALENESS_SQL = """
WITH p AS (
  SELECT agency, feed_type, CAST(captured_at AS DATE) AS day,
         CAST(floor(epoch(captured_at)) AS BIGINT) - feed_timestamp AS lag
  FROM decoded_feeds WHERE decode_error IS NULL AND feed_timestamp IS NOT NULL)
SELECT agency, feed_type, day, count(*) AS polls, avg(lag) AS mean_lag_seconds,
       max(lag) AS max_lag_seconds, count(*) FILTER (WHERE lag > 300) AS stale_polls
FROM p GROUP BY 1, 2, 3
"""


def poll_cadence_gaps(decoded: DataFrame, max_gap_seconds: float = 3600) -> DataFrame:
    """Consecutive distinct capture instants of a feed further apart than ``max_gap_seconds``."""
    polls = decoded.select("agency", "feed_type", "captured_at").distinct()
    linked = with_previous(
        polls, ["agency", "feed_type"], ["captured_at"], utc_date("captured_at"), ["captured_at"]
    )
    gap = (F.unix_micros("captured_at") - F.unix_micros("prev.captured_at")) / F.lit(1_000_000.0)
    return linked.where(F.col("prev").isNotNull()).select(
        "agency",
        "feed_type",
        F.col("prev.captured_at").alias("gap_start"),
        F.col("captured_at").alias("gap_end"),
        gap.alias("gap_seconds"),
    ).where(F.col("gap_seconds") > max_gap_seconds)


POLL_CADENCE_GAPS_SQL = """
WITH p AS (SELECT DISTINCT agency, feed_type, captured_at FROM decoded_feeds),
l AS (SELECT *, lag(captured_at) OVER (PARTITION BY agency, feed_type ORDER BY captured_at) AS prev FROM p)
SELECT agency, feed_type, prev AS gap_start, captured_at AS gap_end,
       (epoch_us(captured_at) - epoch_us(prev)) / 1e6 AS gap_seconds
FROM l WHERE prev IS NOT NULL AND (epoch_us(captured_at) - epoch_us(prev)) / 1e6 > 3600
"""

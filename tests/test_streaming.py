"""Streams stopped and restarted from their checkpoints end where the batch jobs end."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from delaylake import schemas
from delaylake.operators.live_board import BOARD_SCHEMA, TRIP_BOARD_SQL
from delaylake.operators.metrics import route_metrics
from delaylake.plans import streams
from delaylake.session import fresh_location
from delaylake.sources.tables import read_parquet, read_silver
from delaylake.streaming import jobs
from delaylake.streaming.sources import stream_parquet_table
from delaylake.streaming.versions import publish, read_published
from tests import bronze_reference as ref
from tests.oracle import assert_same_rows


def split_into(table_path, folder, name, parts):
    """Write the rows of one Parquet table as ``parts`` files of a streaming input folder."""
    t = pq.read_table(table_path)
    step = max(1, -(-t.num_rows // parts))
    files = []
    for i in range(parts):
        piece = t.slice(i * step, step)
        path = os.path.join(folder, f"{name}-{i:02d}.parquet")
        pq.write_table(piece, path)
        files.append(path)
    return files


def staged(table_path, name, parts):
    """Files of a table split in ``parts``, revealed to a stream folder one group at a time."""
    source = tempfile.mkdtemp(prefix="stream-src-")
    inbox = tempfile.mkdtemp(prefix="stream-in-")
    files = split_into(table_path, source, name, parts)
    return files, inbox


def reveal(files, inbox):
    for f in files:
        os.link(f, os.path.join(inbox, os.path.basename(f)))


def test_silver_stream_restarts_without_loss_or_repeat(spark, sf001):
    files, inbox = staged(os.path.join(sf001, "bronze_lines.parquet"), "bronze_lines", 4)
    out, ck = fresh_location(spark, "t-silver-stream"), fresh_location(spark, "t-silver-ck")
    batches = []
    for group in (files[:1], files[1:3], files[3:]):
        reveal(group, inbox)
        lines = stream_parquet_table(spark, inbox, "bronze_lines", schemas.BRONZE_LINE, max_files_per_trigger=1)
        q = jobs.start_silver_stream(lines, out, ck, available_now=True)
        q.awaitTermination()
        batches += jobs.malformed_per_batch(q)
    assert len(batches) == 4
    lines = [(r["path"], r["value"]) for r in pq.read_table(os.path.join(sf001, "bronze_lines.parquet")).to_pylist()]
    folders = {(a, d) for a, t, d in (ref.path_parts(p) for p, _ in lines) if t == "trip_updates"}
    expected = Counter()
    for a, d in folders:
        expected.update(ref.silver_rows(lines, a, d))
    cols = ["feed_type", "agency", "ingested_at", "trip_id", "route_id", "direction_id", "vehicle_id",
            "vehicle_label", "stop_id", "arrival_delay", "departure_delay", "timestamp"]
    got = Counter(tuple(r[c] for c in cols) + (r["partition_date"].isoformat(),) for r in read_silver(spark, out).collect())
    assert got == expected
    assert sum(b["lines"] for b in batches) == sum(1 for p, _ in lines if ref.path_parts(p)[1] == "trip_updates")


def test_route_metrics_stream_matches_batch_after_restarts(spark, sf001):
    files, inbox = staged(os.path.join(sf001, "stop_delays.parquet"), "stop_delays", 3)
    out, ck = fresh_location(spark, "t-metrics-stream"), fresh_location(spark, "t-metrics-ck")
    for f in files:
        reveal([f], inbox)
        silver = stream_parquet_table(spark, inbox, "stop_delays", schemas.SILVER)
        jobs.start_route_metrics_stream(silver, out, ck, available_now=True).awaitTermination()
    got = {r.route_id: tuple(r)[1:] for r in read_published(spark, out, jobs.ROUTE_METRICS_STREAM_SCHEMA).collect()}
    batch = route_metrics(spark.read.parquet(os.path.join(sf001, "stop_delays.parquet"))).drop("calculated_at")
    want = {r.route_id: tuple(r)[1:] for r in batch.collect()}
    assert got.keys() == want.keys()
    for k in want:
        for a, b in zip(got[k], want[k]):
            assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(b)), k


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_trip_board_is_the_same_for_late_polls_and_restarts(spark, request, scale):
    root = request.getfixturevalue(scale)
    files, inbox = staged(os.path.join(root, "tracked_feeds.parquet"), "tracked_feeds", 5)
    out, ck = fresh_location(spark, "t-board"), fresh_location(spark, "t-board-ck")
    # The newest polls come first, older ones in later runs, one file a batch.
    for group in (files[3:], files[:1], files[1:3]):
        reveal(group, inbox)
        polls = stream_parquet_table(spark, inbox, "tracked_feeds", schemas.DECODED_FEED, max_files_per_trigger=1)
        jobs.start_trip_board(polls, out, ck, available_now=True).awaitTermination()
    assert_same_rows(read_published(spark, out, BOARD_SCHEMA), root, TRIP_BOARD_SQL)


@pytest.mark.parametrize("run, table", [
    (streams.bronze_stream_ingest, "feed_payloads"),
    (streams.silver_stream_ingest, "bronze_lines"),
    (streams.live_trip_board, "tracked_feeds"),
    (streams.streaming_route_metrics, "stop_delays"),
    (streams.windowed_route_delays_stream, "stop_delays"),
])
def test_streams_read_tables_stored_as_folders(spark, sf0001, run, table):
    root = tempfile.mkdtemp(prefix="stream-folders-")
    os.mkdir(os.path.join(root, f"{table}.parquet"))
    split_into(os.path.join(sf0001, f"{table}.parquet"), os.path.join(root, f"{table}.parquet"), "part", 3)
    assert run(spark, root).count() == run(spark, sf0001).count() > 0


def test_readers_get_the_newest_whole_version(spark):
    root = fresh_location(spark, "t-versions")
    for batch, size in ((0, 3), (1, 5), (1, 5)):
        publish(spark.range(size), root, batch)
    spark.range(9).write.parquet(f"{root}/versions/000000000002-unfinished")
    assert read_published(spark, root, "id long").count() == 5


def test_windowed_stream_drops_rows_behind_the_watermark(spark):
    inbox = tempfile.mkdtemp(prefix="stream-in-")
    t0 = int(dt.datetime(2026, 3, 2, 8, 0, tzinfo=dt.timezone.utc).timestamp())

    def rows(name, stamps_delays):
        # Small silver rows made up for the test.
        data = {f.name: [None] * len(stamps_delays) for f in schemas.SILVER.fields}
        data["route_id"] = ["R"] * len(stamps_delays)
        data["timestamp"] = [s for s, _ in stamps_delays]
        data["arrival_delay"] = [d for _, d in stamps_delays]
        data["partition_date"] = [dt.date(2026, 3, 2)] * len(stamps_delays)
        data["processed_at"] = [dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)] * len(stamps_delays)
        table = pa.Table.from_pydict(data, schema=to_arrow_schema(schemas.SILVER))
        pq.write_table(table, os.path.join(inbox, f"stop_delays-{name}.parquet"))

    out, ck = fresh_location(spark, "t-windowed"), fresh_location(spark, "t-windowed-ck")

    def run():
        silver = stream_parquet_table(spark, inbox, "stop_delays", schemas.SILVER, max_files_per_trigger=1)
        jobs.start_windowed_delays(silver, out, ck, watermark="30 minutes", available_now=True).awaitTermination()

    rows("a", [(t0 + 60, 10), (t0 + 120, 20)])
    run()
    rows("b", [(t0 + 3 * 3600, 5)])
    run()
    rows("c", [(t0 + 30, 1000)])
    rows("d", [(t0 + 6 * 3600, 7)])
    run()
    got = {(r.window_start, r.avg_arrival_delay, r.records) for r in read_parquet(spark, out, jobs.WINDOWED_DELAYS_SCHEMA).collect()}
    first = dt.datetime(2026, 3, 2, 8, 0)
    starts = {g[0].replace(tzinfo=None) for g in got}
    assert first in starts
    (w,) = [g for g in got if g[0].replace(tzinfo=None) == first]
    assert w[1:] == (15.0, 2)  # the late row of 1000 s is not counted

"""Landed files are streamed once each, from the last date folder reached on."""

import datetime as dt
import os
import tempfile

import pytest

from delaylake.session import fresh_location
from delaylake.sources.storage import pyarrow_address
from delaylake.streaming import jobs
from delaylake.streaming.landing_files import LandingReader


def land(root, **files):
    for path, content in files.items():
        place = os.path.join(root, path)
        os.makedirs(os.path.dirname(place), exist_ok=True)
        with open(place, "wb") as f:
            f.write(content)


@pytest.fixture
def landing():
    return os.path.join(tempfile.mkdtemp(prefix="landing-files-"), "landing")


def test_only_the_last_folder_and_later_ones_are_listed(landing):
    land(landing, **{f"A/trip_updates/2026-03-{d:02}/10-00-00.pb": b"a" for d in range(1, 29)})
    listed = []

    class Watched(LandingReader):
        def _times(self, feed, date):
            listed.append(date)
            return super()._times(feed, date)

    reader = Watched(landing)
    start = {"A/trip_updates": {"date": "2026-03-26", "times": "10-00-00"}}
    parts = reader.partitions(start, reader.latestOffset())
    rows = [path for p in parts for batch in reader.read(p) for path in batch["path"].to_pylist()]
    assert rows == [f"landing/A/trip_updates/2026-03-{d}/10-00-00.pb" for d in (27, 28)]
    assert min(listed) == "2026-03-26"


def test_payloads_without_a_capture_time_are_quarantined_once(spark):
    # Made-up paths; a payload of no bytes but a header decodes to an empty feed.
    header = b"\x0a\x05\x0a\x032.0"
    payloads = spark.createDataFrame(
        [("landing/A/trip_updates/feed.pb", header), ("landing/A/trip_updates/2026-03-02/10-00-00.pb", header)], "path string, content binary"
    )
    bronze, quarantine = fresh_location(spark, "t-untimed"), fresh_location(spark, "t-untimed-quarantine")
    for batch in range(2):
        jobs._store_batch(bronze, quarantine)(payloads, batch)
    assert spark.read.text(bronze).count() == 1
    assert [(r.path, r.decode_error) for r in spark.read.parquet(quarantine).collect()] == [("landing/A/trip_updates/feed.pb", jobs.NO_CAPTURE_TIME)]


def test_addresses_of_object_stores():
    assert pyarrow_address("s3a://lake/landing") == "s3://lake/landing"
    assert pyarrow_address("file:/data/x") == "/data/x"
    assert pyarrow_address("file:///data/x") == "file:///data/x"

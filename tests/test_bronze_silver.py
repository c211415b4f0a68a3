"""Bronze lines to silver, and bronze audits, against a brute-force json reading."""

import datetime as dt
import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from delaylake.plans import feed_reports
from tests import bronze_reference as ref

SILVER_OUT = ["feed_type", "agency", "ingested_at", "trip_id", "route_id", "direction_id", "vehicle_id",
              "vehicle_label", "stop_id", "arrival_delay", "departure_delay", "timestamp"]


def lines_of(root):
    t = pq.read_table(os.path.join(root, "bronze_lines.parquet")).to_pylist()
    return [(r["path"], r["value"]) for r in t]


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_layer_counts_bronze_rows_match_reference(spark, root):
    want = Counter()
    items = Counter()
    for path, value in lines_of(root):
        obj = ref.load_object(value)
        if obj is None:
            continue
        env, _ = ref.read_envelope(obj)
        day = ref.path_parts(path)[2]
        key = (env["agency"], dt.date.fromisoformat(day) if day else None)
        want[key] += 1
        ents = obj.get("entities")
        items[key] += len(ents) if isinstance(ents, list) else 0
    got = {(r.agency, r.day): (r.polls, r.items)
           for r in feed_reports.layer_counts(spark, root).where(F.col("layer") == "bronze").collect()}
    assert got == {k: (want[k], items[k]) for k in want}

"""The command-line jobs over landed payload files, stage by stage, end where feed_to_mart ends."""

import argparse
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from delaylake.__main__ import _parser, run
from delaylake.plans import mart_jobs
from delaylake.session import fresh_location
from delaylake.sources.payloads import read_landed_payloads
from delaylake.sources.tables import feed_payloads


def land_payloads(root):
    """Write each stored payload as the file it was landed as."""
    landing = tempfile.mkdtemp(prefix="landing-")
    for row in pq.read_table(os.path.join(root, "feed_payloads.parquet")).to_pylist():
        path = os.path.join(landing, row["path"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(row["content"])
    return landing


def args(*argv) -> argparse.Namespace:
    return _parser().parse_args(list(argv))


def test_stages_from_landed_files_to_the_mart(spark, sf001):
    landing = land_payloads(sf001)
    files = read_landed_payloads(spark, landing)
    stored = pq.read_table(os.path.join(sf001, "feed_payloads.parquet")).to_pylist()
    # The binary-file listing gives every non-empty file with its bytes.
    assert files.count() == sum(1 for r in stored if r["length"] > 0)
    assert files.where(F.col("length") != F.length("content")).count() == 0

    lake = fresh_location(spark, "launcher")
    bronze, silver, gold = f"{lake}/bronze", f"{lake}/silver", f"{lake}/gold"
    first = run(spark, args("bronze", "--landing", landing, "--bronze", bronze))
    again = run(spark, args("bronze", "--landing", landing, "--bronze", bronze))
    assert first["envelopes"] > 0 and again["envelopes"] == 0
    agencies = ("NORTHVALE", "PORTMERE", "KESTON")
    for agency in agencies:
        run(spark, args("silver", "--bronze", bronze, "--silver", f"{silver}/{agency}", "--agency", agency,
                        "--first", "2026-03-01", "--last", "2026-03-16"))
    run(spark, args("gold", "--silver", *[f"{silver}/{a}" for a in agencies], "--gold", gold))
    run(spark, args("mart", "--gold", gold, "--mart-root", f"{lake}/mart", "--table", "marts.launcher_test"))
    staged = {r.route_id: (r.total_records, r.max_arrival_delay) for r in spark.table("marts.launcher_test").collect()}

    end_to_end = mart_jobs.feed_to_mart_run(spark, sf001)
    direct = {r.route_id: (r.total_records, r.max_arrival_delay) for r in end_to_end.collect()}
    assert staged == direct
    assert feed_payloads(spark, sf001).count() == len(stored)

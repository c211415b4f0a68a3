"""Command-line launcher for the lake jobs, for ``spark-submit`` or ``python -m delaylake``.

    python -m delaylake bronze --landing s3a://lake/landing --bronze s3a://lake/bronze [--progress s3a://lake/progress --quarantine s3a://lake/unreadable]
    python -m delaylake silver --bronze s3a://lake/bronze --silver s3a://lake/silver/NORTHVALE --agency NORTHVALE --first 2026-03-02 [--last 2026-03-15] [--plain-folders]
    python -m delaylake gold   --silver s3a://lake/silver/NORTHVALE [s3a://lake/silver/PORTMERE ...] --gold s3a://lake/gold [--first D --last D]
    python -m delaylake mart   --gold s3a://lake/gold --mart-root s3a://lake/mart [--table marts.route_metrics] [--upsert]
    python -m delaylake feed-to-mart --landing s3a://lake/landing --lake s3a://lake/run-1 [--table marts.route_metrics]

Each agency keeps its own silver root: agencies share dates, and a silver run
replaces whole date partitions of its root.  With ``--progress``, ``bronze`` decodes only
files that landed since its last run; without it, it goes through all of them.  Each command prints the counts its
job reports as one JSON line.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="delaylake", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    b = sub.add_parser("bronze", help="decode landed payloads and append new polls to bronze")
    b.add_argument("--landing", required=True)
    b.add_argument("--bronze", required=True)
    b.add_argument("--progress", help="folder that remembers which files were taken in")
    b.add_argument("--quarantine", help="list of the files that can't be filed; needed with --progress")

    s = sub.add_parser("silver", help="rebuild silver for one agency and a date range from bronze")
    s.add_argument("--bronze", required=True)
    s.add_argument("--silver", required=True, help="this agency's silver root")
    s.add_argument("--agency", required=True)
    s.add_argument("--first", required=True)
    s.add_argument("--last")
    s.add_argument("--plain-folders", action="store_true", help="bronze lies in <agency>/<feed_type>/<date>/ folders")

    g = sub.add_parser("gold", help="replace gold with route metrics over silver")
    g.add_argument("--silver", required=True, nargs="+")
    g.add_argument("--gold", required=True)
    g.add_argument("--first")
    g.add_argument("--last")

    m = sub.add_parser("mart", help="publish gold to the route mart")
    m.add_argument("--gold", required=True)
    m.add_argument("--mart-root", required=True)
    m.add_argument("--table", default="marts.route_metrics")
    m.add_argument("--upsert", action="store_true")

    e = sub.add_parser("feed-to-mart", help="run every stage from landed payloads to the mart")
    e.add_argument("--landing", required=True)
    e.add_argument("--lake", required=True)
    e.add_argument("--table", default="marts.route_metrics")
    return p


def run(spark: SparkSession, args: argparse.Namespace) -> dict:
    from delaylake.plans import lake_jobs, mart_jobs
    from delaylake.sinks import mart
    from delaylake.sources.bronze import read_bronze_files, read_bronze_text
    from delaylake.sources.feed_decoder import decode_feed_payloads
    from delaylake.sources.payloads import read_landed_payloads
    from delaylake.sources.tables import read_gold, read_silver
    from delaylake.streaming.jobs import start_bronze_stream
    from delaylake.streaming.landing_files import stream_landing_files

    if args.command == "bronze" and args.progress:
        files = stream_landing_files(spark, args.landing)
        query = start_bronze_stream(files, args.bronze, args.quarantine, args.progress, available_now=True)
        query.awaitTermination()
        return {"files": sum(p.numInputRows for p in query.recentProgress)}
    if args.command == "bronze":
        decoded = decode_feed_payloads(read_landed_payloads(spark, args.landing))
        return lake_jobs.load_bronze(spark, decoded, args.bronze, dedupe=False)
    if args.command == "silver":
        if args.plain_folders:
            lines = read_bronze_files(spark, f"{args.bronze.rstrip('/')}/{args.agency}/trip_updates/*/*.json")
        else:
            lines = read_bronze_text(spark, args.bronze).where(
                (F.col("agency") == args.agency) & (F.col("feed_type") == "trip_updates")
            ).select("path", "value")
        return lake_jobs.silver_backfill(spark, lines, args.silver, args.agency, args.first, args.last or args.first)
    if args.command == "gold":
        silver = read_silver(spark, args.silver)
        if args.first:
            return {"routes": lake_jobs.build_gold_for_dates(silver, args.gold, args.first, args.last or args.first)}
        return {"routes": lake_jobs.build_gold(silver, args.gold)}
    if args.command == "mart":
        publish = mart.upsert_mart if args.upsert else mart.refresh_mart
        return publish(spark, read_gold(spark, args.gold), args.mart_root, args.table)
    if args.command == "feed-to-mart":
        return mart_jobs.feed_to_mart(spark, read_landed_payloads(spark, args.landing), args.lake, args.table)
    raise ValueError(args.command)


def main(argv: list[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "bronze" and bool(args.progress) != bool(args.quarantine):
        parser.error("--progress and --quarantine belong together")
    spark = SparkSession.builder.appName(f"delaylake-{args.command}").getOrCreate()
    print(json.dumps(run(spark, args), default=str))


if __name__ == "__main__":
    main()

"""Publishing gold to the route mart, and the whole lake end to end.

``feed_to_mart`` runs every stage on Spark: landed payloads are decoded in the
tasks that read them, stored as bronze envelopes, flattened to silver for every
date, aggregated to gold and published to the mart in one switch.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.operators.envelopes import build_envelopes
from delaylake.operators.metrics import route_metrics
from delaylake.operators.silver import silver_by_path_date
from delaylake.session import fresh_location
from delaylake.sinks.lake import write_bronze, write_gold, write_silver_dates
from delaylake.sinks.mart import ensure_mart, mart_gold_diff, refresh_mart, upsert_mart
from delaylake.sources import tables
from delaylake.sources.bronze import parse_envelopes, read_bronze_text
from delaylake.sources.feed_decoder import decode_feed_payloads
from delaylake.sources.tables import read_gold, read_silver

log = logging.getLogger(__name__)


def _run_table() -> str:
    """A mart table name of its own for one run, so runs in one session never share state."""
    return f"marts.route_metrics_{uuid.uuid4().hex[:12]}"


def publish_gold(spark: SparkSession, silver: DataFrame, gold_path: str, mart_root: str, table: str,
                 upsert: bool = False) -> dict:
    """Write gold from silver, then refresh (or upsert into) the mart from the stored gold."""
    routes = write_gold(route_metrics(silver), gold_path)
    gold = read_gold(spark, gold_path)
    publish = upsert_mart if upsert else refresh_mart
    counts = publish(spark, gold, mart_root, table)
    counts["routes"] = routes
    return counts


def load_route_mart_run(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a mart that starts as the lake's current ``route_mart`` with gold over ``stop_delays``."""
    table = _run_table()
    ensure_mart(spark, tables.table_path(root, "route_mart"), table)
    publish_gold(spark, tables.stop_delays(spark, root), fresh_location(spark, "gold"),
                 fresh_location(spark, "mart"), table)
    return spark.table(table)


def mart_upsert_routes_run(spark: SparkSession, root: str) -> DataFrame:
    """Merge gold over ``stop_delays`` into a mart that starts as the lake's ``route_mart``."""
    table = _run_table()
    ensure_mart(spark, tables.table_path(root, "route_mart"), table)
    publish_gold(spark, tables.stop_delays(spark, root), fresh_location(spark, "gold"),
                 fresh_location(spark, "mart"), table, upsert=True)
    return spark.table(table)


def mart_gold_diff_run(spark: SparkSession, root: str) -> DataFrame:
    """Compare the lake's ``route_mart`` with freshly computed gold."""
    return mart_gold_diff(tables.route_mart(spark, root), route_metrics(tables.stop_delays(spark, root)))


def feed_to_mart(spark: SparkSession, payloads: DataFrame, lake_root: str, table: str) -> dict:
    """Landed payloads to the mart: decode, bronze, silver for every date, gold, mart.

    Returns the counts of every layer.
    """
    lake = lake_root.rstrip("/")
    counts: dict = {}
    decoded = decode_feed_payloads(payloads)
    counts["bronze"] = write_bronze(spark, build_envelopes(decoded, dedupe=False), f"{lake}/bronze")

    lines = read_bronze_text(spark, f"{lake}/bronze").where(F.col("feed_type") == "trip_updates")
    parsed = parse_envelopes(lines.select("path", "value"))
    # The run's silver root is new, so no date needs clearing and none are listed first.
    counts["silver"] = write_silver_dates(spark, silver_by_path_date(parsed), f"{lake}/silver")

    silver = read_silver(spark, f"{lake}/silver")
    counts["mart"] = publish_gold(spark, silver, f"{lake}/gold", f"{lake}/mart", table)
    log.info("feed to mart: %s", counts)
    return counts


def feed_to_mart_run(spark: SparkSession, root: str) -> DataFrame:
    table = _run_table()
    feed_to_mart(spark, tables.feed_payloads(spark, root), fresh_location(spark, "lake"), table)
    return spark.table(table)

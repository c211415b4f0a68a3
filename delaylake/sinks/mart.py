"""The published route mart: a catalog table refreshed from gold in one step.

The table is an external Parquet table.  A refresh never rewrites the folder
readers are using: it writes the complete new contents to a fresh version
folder under the mart root and then points the table at it with one
``ALTER TABLE ... SET LOCATION``, a single metadata update.  If anything fails
before that statement, readers keep seeing exactly the earlier rows; earlier
versions stay on storage untouched.  A log beside the versions names each one that was
published, so a process with a new catalog goes on from the latest.

* :func:`refresh_mart` replaces every row with gold (an empty gold empties it).
* :func:`upsert_mart` replaces or inserts gold's routes and keeps all other rows.

Mart columns widen min and max to double and stamp ``ingested_at`` with the load
instant, one value per load; NULL measures stay NULL.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from delaylake.schemas import MART_COLUMNS
from delaylake.sinks.lake import path_exists

log = logging.getLogger(__name__)

NAMESPACES = ("raw", "staging", "marts")
DEFAULT_TABLE = "marts.route_metrics"
PUBLISHED = "version string, published_at timestamp"

MART_DDL = """
route_id STRING,
avg_arrival_delay DOUBLE,
max_arrival_delay DOUBLE,
min_arrival_delay DOUBLE,
delay_variability DOUBLE,
total_records BIGINT,
calculated_at TIMESTAMP,
ingested_at TIMESTAMP DEFAULT current_timestamp()
"""


def ensure_mart(spark: SparkSession, location: str, table: str = DEFAULT_TABLE) -> None:
    """Create the raw, staging and marts namespaces and the mart table if absent.

    A new table starts at ``location``: an empty folder, or an existing mart's Parquet data.
    """
    for ns in NAMESPACES:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns}")
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({MART_DDL}) USING parquet LOCATION '{location}'")


def _latest_version(spark: SparkSession, mart_root: str) -> str:
    """Folder of the version published last, or of an empty first one."""
    log_path = f"{mart_root.rstrip('/')}/published"
    if not path_exists(spark, log_path):
        return f"{mart_root.rstrip('/')}/v-initial"
    return spark.read.schema(PUBLISHED).parquet(log_path).agg(F.max_by("version", "published_at")).first()[0]


def mart_rows(gold: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Gold in the mart's columns: min and max as double, load instant in ingested_at."""
    stamp = loaded_at if loaded_at is not None else F.current_timestamp()
    return gold.select(
        "route_id",
        F.col("avg_arrival_delay").cast("double").alias("avg_arrival_delay"),
        F.col("max_arrival_delay").cast("double").alias("max_arrival_delay"),
        F.col("min_arrival_delay").cast("double").alias("min_arrival_delay"),
        F.col("delay_variability").cast("double").alias("delay_variability"),
        F.col("total_records").cast("bigint").alias("total_records"),
        F.col("calculated_at").cast("timestamp").alias("calculated_at"),
        stamp.alias("ingested_at"),
    )


def _publish(spark: SparkSession, rows: DataFrame, table: str, mart_root: str) -> dict:
    """Write a complete new version of the table, then switch the table to it."""
    version = f"{mart_root.rstrip('/')}/v-{uuid.uuid4().hex}"
    obs = Observation("mart_publish")
    rows.select(*MART_COLUMNS).observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(
        version
    )
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
    spark.catalog.refreshTable(table)
    published = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published_at"))
    published.write.mode("append").parquet(f"{mart_root.rstrip('/')}/published")
    counts = {"rows": int(obs.get["rows"]), "location": version}
    log.info("mart %s now at %s with %d rows", table, version, counts["rows"])
    return counts


def refresh_mart(spark: SparkSession, gold: DataFrame, mart_root: str, table: str = DEFAULT_TABLE,
                 loaded_at: Column | None = None) -> dict:
    """Replace every mart row with gold, in one switch of the table's location."""
    ensure_mart(spark, _latest_version(spark, mart_root), table)
    return _publish(spark, mart_rows(gold, loaded_at), table, mart_root)


def upsert_mart(spark: SparkSession, gold: DataFrame, mart_root: str, table: str = DEFAULT_TABLE,
                loaded_at: Column | None = None) -> dict:
    """Replace or insert gold's routes; every other earlier row stays exactly as it was.

    route_id matches exactly, NULL matching NULL.  The merged result is written as
    a new version, so the merge is all or nothing.
    """
    ensure_mart(spark, _latest_version(spark, mart_root), table)
    current = spark.table(table).select(*MART_COLUMNS)
    keys = gold.select(F.col("route_id").alias("g_route")).distinct()
    kept = current.join(keys, F.col("route_id").eqNullSafe(F.col("g_route")), "left_anti")
    return _publish(spark, kept.unionByName(mart_rows(gold, loaded_at)), table, mart_root)


def _same(a: Column, b: Column, rel: float = 1e-9) -> Column:
    """NULL equals NULL, NaN equals nothing, numbers within a relative difference of ``rel``."""
    a, b = a.cast("double"), b.cast("double")
    close = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
    return (
        F.when(a.isNull() & b.isNull(), F.lit(True))
        .when(a.isNull() | b.isNull(), F.lit(False))
        .when(F.isnan(a) | F.isnan(b), F.lit(False))
        .otherwise(close)
    )


def mart_gold_diff(mart: DataFrame, gold: DataFrame) -> DataFrame:
    """Classify every route of gold or the mart as added, removed, duplicate, changed or same."""
    measures = ["avg_arrival_delay", "max_arrival_delay", "min_arrival_delay", "delay_variability", "total_records"]
    per_route = mart.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("mart_rows"),
        *[F.first(m).alias(f"m_{m}") for m in measures],
    )
    g = gold.select(F.col("route_id").alias("g_route"), *[F.col(m).alias(f"g_{m}") for m in measures])
    joined = per_route.join(g, F.col("route_id").eqNullSafe(F.col("g_route")), "full_outer")
    in_gold = F.col("g_total_records").isNotNull()
    rows = F.coalesce(F.col("mart_rows"), F.lit(0)).cast("bigint")
    unchanged = F.lit(True)
    for m in measures:
        unchanged = unchanged & _same(F.col(f"m_{m}"), F.col(f"g_{m}"))
    status = (
        F.when(~in_gold, F.lit("removed"))
        .when(rows == 0, F.lit("added"))
        .when(rows > 1, F.lit("duplicate"))
        .when(~unchanged, F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return joined.select(
        F.when(in_gold, F.col("g_route")).otherwise(F.col("route_id")).alias("route_id"),
        status.alias("status"),
        rows.alias("mart_rows"),
        F.col("g_avg_arrival_delay").alias("gold_avg"),
        F.when(rows == 1, F.col("m_avg_arrival_delay")).alias("mart_avg"),
    )


def _same_sql(a: str, b: str) -> str:
    return (f"(CASE WHEN {a} IS NULL AND {b} IS NULL THEN true WHEN {a} IS NULL OR {b} IS NULL THEN false "
            f"WHEN isnan({a}) OR isnan({b}) THEN false ELSE abs({a} - {b}) <= 1e-9 * greatest(abs({a}), abs({b})) END)")


MART_GOLD_DIFF_SQL = f"""
WITH g AS (
  SELECT route_id, avg(arrival_delay) AS avg_d, max(arrival_delay)::DOUBLE AS max_d,
         min(arrival_delay)::DOUBLE AS min_d, stddev_samp(arrival_delay) AS dev, count(arrival_delay)::DOUBLE AS n
  FROM stop_delays GROUP BY route_id),
m AS (
  SELECT route_id, count(*) AS mart_rows, first(avg_arrival_delay) AS avg_d, first(max_arrival_delay) AS max_d,
         first(min_arrival_delay) AS min_d, first(delay_variability) AS dev, first(total_records)::DOUBLE AS n
  FROM route_mart GROUP BY route_id),
c AS (
  SELECT coalesce(g.route_id, m.route_id) AS route_id, g.n IS NOT NULL AS in_gold,
         coalesce(m.mart_rows, 0) AS mart_rows, g.avg_d AS gold_avg, m.avg_d AS m_avg,
         {" AND ".join(_same_sql("g." + c, "m." + c) for c in ("avg_d", "max_d", "min_d", "dev", "n"))} AS unchanged
  FROM g FULL OUTER JOIN m ON g.route_id IS NOT DISTINCT FROM m.route_id)
SELECT route_id,
       CASE WHEN NOT in_gold THEN 'removed' WHEN mart_rows = 0 THEN 'added' WHEN mart_rows > 1 THEN 'duplicate'
            WHEN NOT unchanged THEN 'changed' ELSE 'same' END AS status,
       mart_rows, gold_avg, CASE WHEN mart_rows = 1 THEN m_avg END AS mart_avg
FROM c
"""

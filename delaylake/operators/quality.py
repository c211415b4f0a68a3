"""Data-quality reports over silver: profiles, late rows, route-id variants,
exact duplicates, outliers, coverage and vehicle assignment checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylake.functions.columns import epoch_seconds, parse_iso_instant
from delaylake.functions.lineage import materialise
from delaylake.schemas import SILVER_COLUMNS

log = logging.getLogger(__name__)

#: Rows whose distinct values one task holds.
ROWS_PER_TASK = 250_000


def silver_quality_profile(silver: DataFrame) -> DataFrame:
    """Per date: rows with missing or defaulted fields, and exact duplicate rows.

    Duplicates are counted by grouping on all columns, which Spark pre-aggregates
    in every task before the shuffle.
    """
    per_row = silver.groupBy(*SILVER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    c = F.col
    return per_row.groupBy("partition_date").agg(
        F.sum("copies").alias("rows"),
        F.sum(F.when(c("arrival_delay").isNull(), c("copies")).otherwise(0)).alias("null_arrival"),
        F.sum(F.when(c("arrival_delay") == 0, c("copies")).otherwise(0)).alias("zero_arrival"),
        F.sum(F.when(c("route_id").isNull(), c("copies")).otherwise(0)).alias("null_route"),
        F.sum(F.when(c("route_id") == "", c("copies")).otherwise(0)).alias("empty_route"),
        F.sum(F.when(c("trip_id") == "", c("copies")).otherwise(0)).alias("empty_trip"),
        F.sum(F.when(c("timestamp") == 0, c("copies")).otherwise(0)).alias("zero_timestamp"),
        (F.sum("copies") - F.count(F.lit(1))).alias("duplicate_rows"),
    ).select(
        "partition_date", *[F.col(n).cast("bigint").alias(n) for n in (
            "rows", "null_arrival", "zero_arrival", "null_route", "empty_route", "empty_trip",
            "zero_timestamp", "duplicate_rows")]
    )


SILVER_QUALITY_PROFILE_SQL = """
WITH d AS (SELECT partition_date, count(*) AS distinct_rows
           FROM (SELECT DISTINCT * FROM stop_delays) GROUP BY 1)
SELECT s.partition_date, count(*) AS rows,
       count(*) FILTER (WHERE arrival_delay IS NULL) AS null_arrival,
       count(*) FILTER (WHERE arrival_delay = 0) AS zero_arrival,
       count(*) FILTER (WHERE route_id IS NULL) AS null_route,
       count(*) FILTER (WHERE route_id = '') AS empty_route,
       count(*) FILTER (WHERE trip_id = '') AS empty_trip,
       count(*) FILTER (WHERE "timestamp" = 0) AS zero_timestamp,
       count(*) - max(d.distinct_rows) AS duplicate_rows
FROM stop_delays s JOIN d USING (partition_date)
GROUP BY s.partition_date
"""


def late_records(silver: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Rows whose trip update time is more than ``max_lag_seconds`` before their poll."""
    ingest = epoch_seconds(parse_iso_instant("ingested_at"))
    lagged = silver.select(
        "agency", "route_id", "trip_id", "stop_id", "ingested_at", "timestamp", "partition_date",
        (ingest - F.col("timestamp")).alias("lag_seconds"),
    )
    return lagged.where(
        (F.col("timestamp") > 0) & (F.col("lag_seconds") > max_lag_seconds)
    )


LATE_RECORDS_SQL = """
WITH t AS (
  SELECT *, CAST(floor(epoch(try_strptime(ingested_at, ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']))) AS BIGINT) AS ingest
  FROM stop_delays)
SELECT agency, route_id, trip_id, stop_id, ingested_at, "timestamp", partition_date,
       ingest - "timestamp" AS lag_seconds
FROM t WHERE "timestamp" > 0 AND ingest IS NOT NULL AND ingest - "timestamp" > 3600
"""


def route_id_variants(silver: DataFrame) -> DataFrame:
    """Stored route ids that collapse onto another after trimming white space and folding case.

    Works on one row per distinct route id, so the window only sees the route list.
    """
    counts = silver.where(F.col("route_id").isNotNull()).groupBy("route_id").agg(
        F.count(F.lit(1)).alias("records")
    )
    normalized = F.lower(F.regexp_replace(F.col("route_id"), r"(?U)^\s+|\s+$", ""))
    with_norm = counts.withColumn("normalized", normalized)
    w = Window.partitionBy("normalized")
    return with_norm.withColumn("variants", F.count(F.lit(1)).over(w)).where(F.col("variants") > 1).select(
        "route_id", "normalized", "records"
    )


ROUTE_ID_VARIANTS_SQL = r"""
WITH c AS (SELECT route_id, lower(regexp_replace(route_id, '^\s+|\s+$', '', 'g')) AS normalized, count(*) AS records
           FROM stop_delays WHERE route_id IS NOT NULL GROUP BY route_id)
SELECT route_id, normalized, records FROM c
WHERE normalized IN (SELECT normalized FROM c GROUP BY 1 HAVING count(*) > 1)
"""


def silver_exact_dedup(silver: DataFrame) -> DataFrame:
    """Every distinct silver row exactly once (all 14 columns, NULL equal to NULL)."""
    return silver.select(*SILVER_COLUMNS).distinct()


SILVER_EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM stop_delays"


def delay_outliers(silver: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Rows more than ``threshold`` sample deviations from their route's mean arrival delay.

    The route statistics are a small aggregate; they are broadcast to the row scan
    only after their size has been checked, so the rows themselves never shuffle.
    """
    stats = silver.groupBy("route_id").agg(
        F.avg("arrival_delay").alias("route_mean"), F.stddev_samp("arrival_delay").alias("route_sd")
    ).where(F.col("route_sd").isNotNull() & (F.col("route_sd") > 0)).withColumnRenamed("route_id", "stat_route")
    rows = silver.where(F.col("arrival_delay").isNotNull()).select(
        "route_id", "trip_id", "stop_id", "ingested_at", "arrival_delay"
    )
    joined = rows.join(materialise(stats), F.col("route_id").eqNullSafe(F.col("stat_route")))
    z = (F.col("arrival_delay") - F.col("route_mean")) / F.col("route_sd")
    return joined.select("route_id", "trip_id", "stop_id", "ingested_at", "arrival_delay", z.alias("z")).where(
        F.abs(F.col("z")) > threshold
    )


DELAY_OUTLIERS_SQL = """
WITH s AS (SELECT route_id, avg(arrival_delay) AS m, stddev_samp(arrival_delay) AS sd
           FROM stop_delays GROUP BY route_id)
SELECT d.route_id, d.trip_id, d.stop_id, d.ingested_at, d.arrival_delay,
       (d.arrival_delay - s.m) / s.sd AS z
FROM stop_delays d JOIN s ON d.route_id IS NOT DISTINCT FROM s.route_id
WHERE d.arrival_delay IS NOT NULL AND s.sd IS NOT NULL AND s.sd > 0
  AND abs((d.arrival_delay - s.m) / s.sd) > 3
"""


def _set(c: str):
    return F.when(F.col(c) != "", F.col(c))


def route_stop_coverage(silver: DataFrame) -> DataFrame:
    """Distinct set stops, trips and vehicles per agency and route."""
    return silver.groupBy("agency", "route_id").agg(
        F.count_distinct(_set("stop_id")).alias("distinct_stops"),
        F.count_distinct(_set("trip_id")).alias("distinct_trips"),
        F.count_distinct(_set("vehicle_id")).alias("distinct_vehicles"),
    )


ROUTE_STOP_COVERAGE_SQL = """
SELECT agency, route_id,
       count(DISTINCT stop_id) FILTER (WHERE stop_id <> '') AS distinct_stops,
       count(DISTINCT trip_id) FILTER (WHERE trip_id <> '') AS distinct_trips,
       count(DISTINCT vehicle_id) FILTER (WHERE vehicle_id <> '') AS distinct_vehicles
FROM stop_delays GROUP BY agency, route_id
"""


def vehicle_route_days(silver: DataFrame) -> DataFrame:
    """Per vehicle and date: the sorted routes it served, its trips and its stop records.

    The route list holds distinct route ids only, so it is bounded by the routes
    one vehicle serves in a day, not by its rows.
    """
    rows = silver.where(F.col("vehicle_id").isNotNull() & (F.col("vehicle_id") != ""))
    return rows.groupBy("agency", "vehicle_id", "partition_date").agg(
        F.array_sort(F.collect_set("route_id")).alias("routes"),
        F.count_distinct(_set("trip_id")).alias("trips"),
        F.count(F.lit(1)).alias("records"),
    )


VEHICLE_ROUTE_DAYS_SQL = """
SELECT agency, vehicle_id, partition_date,
       coalesce(list_sort(list_distinct(list(route_id) FILTER (WHERE route_id IS NOT NULL))), []) AS routes,
       count(DISTINCT trip_id) FILTER (WHERE trip_id <> '') AS trips,
       count(*) AS records
FROM stop_delays WHERE vehicle_id IS NOT NULL AND vehicle_id <> ''
GROUP BY agency, vehicle_id, partition_date
"""


def trip_vehicle_conflicts(silver: DataFrame) -> DataFrame:
    """Vehicles on two or more distinct trips within one poll.

    Almost every row is a group of its own, so the number of tasks follows the number of
    rows, and the memory of a task stays the same however large the table.
    """
    poll_vehicle = ["agency", "ingested_at", "vehicle_id"]
    rows = silver.where(
        F.col("agency").isNotNull() & F.col("ingested_at").isNotNull()
        & F.col("vehicle_id").isNotNull() & F.col("trip_id").isNotNull()
        & (F.col("vehicle_id") != "") & (F.col("trip_id") != "")
    )
    dealt = rows.select(*poll_vehicle, "trip_id").repartition(silver.count() // ROWS_PER_TASK + 1, *poll_vehicle)
    return dealt.groupBy(*poll_vehicle).agg(F.count_distinct("trip_id").alias("trips")).where(F.col("trips") >= 2)


TRIP_VEHICLE_CONFLICTS_SQL = """
SELECT agency, ingested_at, vehicle_id, count(DISTINCT trip_id) AS trips
FROM stop_delays
WHERE agency IS NOT NULL AND ingested_at IS NOT NULL AND vehicle_id IS NOT NULL AND trip_id IS NOT NULL
  AND vehicle_id <> '' AND trip_id <> ''
GROUP BY 1, 2, 3 HAVING count(DISTINCT trip_id) >= 2
"""


def layer_preview(silver: DataFrame, rows: int = 5) -> DataFrame:
    """The first ``rows`` silver rows in a total order: ingested_at, trip_id, stop_id, then the rest."""
    first = ["ingested_at", "trip_id", "stop_id"]
    order = [F.col(c).asc_nulls_first() for c in first + [c for c in SILVER_COLUMNS if c not in first]]
    return silver.select(*SILVER_COLUMNS).orderBy(*order).limit(rows)


LAYER_PREVIEW_SQL = """
SELECT * FROM stop_delays
ORDER BY ingested_at NULLS FIRST, trip_id NULLS FIRST, stop_id NULLS FIRST, feed_type NULLS FIRST,
         agency NULLS FIRST, route_id NULLS FIRST, direction_id NULLS FIRST, vehicle_id NULLS FIRST,
         vehicle_label NULLS FIRST, arrival_delay NULLS FIRST, departure_delay NULLS FIRST,
         "timestamp" NULLS FIRST, processed_at NULLS FIRST, partition_date NULLS FIRST
LIMIT 5
"""


def gold_preview(gold: DataFrame, rows: int = 20) -> DataFrame:
    """The first rows of gold in order of route, NULL first; logs its schema and its number of routes."""
    log.info("gold: %d routes; %s", gold.count(), gold.schema.simpleString())
    return gold.orderBy(F.asc_nulls_first("route_id")).limit(rows)

"""Arrival-delay metric tables over silver.

``route_metrics`` is the gold table: per route, mean, extremes, sample deviation and
count of arrival delays over every silver row.  The other tables are the same five
measures at other grains (agency, date, direction, stop), over departures, over a
date range, cumulatively by date, or over a trailing seven-day window.

Group keys are taken exactly as stored: NULL is its own group and case and spaces
matter.  Nothing is deduplicated; a stop seen in many polls counts in each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylake.functions.columns import utc_hour_of_epoch
from delaylake.functions.lineage import materialise
from delaylake.functions.measures import GOLD_MEASURES, delay_measures

DEPARTURE_MEASURES = (
    "avg_departure_delay",
    "max_departure_delay",
    "min_departure_delay",
    "departure_variability",
    "total_records",
)


def delay_metrics_by(silver: DataFrame, keys: list[str], value: str = "arrival_delay",
                     names: tuple[str, ...] = GOLD_MEASURES) -> DataFrame:
    """The five measures of ``value`` per group of ``keys``; one partial and one final aggregate."""
    return silver.select(*keys, value).groupBy(*keys).agg(*delay_measures(value, names))


def route_metrics(silver: DataFrame, calculated_at: Column | None = None) -> DataFrame:
    """Gold: one row per route_id with the five arrival measures and the run time."""
    stamp = calculated_at if calculated_at is not None else F.current_timestamp()
    return delay_metrics_by(silver, ["route_id"]).withColumn("calculated_at", stamp)


ROUTE_METRICS_SQL = """
SELECT route_id,
       avg(arrival_delay) AS avg_arrival_delay,
       max(arrival_delay) AS max_arrival_delay,
       min(arrival_delay) AS min_arrival_delay,
       stddev_samp(arrival_delay) AS delay_variability,
       count(arrival_delay) AS total_records
FROM stop_delays
GROUP BY route_id
"""


def agency_route_metrics(silver: DataFrame) -> DataFrame:
    return delay_metrics_by(silver, ["agency", "route_id"])


AGENCY_ROUTE_METRICS_SQL = """
SELECT agency, route_id,
       avg(arrival_delay) AS avg_arrival_delay, max(arrival_delay) AS max_arrival_delay,
       min(arrival_delay) AS min_arrival_delay, stddev_samp(arrival_delay) AS delay_variability,
       count(arrival_delay) AS total_records
FROM stop_delays GROUP BY agency, route_id
"""


def route_daily_metrics(silver: DataFrame) -> DataFrame:
    return delay_metrics_by(silver, ["partition_date", "route_id"])


ROUTE_DAILY_METRICS_SQL = """
SELECT partition_date, route_id,
       avg(arrival_delay) AS avg_arrival_delay, max(arrival_delay) AS max_arrival_delay,
       min(arrival_delay) AS min_arrival_delay, stddev_samp(arrival_delay) AS delay_variability,
       count(arrival_delay) AS total_records
FROM stop_delays GROUP BY partition_date, route_id
"""


def route_direction_metrics(silver: DataFrame) -> DataFrame:
    return delay_metrics_by(silver, ["route_id", "direction_id"])


ROUTE_DIRECTION_METRICS_SQL = """
SELECT route_id, direction_id,
       avg(arrival_delay) AS avg_arrival_delay, max(arrival_delay) AS max_arrival_delay,
       min(arrival_delay) AS min_arrival_delay, stddev_samp(arrival_delay) AS delay_variability,
       count(arrival_delay) AS total_records
FROM stop_delays GROUP BY route_id, direction_id
"""


def stop_delay_metrics(silver: DataFrame) -> DataFrame:
    return delay_metrics_by(silver, ["agency", "stop_id"])


STOP_DELAY_METRICS_SQL = """
SELECT agency, stop_id,
       avg(arrival_delay) AS avg_arrival_delay, max(arrival_delay) AS max_arrival_delay,
       min(arrival_delay) AS min_arrival_delay, stddev_samp(arrival_delay) AS delay_variability,
       count(arrival_delay) AS total_records
FROM stop_delays GROUP BY agency, stop_id
"""


def departure_route_metrics(silver: DataFrame) -> DataFrame:
    return delay_metrics_by(silver, ["route_id"], "departure_delay", DEPARTURE_MEASURES)


DEPARTURE_ROUTE_METRICS_SQL = """
SELECT route_id,
       avg(departure_delay) AS avg_departure_delay, max(departure_delay) AS max_departure_delay,
       min(departure_delay) AS min_departure_delay, stddev_samp(departure_delay) AS departure_variability,
       count(departure_delay) AS total_records
FROM stop_delays GROUP BY route_id
"""


def _as_date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def route_metrics_date_range(silver: DataFrame, first: str | dt.date, last: str | dt.date,
                             calculated_at: Column | None = None) -> DataFrame:
    """Gold over the partitions first..last inclusive.

    The filter on the partition column lets the scan skip every other date folder.
    """
    d1, d2 = _as_date(first), _as_date(last)
    in_range = silver.where(F.col("partition_date").between(F.lit(d1), F.lit(d2)))
    return route_metrics(in_range, calculated_at)


def route_metrics_date_range_sql(first: str, last: str) -> str:
    return f"""
SELECT route_id,
       avg(arrival_delay) AS avg_arrival_delay, max(arrival_delay) AS max_arrival_delay,
       min(arrival_delay) AS min_arrival_delay, stddev_samp(arrival_delay) AS delay_variability,
       count(arrival_delay) AS total_records
FROM stop_delays
WHERE partition_date BETWEEN DATE '{first}' AND DATE '{last}'
GROUP BY route_id
"""


def _daily_moments(silver: DataFrame) -> DataFrame:
    """Per route and date: count, exact sum and sum of squares, extremes of arrival delay."""
    x = F.col("arrival_delay")
    wide = x.cast("decimal(20,0)")
    return silver.select("route_id", "partition_date", "arrival_delay").groupBy(
        "route_id", "partition_date"
    ).agg(
        F.count(x).alias("n"),
        F.sum(wide).alias("s"),
        F.sum(wide * wide).alias("ss"),
        F.min(x).alias("mn"),
        F.max(x).alias("mx"),
    )


def _moments_to_measures(n: Column, s: Column, ss: Column) -> list[Column]:
    nd = n.cast("double")
    mean = s.cast("double") / nd
    var = (ss.cast("double") - s.cast("double") * s.cast("double") / nd) / (nd - 1)
    return [
        F.when(n > 0, mean).alias("avg_arrival_delay"),
        F.when(n > 1, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("delay_variability"),
    ]


def route_metrics_as_of_dates(silver: DataFrame) -> DataFrame:
    """Cumulative gold as it stood at the end of each partition date.

    Each route's per-date moments are accumulated with a running window; dates on
    which a route has no rows carry its previous totals forward.  The grid of
    (route, date) pairs is exactly the output, so nothing beyond it is materialised.
    """
    daily = _daily_moments(silver)
    dates = silver.select("partition_date").distinct().withColumnRenamed("partition_date", "as_of_date")
    first_seen = daily.groupBy("route_id").agg(F.min("partition_date").alias("first_date"))
    # One row per day: a broadcast whose size is checked before it is used.
    grid = first_seen.join(materialise(dates), F.col("as_of_date") >= F.col("first_date")).drop(
        "first_date"
    )
    per_day = daily.select(
        F.col("route_id").alias("day_route"), F.col("partition_date").alias("day"), "n", "s", "ss", "mn", "mx"
    )
    joined = grid.join(
        per_day,
        on=F.col("route_id").eqNullSafe(F.col("day_route")) & (F.col("as_of_date") == F.col("day")),
        how="left",
    ).select("route_id", "as_of_date", "n", "s", "ss", "mn", "mx")
    w = Window.partitionBy("route_id").orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, 0)
    running = joined.select(
        "route_id",
        "as_of_date",
        F.sum(F.coalesce("n", F.lit(0))).over(w).alias("n"),
        F.sum("s").over(w).alias("s"),
        F.sum("ss").over(w).alias("ss"),
        F.min("mn").over(w).alias("min_arrival_delay"),
        F.max("mx").over(w).alias("max_arrival_delay"),
    )
    mean, dev = _moments_to_measures(F.col("n"), F.col("s"), F.col("ss"))
    return running.select(
        "as_of_date", "route_id", mean, "max_arrival_delay", "min_arrival_delay", dev,
        F.col("n").cast("bigint").alias("total_records"),
    )


ROUTE_METRICS_AS_OF_DATES_SQL = """
WITH dates AS (SELECT DISTINCT partition_date AS as_of_date FROM stop_delays)
SELECT d.as_of_date, s.route_id,
       avg(arrival_delay) AS avg_arrival_delay, max(arrival_delay) AS max_arrival_delay,
       min(arrival_delay) AS min_arrival_delay, stddev_samp(arrival_delay) AS delay_variability,
       count(arrival_delay) AS total_records
FROM dates d JOIN stop_delays s ON s.partition_date <= d.as_of_date
GROUP BY d.as_of_date, s.route_id
"""


def rolling_route_delay_7d(silver: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean over the route's rows dated date-(days-1) .. date, weighted by rows."""
    x = F.col("arrival_delay")
    daily = silver.select("route_id", "partition_date", "arrival_delay").groupBy(
        "route_id", "partition_date"
    ).agg(F.count(x).alias("n"), F.sum(x.cast("bigint")).alias("s"))
    day_number = F.unix_date("partition_date")
    w = Window.partitionBy("route_id").orderBy(day_number).rangeBetween(-(days - 1), 0)
    n = F.sum("n").over(w)
    s = F.sum("s").over(w)
    return daily.select(
        "route_id",
        "partition_date",
        F.when(n > 0, s.cast("double") / n).alias("avg_arrival_delay"),
        n.cast("bigint").alias("total_records"),
    )


ROLLING_ROUTE_DELAY_7D_SQL = """
WITH keys AS (SELECT DISTINCT route_id, partition_date FROM stop_delays)
SELECT k.route_id, k.partition_date,
       avg(s.arrival_delay) AS avg_arrival_delay, count(s.arrival_delay) AS total_records
FROM keys k JOIN stop_delays s
  ON s.route_id IS NOT DISTINCT FROM k.route_id
 AND s.partition_date BETWEEN k.partition_date - INTERVAL 6 DAY AND k.partition_date
GROUP BY k.route_id, k.partition_date
"""


def route_hourly_delays(silver: DataFrame) -> DataFrame:
    """Mean arrival delay per route and UTC hour of the trip update time."""
    rows = silver.where(
        (F.col("timestamp") > 0) & F.col("arrival_delay").isNotNull()
    ).select("route_id", "timestamp", "arrival_delay")
    return rows.groupBy("route_id", utc_hour_of_epoch("timestamp").alias("hour")).agg(
        F.avg("arrival_delay").alias("avg_arrival_delay"),
        F.count("arrival_delay").alias("total_records"),
    )


ROUTE_HOURLY_DELAYS_SQL = """
SELECT route_id, CAST(floor("timestamp" / 3600) % 24 AS INTEGER) AS hour,
       avg(arrival_delay) AS avg_arrival_delay, count(*) AS total_records
FROM stop_delays
WHERE "timestamp" > 0 AND arrival_delay IS NOT NULL
GROUP BY 1, 2
"""


def on_time_performance(silver: DataFrame, early_after: int = 60, late_after: int = 300) -> DataFrame:
    """Share of arrivals within [-early_after, late_after] seconds per route and date."""
    x = F.col("arrival_delay")
    counted = silver.where(x.isNotNull()).groupBy("partition_date", "route_id").agg(
        F.count(x).alias("arrivals"),
        F.count_if(x < -early_after).alias("early"),
        F.count_if((x >= -early_after) & (x <= late_after)).alias("on_time"),
        F.count_if(x > late_after).alias("late"),
    )
    return counted.withColumn("on_time_share", F.col("on_time") / F.col("arrivals"))


ON_TIME_PERFORMANCE_SQL = """
SELECT partition_date, route_id, count(*) AS arrivals,
       count(*) FILTER (WHERE arrival_delay < -60) AS early,
       count(*) FILTER (WHERE arrival_delay BETWEEN -60 AND 300) AS on_time,
       count(*) FILTER (WHERE arrival_delay > 300) AS late,
       (count(*) FILTER (WHERE arrival_delay BETWEEN -60 AND 300))::DOUBLE / count(*) AS on_time_share
FROM stop_delays WHERE arrival_delay IS NOT NULL
GROUP BY partition_date, route_id
"""


def delay_histogram(silver: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Arrival delays per route in fixed-width buckets named by their lower bound."""
    x = F.col("arrival_delay")
    bucket = (F.floor(x / F.lit(bucket_seconds)) * F.lit(bucket_seconds)).cast("int")
    return silver.where(x.isNotNull()).groupBy("route_id", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("records")
    )


DELAY_HISTOGRAM_SQL = """
SELECT route_id, CAST(floor(arrival_delay / 60.0) * 60 AS INTEGER) AS bucket, count(*) AS records
FROM stop_delays WHERE arrival_delay IS NOT NULL GROUP BY 1, 2
"""

"""Ranked reports over silver: worst trips, most delayed stops, daily route ranks.

Each report first aggregates to one row per ranked item, so the ranking windows
only see per-trip, per-stop or per-route rows, never raw silver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def route_delay_rank_daily(silver: DataFrame) -> DataFrame:
    """Rank routes per date by mean arrival delay, most delayed first; ties share a rank."""
    means = silver.groupBy("partition_date", "route_id").agg(
        F.avg("arrival_delay").alias("avg_arrival_delay")
    ).where(F.col("avg_arrival_delay").isNotNull())
    w = Window.partitionBy("partition_date").orderBy(F.col("avg_arrival_delay").desc())
    return means.withColumn("rank", F.rank().over(w).cast("int"))


ROUTE_DELAY_RANK_DAILY_SQL = """
WITH m AS (
  SELECT partition_date, route_id, avg(arrival_delay) AS avg_arrival_delay
  FROM stop_delays GROUP BY 1, 2 HAVING avg(arrival_delay) IS NOT NULL)
SELECT partition_date, route_id, avg_arrival_delay,
       CAST(rank() OVER (PARTITION BY partition_date ORDER BY avg_arrival_delay DESC) AS INTEGER) AS rank
FROM m
"""


def worst_trips_per_route(silver: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` trips with the highest mean arrival delay per route and date."""
    means = silver.groupBy("partition_date", "route_id", "trip_id").agg(
        F.avg("arrival_delay").alias("mean_delay")
    ).where(F.col("mean_delay").isNotNull())
    w = Window.partitionBy("partition_date", "route_id").orderBy(
        F.col("mean_delay").desc(), F.col("trip_id").asc_nulls_last()
    )
    ranked = means.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select(
        "partition_date", "route_id", "rank", "trip_id", "mean_delay"
    )


WORST_TRIPS_PER_ROUTE_SQL = """
WITH m AS (
  SELECT partition_date, route_id, trip_id, avg(arrival_delay) AS mean_delay
  FROM stop_delays GROUP BY 1, 2, 3 HAVING avg(arrival_delay) IS NOT NULL),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY partition_date, route_id
                 ORDER BY mean_delay DESC, trip_id ASC NULLS LAST) AS INTEGER) AS rank FROM m)
SELECT partition_date, route_id, rank, trip_id, mean_delay FROM r WHERE rank <= 3
"""


def top_delayed_stops(silver: DataFrame, top: int = 10, min_arrivals: int = 30) -> DataFrame:
    """The ``top`` stops by mean arrival delay among stops with at least ``min_arrivals``.

    A global top-k: Spark keeps the best ``top`` rows per task and merges them, so
    no task ever holds more than that.
    """
    per_stop = silver.groupBy("agency", "stop_id").agg(
        F.avg("arrival_delay").alias("avg_arrival_delay"),
        F.count("arrival_delay").alias("total_records"),
    ).where(F.col("total_records") >= min_arrivals)
    best = per_stop.orderBy(
        F.col("avg_arrival_delay").desc(), F.col("agency").asc_nulls_last(), F.col("stop_id").asc_nulls_last()
    ).limit(top)
    w = Window.orderBy(
        F.col("avg_arrival_delay").desc(), F.col("agency").asc_nulls_last(), F.col("stop_id").asc_nulls_last()
    )
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), "agency", "stop_id", "avg_arrival_delay", "total_records"
    )


TOP_DELAYED_STOPS_SQL = """
WITH m AS (
  SELECT agency, stop_id, avg(arrival_delay) AS avg_arrival_delay, count(arrival_delay) AS total_records
  FROM stop_delays GROUP BY 1, 2 HAVING count(arrival_delay) >= 30)
SELECT CAST(row_number() OVER (ORDER BY avg_arrival_delay DESC, agency ASC NULLS LAST,
            stop_id ASC NULLS LAST) AS INTEGER) AS rank,
       agency, stop_id, avg_arrival_delay, total_records
FROM m ORDER BY rank LIMIT 10
"""

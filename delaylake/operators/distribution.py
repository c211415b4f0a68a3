"""Distributions of delays: exact and approximate quantiles, distinct vehicles, heavy stops.

The exact quantiles use ``percentile_disc``, whose per-group state is a map from
value to count: its size follows the number of distinct delay values, not rows.
The approximate forms use bounded sketches (Greenwald-Khanna summaries,
HyperLogLog++, frequent-items counters) so that their state does not grow with
the data at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.functions.lineage import materialise


def route_delay_quantiles_exact(silver: DataFrame) -> DataFrame:
    """Nearest-rank median and 90th percentile of arrival delay per route."""
    x = F.col("arrival_delay")
    return silver.where(x.isNotNull()).groupBy("route_id").agg(
        F.count(x).alias("total_records"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY arrival_delay)").cast("int").alias("p50"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY arrival_delay)").cast("int").alias("p90"),
    )


ROUTE_DELAY_QUANTILES_EXACT_SQL = """
WITH r AS (
  SELECT route_id, arrival_delay,
         row_number() OVER (PARTITION BY route_id ORDER BY arrival_delay) AS pos,
         count(*) OVER (PARTITION BY route_id) AS n
  FROM stop_delays WHERE arrival_delay IS NOT NULL)
SELECT route_id, max(n) AS total_records,
       CAST(max(arrival_delay) FILTER (WHERE pos = CAST(ceil(0.5 * n) AS BIGINT)) AS INTEGER) AS p50,
       CAST(max(arrival_delay) FILTER (WHERE pos = CAST(ceil(0.9 * n) AS BIGINT)) AS INTEGER) AS p90
FROM r GROUP BY route_id
"""


def route_delay_percentiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of arrival delay per route.

    ``percentile_approx`` keeps a mergeable summary whose rank error is at most
    n / ``accuracy``; the default is a hundred times tighter than one percent.
    """
    x = F.col("arrival_delay")
    q = F.percentile_approx(x, [0.5, 0.9, 0.99], accuracy)
    return silver.where(x.isNotNull()).groupBy("route_id").agg(
        F.count(x).alias("total_records"), q.alias("q")
    ).select(
        "route_id",
        "total_records",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_distinct_vehicles(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct set vehicle ids per date and route, with exact row counts."""
    vehicle = F.when(F.col("vehicle_id") != "", F.col("vehicle_id"))
    return silver.groupBy("partition_date", "route_id").agg(
        F.approx_count_distinct(vehicle, rsd).cast("bigint").alias("vehicles"),
        F.count(F.lit(1)).alias("records"),
    )


APPROX_DISTINCT_VEHICLES_EXACT_SQL = """
SELECT partition_date, route_id,
       count(DISTINCT vehicle_id) FILTER (WHERE vehicle_id <> '') AS vehicles,
       count(*) AS records
FROM stop_delays GROUP BY partition_date, route_id
"""


def approx_heavy_stops(silver: DataFrame, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """(agency, stop_id) pairs holding at least ``share`` of all rows.

    Pass one runs the frequent-items summary (Karp-Schenker-Papadimitriou
    counters, at most 1/support of them per task) with support ``share - slack``,
    which returns a superset of every pair above that support.  Pass two counts
    only those candidates exactly, so the reported counts are exact and no pair
    below the threshold survives.
    """
    pairs = silver.select(F.struct("agency", "stop_id").alias("pair"))
    support = share - slack
    candidates = pairs.stat.freqItems(["pair"], support).select(F.explode("pair_freqItems").alias("pair"))
    # At most about 1/support candidates: the written side stays small.
    keyed = materialise(candidates.select(
        F.col("pair.agency").alias("c_agency"), F.col("pair.stop_id").alias("c_stop")
    ))
    rows = silver.select("agency", "stop_id")
    total = rows.select(F.count(F.lit(1))).scalar()
    hits = rows.join(
        keyed,
        F.col("agency").eqNullSafe(F.col("c_agency")) & F.col("stop_id").eqNullSafe(F.col("c_stop")),
        "inner",
    ).groupBy("agency", "stop_id").agg(F.count(F.lit(1)).alias("records"))
    return hits.where(F.col("records") >= F.lit(share) * total).select("agency", "stop_id", "records")


APPROX_HEAVY_STOPS_EXACT_SQL = """
WITH c AS (SELECT agency, stop_id, count(*) AS records FROM stop_delays GROUP BY 1, 2)
SELECT agency, stop_id, records FROM c
WHERE records >= 0.01 * (SELECT count(*) FROM stop_delays)
"""

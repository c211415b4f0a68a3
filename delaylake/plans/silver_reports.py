"""Reports over the silver table ``stop_delays`` in a lake folder.

Each function reads ``<root>/stop_delays.parquet`` and returns a DataFrame; the
column pruning and filters of each report reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaylake.operators import distribution, latest, metrics, quality, rankings, regimes
from delaylake.sources.tables import stop_delays


def agency_route_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.agency_route_metrics(stop_delays(spark, root))


def route_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.route_daily_metrics(stop_delays(spark, root))


def route_direction_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.route_direction_metrics(stop_delays(spark, root))


def stop_delay_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.stop_delay_metrics(stop_delays(spark, root))


def departure_route_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.departure_route_metrics(stop_delays(spark, root))


def route_metrics_as_of_dates(spark: SparkSession, root: str) -> DataFrame:
    return metrics.route_metrics_as_of_dates(stop_delays(spark, root))


def rolling_route_delay_7d(spark: SparkSession, root: str) -> DataFrame:
    return metrics.rolling_route_delay_7d(stop_delays(spark, root))


def route_hourly_delays(spark: SparkSession, root: str) -> DataFrame:
    return metrics.route_hourly_delays(stop_delays(spark, root))


def on_time_performance(spark: SparkSession, root: str) -> DataFrame:
    return metrics.on_time_performance(stop_delays(spark, root))


def delay_histogram(spark: SparkSession, root: str) -> DataFrame:
    return metrics.delay_histogram(stop_delays(spark, root))


def route_delay_rank_daily(spark: SparkSession, root: str) -> DataFrame:
    return rankings.route_delay_rank_daily(stop_delays(spark, root))


def worst_trips_per_route(spark: SparkSession, root: str) -> DataFrame:
    return rankings.worst_trips_per_route(stop_delays(spark, root))


def top_delayed_stops(spark: SparkSession, root: str) -> DataFrame:
    return rankings.top_delayed_stops(stop_delays(spark, root))


def route_delay_quantiles_exact(spark: SparkSession, root: str) -> DataFrame:
    return distribution.route_delay_quantiles_exact(stop_delays(spark, root))


def route_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return distribution.route_delay_percentiles(stop_delays(spark, root))


def approx_distinct_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return distribution.approx_distinct_vehicles(stop_delays(spark, root))


def approx_heavy_stops(spark: SparkSession, root: str) -> DataFrame:
    return distribution.approx_heavy_stops(stop_delays(spark, root))


def silver_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.silver_quality_profile(stop_delays(spark, root))


def late_records(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_records(stop_delays(spark, root))


def route_id_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.route_id_variants(stop_delays(spark, root))


def delay_outliers(spark: SparkSession, root: str) -> DataFrame:
    return quality.delay_outliers(stop_delays(spark, root))


def route_stop_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.route_stop_coverage(stop_delays(spark, root))


def vehicle_route_days(spark: SparkSession, root: str) -> DataFrame:
    return quality.vehicle_route_days(stop_delays(spark, root))


def trip_vehicle_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.trip_vehicle_conflicts(stop_delays(spark, root))


def layer_preview(spark: SparkSession, root: str) -> DataFrame:
    return quality.layer_preview(stop_delays(spark, root))


def latest_stop_predictions(spark: SparkSession, root: str) -> DataFrame:
    return latest.latest_stop_predictions(stop_delays(spark, root))


def route_metrics_latest(spark: SparkSession, root: str) -> DataFrame:
    return latest.route_metrics_latest(stop_delays(spark, root))


def trip_delay_summary(spark: SparkSession, root: str) -> DataFrame:
    return latest.trip_delay_summary(stop_delays(spark, root))


def delay_regime_changes(spark: SparkSession, root: str) -> DataFrame:
    """Since when each route has run at its present lateness."""
    return regimes.delay_regime_changes(stop_delays(spark, root))


def gold_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first twenty rows of gold by route; its columns and number of routes go to the log."""
    return quality.gold_preview(metrics.route_metrics(stop_delays(spark, root)))

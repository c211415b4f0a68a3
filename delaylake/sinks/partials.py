"""Gold kept current from partial results per date, without rereading silver.

Each date's counts, sums, sums of squares and extremes per route lie in a folder of their own.
Loading a date replaces that folder alone; gold is then put together from all folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.schemas import GOLD
from delaylake.sinks.lake import write_gold

#: Whole numbers throughout, so that sums over dates are exact.
PARTIAL_SCHEMA = "route_id string, n long, total decimal(38,0), squares decimal(38,0), largest int, smallest int, partition_date date"


def store_partials(silver: DataFrame, date: dt.date, root: str) -> None:
    """Replace what ``root`` holds for one date by the partial results of ``silver``, all rows of that date."""
    delay = F.col("arrival_delay").cast("decimal(18,0)")
    partials = silver.groupBy("route_id").agg(
        F.count("arrival_delay").alias("n"),
        F.sum(delay).cast("decimal(38,0)").alias("total"),
        F.sum((delay * delay).cast("decimal(28,0)")).cast("decimal(38,0)").alias("squares"),
        F.max("arrival_delay").alias("largest"),
        F.min("arrival_delay").alias("smallest"),
    )
    # One row per route, so one file will do.
    partials.coalesce(1).write.mode("overwrite").parquet(f"{root}/partition_date={date.isoformat()}")


def gold_from_partials(spark: SparkSession, root: str, calculated_at: Column | None = None) -> DataFrame:
    """Route metrics over all dates stored below ``root``, as if taken from their silver rows."""
    routes = spark.read.schema(PARTIAL_SCHEMA).parquet(root).groupBy("route_id").agg(
        F.sum("n").alias("n"), F.sum("total").cast("decimal(38,0)").alias("total"), F.sum("squares").cast("decimal(38,0)").alias("squares"),
        F.max("largest").alias("largest"), F.min("smallest").alias("smallest"),
    )
    n = F.col("n").cast("decimal(18,0)")
    # The numerator is exact; only the division rounds.
    deviations = (n * F.col("squares") - F.col("total") * F.col("total")).cast("double")
    spread = F.when(F.col("n") > 1, F.sqrt(deviations / F.col("n") / (F.col("n") - 1)))
    gold = routes.select(
        "route_id",
        F.when(F.col("n") > 0, F.col("total").cast("double") / F.col("n")).alias("avg_arrival_delay"),
        F.col("largest").alias("max_arrival_delay"),
        F.col("smallest").alias("min_arrival_delay"),
        spread.alias("delay_variability"),
        F.col("n").alias("total_records"),
        (F.current_timestamp() if calculated_at is None else calculated_at).alias("calculated_at"),
    )
    return gold.select(*GOLD.names)


def load_date(silver: DataFrame, date: dt.date, partials_root: str, gold_path: str) -> int:
    """Take in all silver rows of one date, none to clear it, and replace gold; returns its number of routes."""
    store_partials(silver, date, partials_root)
    return write_gold(gold_from_partials(silver.sparkSession, partials_root), gold_path)

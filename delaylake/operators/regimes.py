"""Periods in which a route's daily delays keep a steady level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_DAYS = 3
LEAST_CHANGE_SECONDS = 30
#: A change stands if it is at least so many standard errors.
LEAST_ERRORS = 4
PERIODS = "array<struct<first: int, last: int, mean: double>>"


def steady_periods(means: np.ndarray) -> list[tuple[int, int]]:
    """First and last place of each period, cut where the level changes most until no change stands out."""
    n = len(means)
    best = None
    for cut in range(LEAST_DAYS, n - LEAST_DAYS + 1):
        left, right = means[:cut], means[cut:]
        spread = ((left - left.mean()) ** 2).sum() + ((right - right.mean()) ** 2).sum()
        if best is None or spread < best[0]:
            best = spread, cut, abs(right.mean() - left.mean())
    if best:
        spread, cut, change = best
        if change >= LEAST_CHANGE_SECONDS and change**2 >= LEAST_ERRORS**2 * spread / (n - 2) * (1 / cut + 1 / (n - cut)):
            return steady_periods(means[:cut]) + [(cut + a, cut + b) for a, b in steady_periods(means[cut:])]
    return [(0, n - 1)]


def delay_regime_changes(silver: DataFrame) -> DataFrame:
    """Periods of steady daily mean delay per route, with the change from the period before.

    The rows are averaged per route and date first; only those means, one for each date,
    come together per route.
    """
    daily = silver.where("arrival_delay IS NOT NULL").groupBy("route_id", "partition_date").agg(F.avg("arrival_delay").alias("mean"))
    series = daily.groupBy("route_id").agg(F.array_sort(F.collect_list(F.struct("partition_date", "mean"))).alias("days"))
    fields = [("first", pa.int32()), ("last", pa.int32()), ("mean", pa.float64())]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            periods = []
            for means in batch["means"].to_pylist():
                means = np.array(means)
                periods.append([(a, b, means[a : b + 1].mean()) for a, b in steady_periods(means)])
            rows = [[dict(zip(("first", "last", "mean"), p)) for p in own] for own in periods]
            yield pa.record_batch({"route_id": batch["route_id"], "dates": batch["dates"], "periods": pa.array(rows, pa.list_(pa.struct(fields)))})

    found = series.select("route_id", F.col("days.partition_date").alias("dates"), F.col("days.mean").alias("means")).mapInArrow(
        split, f"route_id string, dates array<date>, periods {PERIODS}"
    )
    return found.select("route_id", "dates", "periods", F.posexplode("periods").alias("place", "p")).select(
        "route_id", F.get("dates", F.col("p.first")).alias("first_date"), F.get("dates", F.col("p.last")).alias("last_date"),
        (F.col("p.last") - F.col("p.first") + 1).cast("long").alias("days"), F.col("p.mean").alias("mean_delay"),
        (F.col("p.mean") - F.get("periods", F.col("place") - 1)["mean"]).alias("change"),
    )

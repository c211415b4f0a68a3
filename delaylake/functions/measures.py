"""The five delay measures that every metric table shares.

All five are algebraic aggregates, so Spark computes them as a partial aggregate
in each task and merges one small row per group after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GOLD_MEASURES = (
    "avg_arrival_delay",
    "max_arrival_delay",
    "min_arrival_delay",
    "delay_variability",
    "total_records",
)


def delay_measures(value: str = "arrival_delay", names: tuple[str, ...] = GOLD_MEASURES) -> list[Column]:
    """Mean, maximum, minimum, sample standard deviation and count of non-NULL values.

    ``stddev_samp`` is NULL below two values; a group whose values are all NULL gets
    NULL measures and a count of 0.
    """
    avg_name, max_name, min_name, dev_name, count_name = names
    v = F.col(value)
    return [
        F.avg(v).alias(avg_name),
        F.max(v).alias(max_name),
        F.min(v).alias(min_name),
        F.stddev_samp(v).alias(dev_name),
        F.count(v).alias(count_name),
    ]

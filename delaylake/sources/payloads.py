"""Landed feed payloads: one binary file per poll, named
``<agency>/<feed_type>/YYYY-MM-DD/HH-MM-SS.pb`` with the capture time in UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.functions.columns import path_feed_type
from delaylake.schemas import FEED_TYPES


def read_landed_payloads(spark: SparkSession, landing_root: str, pattern: str = "*.pb") -> DataFrame:
    """(path, modified_at, length, content) of every payload file below ``landing_root``.

    Spark's binary-file source lists the files on the driver and reads their bytes
    in the tasks.  Zero-length files yield no row from this source.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(landing_root)
    )
    return raw.select(
        "path", F.col("modificationTime").alias("modified_at"), "length", "content"
    )


def feed_scan(payloads: DataFrame, feed_type: str) -> DataFrame:
    """Payloads of one feed type; an unknown feed type is an error."""
    if feed_type not in FEED_TYPES:
        raise ValueError(f"unknown feed type {feed_type!r}; expected one of {', '.join(FEED_TYPES)}")
    return payloads.where(path_feed_type("path") == feed_type)

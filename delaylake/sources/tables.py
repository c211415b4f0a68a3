"""Readers for the lake's stored tables.

Every reader passes an explicit schema, so an empty or freshly cleared folder still
yields a DataFrame of the right shape, and Spark never samples files to infer one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from delaylake import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str | list[str], schema: StructType | str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*([path] if isinstance(path, str) else path))


def read_silver(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Silver stop rows of one or several silver roots (one root per agency).

    partition_date is discovered from the date folders or read from the files.
    Several roots are read one by one and unioned, as each has its own folders.
    """
    roots = [path] if isinstance(path, str) else list(path)
    return reduce(DataFrame.unionByName, [read_parquet(spark, r, schemas.SILVER) for r in roots])


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.GOLD)


def stop_delays(spark: SparkSession, root: str) -> DataFrame:
    return read_silver(spark, table_path(root, "stop_delays"))


def decoded_feeds(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet(spark, table_path(root, "decoded_feeds"), schemas.DECODED_FEED)


def tracked_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Decoded polls close enough in time to follow each trip from start to end."""
    return read_parquet(spark, table_path(root, "tracked_feeds"), schemas.DECODED_FEED)


def bronze_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet(spark, table_path(root, "bronze_lines"), schemas.BRONZE_LINE)


def feed_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet(spark, table_path(root, "feed_payloads"), schemas.FEED_PAYLOAD)


def route_mart(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet(spark, table_path(root, "route_mart"), schemas.MART)

"""Tables that a stream replaces after each batch while others read them.

Every version is written to a folder of its own and then named in a small log, so readers
always find a whole version.  A batch repeated after a failure adds a version with equal rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "batch_id long, version string"


def publish(table: DataFrame, root: str, batch_id: int) -> None:
    """Write a new version of the table below ``root`` and make it the one that readers get."""
    version = f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    table.write.parquet(f"{root}/versions/{version}")
    log = table.sparkSession.createDataFrame([(batch_id, version)], LOG_SCHEMA)
    log.coalesce(1).write.mode("append").parquet(f"{root}/log")


def read_published(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest version published below ``root``."""
    newest = spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log").agg(F.max("version")).first()[0]
    return spark.read.schema(schema).parquet(f"{root}/versions/{newest}")

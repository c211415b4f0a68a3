"""Streaming readers for the lake's inputs.

File streams remember which files they have processed in the query's checkpoint,
so a restart resumes where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType



def stream_parquet_table(spark: SparkSession, folder: str, name: str, schema: StructType,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every ``<name>*.parquet`` in ``folder``, be it a file or a folder of Parquet files."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("recursiveFileLookup", "true").parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def stream_bronze_text(spark: SparkSession, bronze_root: str, feed_type: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """(path, value) lines of bronze files as they land.

    With ``feed_type``, only that feed's folders of the agency/feed_type/date layout
    written by this library are listed, so other feeds' files are never touched.
    """
    reader = spark.readStream.schema("value STRING").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = bronze_root if feed_type is None else f"{bronze_root.rstrip('/')}/*/feed_type={feed_type}"
    return reader.text(source).select(F.col("_metadata.file_path").alias("path"), "value")


def stream_landed_payloads(spark: SparkSession, landing_root: str, pattern: str = "*.pb",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """(path, modified_at, length, content) of payload files as they land."""
    reader = (
        spark.readStream.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(landing_root)
    return raw.select("path", F.col("modificationTime").alias("modified_at"), "length", "content")

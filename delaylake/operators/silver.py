"""Bronze envelopes to silver stop rows.

``explode`` (not ``explode_outer``) gives one row per record: envelopes whose
``entities`` is NULL or empty give none, and a NULL element gives one row of NULL
record fields.  Nothing is cast, filtered or deduplicated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.functions.columns import path_date
from delaylake.schemas import SILVER_COLUMNS, STOP_RECORD


def explode_envelopes(parsed: DataFrame) -> DataFrame:
    """One row per record of each parseable envelope, carrying the envelope fields."""
    return parsed.where(F.col("parseable")).select(
        F.col("envelope.feed_type").alias("feed_type"),
        F.col("envelope.agency").alias("agency"),
        F.col("envelope.ingested_at").alias("ingested_at"),
        F.explode("envelope.entities").alias("record"),
        *[c for c in parsed.columns if c in ("path", "path_date")],
    )


def silver_rows(exploded: DataFrame, partition_date: Column, processed_at: Column | None = None) -> DataFrame:
    """Lift the nine record fields to columns and add the audit columns."""
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    return exploded.select(
        "feed_type",
        "agency",
        "ingested_at",
        *[F.col(f"record.{f.name}").alias(f.name) for f in STOP_RECORD.fields],
        stamp.alias("processed_at"),
        partition_date.alias("partition_date"),
    ).select(*SILVER_COLUMNS)


def silver_for_date(parsed: DataFrame, date: str | dt.date, processed_at: Column | None = None) -> DataFrame:
    """Silver rows of one date's envelopes, all stamped with that partition date."""
    d = date if isinstance(date, dt.date) else dt.date.fromisoformat(date)
    return silver_rows(explode_envelopes(parsed), F.lit(d), processed_at)


def silver_by_path_date(parsed: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Silver rows whose partition date is the date folder of each line's path."""
    exploded = explode_envelopes(parsed.withColumn("path_date", path_date("path")))
    return silver_rows(exploded, F.col("path_date"), processed_at)

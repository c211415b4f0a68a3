"""Counts per lake layer, for checking that polls and records flow through the layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.functions.columns import path_date, utc_date
from delaylake.sources.bronze import entities_length, parse_envelopes


def layer_counts(decoded: DataFrame, lines: DataFrame, silver: DataFrame) -> DataFrame:
    """(layer, agency, day, polls, items) for the feed, bronze and silver layers.

    feed: decoded polls and their entities; bronze: envelopes and their records by
    date folder; silver: distinct polls and rows by partition date.
    """
    feed = decoded.where(F.col("decode_error").isNull()).groupBy(
        "agency", utc_date("captured_at").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("polls"),
        F.coalesce(F.sum(F.coalesce(F.size("entity.id"), F.lit(0))), F.lit(0)).cast("bigint").alias("items"),
    ).select(F.lit("feed").alias("layer"), "agency", "day", "polls", "items")

    envelopes = parse_envelopes(lines).where(F.col("parseable"))
    bronze = envelopes.groupBy(
        F.col("envelope.agency").alias("agency"), path_date("path").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("polls"), F.sum(entities_length(F.col("value"))).cast("bigint").alias("items")
    ).select(F.lit("bronze").alias("layer"), "agency", "day", "polls", "items")

    rows = silver.groupBy("agency", F.col("partition_date").alias("day")).agg(
        F.count_distinct("ingested_at").alias("polls"), F.count(F.lit(1)).alias("items")
    ).select(F.lit("silver").alias("layer"), "agency", "day", "polls", "items")
    return feed.unionByName(bronze).unionByName(rows)


LAYER_COUNTS_FEED_AND_SILVER_SQL = """
SELECT 'feed' AS layer, agency, CAST(captured_at AS DATE) AS day, count(*) AS polls,
       CAST(sum(coalesce(len(entity), 0)) AS BIGINT) AS items
FROM decoded_feeds WHERE decode_error IS NULL GROUP BY 2, 3
UNION ALL
SELECT 'silver', agency, partition_date, count(DISTINCT ingested_at), count(*)
FROM stop_delays GROUP BY 2, 3
"""

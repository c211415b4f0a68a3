"""Service alerts: flat decoded rows, alerts per route and day, and delays under alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylake.functions.columns import entity_fields, utc_date
from delaylake.functions.lineage import materialise

ALWAYS_START = -(2**63)
OPEN_END = 2**63 - 1


def alert_entities(decoded: DataFrame) -> DataFrame:
    """(agency, captured_at, entity_id, alert) for every alert entity of successfully decoded polls."""
    extra = [c for c in ("path",) if c in decoded.columns]
    return decoded.where(F.col("decode_error").isNull()).select(
        *extra, "agency", "captured_at", F.explode(entity_fields("id", "alert")).alias("e")
    ).where(F.col("e.alert").isNotNull()).select(
        *extra, "agency", "captured_at", F.col("e.id").alias("entity_id"), F.col("e.alert").alias("alert")
    )


def decode_service_alerts(decoded_payloads: DataFrame) -> DataFrame:
    """Alert rows of service-alert payloads: periods, informed entities, cause, effect, texts."""
    alerts = alert_entities(decoded_payloads.where(F.col("feed_type") == "service_alerts"))
    a = F.col("alert")
    return alerts.select(
        "path",
        "agency",
        "captured_at",
        "entity_id",
        F.coalesce(a["active_period"], F.array()).alias("active_period"),
        F.transform(
            F.coalesce(a["informed_entity"], F.array()),
            lambda s: F.struct(
                s["agency_id"].alias("agency_id"), s["route_id"].alias("route_id"),
                s["trip"]["trip_id"].alias("trip_id"), s["stop_id"].alias("stop_id"),
            ),
        ).alias("informed_entity"),
        a["cause"].alias("cause"),
        a["effect"].alias("effect"),
        a["header_text"]["translation"].alias("header_text"),
        a["description_text"]["translation"].alias("description_text"),
    )


def _named_routes(alerts: DataFrame) -> DataFrame:
    """One row per alert entity and distinct non-NULL route id it informs."""
    routes = F.array_distinct(F.filter(
        F.transform(F.coalesce(F.col("alert.informed_entity"), F.array()), lambda s: s["route_id"]),
        lambda r: r.isNotNull(),
    ))
    return alerts.select("*", F.explode(routes).alias("route_id"))


def alerts_by_route_day(decoded: DataFrame) -> DataFrame:
    """Distinct alerts naming each route per agency, UTC day, cause and effect."""
    named = _named_routes(alert_entities(decoded))
    return named.groupBy(
        "agency", "route_id", utc_date("captured_at").alias("day"),
        F.col("alert.cause").alias("cause"), F.col("alert.effect").alias("effect"),
    ).agg(F.count_distinct("entity_id").alias("alerts"))


ALERTS_BY_ROUTE_DAY_SQL = """
WITH a AS (
  SELECT d.agency, CAST(d.captured_at AS DATE) AS day, u.e.id AS entity_id, u.e.alert AS alert
  FROM decoded_feeds d, unnest(d.entity) AS u(e)
  WHERE d.decode_error IS NULL AND u.e.alert IS NOT NULL),
r AS (
  SELECT DISTINCT agency, day, entity_id, alert.cause AS cause, alert.effect AS effect, ie.s.route_id AS route_id
  FROM a, unnest(a.alert.informed_entity) AS ie(s)
  WHERE ie.s.route_id IS NOT NULL)
SELECT agency, route_id, day, cause, effect, count(DISTINCT entity_id) AS alerts
FROM r GROUP BY agency, route_id, day, cause, effect
"""


def alert_windows(decoded: DataFrame) -> DataFrame:
    """Disjoint coverage intervals [start, end) per (agency, route).

    Every (alert, informed route, active period) is one window; an alert without
    periods covers all time, an open end runs forever and a period without a start
    covers nothing.  Overlapping windows of a route are merged (gaps and islands),
    so a stop row falls in at most one interval and a join cannot duplicate it.
    """
    named = _named_routes(alert_entities(decoded))
    periods = F.coalesce(F.col("alert.active_period"), F.array())
    always = F.array(F.struct(F.lit(ALWAYS_START).cast("bigint").alias("start"),
                              F.lit(None).cast("bigint").alias("end")))
    spans = named.select(
        "agency", "route_id", F.explode(F.when(F.size(periods) > 0, periods).otherwise(always)).alias("p")
    ).where(F.col("p.start").isNotNull()).select(
        "agency", "route_id", F.col("p.start").alias("start"),
        F.coalesce(F.col("p.end"), F.lit(OPEN_END).cast("bigint")).alias("end"),
    ).where(F.col("end") > F.col("start")).distinct()
    ordered = Window.partitionBy("agency", "route_id").orderBy("start", "end")
    reach = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    islands = spans.withColumn("new_island", (reach.isNull() | (F.col("start") > reach)).cast("int"))
    islands = islands.withColumn("island", F.sum("new_island").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy("agency", "route_id", "island").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    ).drop("island")


def alert_delay_impact(silver: DataFrame, decoded: DataFrame) -> DataFrame:
    """Arrival delays of stop rows made under an alert of their route versus all other rows."""
    rows = silver.where(
        F.col("arrival_delay").isNotNull() & (F.col("timestamp") > 0)
        & F.col("agency").isNotNull() & F.col("route_id").isNotNull()
    ).select("agency", "route_id", "timestamp", "arrival_delay")
    windows = alert_windows(decoded).select(
        F.col("agency").alias("w_agency"), F.col("route_id").alias("w_route"), "start", "end"
    )
    covered = rows.join(
        materialise(windows),
        (F.col("agency") == F.col("w_agency")) & (F.col("route_id") == F.col("w_route"))
        & (F.col("start") <= F.col("timestamp")) & (F.col("timestamp") < F.col("end")),
        "left",
    ).withColumn("covered", F.col("w_agency").isNotNull())
    d = F.col("arrival_delay")
    return covered.groupBy("agency", "route_id").agg(
        F.count_if(F.col("covered")).alias("alert_records"),
        F.avg(F.when(F.col("covered"), d)).alias("alert_mean"),
        F.count_if(~F.col("covered")).alias("normal_records"),
        F.avg(F.when(~F.col("covered"), d)).alias("normal_mean"),
    )


ALERT_DELAY_IMPACT_SQL = """
WITH a AS (
  SELECT d.agency, u.e.alert AS alert
  FROM decoded_feeds d, unnest(d.entity) AS u(e)
  WHERE d.decode_error IS NULL AND u.e.alert IS NOT NULL),
r AS (
  SELECT agency, ie.s.route_id AS route_id, alert
  FROM a, unnest(a.alert.informed_entity) AS ie(s) WHERE ie.s.route_id IS NOT NULL),
w AS (
  SELECT agency, route_id, p.t.start AS s, p.t."end" AS e
  FROM r, unnest(r.alert.active_period) AS p(t)
  UNION ALL
  SELECT agency, route_id, -9223372036854775808 AS s, NULL AS e
  FROM r WHERE len(coalesce(r.alert.active_period, [])) = 0),
s AS (
  SELECT row_number() OVER () AS rid, agency, route_id, "timestamp" AS ts, arrival_delay
  FROM stop_delays
  WHERE arrival_delay IS NOT NULL AND "timestamp" > 0 AND agency IS NOT NULL AND route_id IS NOT NULL),
c AS (
  SELECT s.*, EXISTS (SELECT 1 FROM w WHERE w.agency = s.agency AND w.route_id = s.route_id
                      AND w.s <= s.ts AND (w.e IS NULL OR s.ts < w.e)) AS covered
  FROM s)
SELECT agency, route_id,
       count(*) FILTER (WHERE covered) AS alert_records,
       avg(arrival_delay) FILTER (WHERE covered) AS alert_mean,
       count(*) FILTER (WHERE NOT covered) AS normal_records,
       avg(arrival_delay) FILTER (WHERE NOT covered) AS normal_mean
FROM c GROUP BY agency, route_id
"""

"""Scalar column expressions.

All time helpers are independent of the session time zone: instants are turned
into UTC dates, hours and ISO text by arithmetic or by an explicit conversion, so
a job gives the same answer whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 text without zone; the fraction is optional and has up to six digits.
ISO_PARSE_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"
ISO_SECOND_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"
SNAPSHOT_TIME_PATTERN = "yyyy-MM-dd/HH-mm-ss"

SECONDS_PER_DAY = 86400


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(ts: str | Column) -> Column:
    """The UTC wall-clock reading of an instant, as TIMESTAMP_NTZ."""
    # From the instant itself: local wall clocks read the same hour twice when they go back.
    seconds = F.unix_micros(col_(ts)).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    since = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / F.lit(86_400_000_000)).cast("int"))


def epoch_day(seconds: str | Column) -> Column:
    """UTC day number of POSIX seconds; any number of seconds has one, in range of dates or not."""
    return F.floor(col_(seconds) / F.lit(SECONDS_PER_DAY)).cast("bigint")


def utc_hour_of_epoch(seconds: str | Column) -> Column:
    """UTC hour of day (0 to 23) of POSIX seconds."""
    return F.pmod(F.floor(col_(seconds) / F.lit(3600)), F.lit(24)).cast("int")


def epoch_seconds(ts: str | Column) -> Column:
    """Whole POSIX seconds of an instant, the fraction dropped (floor)."""
    return F.floor(F.unix_micros(col_(ts)) / F.lit(1_000_000)).cast("bigint")


def iso_text(ts: str | Column) -> Column:
    """ISO text of an instant in UTC: yyyy-MM-ddTHH:mm:ss, plus .ffffff unless the fraction is zero."""
    wall = utc_wall_clock(ts)
    seconds = F.date_format(wall, ISO_SECOND_PATTERN)
    micros = F.pmod(F.unix_micros(col_(ts)), F.lit(1_000_000))
    return F.when(col_(ts).isNull(), F.lit(None).cast("string")).when(
        micros == 0, seconds
    ).otherwise(F.concat(seconds, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


def parse_iso_instant(text: str | Column) -> Column:
    """Instant of zone-less ISO text read as UTC; NULL when the text is not of that form."""
    return F.try_to_timestamp(F.concat(col_(text), F.lit("Z")), F.lit(ISO_PARSE_PATTERN))


def snapshot_key(agency: str | Column, feed_type: str | Column, ts: str | Column) -> Column:
    """Object key of a poll: <agency>/<feed_type>/YYYY-MM-DD/HH-MM-SS.json, in UTC."""
    return F.concat_ws(
        "/",
        col_(agency),
        col_(feed_type),
        F.concat(F.date_format(utc_wall_clock(ts), SNAPSHOT_TIME_PATTERN), F.lit(".json")),
    )


# Paths are <prefix>/<agency>/<feed_type>/YYYY-MM-DD/<file>, or the same levels as
# Hive-style folders agency=<a>/feed_type=<t>/partition_date=<d>/<file>.
_LAYOUT = r"(?:^|/)(?:agency=)?([^/]+)/(?:feed_type=)?([^/]+)/(?:partition_date=)?(\d{4}-\d{2}-\d{2})/([^/]+)$"


def path_agency(path: str | Column) -> Column:
    return F.nullif(F.regexp_extract(col_(path), _LAYOUT, 1), F.lit(""))


def path_feed_type(path: str | Column) -> Column:
    return F.nullif(F.regexp_extract(col_(path), _LAYOUT, 2), F.lit(""))


def path_date(path: str | Column) -> Column:
    return F.try_to_date(F.nullif(F.regexp_extract(col_(path), _LAYOUT, 3), F.lit("")), "yyyy-MM-dd")


def path_capture_instant(path: str | Column) -> Column:
    """Capture instant (UTC, whole second) from .../YYYY-MM-DD/HH-MM-SS.<ext>."""
    stamp = F.regexp_extract(col_(path), r"(\d{4}-\d{2}-\d{2})/(\d{2})-(\d{2})-(\d{2})\.[^/.]+$", 0)
    text = F.concat(
        F.substring(stamp, 1, 10), F.lit("T"),
        F.regexp_replace(F.regexp_extract(stamp, r"/(\d{2}-\d{2}-\d{2})\.", 1), "-", ":"),
    )
    return F.when(stamp != "", parse_iso_instant(text))


def text_default(c: str | Column) -> Column:
    """An unset string reads as ''."""
    return F.coalesce(col_(c), F.lit(""))


def number_default(c: str | Column, dtype: str) -> Column:
    """An unset number reads as 0."""
    return F.coalesce(col_(c), F.lit(0).cast(dtype))


def event_delay(event: str | Column) -> Column:
    """Delay of a stop-time event: NULL when the event is absent, 0 when it has no delay."""
    e = col_(event)
    return F.when(e.isNotNull(), F.coalesce(e["delay"], F.lit(0)))


EARTH_RADIUS_M = 6371008.8  # mean Earth radius in metres


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def entity_fields(*fields: str) -> Column:
    """The feed's entities reduced to the named fields, as an array of structs.

    Built from ``entity.<field>`` array extractions, which Spark prunes down to the
    Parquet scan, so a trip report never reads the vehicle or alert columns.
    """
    return F.arrays_zip(*[F.col(f"entity.{f}").alias(f) for f in fields])

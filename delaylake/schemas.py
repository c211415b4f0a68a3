"""Fixed schemas of every lake layer.  Every field is nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One flattened stop record inside a bronze envelope.
STOP_RECORD = _struct(
    ("trip_id", StringType()),
    ("route_id", StringType()),
    ("direction_id", IntegerType()),
    ("vehicle_id", StringType()),
    ("vehicle_label", StringType()),
    ("stop_id", StringType()),
    ("arrival_delay", IntegerType()),
    ("departure_delay", IntegerType()),
    ("timestamp", LongType()),
)

# A bronze envelope as read back from its JSON line.
BRONZE_ENVELOPE = _struct(
    ("feed_type", StringType()),
    ("agency", StringType()),
    ("ingested_at", StringType()),
    ("entity_count", IntegerType()),
    ("entities", ArrayType(STOP_RECORD, True)),
)

SILVER = _struct(
    ("feed_type", StringType()),
    ("agency", StringType()),
    ("ingested_at", StringType()),
    ("trip_id", StringType()),
    ("route_id", StringType()),
    ("direction_id", IntegerType()),
    ("vehicle_id", StringType()),
    ("vehicle_label", StringType()),
    ("stop_id", StringType()),
    ("arrival_delay", IntegerType()),
    ("departure_delay", IntegerType()),
    ("timestamp", LongType()),
    ("processed_at", TimestampType()),
    ("partition_date", DateType()),
)

SILVER_COLUMNS = [f.name for f in SILVER.fields]

GOLD = _struct(
    ("route_id", StringType()),
    ("avg_arrival_delay", DoubleType()),
    ("max_arrival_delay", IntegerType()),
    ("min_arrival_delay", IntegerType()),
    ("delay_variability", DoubleType()),
    ("total_records", LongType()),
    ("calculated_at", TimestampType()),
)

MART = _struct(
    ("route_id", StringType()),
    ("avg_arrival_delay", DoubleType()),
    ("max_arrival_delay", DoubleType()),
    ("min_arrival_delay", DoubleType()),
    ("delay_variability", DoubleType()),
    ("total_records", LongType()),
    ("calculated_at", TimestampType()),
    ("ingested_at", TimestampType()),
)

MART_COLUMNS = [f.name for f in MART.fields]

# Decoded realtime-feed messages, one row per poll.
TRIP_DESCRIPTOR = _struct(
    ("trip_id", StringType()), ("route_id", StringType()), ("direction_id", IntegerType())
)
VEHICLE_DESCRIPTOR = _struct(("id", StringType()), ("label", StringType()))
STOP_TIME_EVENT = _struct(("delay", IntegerType()), ("time", LongType()))
STOP_TIME_UPDATE = _struct(
    ("stop_id", StringType()), ("arrival", STOP_TIME_EVENT), ("departure", STOP_TIME_EVENT)
)
TRIP_UPDATE = _struct(
    ("trip", TRIP_DESCRIPTOR),
    ("vehicle", VEHICLE_DESCRIPTOR),
    ("timestamp", LongType()),
    ("stop_time_update", ArrayType(STOP_TIME_UPDATE, True)),
)
POSITION = _struct(
    ("latitude", FloatType()),
    ("longitude", FloatType()),
    ("bearing", FloatType()),
    ("speed", FloatType()),
)
VEHICLE_POSITION = _struct(
    ("trip", TRIP_DESCRIPTOR),
    ("position", POSITION),
    ("timestamp", LongType()),
    ("stop_id", StringType()),
    ("vehicle", VEHICLE_DESCRIPTOR),
)
TIME_RANGE = _struct(("start", LongType()), ("end", LongType()))
ENTITY_SELECTOR = _struct(
    ("agency_id", StringType()),
    ("route_id", StringType()),
    ("trip", TRIP_DESCRIPTOR),
    ("stop_id", StringType()),
)
TRANSLATION = _struct(("text", StringType()), ("language", StringType()))
TRANSLATED_STRING = _struct(("translation", ArrayType(TRANSLATION, True)))
ALERT = _struct(
    ("active_period", ArrayType(TIME_RANGE, True)),
    ("informed_entity", ArrayType(ENTITY_SELECTOR, True)),
    ("cause", IntegerType()),
    ("effect", IntegerType()),
    ("header_text", TRANSLATED_STRING),
    ("description_text", TRANSLATED_STRING),
)
FEED_ENTITY = _struct(
    ("id", StringType()),
    ("trip_update", TRIP_UPDATE),
    ("vehicle", VEHICLE_POSITION),
    ("alert", ALERT),
)
DECODED_FEED = _struct(
    ("agency", StringType()),
    ("feed_type", StringType()),
    ("captured_at", TimestampType()),
    ("decode_error", StringType()),
    ("feed_timestamp", LongType()),
    ("entity", ArrayType(FEED_ENTITY, True)),
)

# Landed payload files, as a binary-file listing gives them.
FEED_PAYLOAD = _struct(
    ("path", StringType()),
    ("modified_at", TimestampType()),
    ("length", LongType()),
    ("content", BinaryType()),
)

# Stored bronze lines: the file each line came from, and its text.
BRONZE_LINE = _struct(("path", StringType()), ("value", StringType()))

# Bronze envelope as built from decoded feeds, before serialisation.
ENVELOPE = _struct(
    ("agency", StringType()),
    ("feed_type", StringType()),
    ("ingested_at", StringType()),
    ("entity_count", IntegerType()),
    ("entities", ArrayType(STOP_RECORD, True)),
    ("partition_date", DateType()),
    ("snapshot_key", StringType()),
)

FEED_TYPES = ("trip_updates", "vehicle_positions", "service_alerts")

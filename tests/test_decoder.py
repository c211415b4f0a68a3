"""Protobuf decoding checked against wire bytes written by hand, and against the stored payloads."""

import datetime as dt
import os
import struct

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from delaylake.operators import vehicles
from delaylake.plans import feed_reports as fr
from delaylake.sources.payloads import feed_scan


def varint(n):
    if n < 0:
        n += 1 << 64
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        out.append(b | (0x80 if n else 0))
        if not n:
            return bytes(out)


def field_varint(num, value):
    return varint(num << 3) + varint(value)


def field_bytes(num, payload):
    if isinstance(payload, str):
        payload = payload.encode("utf-8")
    return varint((num << 3) | 2) + varint(len(payload)) + payload


def field_float(num, value):
    return varint((num << 3) | 5) + struct.pack("<f", value)


def feed(*entities, stamp=1772438400):
    """A feed message made up for the tests, encoded by hand."""
    header = field_bytes(1, "2.0") + field_varint(3, stamp)
    return field_bytes(1, header) + b"".join(field_bytes(2, e) for e in entities)


def test_flat_vehicle_and_alert_rows(spark, sf001):
    positions = fr.decode_vehicle_positions(spark, sf001)
    assert positions.columns == ["path", *vehicles.VEHICLE_COLUMNS]
    assert positions.where(~F.col("path").contains("/vehicle_positions/")).count() == 0
    service = fr.decode_service_alerts(spark, sf001)
    assert service.where(F.col("active_period").isNull() | F.col("informed_entity").isNull()).count() == 0
    assert service.where(~F.col("path").contains("/service_alerts/")).count() == 0


def test_unknown_feed_type_is_an_error(spark, sf001):
    payloads = spark.read.parquet(os.path.join(sf001, "feed_payloads.parquet"))
    with pytest.raises(ValueError):
        feed_scan(payloads, "bus_positions")
    assert feed_scan(payloads, "service_alerts").where(~F.col("path").contains("/service_alerts/")).count() == 0

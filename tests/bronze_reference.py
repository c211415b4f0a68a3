"""Brute-force reading of bronze lines with Python's json module, for comparison with Spark."""

from __future__ import annotations

import json
import re

INT_FIELDS = ("direction_id", "arrival_delay", "departure_delay")
RECORD_STRINGS = ("trip_id", "route_id", "vehicle_id", "vehicle_label", "stop_id")
RECORD_FIELDS = ("trip_id", "route_id", "direction_id", "vehicle_id", "vehicle_label", "stop_id",
                 "arrival_delay", "departure_delay", "timestamp")
LAYOUT = re.compile(r"(?:^|/)(?:agency=)?([^/]+)/(?:feed_type=)?([^/]+)/(?:partition_date=)?(\d{4}-\d{2}-\d{2})/([^/]+)$")


def load_object(text):
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _int(v, bits):
    lo, hi = -(2 ** (bits - 1)), 2 ** (bits - 1) - 1
    if isinstance(v, bool) or not isinstance(v, int):
        return None, v is not None
    if not lo <= v <= hi:
        return None, True
    return v, False


def _str(v):
    if v is None:
        return None, False
    if isinstance(v, str):
        return v, False
    if isinstance(v, bool):
        return ("true" if v else "false"), False
    if isinstance(v, (int, float)):
        return json.dumps(v), False
    return json.dumps(v, separators=(",", ":")), False


def read_envelope(obj):
    """(fields, mistyped) of one parsed object."""
    bad = False
    out = {}
    for k in ("feed_type", "agency", "ingested_at"):
        out[k], b = _str(obj.get(k))
        bad |= b
    out["entity_count"], b = _int(obj.get("entity_count"), 32)
    bad |= b
    ents = obj.get("entities")
    records = None
    if ents is None:
        records = None
    elif not isinstance(ents, list):
        bad = True
    else:
        records = []
        for e in ents:
            if not isinstance(e, dict):
                bad |= e is not None
                records.append(None)
                continue
            rec = {}
            for f in RECORD_STRINGS:
                rec[f], b = _str(e.get(f))
                bad |= b
            for f in INT_FIELDS:
                rec[f], b = _int(e.get(f), 32)
                bad |= b
            rec["timestamp"], b = _int(e.get("timestamp"), 64)
            bad |= b
            records.append(rec)
    out["entities"] = records
    return out, bad


def path_parts(path):
    m = LAYOUT.search(path)
    return (m.group(1), m.group(2), m.group(3)) if m else (None, None, None)


def silver_rows(lines, agency, date):
    rows = []
    for path, value in lines:
        a, t, d = path_parts(path)
        if (a, t, d) != (agency, "trip_updates", date):
            continue
        obj = load_object(value)
        if obj is None:
            continue
        env, _ = read_envelope(obj)
        for rec in env["entities"] or []:
            rec = rec or {f: None for f in RECORD_FIELDS}
            rows.append((env["feed_type"], env["agency"], env["ingested_at"], *[rec[f] for f in RECORD_FIELDS], date))
    return rows

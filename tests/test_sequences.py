"""The day-bucketed predecessor helper against a plain sort of small made-up sequences."""

import datetime as dt

from pyspark.sql import functions as F

from delaylake.operators.sequences import with_previous


def test_previous_row_across_days_and_gaps(spark):
    # Made-up readings: two sequences, a NULL key, days with gaps between them, one lone row.
    t = dt.datetime
    rows = [
        ("a", t(2026, 3, 1, 23, 59), 1), ("a", t(2026, 3, 1, 8, 0), 2), ("a", t(2026, 3, 4, 0, 1), 3),
        ("a", t(2026, 3, 4, 0, 0), 4), ("a", t(2026, 3, 9, 12, 0), 5),
        ("b", t(2026, 3, 2, 1, 0), 6), ("b", t(2026, 3, 3, 1, 0), 7),
        (None, t(2026, 3, 1, 1, 0), 8), (None, t(2026, 3, 5, 1, 0), 9),
        ("c", t(2026, 3, 7, 7, 0), 10),
    ]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, v int")
    linked = with_previous(df, ["k"], ["ts"], F.to_date("ts"), ["v"])
    got = {r.v: (r.prev.v if r.prev is not None else None) for r in linked.collect()}
    want = {}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: r[1])
        for i, r in enumerate(seq):
            want[r[2]] = seq[i - 1][2] if i else None
    assert got == want
    assert linked.columns == ["k", "ts", "v", "prev"]

"""Predecessor of each row in a long ordered sequence, without one task per sequence.

A window ``partitionBy(agency, feed_type).orderBy(time)`` would put every poll of a
feed into one task: for a year of 30-second polls, one task per feed holds
millions of rows.  Here the sequence is cut into buckets (days): a window inside
each bucket finds most predecessors, and a per-bucket summary (one row per bucket)
supplies the predecessor of each bucket's first row from the nearest earlier
non-empty bucket.  Tasks then hold at most one bucket of one sequence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylake.functions.lineage import materialise


def with_previous(df: DataFrame, keys: list[str], order: list[str], bucket: Column, carry: list[str],
                  name: str = "prev") -> DataFrame:
    """Add a struct column ``name`` holding ``carry`` of the previous row of the same ``keys``.

    Rows are ordered by ``order`` (which must be unique within ``keys``); ``bucket``
    must not decrease along that order, e.g. the date of a timestamp ordering.
    The first row of each sequence gets NULL.
    """
    b = "_bucket"
    rows = df.withColumn(b, bucket)
    payload = F.struct(*[F.col(c) for c in carry])
    in_bucket = Window.partitionBy(*keys, b).orderBy(*order)
    rows = rows.withColumns({
        name: F.lag(payload).over(in_bucket),
        "_bucket_end": F.lead(F.lit(True)).over(in_bucket).isNull(),
    })

    # The last row of each bucket is the one the window gives no successor.
    last = rows.where(F.col("_bucket_end")).select(*keys, b, payload.alias("_last"))
    across = Window.partitionBy(*keys).orderBy(b)
    last = last.withColumn("_prev_last", F.lag("_last").over(across)).select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col(b).alias("_k_bucket"), "_prev_last"
    )
    # One row per sequence and bucket, written once; Spark broadcasts it if the files are small.
    cond = reduce(lambda a, c: a & c, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys],
                  F.col(b) == F.col("_k_bucket"))
    joined = rows.join(materialise(last), cond, "left")
    return joined.withColumn(name, F.coalesce(F.col(name), F.col("_prev_last"))).drop(
        b, "_bucket_end", "_prev_last", "_k_bucket", *[f"_k_{k}" for k in keys]
    )

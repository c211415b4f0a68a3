"""Cutting long lineages at a reliable copy."""

from __future__ import annotations

from pyspark.sql import DataFrame

from delaylake.session import fresh_location


def materialise(df: DataFrame, purpose: str = "materialised") -> DataFrame:
    """A copy of ``df`` written once as Parquet under the session's checkpoint folder.

    Later reads come from those files, so the plan behind them is never computed
    again and a lost executor costs only a re-read; columnar files also keep the
    copy compact and let later steps read just the columns they need.
    """
    spark = df.sparkSession
    path = fresh_location(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""Physical plans: pruning, pushdown, no shuffle where none is needed, checked broadcasts."""

import datetime as dt
import math

from pyspark.sql import functions as F
from delaylake.operators.metrics import route_metrics, route_metrics_date_range
from delaylake.plans import feed_reports
from delaylake.session import fresh_location
from delaylake.sources.tables import decoded_feeds, read_silver, stop_delays


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_reads_two_columns_and_aggregates_partially(spark, sf001):
    p = plan(route_metrics(stop_delays(spark, sf001)))
    assert "ReadSchema: struct<route_id:string,arrival_delay:int>" in p
    assert p.count("HashAggregate") >= 2 and "SortAggregate" not in p


def test_date_range_prunes_partitions(spark, sf001):
    root = fresh_location(spark, "plan-silver")
    stop_delays(spark, sf001).write.partitionBy("partition_date").parquet(root)
    df = route_metrics_date_range(read_silver(spark, root), "2026-03-03", "2026-03-04")
    p = plan(df)
    assert "PartitionFilters: [isnotnull(partition_date" in p and "2026-03-03" in p
    full = route_metrics_date_range(stop_delays(spark, sf001), dt.date(2026, 3, 3), "2026-03-04")
    got = {r.route_id: r for r in df.collect()}
    want = {r.route_id: r for r in full.collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert got[k].total_records == w.total_records and got[k].max_arrival_delay == w.max_arrival_delay
        assert math.isclose(got[k].avg_arrival_delay or 0, w.avg_arrival_delay or 0, rel_tol=1e-12)


def test_alert_coverage_probes_a_broadcast_of_merged_windows(spark, sf001):
    p = plan(feed_reports.alert_delay_impact(spark, sf001))
    assert "BroadcastHashJoin" in p and "LeftOuter" in p
    assert "ReadSchema: struct<agency:string,route_id:string,arrival_delay:int,timestamp:bigint>" in p

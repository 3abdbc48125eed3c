"""Plan shapes: pruning and pushdown reach the scan, small dimensions are
broadcast, top-k avoids a full sort, and per-group top-k limits before the shuffle."""

from __future__ import annotations

from cabstack.plans import trip_reports as TR
from tests.plans import plan_text


def test_column_pruning_and_pushdown(spark, sf001):
    plan = plan_text(TR.count_zero_fare_trips(spark, sf001))
    assert "ReadSchema: struct<fare_amount:double>" in plan
    assert "EqualTo(fare_amount,0.0)" in plan


def test_time_range_pushed_to_scan(spark, sf001):
    plan = plan_text(TR.trips_in_period(spark, sf001))
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2025-11-01T00:00)" in plan
    assert "LessThan(tpep_pickup_datetime,2025-12-01T00:00)" in plan


def test_zone_lookups_are_broadcast(spark, sf001):
    plan = plan_text(TR.trips_with_zone_labels(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_revenue_is_reduced_before_the_zone_join(spark, sf001):
    plan = plan_text(TR.top_revenue_zones(spark, sf001))
    # the tree lists a join above what it reads
    tree = plan[:plan.index("(1) ")]
    assert "HashAggregate" in tree[tree.rindex("BroadcastHashJoin"):]
    assert "TakeOrderedAndProject" in plan


def test_top_k_per_group_limits_before_shuffle(spark, sf001):
    plan = plan_text(TR.largest_tips_per_zone(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_top_k_days_without_full_sort(spark, sf001):
    plan = plan_text(TR.daily_max_distance(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_distinct_zone_estimates_within_five_percent(spark, sf001):
    from pyspark.sql import functions as F
    est = TR.approx_distinct_pickup_zones(spark, sf001)
    trips = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    exact = trips.groupBy(F.to_date("tpep_pickup_datetime").alias("day")) \
        .agg(F.count_distinct("PULocationID").alias("exact"))
    both = est.join(exact, "day", "full").collect()
    assert len(both) == exact.count()
    for r in both:
        assert abs(r.distinct_zones - r.exact) <= 0.05 * r.exact
        assert r.exact == 0 or r.distinct_zones >= 1


def test_fare_outliers_use_each_zones_percentile_band(spark, sf001):
    import math

    from cabstack.plans.checks import fare_outliers
    trips = spark.read.parquet(f"{sf001}/yellow_trips.parquet").toPandas()
    t = trips[(trips.trip_distance > 0) & (trips.fare_amount > 0) & trips.PULocationID.notna()].copy()
    t["rate"] = t.fare_amount / t.trip_distance

    def nearest_rank(vals, p):
        vals = sorted(vals)
        return vals[max(0, math.ceil(p * len(vals)) - 1)]

    want = 0
    for _, g in t.groupby("PULocationID"):
        lo, hi = nearest_rank(g.rate, 0.01), nearest_rank(g.rate, 0.99)
        want += int(((g.rate < lo) | (g.rate > hi)).sum())
    assert fare_outliers(spark, sf001).count() == want


def test_literal_frames_are_broadcast(spark, sf001):
    plan = plan_text(TR.sql_over_frames(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan

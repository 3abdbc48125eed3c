"""Fare estimates against a plain mean, and stored layouts against each other."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabstack.plans import loads, planning
from cabstack.sources.tables import read_trips


def test_fare_estimates_beat_the_mean(spark, sf001):
    est = planning.estimate_fares(spark, sf001)
    trips = read_trips(spark, sf001)
    mean = trips.where("tpep_pickup_datetime < timestamp_ntz'2025-12-01'").agg(F.avg("fare_amount")).first()[0]
    n, ours, plain = est.agg(F.count(F.lit(1)), F.avg(F.abs(F.col("estimated_fare") - F.col("fare_amount"))),
                             F.avg(F.abs(F.col("fare_amount") - F.lit(mean)))).first()
    assert n == trips.where("date_format(tpep_pickup_datetime, 'yyyy-MM') = '2025-12'").count()
    assert ours <= plain * 2 / 3
    assert est.where("estimated_fare IS NULL OR isnan(estimated_fare)").isEmpty()


@pytest.mark.parametrize("month", ["2025-12", "1990-01"])
def test_fare_estimates_on_odd_rows(spark, odd, month):
    est = planning.estimate_fares(spark, odd, month)
    assert est.where("estimated_fare IS NULL OR isnan(estimated_fare)").isEmpty()


def test_layouts_agree_and_partitions_read_less(spark, sf001, scratch):
    rows = loads.compare_layout_reads(spark, sf001, base=scratch).collect()
    by = {(r.question, r.layout): r for r in rows}
    assert len(by) == 6
    for question, (first, second), *_ in loads.LAYOUT_QUESTIONS:
        assert by[question, first].answer == by[question, second].answer > 0
    assert by["june_vendors", "pickup_day"].partitions_read == 30
    assert by["june_vendors", "pickup_day"].bytes_read < by["june_vendors", "plain"].bytes_read


def test_seconds_are_cut_off_and_ignore_clock_changes(spark):
    day = dt.datetime(2024, 3, 10)
    df = spark.createDataFrame([(day.replace(hour=1, minute=59, second=59, microsecond=900_000),
                                 day.replace(hour=3, second=1, microsecond=800_000))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(planning.seconds_between("a", "b")).first()[0] == 3601

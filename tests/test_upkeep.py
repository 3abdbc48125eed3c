"""Verified landing and summaries that follow loads; the laws both promise."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cabstack.plans import loads, planning, upkeep
from tests.compare import rows_of


def test_unsound_months_are_landed_again(spark, sf001, scratch):
    months = ["2024-01", "2024-02", "2024-03", "2024-04"]
    whole = os.path.join(scratch, "whole")
    loads.land_missing_months(spark, sf001, months=months[:3], lake_path=whole)
    lines = spark.read.parquet(whole).withColumn("month", F.col("month").cast("string"))
    # damaged on purpose: a line changed in January, all of February there twice
    changed = lines.withColumn("line", F.when(F.expr("month = '2024-01' AND line_no = 2"), "made up").otherwise(F.col("line")))
    changed.unionByName(lines.where("month = '2024-02'")).write.partitionBy("month").parquet(os.path.join(scratch, "lines"))

    def run():
        return upkeep.land_verified_months(spark, sf001, months=[*months, "1999-01"], lake="checked_lines", lake_path=os.path.join(scratch, "lines"))
    n = {r.month: r["count"] for r in lines.groupBy("month").count().collect()}
    report = {r.month: (r.status, r.lines_before, r.lines_after) for r in run().collect()}
    copied = report.pop("2024-04")
    assert copied[:2] == ("copied", 0) and copied[2] > 0
    assert report == {"2024-01": ("repaired", n["2024-01"], n["2024-01"]), "2024-02": ("repaired", 2 * n["2024-02"], n["2024-02"]),
                      "2024-03": ("verified", n["2024-03"], n["2024-03"]), "1999-01": ("missing", 0, 0)}
    assert {r.status for r in run().collect()} == {"verified", "missing"}
    held = spark.table("checked_lines").where("month < '2024-04'").select(lines.columns)
    assert held.exceptAll(lines).isEmpty() and lines.exceptAll(held).isEmpty()
    with pytest.raises(loads.MissingMonths):
        upkeep.land_verified_months(spark, sf001, months=["1999-01"], fail_on_missing=True)


def test_summary_equals_a_recount(spark, odd, scratch):
    def run(months):
        return rows_of(upkeep.refresh_daily_summaries(spark, odd, months, "kept_trips", scratch))
    got = run(["2024-03", "2024-01", "2024-02"])
    month = F.regexp_extract("source_file", r"_tripdata_([0-9]{4}-[0-9]{2})", 1)
    turn = F.when(month == "2024-03", "0").otherwise(month)
    recount = (spark.table("kept_trips").groupBy(F.to_date("tpep_dropoff_datetime").alias("day"), "DOLocationID")
               .agg(F.count(F.lit(1)), F.max("total_amount"), F.max("passenger_count"), F.max_by(month, turn)))
    assert got and got == rows_of(recount)
    assert run(["2024-01"]) == got  # nothing new


def test_forecast_learns_from_earlier_trips_only(spark, sf001):
    rows = planning.forecast_zone_demand(spark, sf001, "2025-11").toPandas()
    assert len(rows) == 265 * 30 * 24 and not rows.duplicated(["LocationID", "hour"]).any()
    assert (rows.expected_trips >= 0).all()
    zones = rows.groupby("LocationID")[["trips", "expected_trips"]].sum()
    assert ((zones.trips - zones.expected_trips) ** 2).sum() < ((zones.trips - zones.trips.mean()) ** 2).sum() / 2
    nothing = planning.forecast_zone_demand(spark, sf001, "1999-01").toPandas()
    assert (nothing[["trips", "expected_trips"]] == 0).all().all()

"""Keyed loads: reruns add nothing, equal keys in one file all load, a bad
month changes nothing, and a backfill equals loading month by month."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from cabstack.plans import loads
from cabstack.schemas import YELLOW
from tests.plans import plan_text


def _write_lines(spark, root, rows):
    # made-up landings of small yellow files
    pdf = pd.DataFrame(rows, columns=["source_file", "line_no", "line", "landed_at"])
    spark.createDataFrame(pdf).write.mode("overwrite").parquet(os.path.join(root, "trip_csv_lines.parquet"))


HEADER = ",".join(YELLOW.columns)
LINE = "1,2040-01-0{d} 10:00:00,2040-01-0{d} 10:10:00,1,{dist},1,N,{pu},2,1,{fare},0,0.5,0,0,1,10.1,2.5"
JAN = dt.datetime(2040, 2, 1)
FEB = dt.datetime(2040, 3, 1)


@pytest.fixture()
def root(spark, scratch):
    rows = [
        ("yellow_tripdata_2040-01.csv", 1, HEADER, JAN),
        ("yellow_tripdata_2040-01.csv", 2, LINE.format(d=1, dist="1.50", pu=1, fare="8.60"), JAN),
        ("yellow_tripdata_2040-01.csv", 3, LINE.format(d=1, dist="1.50", pu=1, fare="8.60"), JAN),
        ("yellow_tripdata_2040-01.csv", 4, LINE.format(d=2, dist="2", pu=1, fare="5.0"), JAN),
        ("yellow_tripdata_2040-02.csv", 1, HEADER, FEB),
        ("yellow_tripdata_2040-02.csv", 2, LINE.format(d=1, dist="1.50", pu=1, fare="8.60"), FEB),
        ("yellow_tripdata_2040-02.csv", 3, LINE.format(d=3, dist="3", pu=1, fare="9"), FEB),
        ("yellow_tripdata_2040-02.csv", 4, "", FEB),
        ("yellow_tripdata_2040-03.csv", 1, HEADER, FEB),
        ("yellow_tripdata_2040-03.csv", 2, LINE.format(d=4, dist="N/A", pu=1, fare="9"), FEB),
    ]
    _write_lines(spark, scratch, rows)
    return scratch


def test_staged_load_keeps_repeats_and_reruns_add_nothing(spark, root):
    target = os.path.join(root, "out", "yellow_staged")
    first = loads.load_month(spark, root, "yellow", "2040-01", target, "staged")
    again = loads.load_month(spark, root, "yellow", "2040-01", target, "staged")
    assert (first.status, first.rows_added) == ("loaded", 3)
    assert (again.status, again.rows_added) == ("loaded", 0)
    df = loads.read_loaded(spark, target, "yellow", "staged")
    assert df.count() == 3 and df.select("unique_row_id").distinct().count() == 2
    assert set(df.columns[:2]) == {"unique_row_id", "filename"}
    assert {r.filename for r in df.collect()} == {"yellow_tripdata_2040-01.csv"}


def test_staged_month_with_blank_line_fails_whole(spark, root):
    target = os.path.join(root, "out", "yellow_staged")
    res = loads.load_month(spark, root, "yellow", "2040-02", target, "staged")
    assert res.status == "failed"
    assert loads.read_loaded(spark, target, "yellow", "staged").count() == 0


def test_warehouse_load_skips_blank_lines_and_known_keys(spark, root):
    target = os.path.join(root, "out", "yellow_wh")
    assert loads.load_month(spark, root, "yellow", "2040-01", target).rows_added == 3
    feb = loads.load_month(spark, root, "yellow", "2040-02", target)
    assert (feb.status, feb.rows_added) == ("loaded", 1)
    bad = loads.load_month(spark, root, "yellow", "2040-03", target)
    assert bad.status == "failed"
    assert loads.load_month(spark, root, "yellow", "2040-04", target).status == "missing"
    df = loads.read_loaded(spark, target, "yellow", "warehouse")
    assert df.count() == 4
    assert dict(df.dtypes)["unique_row_id"] == "binary"
    assert dict(df.dtypes)["fare_amount"] == "decimal(38,9)"


def test_backfill_equals_month_by_month(spark, root):
    months = ["2040-01", "2040-02", "2040-03", "2040-04"]
    seq_target = os.path.join(root, "seq", "yellow_tripdata")
    seq = [loads.load_month(spark, root, "yellow", m, seq_target) for m in months]
    res = loads.backfill(spark, root, ["yellow"], months, os.path.join(root, "bf"))
    assert [(r.month, r.status, r.rows_added) for r in res] == \
        [(r.month, r.status, r.rows_added) for r in seq]
    a = loads.read_loaded(spark, seq_target, "yellow", "warehouse")
    b = loads.read_loaded(spark, os.path.join(root, "bf", "yellow_tripdata"), "yellow", "warehouse")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    again = loads.backfill(spark, root, ["yellow"], months, os.path.join(root, "bf"))
    assert sum(r.rows_added for r in again) == 0


@pytest.fixture()
def csv_folder(scratch):
    # made-up monthly files; the second lists its columns in reverse
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    lines = [LINE.format(d=d, dist=d, pu=7, fare="8.60") for d in (1, 2, 3)]
    files = {"yellow_tripdata_2040-01-1.csv": [HEADER, lines[0], lines[1]],
             "yellow_tripdata_2040-01-2.csv": [",".join(reversed(x.split(","))) for x in (HEADER, lines[2])],
             "yellow_tripdata_2040-02.csv": [HEADER.replace("fare_amount", "fare"), lines[0]]}
    for name, content in files.items():
        with open(os.path.join(folder, name), "w") as file:
            file.write("\n".join(content) + "\n")
    return folder


@pytest.mark.parametrize("profile", ["staged", "warehouse"])
def test_csv_files_load_by_their_own_headers_into_a_named_table(spark, csv_folder, scratch, profile):
    target, table = os.path.join(scratch, "out", "trips"), f"yellow_named_{profile}"
    for added in (3, 0):
        res = loads.load_month(spark, scratch, "yellow", "2040-01", target, profile, files=csv_folder, table=table)
        assert (res.status, res.rows_added) == ("loaded", added)
    rows = spark.sql(f"SELECT trip_distance, fare_amount, PULocationID, day(tpep_pickup_datetime) AS d FROM {table}").collect()
    assert sorted((float(r.trip_distance), float(r.fare_amount), r.PULocationID, r.d) for r in rows) == \
        [(1, 8.6, "7", 1), (2, 8.6, "7", 2), (3, 8.6, "7", 3)]
    assert all(c.description for c in spark.catalog.listColumns(table))
    # a header without one of the columns fails the month, and an absent month is missing
    for month, status in (("2040-02", "failed"), ("2040-03", "missing")):
        assert loads.load_month(spark, scratch, "yellow", month, target, profile, files=csv_folder).status == status


def test_backfill_and_replace_from_csv_files(spark, csv_folder, scratch):
    res = loads.backfill(spark, scratch, ["yellow"], ["2040-01", "2040-02", "2040-03"], os.path.join(scratch, "bf"), csv_folder)
    assert [(r.status, r.rows_added) for r in res] == [("loaded", 3), ("failed", 0), ("missing", 0)]
    out = loads.load_csv_replace(spark, scratch, "yellow_tripdata_2040-01-2.csv", os.path.join(scratch, "t"), files=csv_folder)
    assert [(r["index"], r.trip_distance, r.PULocationID) for r in out.collect()] == [(0, 3.0, 7)]
    with pytest.raises(loads.LoadFailed):
        loads.load_csv_replace(spark, scratch, "absent.csv", os.path.join(scratch, "t"), files=csv_folder)


def test_zone_lookup_from_its_csv_file(spark, scratch):
    path = os.path.join(scratch, "zones.csv")
    with open(path, "w") as file:  # a made-up zone
        file.write('"LocationID","Borough","Zone","service_zone"\n1,"North","Hill, upper","Boro"\n')
    out = loads.store_zone_lookup(spark, scratch, os.path.join(scratch, "z"), "zones_from_csv", csv=path)
    assert [tuple(r) for r in out.collect()] == [(1, "North", "Hill, upper", "Boro")]


def test_csv_replace(spark, root):
    out = loads.load_csv_replace(spark, root, "yellow_tripdata_2040-02.csv", os.path.join(root, "t"))
    rows = sorted((r["index"], r.trip_distance) for r in out.collect())
    assert rows == [(0, 1.5), (1, 3.0)]
    # a fractional zone id fails the run
    _write_lines(spark, root, [("yellow_tripdata_2041-01.csv", 1, HEADER, JAN),
                               ("yellow_tripdata_2041-01.csv", 2, LINE.format(d=1, dist="1", pu="1.5", fare="1"), JAN)])
    with pytest.raises(loads.LoadFailed):
        loads.load_csv_replace(spark, root, "yellow_tripdata_2041-01.csv", os.path.join(root, "t2"))


def test_layouts_prune_days(spark, sf001, scratch):
    from cabstack.plans.trip_reports import count_vendor_trips, distinct_vendors_in_days
    built = loads.build_layouts(spark, sf001, scratch, namespace="trips_test")
    plain = count_vendor_trips(spark, sf001).first()[0]
    for name in ("pickup_day", "pickup_day_vendor"):
        df = spark.read.parquet(built[name][0])
        assert df.count() == built[name][1]
        q = count_vendor_trips(spark, sf001, table=df, day_col="pickup_day")
        assert q.first()[0] == plain
        assert "PartitionFilters: [isnotnull(pickup_day" in plan_text(q)
    for name, (_, day_col, _) in loads.LAYOUTS.items():
        by = "dropoff" if name.startswith("dropoff") else "pickup"
        stored = distinct_vendors_in_days(spark, sf001, by, table=spark.read.parquet(built[name][0]), day_col=day_col)
        assert stored.collect() == distinct_vendors_in_days(spark, sf001, by).collect()


def test_partitioned_layout_table_reads_all_rows(spark, sf001, scratch):
    built = loads.build_layouts(spark, sf001, scratch, namespace="trips_test2")
    for name, (_, rows, _) in built.items():
        assert spark.table(f"trips_test2.yellow_tripdata_{name}").count() == rows
    one_day = spark.table("trips_test2.yellow_tripdata_pickup_day").where("pickup_day = DATE'2024-06-01'")
    assert "PartitionFilters: [isnotnull(pickup_day" in plan_text(one_day)


def test_land_missing_months_then_rerun_copies_nothing(spark, root):
    lake = os.path.join(root, "lake", "yellow_lines")
    months = ["2040-01", "2040-02", "2040-05"]
    first = {r.month: (r.status, r.files, r.lines) for r in
             loads.land_missing_months(spark, root, "yellow", months, lake).collect()}
    assert first == {"2040-01": ("copied", 1, 4), "2040-02": ("copied", 1, 4), "2040-05": ("missing", 0, 0)}
    again = {r.month: r.status for r in loads.land_missing_months(spark, root, "yellow", months, lake).collect()}
    assert again == {"2040-01": "present", "2040-02": "present", "2040-05": "missing"}
    assert spark.read.parquet(lake).count() == 8
    with pytest.raises(loads.MissingMonths):
        loads.land_missing_months(spark, root, "yellow", months, lake, fail_on_missing=True)


def test_audit_reports_then_fails_on_missing(spark, root):
    out = os.path.join(root, "audit")
    with pytest.raises(loads.MissingMonths):
        loads.audit_monthly_files(spark, root, ["yellow"], ["2040-01", "2040-04"], report_path=out, fail_on_missing=True)
    rep = {r.month: (r.arrived, r.files, r.data_lines) for r in
           loads.audit_monthly_files(spark, root, ["yellow"], ["2040-01", "2040-04"]).collect()}
    assert rep == {"2040-01": (True, 1, 3), "2040-04": (False, 0, 0)}

"""Rules of loading and writing, on small rows and files made up for these tests."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from cabstack.plans import json_jobs, loads, trip_reports
from cabstack.schemas import YELLOW
from cabstack.sources import csv_lines as C

TRIP = {"VendorID": "1", "tpep_pickup_datetime": "2024-02-03 10:00:00", "tpep_dropoff_datetime": "2024-02-03 10:10:00",
        "passenger_count": "1", "trip_distance": "2.5", "store_and_fwd_flag": "N", "fare_amount": "11.5"}


def line(**values) -> str:
    row = {c: TRIP.get(c, "1") for c in YELLOW.columns} | values
    return ",".join(row[c] for c in YELLOW.columns)


def line_table(spark, lines: list[str], folder: str, name: str = "yellow_tripdata_2024-02.csv") -> str:
    rows = [(name, i + 1, text) for i, text in enumerate([",".join(YELLOW.columns), *lines])]
    (spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
     .withColumn("landed_at", F.lit("2024-03-01").cast("timestamp_ntz")).write.parquet(f"{folder}/trip_csv_lines.parquet"))
    return folder


@pytest.mark.parametrize("profile", ["staged", "warehouse"])
@pytest.mark.parametrize("value", [{"passenger_count": "9" * 20}, {"fare_amount": "9" * 400}])
def test_numbers_out_of_range_fail_the_month(spark, scratch, profile, value):
    root = line_table(spark, [line(), line(**value)], scratch)
    assert loads.load_month(spark, root, "yellow", "2024-02", f"{scratch}/t/trips", profile).status == "failed"
    good = line_table(spark, [line(), line(tpep_pickup_datetime="2024-02-04 10:00:00")], f"{scratch}/good")
    assert loads.load_month(spark, good, "yellow", "2024-02", f"{scratch}/t/trips", profile).rows_added == 2


def test_numbers_out_of_range_are_quarantined(spark, scratch):
    root = line_table(spark, [line(passenger_count="9" * 20)], scratch)
    rejected = C.quarantine_lines(spark.read.parquet(f"{root}/trip_csv_lines.parquet"), [YELLOW]).collect()
    assert [r.reason for r in rejected] == ["bad_integer"]


def test_merging_the_same_file_again_adds_nothing(spark, sf001, scratch):
    first = loads.merge_new_trips(spark, sf001, target_path=f"{scratch}/trips").count()
    assert first > 0 and loads.merge_new_trips(spark, sf001, target_path=f"{scratch}/trips").count() == 0


def test_reloading_an_absent_file_keeps_the_table(spark, sf001, scratch):
    kept = loads.load_csv_replace(spark, sf001, table_path=f"{scratch}/t", table="reload_test").count()
    with pytest.raises(loads.LoadFailed):
        loads.load_csv_replace(spark, sf001, file="yellow_tripdata_1999-01.csv", table_path=f"{scratch}/t", table="reload_test")
    assert spark.table("reload_test").count() == kept > 0


def test_month_loads_write_about_one_file_a_day(spark, sf001, scratch):
    loads.load_month(spark, sf001, "yellow", "2024-02", f"{scratch}/trips")
    days = [d for d in os.listdir(f"{scratch}/trips") if "=" in d]
    files = [f for d in days for f in os.listdir(f"{scratch}/trips/{d}") if f.endswith(".parquet")]
    assert len(days) >= 20 and len(files) <= 1.1 * len(days)


def test_a_boolean_price_is_no_number(spark, scratch):
    body = '[{"id": 1, "price": true}, {"id": 2, "price": 3}, {"id": 3, "price": "4.5"}, {"id": 4, "price": null}, {"id": 5}]'
    (spark.createDataFrame([(1, body)], "payload_id bigint, body string")
     .write.parquet(f"{scratch}/product_payloads.parquet"))
    got = {r.product_id: r.price for r in json_jobs.explode_product_records(spark, scratch).collect()}
    assert got == {1: None, 2: 3.0, 3: 4.5, 4: None, 5: None}


def test_preview_returns_trips(spark, sf001):
    rows = trip_reports.preview_trips(spark, sf001)
    assert rows.count() > 0 and set(rows.columns) <= {*YELLOW.columns, "source_file"}


def test_question_pairs_are_not_shuffled(spark):
    from cabstack.operators.retrieval import top_k
    from tests.plans import plan_text
    docs = spark.range(2_000_000).selectExpr("id AS doc_id", "int(id % 7) AS bucket", "1D AS n")  # too large to broadcast
    questions = spark.range(3).selectExpr("id AS question_id", "int(id) AS bucket", "1D AS n")
    exchanges = [x for x in plan_text(top_k(questions, docs)).splitlines() if "hashpartitioning(" in x]
    assert exchanges and not any("question_id" in x and "doc_id" in x for x in exchanges)


def test_money_too_large_for_its_column_fails_warehouse_loads(spark, scratch):
    root = line_table(spark, [line(), line(fare_amount="9" * 35)], scratch)
    assert loads.load_month(spark, root, "yellow", "2024-02", f"{scratch}/t/trips", "warehouse").status == "failed"
    assert [r.status for r in loads.backfill(spark, root, ["yellow"], ["2024-02"], f"{scratch}/b")] == ["failed"]


def test_bodies_with_stray_text_give_no_products(spark, scratch):
    bodies = ['[{"id": 1}]', '[{"id": 2}] x', '{"products": [{"id": 3}]}', '{"products": [{"id": 4}]} {"a": 1}', '[{"id": 5}],[{"id": 6}]']
    (spark.createDataFrame(list(enumerate(bodies)), "payload_id bigint, body string").write.parquet(f"{scratch}/product_payloads.parquet"))
    for job in (json_jobs.explode_product_records, json_jobs.kept_product_columns):
        assert sorted(r.payload_id for r in job(spark, scratch).collect()) == [0, 2]


def months_table(spark, folder: str, months: dict[str, list[str]]) -> str:
    for month, lines in months.items():
        line_table(spark, lines, f"{folder}/{month}", f"yellow_tripdata_{month}.csv")
    spark.read.parquet(*(f"{folder}/{m}/trip_csv_lines.parquet" for m in months)).write.parquet(f"{folder}/trip_csv_lines.parquet")
    return folder


def test_withdrawing_a_month_restores_the_trips_it_had_kept_out(spark, scratch):
    def trip(day, **values):
        return line(tpep_pickup_datetime=f"2024-02-{day} 10:00:00", **values)
    root = months_table(spark, scratch, {
        "2024-01": [trip("01")],
        "2024-02": [trip("01"), trip("02"), trip("03"), trip("04"), trip("04"), line(tpep_pickup_datetime="")],
        "2024-03": [trip("03", fare_amount="3"), trip("05"), line(tpep_pickup_datetime="", fare_amount="4")],
        "2024-04": [trip("03", fare_amount="9"), trip("04"), trip("06", passenger_count="1.5")],  # a malformed line
        "2024-05": [trip("03", fare_amount="5"), trip("02"), trip("02")]})
    months, table = ["2024-01", "2024-02", "2024-03", "2024-04", "2024-05"], "withdrawn_trips"
    loads.backfill(spark, root, ["yellow"], months, f"{scratch}/all")
    loads.name_target(spark, table, f"{scratch}/all/yellow_tripdata", YELLOW)
    loads.backfill(spark, root, ["yellow"], [m for m in months if m != "2024-02"], f"{scratch}/without")
    files = {p for p, _, names in os.walk(f"{scratch}/all") for n in names}

    def rows(df):
        return sorted(map(str, df.select("filename", "fare_amount", "tpep_pickup_datetime", "unique_row_id", "pickup_day").collect()))
    counts = loads.withdraw_month(spark, root, months=months, table=table).collect()
    assert {r.filename[16:23]: (r.rows_before, r.rows_after) for r in counts} == {
        "2024-01": (1, 1), "2024-02": (5, 0), "2024-03": (1, 3), "2024-05": (0, 2)}
    wanted = spark.read.parquet(f"{scratch}/without/yellow_tripdata")
    assert rows(spark.table(table)) == rows(wanted)
    assert {p for p, _, names in os.walk(f"{scratch}/all") for n in names} == files  # nothing is deleted
    assert loads.withdraw(spark, root, table, "yellow", "2024-02", months) == 0 and rows(spark.table(table)) == rows(wanted)
    # the mended month loads into the same table; keys now held by later months stay out
    again = loads.load_month(spark, root, "yellow", "2024-02", f"{scratch}/all/yellow_tripdata", table=table)
    assert again.rows_added == 2 and spark.table(table).count() == wanted.count() + 2

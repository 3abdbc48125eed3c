"""Attached monthly files, on a folder of small files made up for the test."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from cabstack.plans import attach
from cabstack.schemas import YELLOW


def write_file(folder: str, name: str, fares: list[float]) -> None:
    columns = {c: pa.nulls(len(fares), pa.int64()) for c in YELLOW.columns} | {"total_amount": pa.array(fares)}
    columns |= {c: pa.nulls(len(fares), pa.timestamp("us")) for c in (YELLOW.pickup, YELLOW.dropoff)}
    columns["store_and_fwd_flag"] = pa.nulls(len(fares), pa.string())
    pq.write_table(pa.table(columns), os.path.join(folder, name))


def test_files_are_shown_where_they_lie(spark, scratch):
    write_file(scratch, "yellow_tripdata_2024-01.parquet", [1.5, 2])
    write_file(scratch, "yellow_tripdata_2024-02-1.parquet", [3])
    write_file(scratch, "other.parquet", [9])

    def shown(session):
        return sorted((r.month, r.source_file, r.total_amount) for r in session.table("attached_trips").collect())
    first = [("2024-01", "yellow_tripdata_2024-01.parquet", 1.5), ("2024-01", "yellow_tripdata_2024-01.parquet", 2.0),
             ("2024-02", "yellow_tripdata_2024-02-1.parquet", 3.0)]
    for _ in range(2):
        assert attach.attach_service(spark, scratch, YELLOW, "attached_trips") == ["2024-01", "2024-02"]
        assert shown(spark) == first
    assert shown(spark.newSession()) == first  # another session on the same catalog
    write_file(scratch, "yellow_tripdata_2024-02-2.parquet", [4])
    attach.attach_service(spark, scratch, YELLOW, "attached_trips")
    assert shown(spark) == [*first, ("2024-02", "yellow_tripdata_2024-02-2.parquet", 4.0)]
    february = spark.table("attached_trips").where("month = '2024-02'")
    assert {os.path.basename(f)[:23] for f in february.inputFiles()} >= {"yellow_tripdata_2024-02"}
    plan = february._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1  # the other month's files aren't opened
    spark.sql("DROP VIEW attached_trips")
    assert len(os.listdir(scratch)) == 4

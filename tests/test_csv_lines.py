"""Landed CSV lines: the Spark parsers against a plain-Python reading of the
same lines with the csv module (a brute-force restatement of the rules)."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pandas as pd
import pytest

from cabstack.schemas import GREEN, SERVICES, YELLOW
from cabstack.sources import csv_lines as C

INT_ZF = re.compile(r"-?[0-9]+(\.0+)?")
INT = re.compile(r"-?[0-9]+")
DEC = re.compile(r"-?[0-9]+(\.[0-9]+)?")
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def fields(line):
    return next(csv.reader([line])) if line else [""]


def ok_time(v):
    if not TIME.fullmatch(v):
        return False
    try:
        dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def reason_by_name(svc, header, line):
    if line == "":
        return "blank"
    f = fields(line)
    if len(f) != len(header):
        return "field_count"
    vals = {c: (f[header.index(c)] or None) if c in header else None for c in svc.columns}
    if any(v is not None and not INT_ZF.fullmatch(v) for c, v in vals.items() if svc.kind(c) == "integer"):
        return "bad_integer"
    if any(v is not None and not DEC.fullmatch(v) for c, v in vals.items() if svc.kind(c) == "decimal"):
        return "bad_number"
    if any(v is not None and not ok_time(v) for c, v in vals.items() if svc.kind(c) == "time"):
        return "bad_time"
    return None


def strict_bad(svc, line):
    if line == "":
        return True
    f = fields(line)
    if len(f) != len(svc.columns):
        return True
    for c, v in zip(svc.columns, f):
        if not v:
            continue
        k = svc.kind(c)
        if (k == "integer" and not INT.fullmatch(v)) or (k == "decimal" and not DEC.fullmatch(v)) \
                or (k == "time" and not ok_time(v)):
            return True
    return False


def _brute_force_reasons(pdf):
    out = []
    for (name, landed), grp in pdf.groupby(["source_file", "landed_at"]):
        svc = SERVICES[name.split("_")[0]]
        grp = grp.sort_values("line_no")
        header = fields(grp.iloc[0]["line"])
        for _, r in grp.iloc[1:].iterrows():
            why = reason_by_name(svc, header, r["line"])
            if why:
                out.append((name, r["line_no"], why))
    return sorted(out)


# Lines made up for the test: quoted values, a quoted comma, a reordered header,
# short and long rows, a fractional code, N/A, a bad date and a blank line.
MADE_UP = [
    ("yellow_tripdata_2030-01.csv", 1, ",".join(YELLOW.columns)),
    ("yellow_tripdata_2030-01.csv", 2, '2,2030-01-01 10:00:00,2030-01-01 10:10:00,1,1.5,1,"N",1,2,1,8.6,0,0.5,0,0,1,10.1,2.5'),
    ("yellow_tripdata_2030-01.csv", 3, '2,2030-01-01 10:00:00,2030-01-01 10:10:00,2.0,1.5,1,"a,b",1,2,1,8.6,0,0.5,0,0,1,10.1,2.5'),
    ("yellow_tripdata_2030-01.csv", 4, '2,2030-01-01 10:00:00,2030-01-01 10:10:00,1,1.5,1.5,N,1,2,1,8.6,0,0.5,0,0,1,10.1,2.5'),
    ("yellow_tripdata_2030-01.csv", 5, '2,2030-01-01 10:00:00,2030-01-01 10:10:00,1,1.5,1,N,1,2,1,N/A,0,0.5,0,0,1,10.1,2.5'),
    ("yellow_tripdata_2030-01.csv", 6, '2,2030-02-30 10:00:00,2030-01-01 10:10:00,1,1.5,1,N,1,2,1,8.6,0,0.5,0,0,1,10.1,2.5'),
    ("yellow_tripdata_2030-01.csv", 7, ""),
    ("yellow_tripdata_2030-01.csv", 8, '2,2030-01-01 10:00:00,2030-01-01 10:10:00,1,1.5,1,N,1,2,1,8.6,0,0.5,0,0'),
    ("yellow_tripdata_2030-01.csv", 9, '2,,2030-01-01 10:10:00,,1.5,1,"",1,2,1,8.6,0,0.5,0,0,1,10.1,2.5,extra'),
    ("yellow_tripdata_2030-02.csv", 1, "VendorID,fare_amount,tpep_pickup_datetime,tpep_dropoff_datetime"),
    ("yellow_tripdata_2030-02.csv", 2, "1,7.25,2030-02-01 00:00:00,2030-02-01 00:05:00"),
]


@pytest.fixture(scope="module")
def made_up(spark):
    pdf = pd.DataFrame(MADE_UP, columns=["source_file", "line_no", "line"])
    pdf["landed_at"] = dt.datetime(2030, 3, 1)
    return spark.createDataFrame(pdf[["source_file", "line_no", "line", "landed_at"]])


def test_split_honours_quotes(spark):
    df = spark.createDataFrame([('a,"b,c",,"d""e",""',)], "line string")
    assert df.select(C.split_fields("line").alias("f")).first()["f"] == ["a", "b,c", "", 'd"e', ""]


def test_reasons_on_made_up_lines(spark, made_up):
    _, rejected = C.parse_by_name(made_up, YELLOW)
    got = {(r.source_file, r.line_no): r.reason for r in rejected.collect()}
    assert got == {
        ("yellow_tripdata_2030-01.csv", 4): "bad_integer",
        ("yellow_tripdata_2030-01.csv", 5): "bad_number",
        ("yellow_tripdata_2030-01.csv", 6): "bad_time",
        ("yellow_tripdata_2030-01.csv", 7): "blank",
        ("yellow_tripdata_2030-01.csv", 8): "field_count",
        ("yellow_tripdata_2030-01.csv", 9): "field_count",
    }


def test_binding_by_header_name(spark, made_up):
    accepted, _ = C.parse_by_name(made_up, YELLOW)
    rows = {(r.source_file, r.line_no): r for r in accepted.collect()}
    quoted = rows[("yellow_tripdata_2030-01.csv", 3)]
    assert quoted.passenger_count == 2 and quoted.store_and_fwd_flag == "a,b"
    reordered = rows[("yellow_tripdata_2030-02.csv", 2)]
    assert reordered.fare_amount == 7.25 and reordered.VendorID == 1
    assert reordered.trip_distance is None and reordered.tpep_pickup_datetime == dt.datetime(2030, 2, 1)


def test_quarantine_matches_brute_force(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "trip_csv_lines.parquet"))
    got = sorted((r.source_file, r.line_no, r.reason) for r in C.quarantine_lines(lines, [YELLOW, GREEN]).collect())
    assert got == _brute_force_reasons(lines.toPandas())


def test_accepted_count_matches_brute_force(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "trip_csv_lines.parquet"))
    pdf = lines.toPandas()
    for svc in (YELLOW, GREEN):
        sub = pdf[pdf.source_file.str.startswith(svc.name + "_")]
        n_data = int((sub.line_no > 1).sum())
        n_bad = sum(1 for name, _, _ in _brute_force_reasons(sub))
        accepted, _ = C.parse_by_name(lines, svc)
        assert accepted.count() == n_data - n_bad


def test_strict_check_matches_brute_force(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "trip_csv_lines.parquet"))
    pdf = lines.toPandas()
    expected = {}
    for (name, landed), grp in pdf.groupby(["source_file", "landed_at"]):
        svc = SERVICES[name.split("_")[0]]
        data = grp[grp.line_no > 1]
        bad = sum(strict_bad(svc, line) for line in data.line)
        expected[(name, landed.to_pydatetime())] = (len(data), bad, bad == 0)
    got = {(r.source_file, r.landed_at): (r.data_lines, r.bad_lines, r.accepted)
           for r in C.check_strict(lines, [YELLOW, GREEN]).collect()}
    assert got == expected


def test_tolerant_rejects_whole_landing(spark, made_up):
    rows, report = C.tolerant_rows(made_up, YELLOW)
    acc = {r.source_file: r.accepted for r in report.collect()}
    # 2030-01 holds a short row and a bad code; 2030-02 has too few fields
    assert acc == {"yellow_tripdata_2030-01.csv": False, "yellow_tripdata_2030-02.csv": False}
    assert rows.count() == 0


def test_tolerant_types_and_surplus_fields(spark):
    # made up: one clean landing with a surplus field and a zero-fraction count
    good = [("yellow_tripdata_2031-01.csv", 1, ",".join(YELLOW.columns)),
            ("yellow_tripdata_2031-01.csv", 2, "2,2031-01-01 10:00:00,2031-01-01 10:10:00,2.0,1.50,1,N,1,2,1,8.6,0,0.5,0,0,1,10.1,2.5,x"),
            ("yellow_tripdata_2031-01.csv", 3, "")]
    pdf = pd.DataFrame(good, columns=["source_file", "line_no", "line"])
    pdf["landed_at"] = dt.datetime(2031, 2, 1)
    rows, report = C.tolerant_rows(spark.createDataFrame(pdf), YELLOW)
    r = rows.collect()
    assert len(r) == 1 and r[0].passenger_count == 2 and str(r[0].trip_distance) == "1.500000000"
    assert r[0].VendorID == "2" and r[0].tpep_pickup_datetime.isoformat().startswith("2031-01-01")


def test_file_name_parts(spark):
    df = spark.createDataFrame([("yellow_tripdata_2024-03-2.csv.gz",), ("green_tripdata_2024-11.parquet",),
                                ("notes.txt",)], "source_file string")
    parts = C.file_name_parts()
    got = [tuple(r) for r in df.select(*[parts[k] for k in ("filename", "service", "month", "chunk", "format")])
           .collect()]
    assert got == [("yellow_tripdata_2024-03-2.csv", "yellow", "2024-03", 2, "csv.gz"),
                   ("green_tripdata_2024-11.parquet", "green", "2024-11", None, "parquet"),
                   ("notes.txt", None, None, None, None)]

"""Content keys: printed forms of numbers and times, and the key laws."""

from __future__ import annotations

import datetime as dt
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabstack.functions.expressions import plain_number_text

DOUBLES = [8.6, 5.0, 1e7, 10000000.0, 1.234e-5, 0.1 + 0.2, 250000.0, 123456789.125, 1e22, 0.001, 100.0,
           -3.5, 0.0, 1e-7, 42.42]


def test_plain_number_text_is_shortest_positional(spark):
    df = spark.createDataFrame([(x,) for x in DOUBLES], "x double")
    got = [r[0] for r in df.select(plain_number_text("x")).collect()]
    want = [np.format_float_positional(x, trim="-") for x in DOUBLES]
    assert got == want


def _row(vendor=1, pu=dt.datetime(2024, 1, 2, 3, 4, 5), do=dt.datetime(2024, 1, 2, 3, 14, 5), pul=1, dol=23,
         fare=5.0, dist=1.25):
    return (vendor, pu, do, pul, dol, fare, dist)


SCHEMA = ("VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
          "PULocationID bigint, DOLocationID bigint, fare_amount double, trip_distance double")


@pytest.mark.parametrize("value,text", [(5.0, "5"), (8.60, "8.6"), (10000000.0, "10000000")])
def test_examples(spark, value, text):
    assert spark.range(1).select(plain_number_text(F.lit(value))).first()[0] == text


def test_number_text_prints_the_number_few_times(spark):
    # every copy of the printed number in the plan is work for every row
    df = spark.createDataFrame([(8.6,)], "x double").select(plain_number_text("x"))
    assert df._jdf.queryExecution().optimizedPlan().toString().count("cast(x") < 30

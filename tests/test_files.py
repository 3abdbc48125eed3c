"""File readers: CSV under the three sets of rules, globs and JSON documents."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from cabstack.schemas import YELLOW

HEADER = ",".join(YELLOW.columns)
ROW = "2,2030-01-01 10:00:00,2030-01-01 10:10:00,1,1.5,1,N,1,2,1,8.6,0,0.5,0,0,1,10.1,2.5"


def _write(folder, name, lines):
    # made-up monthly CSV files for the test
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_truncate_keeps_schema_and_old_files(spark, scratch):
    from cabstack.operators import sinks as W
    df = spark.createDataFrame([(1, "a")], "id bigint, v string")
    first = W.publish(df, os.path.join(scratch, "t"), "trunc_test")
    W.truncate_table(spark, "trunc_test", os.path.join(scratch, "t"))
    assert spark.table("trunc_test").count() == 0 and spark.table("trunc_test").columns == ["id", "v"]
    assert spark.read.parquet(first).count() == 1

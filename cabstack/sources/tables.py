"""Reading the delivered tables: one Parquet dataset per name under a root."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cabstack.schemas import Service, service
from cabstack.session import stored_side


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``{root}/{name}.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(root, name))


def read_trips(spark: SparkSession, root: str, svc: str | Service = "yellow") -> DataFrame:
    s = service(svc) if isinstance(svc, str) else svc
    return read_table(spark, root, s.table)


def read_zones(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "taxi_zones")


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read one Parquet file or folder, schema from the file."""
    return spark.read.parquet(path)


def external_parquet(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    """One named table over an explicit list of Parquet files, without copying them."""
    df = spark.read.parquet(*paths)
    df.createOrReplaceTempView(name)
    return df


def query_tables(spark: SparkSession, sql: str, **frames) -> DataFrame:
    """Run SQL over catalog tables and named frames.

    Each keyword names a DataFrame, or literal rows given as ``(rows, schema)``;
    all are registered as temporary views for the statement.  Literal rows are
    stored first: Spark then knows that they are few, and doesn't shuffle large
    tables to join them."""
    for name, frame in frames.items():
        if isinstance(frame, tuple):
            rows, schema = frame
            frame = stored_side(spark.createDataFrame(rows, schema))
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)

"""Writing tables and files.

Outputs are Parquet under a folder the caller names (by default a fresh
folder inside the shared checkpoint folder).  Day-partitioned layouts store
the day as a column, since Parquet partitions on values, not expressions, and
are range-partitioned on (day, cluster columns, time) before the write so a
hot day is split across several tasks and files while each file still covers
a narrow, sorted key range - that is what lets min/max statistics skip row
groups on a vendor filter.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cabstack.functions.expressions import day_of
from cabstack.session import make_folder


def new_version(path: str) -> str:
    """A folder under ``path`` that no earlier run has used: each replace
    writes a new version and leaves earlier ones in place for the owner's
    retention policy, so nothing a caller points at is ever deleted."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(path, f"run-{stamp}-{uuid.uuid4().hex[:10]}")


def point_table(spark: SparkSession, table: str, location: str, fmt: str = "parquet",
                schema: T.StructType | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """(Re)name ``location`` as the catalog table ``table``.  Dropping an
    external table only forgets the name; its files stay.  With the schema
    given, nothing is inferred from the files, and comments in its fields'
    metadata describe the columns.  A partitioned folder has its
    partitions registered, so queries on the table prune by catalog metadata
    instead of listing every partition folder."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    cols = ""
    if schema is not None:
        cols = " (" + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" + (
            f" COMMENT '{f.metadata['comment']}'" if "comment" in f.metadata else "") for f in schema.fields) + ")"
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {table}{cols} USING {fmt}{parts} LOCATION '{location}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return spark.table(table)


def publish(df: DataFrame, path: str, table: str | None = None, partition_by: list[str] | None = None,
            fmt: str = "parquet", options: dict | None = None) -> str:
    """Write ``df`` as a new version under ``path`` and, when ``table`` is
    given, make that name point at it.  Returns the version's folder."""
    target = new_version(path)
    w = df.write.mode("errorifexists").format(fmt)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(target)
    if table:
        point_table(df.sparkSession, table, target, fmt, df.schema, partition_by)
    return target


def write_parquet(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as the newest version of ``{root}/{name}``; returns its folder."""
    return publish(df, os.path.join(root, name))


def write_json_lines(df: DataFrame, path: str) -> str:
    """JSON Lines (one object per line), written in parallel as a new version
    under ``path``; NULL members are kept."""
    return publish(df, path, fmt="json", options={"ignoreNullFields": "false"})


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{loc}")


def replace_table(df: DataFrame, table: str, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Create or replace the table ``table`` with the rows of ``df``, stored as a
    new version under ``path``; returns the stored table."""
    publish(df, path, table, partition_by)
    return df.sparkSession.table(table)


def create_empty_like(df: DataFrame, table: str, path: str) -> str:
    """Replace ``table`` with an empty table of ``df``'s schema; returns its folder
    (rows may then be appended to it)."""
    spark = df.sparkSession
    folder = publish(spark.createDataFrame([], df.schema), path)
    point_table(spark, table, folder, schema=df.schema)
    return folder


def truncate_table(spark: SparkSession, table: str, path: str) -> str:
    """Empty ``table`` keeping its schema: the name now points at a new, empty
    version (earlier files are left in place)."""
    return create_empty_like(spark.table(table), table, path)


def create_table_if_absent(spark: SparkSession, table: str, schema: T.StructType, path: str,
                           partition_by: list[str] | None = None) -> DataFrame:
    """Name the folder ``path`` as ``table`` unless the table exists; what the folder holds is in the table."""
    if not spark.catalog.tableExists(table):
        point_table(spark, table, make_folder(spark, path), schema=schema, partition_by=partition_by)
    return spark.table(table)


def append_rows(df: DataFrame, folder: str, max_records_per_file: int | None = None) -> None:
    """Append rows to a stored folder (a table's current version)."""
    w = df.write.mode("append").format("parquet")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.save(folder)


def add_day(df: DataFrame, time_col: str, day_col: str) -> DataFrame:
    return df.withColumn(day_col, day_of(time_col))


def layout_partitioned(df: DataFrame, time_col: str, day_col: str, cluster_cols: list[str] | None = None) -> DataFrame:
    """Rows arranged for a day-partitioned (optionally clustered) write.

    Each day goes to one task, unless it is large enough for several; adaptive
    execution decides by the bytes it sees."""
    return (add_day(df, time_col, day_col).hint("rebalance", day_col)
            .sortWithinPartitions(day_col, *(cluster_cols or []), time_col))


def write_partitioned(df: DataFrame, path: str, time_col: str, day_col: str,
                      cluster_cols: list[str] | None = None, table: str | None = None) -> str:
    """Write a day-partitioned (optionally clustered) new version under ``path``."""
    return publish(layout_partitioned(df, time_col, day_col, cluster_cols), path, table, [day_col])


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", batch_rows: int = 100_000,
               properties: dict | None = None) -> None:
    """Replace (``overwrite``) or append to a relational table over JDBC, in
    batches of ``batch_rows``; each task writes its own partition."""
    df.write.mode(mode).option("batchsize", batch_rows).jdbc(url, table, properties=properties or {})

"""Keyed, repeatable loads of monthly trip files, and the stored layouts.

Monthly loads read the landed CSV lines of one service-month (each file's
latest landing) from the line table, or CSV files from a folder, validate them under the staged (strict) or warehouse
(tolerant) rules, key and tag every row, write the keyed month to a staging
table (replacing it) and merge it insert-only into a day-partitioned target.
A month with a malformed line fails as a whole and leaves the target as it
was.  Reruns, backfills and late files are safe: a key already stored is
never added again.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabstack.functions.expressions import day_of
from cabstack.functions.keys import staged_key, warehouse_key
from cabstack.operators import merge as M
from cabstack.operators.analytics import filter_day_between
from cabstack.session import stored_side
from cabstack.operators import sinks as W
from cabstack.schemas import YELLOW, YELLOW_COLUMNS, Service, described, service, target_schema
from cabstack.session import work_dir
from cabstack.sources import csv_lines as C
from cabstack.sources.files import landed_lines, scan_csv_inferred
from cabstack.sources.tables import read_table, read_trips, read_zones

log = logging.getLogger(__name__)

DAY = "pickup_day"


@dataclass
class LoadResult:
    service: str
    month: str
    status: str  # loaded, failed or missing
    rows_added: int


def month_range(first: str, last: str) -> list[str]:
    """yyyy-MM labels from ``first`` to ``last`` inclusive."""
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _with_day(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(DAY, T.DateType(), True)])


# ---------------------------------------------------------------- content keys

KEY_FIELDS = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]


def trip_row_keys_staged(spark: SparkSession, root: str) -> DataFrame:
    """Every yellow row with its staged key (hex MD5 of seven printed fields)."""
    df = read_trips(spark, root, YELLOW)
    return df.select("source_file", *KEY_FIELDS, "fare_amount", "trip_distance",
                     staged_key(YELLOW).alias("unique_row_id"))


_DOUBLE_TEXT = "regexp_replace(CAST({c} AS VARCHAR), '\\.0$', '')"
_STAGED_KEY_SQL = ("md5(" + " || ".join(
    [f"coalesce(CAST({c} AS VARCHAR), '')" for c in KEY_FIELDS]
    + [f"coalesce({_DOUBLE_TEXT.format(c=c)}, '')" for c in ("fare_amount", "trip_distance")]) + ")")
TRIP_ROW_KEYS_STAGED_SQL = f"""
SELECT source_file, {", ".join(KEY_FIELDS)}, fare_amount, trip_distance, {_STAGED_KEY_SQL} AS unique_row_id
FROM yellow_trips
"""


def trip_row_keys_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Every yellow row with its warehouse key (16-byte MD5 of five printed fields)."""
    df = read_trips(spark, root, YELLOW)
    return df.select("source_file", *KEY_FIELDS, warehouse_key(YELLOW).alias("unique_row_id"))


TRIP_ROW_KEYS_WAREHOUSE_SQL = f"""
SELECT source_file, {", ".join(KEY_FIELDS)},
  unhex(md5(coalesce(CAST(VendorID AS VARCHAR), '')
    || coalesce(CAST(tpep_pickup_datetime AS VARCHAR) || '+00', '')
    || coalesce(CAST(tpep_dropoff_datetime AS VARCHAR) || '+00', '')
    || coalesce(CAST(PULocationID AS VARCHAR), '') || coalesce(CAST(DOLocationID AS VARCHAR), ''))) AS unique_row_id
FROM yellow_trips
"""


def _file_month_order(col: str = "source_file"):
    return F.regexp_extract(F.col(col), r"_tripdata_([0-9]{4}-[0-9]{2})", 1)


def merge_new_trips(spark: SparkSession, root: str, source_file: str = "yellow_tripdata_2024-02.parquet",
                    target_path: str | None = None) -> DataFrame:
    """Rows of one monthly file whose staged key no row of earlier months has.

    The target (all yellow files of earlier months, keyed) is stored first when
    ``target_path`` does not hold it yet; the returned rows are then appended to
    it, so merging the same file again returns nothing."""
    trips = read_trips(spark, root, YELLOW)
    keyed = trips.select(staged_key(YELLOW).alias("unique_row_id"), *trips.columns)
    month = F.regexp_extract(F.lit(source_file), r"_tripdata_([0-9]{4}-[0-9]{2})", 1)
    base = work_dir(spark, "merge")
    schema = _with_day(keyed.schema)
    if target_path is None or not M.target_exists(spark, target_path):
        earlier = keyed.where(_file_month_order() < month).withColumn(DAY, day_of("tpep_pickup_datetime"))
        target_path = target_path or os.path.join(base, "trips")
        earlier.hint("rebalance", DAY).write.partitionBy(DAY).parquet(target_path)
    staging = W.publish(keyed.where(F.col("source_file") == source_file)
                        .withColumn(DAY, day_of("tpep_pickup_datetime")), os.path.join(base, "staging"))
    batch = spark.read.parquet(staging)
    stored = M.read_day_partitions(spark, target_path, schema, DAY, M.batch_days(batch, DAY))
    fresh = batch if stored is None else M.new_rows(batch, stored.select("unique_row_id"), "unique_row_id")
    added = spark.read.parquet(W.publish(fresh, os.path.join(base, "merged")))
    added.hint("rebalance", DAY).write.mode("append").partitionBy(DAY).parquet(target_path)
    return added.drop(DAY)


MERGE_NEW_TRIPS_SQL = f"""
WITH k AS (SELECT {_STAGED_KEY_SQL} AS unique_row_id, * FROM yellow_trips)
SELECT * FROM k
WHERE source_file = 'yellow_tripdata_2024-02.parquet'
  AND unique_row_id NOT IN (
    SELECT unique_row_id FROM k
    WHERE regexp_extract(source_file, '_tripdata_([0-9]{{4}}-[0-9]{{2}})', 1) < '2024-02')
"""


# ---------------------------------------------------------------- monthly loads

def _month_lines(spark: SparkSession, root: str, svc: Service, months: list[str],
                 files: str | None = None) -> DataFrame:
    if files:
        names = f"{svc.name}_tripdata_{{{','.join(months)}}}*.csv*"
        return C.service_lines(landed_lines(spark, files, names), svc, months)
    lines = C.service_lines(read_table(spark, root, "trip_csv_lines"), svc, months)
    return C.latest_landings(lines)


def _filename():
    return F.regexp_replace(F.col("source_file"), r"\.gz$", "").alias("filename")


def _with_values(lines: DataFrame, svc: Service, by_header: bool) -> DataFrame:
    """Data lines with their values in the service's column order, taken by position
    or by the file's own header; ``_misfit`` marks files whose header lacks a column."""
    if not by_header:
        data = C.with_fields(lines.where(F.col("line_no") > 1))
        return C.with_positional_values(data, svc).withColumn("_misfit", F.lit(False))
    lacking = F.size(F.array_except(F.array(*map(F.lit, svc.columns)), "header")) > 0
    return (C.attach_headers(lines).withColumn("vals", C.values_by_name(svc))
            .withColumn("_misfit", F.col("header").isNull() | lacking))


def staged_rows(lines: DataFrame, svc: Service, by_header: bool = False) -> DataFrame:
    """Keyed staged rows of the data lines, with ``_bad`` set on a line the
    strict bulk load would reject."""
    data = _with_values(lines, svc, by_header)
    typed = data.select(*C.LANDING, "line_no", _filename(), *C.type_profile(svc, "staged"),
                        (C.staged_bad(svc) | F.col("_misfit")).alias("_bad"))
    return typed.select(staged_key(svc, ids_as_text=True).alias("unique_row_id"), "filename",
                        *svc.columns, day_of(svc.pickup).alias(DAY), "_bad")


def warehouse_rows(lines: DataFrame, svc: Service, by_header: bool = False) -> DataFrame:
    """Keyed warehouse rows of the non-blank data lines, with ``_bad`` set on a
    line the tolerant rules reject."""
    data = _with_values(lines.where((F.col("line_no") == 1) | (F.col("line") != "")), svc, by_header)
    pu = C.time_ntz(F.col("vals")[svc.columns.index(svc.pickup)])
    do = C.time_ntz(F.col("vals")[svc.columns.index(svc.dropoff)])
    typed = data.select(*C.LANDING, "line_no", _filename(), *C.type_profile(svc, "warehouse"),
                        pu.alias("_pu"), do.alias("_do"), (C.tolerant_bad(svc) | F.col("_misfit")).alias("_bad"))
    return typed.select(warehouse_key(svc, ids_as_text=True, pickup=F.col("_pu"), dropoff=F.col("_do"))
                        .alias("unique_row_id"), "filename", *svc.columns, F.to_date("_pu").alias(DAY), "_bad")


@dataclass
class Staged:
    folder: str  # the new staging version
    rows: int
    bad: int
    days: list


def stage_batch(spark: SparkSession, keyed: DataFrame, schema: T.StructType, staging_root: str) -> Staged:
    """Load ``keyed`` into a new, empty version of the staging table in one
    pass, observing the number of rows, of rejected lines and the distinct
    pickup days.  Only a batch without rejected lines is merged from it."""
    obs = Observation("staging")
    folder = W.publish(keyed.select(*schema.fieldNames(), "_bad")
                       .observe(obs, F.count(F.lit(1)).alias("rows"), F.count_if("_bad").alias("bad"),
                                F.collect_set(F.coalesce(F.col(DAY).cast("string"), F.lit(""))).alias("days"))
                       .drop("_bad"), staging_root)
    m = obs.get
    days = [None if d == "" else dt.date.fromisoformat(d) for d in m.get("days", [])]
    return Staged(folder, int(m.get("rows", 0)), int(m.get("bad", 0)), days)


def _load_month(spark: SparkSession, root: str, svc: Service, month: str, target_path: str,
                staging_path: str, profile: str, files: str | None, table: str | None = None) -> LoadResult:
    lines = _month_lines(spark, root, svc, [month], files)
    if lines.isEmpty():
        return LoadResult(svc.name, month, "missing", 0)
    keyed = (staged_rows if profile == "staged" else warehouse_rows)(lines, svc, by_header=bool(files))
    schema = _with_day(target_schema(svc, profile))
    # a new, empty staging version is loaded, then merged from
    staged = stage_batch(spark, keyed, schema, staging_path)
    if staged.bad:
        log.warning("%s %s rejected: %d lines break the %s load rules", svc.name, month, staged.bad, profile)
        return LoadResult(svc.name, month, "failed", 0)
    batch = spark.read.schema(schema).parquet(staged.folder)
    if table:
        name_target(spark, table, target_path, svc, profile)
        added = M.merge_into_table(spark, batch, table, "unique_row_id", DAY, staged.days)
    else:
        added = M.merge_insert_only(spark, batch, target_path, schema, "unique_row_id", DAY, staged.days)
    return LoadResult(svc.name, month, "loaded", added)


def name_target(spark: SparkSession, table: str, target_path: str, svc: Service, profile: str = "warehouse") -> DataFrame:
    """The table ``table``, made from the loaded folder ``target_path`` if it doesn't exist, with described columns."""
    return W.create_table_if_absent(spark, table, described(_with_day(target_schema(svc, profile))), target_path, [DAY])


def load_month(spark: SparkSession, root: str, svc: str, month: str, target_path: str,
               profile: str = "warehouse", staging_path: str | None = None, files: str | None = None,
               table: str | None = None) -> LoadResult:
    """Load one service-month into ``target_path`` under ``profile`` rules.

    With ``files`` (a folder, file or glob) the month's CSV files are read from there instead of
    the line table under ``root``, each bound by its own header.  With ``table`` the rows go
    into that catalog table, made from ``target_path`` at first, with a description on every column."""
    s = service(svc)
    staging_path = staging_path or os.path.join(os.path.dirname(target_path),
                                                f"{s.name}_tripdata_{month.replace('-', '_')}")
    return _load_month(spark, root, s, month, target_path, staging_path, profile, files, table)


def read_loaded(spark: SparkSession, target_path: str, svc: str, profile: str) -> DataFrame:
    s = service(svc)
    schema = _with_day(target_schema(s, profile))
    return M.read_target(spark, target_path, schema).drop(DAY)


def load_month_staged(spark: SparkSession, root: str, svc: str = "yellow", month: str = "2024-02",
                      target_path: str | None = None) -> DataFrame:
    """Strict keyed load of one service-month; returns the whole target."""
    base = work_dir(spark, "staged") if target_path is None else os.path.dirname(target_path)
    target_path = target_path or os.path.join(base, f"{svc}_tripdata")
    res = load_month(spark, root, svc, month, target_path, "staged", os.path.join(base, f"{svc}_staging"))
    log.info("staged load %s", res)
    return read_loaded(spark, target_path, svc, "staged")


def load_month_warehouse(spark: SparkSession, root: str, svc: str = "yellow", month: str = "2024-02",
                         target_path: str | None = None) -> DataFrame:
    """Tolerant keyed load of one service-month into a day-partitioned target."""
    base = work_dir(spark, "warehouse") if target_path is None else os.path.dirname(target_path)
    target_path = target_path or os.path.join(base, f"{svc}_tripdata")
    res = load_month(spark, root, svc, month, target_path, "warehouse")
    log.info("warehouse load %s", res)
    return read_loaded(spark, target_path, svc, "warehouse")


# ---------------------------------------------------------------- backfill

def _sound_months(spark: SparkSession, root: str, svc: Service, months: list[str],
                  files: str | None) -> tuple[DataFrame, set[str], list[str]]:
    """Keyed rows (with ``_month``) of the months without a malformed line, the months present, and the sound ones."""
    lines = _month_lines(spark, root, svc, months, files)
    keyed = stored_side(warehouse_rows(lines, svc, by_header=bool(files)).withColumn("_month", C.file_name_parts("filename")["month"]))
    bad = {r["_month"] for r in keyed.where("_bad").select("_month").distinct().collect()}
    present = {r["_month"] for r in lines.select(C.file_name_parts()["month"].alias("_month")).distinct().collect()}
    ok = [m for m in months if m in present and m not in bad]
    return keyed.where(F.col("_month").isin(ok)) if ok else keyed.where(F.lit(False)), present, ok


def _earliest_month(rows: DataFrame) -> DataFrame:
    """The rows of the earliest month holding each key."""
    first = rows.groupBy("unique_row_id").agg(F.min("_month").alias("_first"))
    return rows.join(first, "unique_row_id").where(F.col("_month") == F.col("_first")).drop("_first")


def backfill(spark: SparkSession, root: str, services=("green", "yellow"),
             months: list[str] | None = None, target_root: str | None = None,
             files: str | None = None) -> list[LoadResult]:
    """Load a services x months grid as if month by month, in one pass per service;
    ``files`` as in :func:`load_month`.

    Each service's cells are parsed together.  Months with a bad line fail and
    contribute nothing.  Of the rest, each key keeps the rows of the earliest
    month holding it (found by an aggregate of min(month) per key, joined back;
    partial aggregation and adaptive skew handling keep a hot key from landing
    whole in one task), keys already in the target are dropped, and the
    survivors are appended once.  The result equals loading the months in
    order, and a rerun adds nothing."""
    months = months or month_range("2024-01", "2024-07")
    target_root = target_root or work_dir(spark, "backfill")
    out: list[LoadResult] = []
    for name in services:
        svc = service(name)
        rows, present, ok = _sound_months(spark, root, svc, months, files)
        schema = _with_day(target_schema(svc, "warehouse"))
        target_path = os.path.join(target_root, f"{svc.name}_tripdata")
        staging = os.path.join(target_root, f"{svc.name}_backfill_staging")
        earliest = _earliest_month(rows)
        batch = spark.read.parquet(W.publish(earliest.select(*schema.fieldNames(), "_month"), staging))
        stored = (M.read_day_partitions(spark, target_path, schema, DAY, M.batch_days(batch, DAY))
                  if M.target_exists(spark, target_path) else None)
        fresh = batch if stored is None else M.new_rows(batch, stored.select("unique_row_id"), "unique_row_id")
        added_path = os.path.join(target_root, f"{svc.name}_backfill_added")
        added = spark.read.parquet(W.publish(fresh, added_path))
        counts = {r["_month"]: r["n"] for r in added.groupBy("_month").agg(F.count(F.lit(1)).alias("n")).collect()}
        added.select(*schema.fieldNames()).hint("rebalance", DAY).write.mode("append").partitionBy(DAY).parquet(target_path)
        for m in months:
            if m not in present:
                out.append(LoadResult(svc.name, m, "missing", 0))
            elif m not in ok:
                out.append(LoadResult(svc.name, m, "failed", 0))
            else:
                out.append(LoadResult(svc.name, m, "loaded", int(counts.get(m, 0))))
    return out


def backfill_months(spark: SparkSession, root: str, services=("green", "yellow"),
                    months: list[str] | None = None, target_root: str | None = None) -> DataFrame:
    """Per grid cell: service, month, status (loaded, failed, missing), rows_added."""
    res = backfill(spark, root, services, months, target_root)
    return spark.createDataFrame([(r.service, r.month, r.status, r.rows_added) for r in res],
                                 "service string, month string, status string, rows_added bigint")


# ---------------------------------------------------------------- withdrawal

def withdraw(spark: SparkSession, root: str, table: str, svc: str, month: str, months: list[str],
             files: str | None = None) -> int:
    """Take the rows of one month's files out of a loaded warehouse table; returns how many.

    Rows of later ``months`` that were left out because the withdrawn month held their keys come back,
    each key with the rows of the earliest such month, as if the month had never been loaded.
    Keys contain the pickup time, so only the withdrawn rows' own days change: these are
    written anew and the table's partitions point there. ``files`` as in :func:`load_month`."""
    s = service(svc)
    mine = F.col("filename").startswith(f"{s.name}_tripdata_{month}")  # reaches the scan, where it skips other files' row groups
    taken = stored_side(spark.table(table).where(mine & (C.file_name_parts("filename")["month"] == month)).select("unique_row_id", DAY))
    days = M.batch_days(taken, DAY)
    if not days:
        return 0
    keys = taken.select("unique_row_id").distinct()
    stored = M.day_rows(spark.table(table), DAY, days).join(keys, "unique_row_id", "left_anti")
    later = [m for m in months if m > month]
    if later:
        rows, _, _ = _sound_months(spark, root, s, later, files)
        back = _earliest_month(M.day_rows(rows, DAY, days).join(keys, "unique_row_id", "left_semi"))
        stored = stored.unionByName(back.select(*stored.columns))
    removed = taken.count()
    M.replace_days(spark, stored, table, W.new_version(work_dir(spark, "withdrawn")), DAY, days)
    return removed


def withdraw_month(spark: SparkSession, root: str, svc: str = "yellow", month: str = "2024-02",
                   months: list[str] | None = None, table: str | None = None) -> DataFrame:
    """Rows per file in the warehouse table before and after a month is withdrawn from it.

    Without ``table``, ``months`` are first loaded into a new one."""
    months = months or month_range("2024-01", "2025-12")
    if table is None:
        base = work_dir(spark, "withdraw")
        table = f"{svc}_tripdata_{os.path.basename(base).replace('-', '_')}"
        backfill(spark, root, (svc,), months, base)
        name_target(spark, table, os.path.join(base, f"{svc}_tripdata"), service(svc))

    def counts(name):
        return stored_side(spark.table(table).groupBy("filename").agg(F.count(F.lit(1)).alias(name)))
    before = counts("rows_before")
    withdraw(spark, root, table, svc, month, months)
    return before.join(counts("rows_after"), "filename", "full").select(
        "filename", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_before", "rows_after")))


# ---------------------------------------------------------------- full reload

class LoadFailed(Exception):
    """The file holds a row that cannot be read; nothing was replaced."""


def load_csv_replace(spark: SparkSession, root: str, file: str = "yellow_tripdata_2024-02.csv.gz",
                     table_path: str | None = None, chunk_rows: int = 100_000,
                     table: str = "yellow_taxi_data", files: str | None = None) -> DataFrame:
    """Replace a table with one monthly yellow CSV file's rows plus a 0-based index.

    ``file`` is looked up in the line table under ``root`` or, if given, in the folder ``files``.

    Fields bind by header name; a zero fraction reads as an integer; empty
    fields and N/A are NULL; short rows are padded with NULLs; blank lines are
    skipped.  A surplus field, a fractional or non-numeric number or an
    unreadable time fails the run before anything is replaced.  The table is
    first replaced by an empty one of the frame's schema, then appended in
    chunks of ``chunk_rows`` (one file each at most); rows per chunk are logged."""
    svc = YELLOW
    lines = (landed_lines(spark, files, file) if files else
             C.latest_landings(read_table(spark, root, "trip_csv_lines").where(F.col("source_file") == file)))
    if lines.isEmpty():
        raise LoadFailed(f"{file}: no such file; the table stays as it was")
    data = C.frame_values(lines, svc)
    first_bad = data.where("bad").agg(F.min("line_no")).first()[0]
    if first_bad is not None:
        raise LoadFailed(f"{file}: line {first_bad} cannot be read")
    typed = data.select("line_no", *C.type_frame(svc))
    indexed = M.with_row_index(typed, "line_no").select("index", *svc.columns)
    table_path = table_path or os.path.join(work_dir(spark, "reload"), table)
    folder = W.create_empty_like(indexed, table, table_path)
    chunked = indexed.withColumn("_chunk", (F.col("index") / F.lit(chunk_rows)).cast("bigint"))
    report = sorted((r["_chunk"], r["n"]) for r in chunked.groupBy("_chunk").agg(F.count(F.lit(1)).alias("n"))
                    .collect())
    W.append_rows(chunked.repartitionByRange("_chunk").drop("_chunk"), folder, chunk_rows)
    for chunk, n in report:
        log.info("inserted chunk %d: %d rows", chunk, n)
    log.info("inserted %d rows in total", sum(n for _, n in report))
    spark.catalog.refreshTable(table)
    return spark.table(table)


# ---------------------------------------------------------------- landing and audit

def land_missing_months(spark: SparkSession, root: str, svc: str = "yellow",
                        months: list[str] | None = None, lake_path: str | None = None,
                        already: tuple[str, ...] = (), fail_on_missing: bool = False) -> DataFrame:
    """Copy the lines of requested months' files into the lake, partitioned by
    month, skipping months the lake (or ``already``) holds; one report row per
    month: month, status (present, copied, missing), files, lines.  The report
    is written beside the lake; with ``fail_on_missing`` the run then raises
    :class:`MissingMonths` if a month had no file."""
    s = service(svc)
    months = months or month_range("2024-01", "2025-12")
    lake_path = lake_path or os.path.join(work_dir(spark, "lake"), f"{s.name}_lines")
    held = set(already)
    if M.target_exists(spark, lake_path):
        held |= {r[0] for r in spark.read.parquet(lake_path).select("month").distinct().collect()}
    wanted = [m for m in months if m not in held]
    src = _month_lines(spark, root, s, wanted).withColumn("month", C.file_name_parts()["month"])
    stats = {r["month"]: (r["files"], r["lines"]) for r in
             src.groupBy("month").agg(F.count_distinct("source_file").alias("files"),
                                      F.count(F.lit(1)).alias("lines")).collect()}
    if stats:
        # range-partitioned on (month, file, line): a large file is split over
        # several tasks while each lake file keeps a contiguous run of lines
        (src.repartitionByRange("month", "source_file", "landed_at", "line_no")
         .write.mode("append").partitionBy("month").parquet(lake_path))
    rows = []
    for m in months:
        if m in held:
            rows.append((m, "present", 0, 0))
        elif m in stats:
            rows.append((m, "copied", int(stats[m][0]), int(stats[m][1])))
        else:
            rows.append((m, "missing", 0, 0))
    report = spark.createDataFrame(rows, "month string, status string, files int, lines bigint")
    folder = W.publish(report, lake_path.rstrip("/") + "_report")
    missing = [r[0] for r in rows if r[1] == "missing"]
    if fail_on_missing and missing:
        raise MissingMonths(f"no file for: {missing}")
    return spark.read.parquet(folder)


class MissingMonths(Exception):
    """Some expected months have no file; raised after the report is written."""


def audit_monthly_files(spark: SparkSession, root: str, services=("yellow", "green"),
                        months: list[str] | None = None, report_path: str | None = None,
                        fail_on_missing: bool = False) -> DataFrame:
    """Per expected (service, month): arrived, files, data lines of the latest
    landings (no header, no blank lines) and the last landing time.

    With ``report_path`` the report is also written there; with
    ``fail_on_missing`` the job then raises :class:`MissingMonths` when an
    expected month has not arrived."""
    report = _audit(spark, root, services, months)
    if report_path:
        report = spark.read.parquet(W.publish(report, report_path))
    if fail_on_missing:
        missing = [f"{r.service} {r.month}" for r in report.where(~F.col("arrived")).collect()]
        if missing:
            raise MissingMonths(f"not arrived: {missing}")
    return report


def _audit(spark: SparkSession, root: str, services, months) -> DataFrame:
    months = months or month_range("2024-01", "2025-12")
    lines = read_table(spark, root, "trip_csv_lines")
    parts = C.file_name_parts()
    grid = spark.createDataFrame([(s, m) for s in services for m in months], "service string, month string")
    landed = (lines.groupBy("source_file").agg(F.max("landed_at").alias("last_landed_at"))
              .withColumn("service", parts["service"]).withColumn("month", parts["month"]))
    data = (C.latest_landings(lines).where((F.col("line_no") > 1) & (F.col("line") != ""))
            .groupBy("source_file").agg(F.count(F.lit(1)).alias("data_lines")))
    per_file = landed.join(data, "source_file", "left")
    per_cell = per_file.groupBy("service", "month").agg(
        F.count_distinct("source_file").cast("int").alias("files"),
        F.coalesce(F.sum("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
        F.max("last_landed_at").alias("last_landed_at"))
    return (grid.join(stored_side(per_cell), ["service", "month"], "left")
            .select("service", "month", F.col("files").isNotNull().alias("arrived"),
                    F.coalesce("files", F.lit(0)).cast("int").alias("files"),
                    F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
                    "last_landed_at"))


AUDIT_MONTHLY_FILES_SQL = """
WITH grid AS (
  SELECT s.service, strftime(m.d, '%Y-%m') AS month
  FROM (VALUES ('yellow'), ('green')) s(service),
       (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS d) m),
f AS (
  SELECT source_file, max(landed_at) AS last_landed_at,
         regexp_extract(source_file, '^(yellow|green)_', 1) AS service,
         regexp_extract(source_file, '_tripdata_([0-9]{4}-[0-9]{2})', 1) AS month
  FROM trip_csv_lines GROUP BY source_file),
d AS (
  SELECT l.source_file, count(*) AS data_lines FROM trip_csv_lines l JOIN f
    ON l.source_file = f.source_file AND l.landed_at = f.last_landed_at
  WHERE l.line_no > 1 AND l.line <> '' GROUP BY l.source_file),
c AS (
  SELECT f.service, f.month, count(DISTINCT f.source_file) AS files, sum(coalesce(d.data_lines, 0)) AS data_lines,
         max(f.last_landed_at) AS last_landed_at
  FROM f LEFT JOIN d USING (source_file) GROUP BY 1, 2)
SELECT g.service, g.month, c.files IS NOT NULL AS arrived, CAST(coalesce(c.files, 0) AS INTEGER) AS files,
       CAST(coalesce(c.data_lines, 0) AS BIGINT) AS data_lines, c.last_landed_at
FROM grid g LEFT JOIN c USING (service, month)
"""


# ---------------------------------------------------------------- stored layouts

LAYOUTS = {
    "plain": (None, None, []),
    "pickup_day": ("tpep_pickup_datetime", "pickup_day", []),
    "pickup_day_vendor": ("tpep_pickup_datetime", "pickup_day", ["VendorID"]),
    "dropoff_day_vendor": ("tpep_dropoff_datetime", "dropoff_day", ["VendorID"]),
}


def layout_path(base: str, layout: str) -> str:
    return os.path.join(base, f"yellow_tripdata_{layout}")


def build_layouts(spark: SparkSession, root: str, base: str, namespace: str = "trips_all",
                  row_group_bytes: int | None = None) -> dict[str, tuple[str, int, int]]:
    """Store plain, pickup-day, pickup-day/vendor and drop-off-day/vendor copies
    of the yellow files, each also registered as a table of ``namespace``.

    ``row_group_bytes`` sets the Parquet row-group size; a day file holding
    several row groups is what lets min/max statistics skip the groups of
    other vendors in the clustered layouts.  Returns, per layout, its folder,
    the rows written and the partitions written (distinct days, a NULL day
    counting once), observed while writing."""
    opts = {"parquet.block.size": str(row_group_bytes)} if row_group_bytes else None
    W.create_namespace(spark, namespace, os.path.join(base, f"{namespace}.db"))
    trips = read_trips(spark, root, YELLOW)
    trips.createOrReplaceTempView("yellow_tripdata_external")
    out = {}
    for name, (time_col, day_col, cluster) in LAYOUTS.items():
        table = f"`{namespace}`.`yellow_tripdata_{name}`"
        obs = Observation(f"layout-{name}")
        if time_col is None:
            folder = W.publish(trips.observe(obs, F.count(F.lit(1)).alias("rows")), layout_path(base, name), table,
                               options=opts)
        else:
            arranged = W.layout_partitioned(trips, time_col, day_col, cluster).observe(
                obs, F.count(F.lit(1)).alias("rows"), F.size(F.collect_set(day_col)).alias("days"),
                F.max(F.col(day_col).isNull().cast("int")).alias("null_day"))
            folder = W.publish(arranged, layout_path(base, name), table, [day_col], options=opts)
        m = obs.get
        parts = 1 if time_col is None else int(m.get("days", 0)) + int(m.get("null_day") or 0)
        out[name] = (folder, int(m.get("rows", 0)), parts)
    return out


def build_trip_layouts(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Per layout: rows stored and partitions (distinct days, a NULL day counting once)."""
    base = base or work_dir(spark, "layouts")
    built = build_layouts(spark, root, base)
    return spark.createDataFrame([(name, rows, parts) for name, (_, rows, parts) in built.items()],
                                 "layout string, n_rows bigint, n_partitions bigint")


BUILD_TRIP_LAYOUTS_SQL = """
SELECT 'plain' AS layout, count(*) AS n_rows, CAST(1 AS BIGINT) AS n_partitions FROM yellow_trips
UNION ALL
SELECT 'pickup_day', count(*), count(DISTINCT CAST(tpep_pickup_datetime AS DATE))
  + max(CASE WHEN tpep_pickup_datetime IS NULL THEN 1 ELSE 0 END) FROM yellow_trips
UNION ALL
SELECT 'pickup_day_vendor', count(*), count(DISTINCT CAST(tpep_pickup_datetime AS DATE))
  + max(CASE WHEN tpep_pickup_datetime IS NULL THEN 1 ELSE 0 END) FROM yellow_trips
UNION ALL
SELECT 'dropoff_day_vendor', count(*), count(DISTINCT CAST(tpep_dropoff_datetime AS DATE))
  + max(CASE WHEN tpep_dropoff_datetime IS NULL THEN 1 ELSE 0 END) FROM yellow_trips
"""


#: Questions put to two layouts each: name, layouts, column asked about, first and last day.
LAYOUT_QUESTIONS = [
    ("june_vendors", ("plain", "pickup_day"), "tpep_pickup_datetime", "2024-06-01", "2024-06-30"),
    ("vendor_trips", ("pickup_day", "pickup_day_vendor"), "tpep_pickup_datetime", "2024-06-01", "2025-12-31"),
    ("march_vendors", ("plain", "dropoff_day_vendor"), "tpep_dropoff_datetime", "2024-03-01", "2024-03-15"),
]


def compare_layout_reads(spark: SparkSession, root: str, vendor: int = 1, questions=None,
                         base: str | None = None) -> DataFrame:
    """What each question's layouts answer, and how many days and bytes they read for it.

    ``vendor_trips`` counts the trips of ``vendor``, the others distinct vendors, NULL being
    one. Bytes are the sizes of the files in the days that are read; a plain copy is read whole."""
    built = build_layouts(spark, root, base or work_dir(spark, "layouts"))
    out = []
    for question, layouts, time_col, first, last in questions or LAYOUT_QUESTIONS:
        for layout in layouts:
            day_col = LAYOUTS[layout][1]
            stored = spark.read.parquet(built[layout][0])
            asked = filter_day_between(stored, time_col, first, last, day_col)
            answer = (F.count_if(F.col("VendorID") == vendor) if question == "vendor_trips"
                      else F.count_distinct(F.struct("VendorID")))
            days = F.count_distinct(day_col) if day_col else F.lit(1)
            found = asked.agg(answer.alias("answer"), days.alias("days")).first()
            files = (asked if day_col else stored).select("_metadata.file_path", "_metadata.file_size").distinct()
            out.append((question, layout, found.answer, found.days, files.agg(F.sum("file_size")).first()[0] or 0))
    return spark.createDataFrame(out, "question string, layout string, answer bigint, partitions_read bigint, bytes_read bigint")


def partition_row_counts(spark: SparkSession, root: str, table: str = "yellow_tripdata_partitioned",
                         path: str | None = None) -> DataFrame:
    """Rows per pickup-day partition of the trips, largest first.

    With ``path``, a stored day-partitioned copy is counted, of which only the
    partition column is read; else the trips are counted by their pickup day."""
    df = (spark.read.parquet(path) if path else
          read_trips(spark, root, YELLOW).select(day_of("tpep_pickup_datetime").alias("pickup_day")))
    return (df.groupBy("pickup_day").agg(F.count(F.lit(1)).alias("total_rows"))
            .select(F.lit(table).alias("table_name"),
                    F.coalesce(F.date_format("pickup_day", "yyyyMMdd"), F.lit("__NULL__")).alias("partition_id"),
                    "total_rows")
            .orderBy(F.col("total_rows").desc()))


PARTITION_ROW_COUNTS_SQL = """
SELECT 'yellow_tripdata_partitioned' AS table_name,
       coalesce(strftime(CAST(tpep_pickup_datetime AS DATE), '%Y%m%d'), '__NULL__') AS partition_id,
       count(*) AS total_rows
FROM yellow_trips GROUP BY 2 ORDER BY total_rows DESC
"""


def count_vendor_trips_on_layout(spark: SparkSession, root: str, layout: str = "pickup_day",
                                 vendor: int = 1, first: str = "2024-06-01", last: str = "2025-12-31",
                                 base: str | None = None) -> DataFrame:
    """The vendor count read from a stored layout, filtering on its day column."""
    from cabstack.operators.analytics import count_vendor_trips
    base = base or work_dir(spark, "layouts")
    time_col, day_col, cluster = LAYOUTS[layout]
    trips = read_trips(spark, root, YELLOW)
    if time_col is None:
        path = W.publish(trips, layout_path(base, layout))
    else:
        path = W.write_partitioned(trips, layout_path(base, layout), time_col, day_col, cluster)
    df = spark.read.parquet(path)
    return count_vendor_trips(df, YELLOW, vendor, first, last, day_col if layout.startswith("pickup") else None)


# ---------------------------------------------------------------- zone lookup

def store_zone_lookup(spark: SparkSession, root: str, table_path: str | None = None,
                      table: str = "taxi_zone_lookup", csv: str | None = None) -> DataFrame:
    """Replace the stored zone table with the delivered lookup, or that in the file ``csv``, and read it back."""
    table_path = table_path or os.path.join(work_dir(spark, "zones"), table)
    zones = (scan_csv_inferred(spark, csv) if csv else read_zones(spark, root)).select(F.col("LocationID").cast("bigint"), "Borough", "Zone", "service_zone")
    return W.replace_table(zones.coalesce(1), table, table_path)


STORE_ZONE_LOOKUP_SQL = "SELECT LocationID, Borough, Zone, service_zone FROM taxi_zones"


def export_trips(spark: SparkSession, root: str, url: str, table: str,
                 source_file: str = "yellow_tripdata_2024-01.parquet", mode: str = "replace",
                 batch_rows: int = 100_000, properties: dict | None = None) -> DataFrame:
    """Write one monthly file's yellow trips to a JDBC table (replace or append)
    in batches and read the table back."""
    rows = read_trips(spark, root, YELLOW).where(F.col("source_file") == source_file) \
        .select(*YELLOW_COLUMNS)
    W.write_jdbc(rows, url, table, "overwrite" if mode == "replace" else "append", batch_rows, properties)
    return spark.read.jdbc(url, table, properties=properties or {})



# --- SQL statements of the same results --------------------------------------

LAND_MISSING_MONTHS_SQL = """
WITH months AS (SELECT strftime(d, '%Y-%m') AS month
                FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS d)),
latest AS (SELECT source_file, max(landed_at) AS landed_at FROM trip_csv_lines
           WHERE starts_with(source_file, 'yellow_tripdata_') GROUP BY 1),
f AS (SELECT l.source_file, regexp_extract(l.source_file, '_tripdata_([0-9]{4}-[0-9]{2})', 1) AS month,
             count(*) AS lines
      FROM trip_csv_lines l JOIN latest USING (source_file, landed_at) GROUP BY 1, 2)
SELECT m.month, CASE WHEN count(f.source_file) > 0 THEN 'copied' ELSE 'missing' END AS status,
       CAST(count(DISTINCT f.source_file) AS INTEGER) AS files, CAST(coalesce(sum(f.lines), 0) AS BIGINT) AS lines
FROM months m LEFT JOIN f USING (month) GROUP BY m.month
"""

LOAD_CSV_REPLACE_SQL = """
WITH latest AS (SELECT source_file, max(landed_at) AS landed_at FROM trip_csv_lines
                WHERE source_file = 'yellow_tripdata_2024-02.csv.gz' GROUP BY 1),
l AS (SELECT t.*, list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
        lambda x: nullif(nullif(CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                     THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END, ''), 'N/A')) AS f
      FROM trip_csv_lines t JOIN latest USING (source_file, landed_at)),
h AS (SELECT f AS h FROM l WHERE line_no = 1),
d AS (SELECT l.*, h.h FROM l, h WHERE l.line_no > 1 AND l.line <> '')
SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS BIGINT) AS "index",
""" + ",\n".join(
    f"  CAST(regexp_replace(f[list_position(h, '{c}')], '\\.0+$', '') AS BIGINT) AS {c}"
    if YELLOW.kind(c) == "integer" else
    f"  strptime(f[list_position(h, '{c}')], '%Y-%m-%d %H:%M:%S') AS {c}" if YELLOW.kind(c) == "time" else
    f"  CAST(f[list_position(h, '{c}')] AS DOUBLE) AS {c}" if YELLOW.kind(c) == "decimal" else
    f"  f[list_position(h, '{c}')] AS {c}"
    for c in YELLOW.columns) + "\nFROM d"


def _staged_month_sql(service_name: str, month: str) -> str:
    """Keyed rows a first staged load of one yellow month appends (none when a
    line of the month breaks the strict rules)."""
    cols = list(YELLOW.columns)

    def f(c):
        return f"nullif(f[{cols.index(c) + 1}], '')"

    typed = []
    for c in cols:
        k, t = YELLOW.kind(c), YELLOW.spark_type(c, "staged")
        if k == "time":
            typed.append(f"strptime({f(c)}, '%Y-%m-%d %H:%M:%S') AS {c}")
        elif k == "decimal":
            typed.append(f"CAST({f(c)} AS DOUBLE) AS {c}")
        elif isinstance(t, T.IntegerType):
            typed.append(f"CAST({f(c)} AS INTEGER) AS {c}")
        else:
            typed.append(f"{f(c)} AS {c}")
    bad = " OR ".join(
        [f"({f(c)} IS NOT NULL AND NOT regexp_full_match({f(c)}, '-?[0-9]+'))"
         for c in cols if isinstance(YELLOW.spark_type(c, "staged"), T.IntegerType)]
        + [f"({f(c)} IS NOT NULL AND NOT regexp_full_match({f(c)}, '-?[0-9]+(\\.[0-9]+)?'))"
           for c in cols if YELLOW.kind(c) == "decimal"]
        + [f"({f(c)} IS NOT NULL AND try_strptime({f(c)}, '%Y-%m-%d %H:%M:%S') IS NULL)"
           for c in cols if YELLOW.kind(c) == "time"])
    num = "coalesce(regexp_replace(CAST({c} AS VARCHAR), '\\.0$', ''), '')"
    key = " || ".join([f"coalesce(VendorID, '')",
                       "coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), '')",
                       "coalesce(strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '')",
                       "coalesce(PULocationID, '')", "coalesce(DOLocationID, '')",
                       num.format(c="fare_amount"), num.format(c="trip_distance")])
    return f"""
WITH latest AS (SELECT source_file, max(landed_at) AS landed_at FROM trip_csv_lines
                WHERE regexp_matches(source_file, '^{service_name}_tripdata_{month}(-[0-9]+)?[.]') GROUP BY 1),
l AS (SELECT t.*, list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
        lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                       THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS f
      FROM trip_csv_lines t JOIN latest USING (source_file, landed_at) WHERE t.line_no > 1),
v AS (SELECT *, line = '' OR len(f) <> {len(cols)} OR {bad} AS bad FROM l),
typed AS (SELECT regexp_replace(source_file, '\\.gz$', '') AS filename, {", ".join(typed)}
          FROM v WHERE NOT (SELECT bool_or(bad) FROM v))
SELECT md5({key}) AS unique_row_id, * FROM typed
"""


LOAD_MONTH_STAGED_SQL = _staged_month_sql("yellow", "2024-02")


def _warehouse_parts(svc: Service) -> tuple[list[str], str, str]:
    """(typed column expressions, bad-line test, key expression) of the tolerant
    warehouse rules over the token list ``f`` of one line, in SQL."""
    cols = list(svc.columns)

    def f(c):
        return f"nullif(f[{cols.index(c) + 1}], '')"

    typed = []
    for c in cols:
        k, t = svc.kind(c), svc.spark_type(c, "warehouse")
        if k == "time":
            typed.append(f"strptime({f(c)}, '%Y-%m-%d %H:%M:%S') AS {c}")
        elif k == "decimal":
            typed.append(f"CAST({f(c)} AS DECIMAL(38, 9)) AS {c}")
        elif isinstance(t, T.LongType):
            typed.append(f"CAST(regexp_replace({f(c)}, '\\.0+$', '') AS BIGINT) AS {c}")
        else:
            typed.append(f"{f(c)} AS {c}")
    bad = " OR ".join(
        [f"len(f) < {len(cols)}"]
        + [f"({f(c)} IS NOT NULL AND NOT regexp_full_match({f(c)}, '-?[0-9]+(\\.0+)?'))"
           for c in cols if isinstance(svc.spark_type(c, "warehouse"), T.LongType)]
        + [f"({f(c)} IS NOT NULL AND NOT regexp_full_match({f(c)}, '-?[0-9]+(\\.[0-9]+)?'))"
           for c in cols if svc.kind(c) == "decimal"]
        + [f"({f(c)} IS NOT NULL AND try_strptime({f(c)}, '%Y-%m-%d %H:%M:%S') IS NULL)"
           for c in cols if svc.kind(c) == "time"])
    key = " || ".join(["coalesce(VendorID, '')",
                       f"coalesce(strftime({svc.pickup}, '%Y-%m-%d %H:%M:%S') || '+00', '')",
                       f"coalesce(strftime({svc.dropoff}, '%Y-%m-%d %H:%M:%S') || '+00', '')",
                       "coalesce(PULocationID, '')", "coalesce(DOLocationID, '')"])
    return typed, bad, key


_TOKENISED = """list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
        lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                       THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END)"""


def _warehouse_month_sql(service_name: str, month: str) -> str:
    """Keyed rows a first warehouse load of one month appends (none when a
    line of the month breaks the tolerant rules)."""
    typed, bad, key = _warehouse_parts(service(service_name))
    return f"""
WITH latest AS (SELECT source_file, max(landed_at) AS landed_at FROM trip_csv_lines
                WHERE regexp_matches(source_file, '^{service_name}_tripdata_{month}(-[0-9]+)?[.]') GROUP BY 1),
l AS (SELECT t.*, {_TOKENISED} AS f
      FROM trip_csv_lines t JOIN latest USING (source_file, landed_at) WHERE t.line_no > 1 AND t.line <> ''),
v AS (SELECT *, {bad} AS bad FROM l),
typed AS (SELECT regexp_replace(source_file, '\\.gz$', '') AS filename, {", ".join(typed)}
          FROM v WHERE NOT (SELECT bool_or(bad) FROM v))
SELECT unhex(md5({key})) AS unique_row_id, * FROM typed
"""


def tolerant_parse_sql(service_name: str) -> str:
    """SQL statement of the tolerant positional parse of one service's landings."""
    typed, bad, _ = _warehouse_parts(service(service_name))
    return f"""
WITH l AS (SELECT *, {_TOKENISED} AS f FROM trip_csv_lines
           WHERE starts_with(source_file, '{service_name}_tripdata_') AND line_no > 1 AND line <> ''),
v AS (SELECT *, {bad} AS bad FROM l),
ok AS (SELECT source_file, landed_at FROM v GROUP BY 1, 2 HAVING NOT bool_or(bad))
SELECT source_file, landed_at, line_no, {", ".join(typed)} FROM v JOIN ok USING (source_file, landed_at)
"""



LOAD_MONTH_WAREHOUSE_SQL = _warehouse_month_sql("yellow", "2024-02")


def _backfill_sql(services=("green", "yellow"), first: str = "2024-01", last: str = "2024-07") -> str:
    months = ", ".join(f"('{m}')" for m in month_range(first, last))
    parts = []
    for name in services:
        typed, bad, key = _warehouse_parts(service(name))
        parts.append(f"""SELECT '{name}' AS service, month, bad, unhex(md5({key})) AS k FROM (
    SELECT regexp_extract(source_file, '_tripdata_([0-9]{{4}}-[0-9]{{2}})', 1) AS month, {bad} AS bad,
           {", ".join(typed)}
    FROM (SELECT t.*, {_TOKENISED} AS f FROM trip_csv_lines t JOIN latest USING (source_file, landed_at)
          WHERE starts_with(t.source_file, '{name}_tripdata_') AND t.line_no > 1 AND t.line <> ''))""")
    svcs = ", ".join(f"('{s}')" for s in services)
    return f"""
WITH grid AS (SELECT s.service, m.month FROM (VALUES {svcs}) s(service), (VALUES {months}) m(month)),
latest AS (SELECT source_file, max(landed_at) AS landed_at FROM trip_csv_lines GROUP BY 1),
files AS (SELECT DISTINCT regexp_extract(source_file, '^(yellow|green)_', 1) AS service,
                 regexp_extract(source_file, '_tripdata_([0-9]{{4}}-[0-9]{{2}})', 1) AS month FROM latest),
rows AS (SELECT r.* FROM ({' UNION ALL '.join(parts)}) r JOIN grid USING (service, month)),
cell AS (SELECT service, month, bool_or(bad) AS failed FROM rows GROUP BY 1, 2),
loaded AS (SELECT r.* FROM rows r JOIN cell c USING (service, month) WHERE NOT c.failed),
firsts AS (SELECT service, k, min(month) AS first FROM loaded GROUP BY 1, 2),
added AS (SELECT l.service, l.month, count(*) AS n FROM loaded l JOIN firsts f USING (service, k)
          WHERE l.month = f.first GROUP BY 1, 2),
st AS (SELECT g.service, g.month,
              CASE WHEN f.month IS NULL THEN 'missing' WHEN coalesce(c.failed, false) THEN 'failed'
                   ELSE 'loaded' END AS status, a.n
       FROM grid g LEFT JOIN files f USING (service, month) LEFT JOIN cell c USING (service, month)
       LEFT JOIN added a USING (service, month))
SELECT service, month, status, CAST(CASE WHEN status = 'loaded' THEN coalesce(n, 0) ELSE 0 END AS BIGINT) AS rows_added
FROM st
"""


BACKFILL_MONTHS_SQL = _backfill_sql()


def _withdrawn_sql(name: str = "yellow", month: str = "2024-02", first: str = "2024-01", last: str = "2025-12") -> str:
    """Rows per file of a backfilled target with and without one month, both counted from the lines."""
    typed, bad, key = _warehouse_parts(service(name))
    kept = "\n  ".join(f"""{step} AS (SELECT filename, count(*) AS n FROM loaded JOIN
    (SELECT k, min(month) AS month FROM loaded WHERE month <> '{without}' GROUP BY 1) USING (k, month) GROUP BY 1),"""
                       for step, without in (("b", ""), ("a", month)))
    return f"""
WITH latest AS (SELECT source_file, max(landed_at) AS landed_at FROM trip_csv_lines GROUP BY 1),
rows AS (SELECT filename, month, bad, unhex(md5({key})) AS k FROM (
    SELECT regexp_replace(source_file, '\\.gz$', '') AS filename,
           regexp_extract(source_file, '_tripdata_([0-9]{{4}}-[0-9]{{2}})', 1) AS month, {bad} AS bad, {", ".join(typed)}
    FROM (SELECT t.*, {_TOKENISED} AS f FROM trip_csv_lines t JOIN latest USING (source_file, landed_at)
          WHERE starts_with(t.source_file, '{name}_tripdata_') AND t.line_no > 1 AND t.line <> ''))
  WHERE month BETWEEN '{first}' AND '{last}'),
loaded AS (SELECT * FROM rows WHERE month NOT IN (SELECT month FROM rows WHERE bad)),
  {kept}
r AS (SELECT filename, coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after FROM b FULL JOIN a USING (filename))
SELECT filename, CAST(rows_before AS BIGINT) AS rows_before, CAST(rows_after AS BIGINT) AS rows_after FROM r
"""


WITHDRAW_MONTH_SQL = _withdrawn_sql()

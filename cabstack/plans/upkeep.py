"""Jobs that keep stored copies right: the lake's monthly files, and summaries beside a growing table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstack.functions.expressions import day_of
from cabstack.functions.keys import staged_key
from cabstack.operators import merge as M
from cabstack.operators import sinks as W
from cabstack.plans.loads import DAY, MissingMonths, month_range
from cabstack.schemas import YELLOW, service
from cabstack.session import stored_side, work_dir
from cabstack.sources import csv_lines as C
from cabstack.sources.tables import read_table, read_trips

# ---------------------------------------------------------------- verified landing


def month_prints(lines: DataFrame) -> dict[str, tuple]:
    """Per month: the number of lines, and two sums of 64-bit hashes of file name, line number and line.

    Sums don't depend on the order in which lines are stored, but do on lines that are missing, changed or repeated."""
    def total(seed: int):
        return F.sum(F.xxhash64(F.lit(seed), "source_file", F.col("line_no").cast("bigint"), "line").cast("decimal(20,0)"))
    found = lines.groupBy("month").agg(F.count(F.lit(1)), total(1), total(2)).collect()
    return {r[0]: tuple(r[1:]) for r in found}


class UnsoundCopy(Exception):
    """A month that was just written differs from its source."""


def land_verified_months(spark: SparkSession, root: str, svc: str = "yellow", months: list[str] | None = None,
                         lake: str | None = None, lake_path: str | None = None, fail_on_missing: bool = False) -> DataFrame:
    """Compare the months of the table ``lake`` with their source; land those that are absent or differ.

    The table is made from the folder ``lake_path`` (partitioned by month) if it doesn't exist. A month is
    ``verified``, ``repaired``, ``copied`` or, if the source has no file for it, ``missing``. Repaired months
    are written to a new folder where the table's partition then points; earlier files stay. Every month written
    is compared once more. With ``fail_on_missing``, :class:`MissingMonths` follows the report."""
    s = service(svc)
    months = months or month_range("2024-01", "2025-12")
    base = work_dir(spark, "verified")
    lake = lake or f"{s.name}_lines_{os.path.basename(base).replace('-', '_')}"
    source = C.latest_landings(C.service_lines(read_table(spark, root, "trip_csv_lines"), s, months))
    source = source.withColumn("month", C.file_name_parts()["month"])
    W.create_table_if_absent(spark, lake, source.schema, lake_path or os.path.join(base, "lines"), ["month"])

    def held() -> dict[str, tuple]:
        return month_prints(spark.table(lake).where(F.col("month").isin(months)))
    wanted, before = month_prints(source), held()
    stale = [m for m in months if m in wanted and before.get(m) != wanted[m]]
    if stale:
        fresh = source.where(F.col("month").isin(stale)).select(*spark.table(lake).columns)
        M.replace_days(spark, fresh, lake, W.new_version(base), "month", stale)
    after = held() if stale else before
    unsound = [m for m in stale if after.get(m) != wanted[m]]
    if unsound:
        raise UnsoundCopy(f"differ from their source after landing: {unsound}")

    def status(m: str) -> str:
        return "missing" if m not in wanted else "verified" if m not in stale else "repaired" if m in before else "copied"
    rows = [(m, status(m), before.get(m, (0,))[0], after.get(m, (0,))[0]) for m in months]
    report = spark.createDataFrame(rows, "month string, status string, lines_before bigint, lines_after bigint")
    folder = W.publish(report, os.path.join(base, "report"))
    missing = [m for m in months if m not in wanted]
    if fail_on_missing and missing:
        raise MissingMonths(f"no file for: {missing}")
    return spark.read.parquet(folder)


# ---------------------------------------------------------------- daily summaries

SUMMARY = "DOLocationID bigint, trips bigint, largest_total double, largest_passenger_count bigint, last_month string, day date"
#: Months load in order, save one that comes late.
LOAD_ORDER = [m for m in month_range("2024-01", "2025-12") if m != "2024-05"] + ["2024-05"]


def refresh_summary(spark: SparkSession, added: DataFrame, month: str, summary: str) -> None:
    """Bring the table ``summary`` up to date with the rows a load has ``added``.

    Counts and maxima of new rows are combined with the stored ones of the same days; earlier trips aren't
    read. Days without new rows keep their files."""
    new = stored_side(added.groupBy(day_of(YELLOW.dropoff).alias("day"), "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.max("total_amount").alias("largest_total"),
        F.max("passenger_count").alias("largest_passenger_count")).withColumn("last_month", F.lit(month)))
    days = M.batch_days(new, "day")
    if not days:
        return
    both = (M.day_rows(spark.table(summary), "day", days).withColumn("fresh", F.lit(False))
            .unionByName(new.withColumn("fresh", F.lit(True))))
    merged = both.groupBy("day", "DOLocationID").agg(
        F.sum("trips").alias("trips"), F.max("largest_total").alias("largest_total"),
        F.max("largest_passenger_count").alias("largest_passenger_count"), F.max_by("last_month", "fresh").alias("last_month"))
    M.replace_days(spark, merged.select(*spark.table(summary).columns), summary, W.new_version(work_dir(spark, "summary")), "day", days)


def load_and_summarise(spark: SparkSession, rows: DataFrame, month: str, target_path: str, summary: str) -> None:
    """Add the yellow trips ``rows`` of one month whose key the folder ``target_path`` lacks, and refresh ``summary``."""
    keyed = stored_side(rows.select(staged_key(YELLOW).alias("unique_row_id"), "*", day_of(YELLOW.pickup).alias(DAY)))
    stored = M.read_day_partitions(spark, target_path, keyed.schema, DAY, M.batch_days(keyed, DAY))
    added = keyed if stored is None else stored_side(M.new_rows(keyed, stored.select("unique_row_id"), "unique_row_id"))
    added.hint("rebalance", DAY).write.mode("append").partitionBy(DAY).parquet(target_path)
    refresh_summary(spark, added, month, summary)


def refresh_daily_summaries(spark: SparkSession, root: str, months: list[str] | None = None,
                            name: str | None = None, base: str | None = None) -> DataFrame:
    """Trips, largest total and largest passenger count per drop-off day and zone, kept while ``months`` load in turn.

    The trips are stored in the folder ``base`` and shown as the table ``name``, the summary as ``name``_summary; both go
    on from what earlier runs stored. ``last_month`` is the month whose load was the last to add trips to the group."""
    base = base or work_dir(spark, "daily")
    name = name or "trips_" + os.path.basename(base).replace("-", "_")
    trips, target, summary = read_trips(spark, root, YELLOW), os.path.join(base, "trips"), f"{name}_summary"
    W.create_table_if_absent(spark, summary, spark.createDataFrame([], SUMMARY).schema, os.path.join(base, "summary"), ["day"])
    for month in months or LOAD_ORDER:
        of_month = F.regexp_extract("source_file", r"_tripdata_([0-9]{4}-[0-9]{2})", 1) == month
        # the plain prefix reaches the scan, where it skips other files' row groups
        load_and_summarise(spark, trips.where(F.col("source_file").startswith(f"yellow_tripdata_{month}") & of_month),
                           month, target, summary)
    schema = trips.select(staged_key(YELLOW).alias("unique_row_id"), "*", day_of(YELLOW.pickup).alias(DAY)).schema
    W.point_table(spark, name, target, schema=schema, partition_by=[DAY])
    return spark.table(summary).select("day", "DOLocationID", "trips", "largest_total", "largest_passenger_count", "last_month")


REFRESH_DAILY_SUMMARIES_SQL = """
WITH k AS (
  SELECT md5(coalesce(CAST(VendorID AS VARCHAR), '') || CAST(tpep_pickup_datetime AS VARCHAR) || CAST(tpep_dropoff_datetime AS VARCHAR)
             || coalesce(CAST(PULocationID AS VARCHAR), '') || coalesce(CAST(DOLocationID AS VARCHAR), '')
             || coalesce(regexp_replace(CAST(fare_amount AS VARCHAR), '\\.0$', ''), '')
             || coalesce(regexp_replace(CAST(trip_distance AS VARCHAR), '\\.0$', ''), '')) AS unique_row_id, *,
         regexp_extract(source_file, '_tripdata_([0-9]{4}-[0-9]{2})', 1) AS month FROM yellow_trips),
o AS (SELECT *, CASE month WHEN '2024-05' THEN 'last' ELSE month END AS turn FROM k WHERE month BETWEEN '2024-01' AND '2025-12'),
a AS (SELECT * FROM o JOIN (SELECT unique_row_id, min(turn) AS turn FROM o GROUP BY 1) USING (unique_row_id, turn))
SELECT CAST(tpep_dropoff_datetime AS DATE) AS day, DOLocationID, count(*) AS trips, max(total_amount) AS largest_total,
       max(passenger_count) AS largest_passenger_count, arg_max(month, turn) AS last_month
FROM a GROUP BY 1, 2
"""

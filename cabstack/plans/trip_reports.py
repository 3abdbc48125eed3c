"""Trip reports over the delivered trip tables.

Each job takes the session, the folder holding the tables and its own
parameters (defaults are the ones the reports are usually run with), and
returns a lazy DataFrame.  Next to several jobs is an SQL text stating the
same result over tables registered under their names; the tests run both and
compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstack.functions.expressions import zone_label
from cabstack.operators import analytics as A
from cabstack.operators import joins as J
from cabstack.schemas import GREEN, YELLOW, service
from cabstack.sources.tables import read_trips, read_zones

PERIOD_START = "2025-11-01 00:00:00"
PERIOD_END = "2025-12-01 00:00:00"


def _trips(spark, root, svc):
    s = service(svc)
    return read_trips(spark, root, s), s


# ---------------------------------------------------------------- counts

def count_short_trips(spark: SparkSession, root: str, svc: str = "green", start: str = PERIOD_START,
                      end: str = PERIOD_END, max_miles: float = 1.0) -> DataFrame:
    """Trips picked up in [start, end) with a distance of at most ``max_miles``."""
    df, s = _trips(spark, root, svc)
    return A.count_short_trips(df, s, start, end, max_miles)


COUNT_SHORT_TRIPS_SQL = """
SELECT count(*) AS short_trips FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2025-11-01 00:00:00'
  AND lpep_pickup_datetime < TIMESTAMP '2025-12-01 00:00:00'
  AND trip_distance <= 1
"""


def profile_trips(spark: SparkSession, root: str, svc: str = "green") -> DataFrame:
    """First and last pickup, rows, NULL distances and short trips, in one pass."""
    df, s = _trips(spark, root, svc)
    return A.profile_trips(df, s)


PROFILE_TRIPS_SQL = """
SELECT min(lpep_pickup_datetime) AS min_pickup, max(lpep_pickup_datetime) AS max_pickup,
       count(*) AS total_rows,
       count(*) FILTER (WHERE trip_distance IS NULL) AS null_trip_distance,
       count(*) FILTER (WHERE trip_distance <= 1) AS short_trips_raw
FROM green_trips
"""


def count_zero_fare_trips(spark: SparkSession, root: str, svc: str = "yellow") -> DataFrame:
    df, _ = _trips(spark, root, svc)
    return A.count_zero_fare(df)


COUNT_ZERO_FARE_TRIPS_SQL = "SELECT count(*) AS trips FROM yellow_trips WHERE fare_amount = 0"


def count_vendor_trips(spark: SparkSession, root: str, vendor: int = 1, first: str = "2024-06-01",
                       last: str = "2025-12-31", table: DataFrame | None = None,
                       day_col: str | None = None) -> DataFrame:
    """One vendor's trips with a pickup day in [first, last].  Pass a stored
    layout as ``table`` (with its ``day_col``) to read only those days."""
    df = table if table is not None else read_trips(spark, root, YELLOW)
    return A.count_vendor_trips(df, YELLOW, vendor, first, last, day_col)


COUNT_VENDOR_TRIPS_SQL = """
SELECT count(*) AS trips FROM yellow_trips
WHERE VendorID = 1 AND CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2025-12-31'
"""


def count_distinct_pickup_zones(spark: SparkSession, root: str, svc: str = "yellow") -> DataFrame:
    df, _ = _trips(spark, root, svc)
    return A.count_distinct_pickup_zones(df)


COUNT_DISTINCT_PICKUP_ZONES_SQL = "SELECT count(DISTINCT PULocationID) AS distinct_zones FROM yellow_trips"


def distinct_vendors_in_days(spark: SparkSession, root: str, time_col: str = "pickup",
                             first: str = "2024-06-01", last: str = "2024-06-30", sort: bool = True,
                             table: DataFrame | None = None, day_col: str | None = None) -> DataFrame:
    """Vendors with a trip in [first, last] by pickup or drop-off day.  Pass a stored
    layout as ``table`` (with its ``day_col``) to read only those days."""
    df = table if table is not None else read_trips(spark, root, YELLOW)
    return A.distinct_vendors(df, YELLOW, time_col, first, last, sort, day_col)


DISTINCT_VENDORS_IN_DAYS_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
ORDER BY VendorID NULLS LAST
"""


# ---------------------------------------------------------------- daily reports

def daily_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_trip_counts(read_trips(spark, root, YELLOW), YELLOW)


DAILY_TRIP_COUNTS_SQL = """
SELECT CAST(tpep_dropoff_datetime AS DATE) AS day, count(*) AS trip_count
FROM yellow_trips GROUP BY 1
"""


def busiest_days(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return A.busiest_days(read_trips(spark, root, YELLOW), YELLOW, k)


BUSIEST_DAYS_SQL = """
SELECT CAST(tpep_dropoff_datetime AS DATE) AS day, count(*) AS count,
       max(total_amount) AS total_amount, max(passenger_count) AS passenger_count
FROM yellow_trips GROUP BY 1 ORDER BY count DESC, day ASC LIMIT 100
"""


def daily_zone_stats(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return A.daily_zone_stats(read_trips(spark, root, YELLOW), YELLOW, k)


DAILY_ZONE_STATS_SQL = """
SELECT CAST(tpep_dropoff_datetime AS DATE) AS day, DOLocationID, count(*) AS count,
       max(total_amount) AS total_amount, max(passenger_count) AS passenger_count
FROM yellow_trips GROUP BY 1, 2 ORDER BY day ASC, DOLocationID ASC NULLS LAST LIMIT 100
"""


def daily_max_distance(spark: SparkSession, root: str, svc: str = "green", start: str = PERIOD_START,
                       end: str = PERIOD_END, cap: float = 100.0, k: int = 10) -> DataFrame:
    df, s = _trips(spark, root, svc)
    return A.daily_max_distance(df, s, start, end, cap, k)


DAILY_MAX_DISTANCE_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_day, max(trip_distance) AS max_trip_distance
FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2025-11-01 00:00:00'
  AND lpep_pickup_datetime < TIMESTAMP '2025-12-01 00:00:00' AND trip_distance < 100
GROUP BY 1 ORDER BY max_trip_distance DESC, pickup_day ASC LIMIT 10
"""


def longest_trips(spark: SparkSession, root: str, svc: str = "green", start: str = PERIOD_START,
                  end: str = PERIOD_END, cap: float = 100.0, k: int = 10) -> DataFrame:
    df, s = _trips(spark, root, svc)
    return A.longest_trips(df, s, start, end, cap, k)


LONGEST_TRIPS_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_day, trip_distance FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2025-11-01 00:00:00'
  AND lpep_pickup_datetime < TIMESTAMP '2025-12-01 00:00:00' AND trip_distance < 100
ORDER BY trip_distance DESC, lpep_pickup_datetime ASC LIMIT 10
"""


def preview_trips(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Any n rows, for a quick look; which rows is not fixed."""
    return read_trips(spark, root, YELLOW).limit(n)


def approx_distinct_pickup_zones(spark: SparkSession, root: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct pickup zones per pickup day (mergeable HLL sketches)."""
    return A.approx_distinct_pickup_zones(read_trips(spark, root, YELLOW), YELLOW, lg_config_k)


# ---------------------------------------------------------------- row selections

def trips_in_period(spark: SparkSession, root: str, svc: str = "yellow", start: str = PERIOD_START,
                    end: str = PERIOD_END) -> DataFrame:
    df, s = _trips(spark, root, svc)
    return A.filter_time_range(df, s.pickup, start, end)


TRIPS_IN_PERIOD_SQL = """
SELECT * FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2025-11-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2025-12-01 00:00:00'
"""


def trips_in_day_range(spark: SparkSession, root: str, svc: str = "yellow", time_col: str = "pickup",
                       first: str = "2024-06-01", last: str = "2024-06-30") -> DataFrame:
    df, s = _trips(spark, root, svc)
    return A.filter_day_between(df, s.pickup if time_col == "pickup" else s.dropoff, first, last)


TRIPS_IN_DAY_RANGE_SQL = """
SELECT * FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
"""


def null_location_trips(spark: SparkSession, root: str) -> DataFrame:
    df = read_trips(spark, root, YELLOW)
    return A.null_key_rows(df).select("tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount",
                                      "PULocationID", "DOLocationID")


NULL_LOCATION_TRIPS_SQL = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, total_amount, PULocationID, DOLocationID
FROM yellow_trips WHERE PULocationID IS NULL OR DOLocationID IS NULL
"""


def orphan_location_trips(spark: SparkSession, root: str) -> DataFrame:
    df = read_trips(spark, root, YELLOW).select("tpep_pickup_datetime", "tpep_dropoff_datetime",
                                                "total_amount", "PULocationID", "DOLocationID")
    return J.not_in_zones(df, read_zones(spark, root))


ORPHAN_LOCATION_TRIPS_SQL = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, total_amount, PULocationID, DOLocationID
FROM yellow_trips
WHERE PULocationID NOT IN (SELECT LocationID FROM taxi_zones)
   OR DOLocationID NOT IN (SELECT LocationID FROM taxi_zones)
"""


def read_service_month(spark: SparkSession, root: str, svc: str = "yellow", month: str | None = "2024-03",
                       run_date: str | None = None) -> DataFrame:
    """Rows of one service-month's files (chunks included), chosen by file name.

    ``run_date`` (yyyy-MM-dd) picks its calendar month instead of ``month``.
    The name prefix is pushed to the Parquet scan as a string filter."""
    s = service(svc)
    if run_date is not None:
        month = str(run_date)[:7]
    prefix = f"{s.name}_tripdata_{month}"
    pattern = rf"^{s.name}_tripdata_{month}(-[0-9]+)?\.[a-z.]+$"
    df = read_trips(spark, root, s)
    return df.where(F.col("source_file").startswith(prefix) & F.col("source_file").rlike(pattern))


READ_SERVICE_MONTH_SQL = """
SELECT * FROM yellow_trips WHERE regexp_matches(source_file, '^yellow_tripdata_2024-03(-[0-9]+)?\\.[a-z.]+$')
"""


# ---------------------------------------------------------------- zone joins

def zone_labels(spark: SparkSession, root: str) -> DataFrame:
    z = read_zones(spark, root)
    return z.select("LocationID", zone_label("Borough", "Zone").alias("label"))


ZONE_LABELS_SQL = """
SELECT LocationID, coalesce(Borough, '') || ' | ' || coalesce(Zone, '') AS label FROM taxi_zones
"""


def trips_with_pickup_zone(spark: SparkSession, root: str, svc: str = "yellow") -> DataFrame:
    df, _ = _trips(spark, root, svc)
    return J.with_pickup_zone(df, read_zones(spark, root))


TRIPS_WITH_PICKUP_ZONE_SQL = """
SELECT t.*, z.Borough AS pickup_borough, z.Zone AS pickup_zone
FROM yellow_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
"""


def trips_all_zone_columns(spark: SparkSession, root: str) -> DataFrame:
    return J.with_all_zone_columns(read_trips(spark, root, YELLOW), read_zones(spark, root))


TRIPS_ALL_ZONE_COLUMNS_SQL = """
SELECT t.*,
       zpu.LocationID AS pu_LocationID, zpu.Borough AS pu_Borough, zpu.Zone AS pu_Zone,
       zpu.service_zone AS pu_service_zone,
       zdo.LocationID AS do_LocationID, zdo.Borough AS do_Borough, zdo.Zone AS do_Zone,
       zdo.service_zone AS do_service_zone
FROM yellow_trips t, taxi_zones zpu, taxi_zones zdo
WHERE t.PULocationID = zpu.LocationID AND t.DOLocationID = zdo.LocationID
"""

_LABEL_COLS = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount"]


def _label_input(spark, root):
    return read_trips(spark, root, YELLOW).select(*_LABEL_COLS, "PULocationID", "DOLocationID")


def trips_with_zone_labels(spark: SparkSession, root: str) -> DataFrame:
    out = J.labelled_trips(_label_input(spark, root), read_zones(spark, root), "inner")
    return out.select(*_LABEL_COLS, "pickup_loc", "dropoff_loc")


_LABELS_SQL = """
SELECT t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.total_amount,
       coalesce(zpu.Borough, '') || ' | ' || coalesce(zpu.Zone, '') AS pickup_loc,
       coalesce(zdo.Borough, '') || ' | ' || coalesce(zdo.Zone, '') AS dropoff_loc
FROM yellow_trips t {how} JOIN taxi_zones zpu ON t.PULocationID = zpu.LocationID
{how} JOIN taxi_zones zdo ON t.DOLocationID = zdo.LocationID
"""
TRIPS_WITH_ZONE_LABELS_SQL = _LABELS_SQL.format(how="INNER")
TRIPS_WITH_ZONE_LABELS_LEFT_SQL = _LABELS_SQL.format(how="LEFT")
TRIPS_WITH_ZONE_LABELS_RIGHT_SQL = _LABELS_SQL.format(how="RIGHT")


def trips_with_zone_labels_left(spark: SparkSession, root: str) -> DataFrame:
    out = J.labelled_trips(_label_input(spark, root), read_zones(spark, root), "left")
    return out.select(*_LABEL_COLS, "pickup_loc", "dropoff_loc")


def trips_with_zone_labels_right(spark: SparkSession, root: str) -> DataFrame:
    return J.labelled_trips_right(_label_input(spark, root), read_zones(spark, root), _LABEL_COLS)


# ---------------------------------------------------------------- revenue and tips

def top_revenue_zones(spark: SparkSession, root: str, svc: str = "green", day: str = "2025-11-18",
                      k: int = 5) -> DataFrame:
    df, s = _trips(spark, root, svc)
    return A.top_revenue_zones(df, read_zones(spark, root), s, day, k)


TOP_REVENUE_ZONES_SQL = """
SELECT z.Zone AS pickup_zone,
       CAST(sum(CAST(t.total_amount AS DECIMAL(38,9))) AS DOUBLE) AS total_revenue
FROM green_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.lpep_pickup_datetime >= TIMESTAMP '2025-11-18 00:00:00'
  AND t.lpep_pickup_datetime < TIMESTAMP '2025-11-19 00:00:00'
GROUP BY z.Zone ORDER BY total_revenue DESC, pickup_zone ASC NULLS LAST LIMIT 5
"""


def daily_top_revenue_zones(spark: SparkSession, root: str, svc: str = "green", k: int = 5) -> DataFrame:
    df, s = _trips(spark, root, svc)
    return A.daily_top_revenue_zones(df, read_zones(spark, root), s, k)


DAILY_TOP_REVENUE_ZONES_SQL = """
WITH rev AS (
  SELECT CAST(t.lpep_pickup_datetime AS DATE) AS day, z.Zone AS pickup_zone,
         CAST(sum(CAST(t.total_amount AS DECIMAL(38,9))) AS DOUBLE) AS total_revenue
  FROM green_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
  GROUP BY 1, 2)
SELECT day, rank, pickup_zone, total_revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY total_revenue DESC,
                                    pickup_zone ASC NULLS LAST) AS INTEGER) AS rank FROM rev)
WHERE rank <= 5
"""


def top_tips_from_zone(spark: SparkSession, root: str, svc: str = "green", start: str = PERIOD_START,
                       end: str = PERIOD_END, zone_name: str | None = None, k: int = 10) -> DataFrame:
    """Largest single tips from a named pickup zone (default: the name of zone 74)."""
    df, s = _trips(spark, root, svc)
    return A.top_tips_from_zone(df, read_zones(spark, root), s, start, end, zone_name, 74, k)


TOP_TIPS_FROM_ZONE_SQL = """
SELECT zpu.Zone AS pickup_zone, zdo.Zone AS dropoff_zone, t.tip_amount AS tip
FROM green_trips t JOIN taxi_zones zpu ON t.PULocationID = zpu.LocationID
JOIN taxi_zones zdo ON t.DOLocationID = zdo.LocationID
WHERE t.lpep_pickup_datetime >= TIMESTAMP '2025-11-01 00:00:00'
  AND t.lpep_pickup_datetime < TIMESTAMP '2025-12-01 00:00:00'
  AND zpu.Zone = (SELECT Zone FROM taxi_zones WHERE LocationID = 74)
ORDER BY tip DESC, dropoff_zone ASC NULLS LAST LIMIT 10
"""


def largest_tips_per_zone(spark: SparkSession, root: str, svc: str = "green", k: int = 3) -> DataFrame:
    df, s = _trips(spark, root, svc)
    return A.largest_tips_per_zone(df, read_zones(spark, root), s, k)


LARGEST_TIPS_PER_ZONE_SQL = """
SELECT pickup_zone, rank, dropoff_zone, tip FROM (
  SELECT zpu.Zone AS pickup_zone, zdo.Zone AS dropoff_zone, t.tip_amount AS tip,
         CAST(row_number() OVER (PARTITION BY zpu.Zone ORDER BY t.tip_amount DESC,
                                 zdo.Zone ASC NULLS LAST) AS INTEGER) AS rank
  FROM green_trips t JOIN taxi_zones zpu ON t.PULocationID = zpu.LocationID
  JOIN taxi_zones zdo ON t.DOLocationID = zdo.LocationID)
WHERE rank <= 3
"""

_MONEY_COLS = ["PULocationID", "DOLocationID", "trip_distance", "total_amount", "tip_amount"]


def _both(spark, root):
    return A.both_services(read_trips(spark, root, YELLOW), read_trips(spark, root, GREEN),
                           YELLOW, GREEN, _MONEY_COLS)


def daily_trips_both_services(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_trips_both_services(_both(spark, root))


DAILY_TRIPS_BOTH_SERVICES_SQL = """
WITH t AS (
  SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup, total_amount FROM yellow_trips
  UNION ALL
  SELECT 'green', lpep_pickup_datetime, total_amount FROM green_trips)
SELECT CAST(pickup AS DATE) AS day, service, count(*) AS trips,
       CAST(sum(CAST(total_amount AS DECIMAL(38,9))) AS DOUBLE) AS total_revenue
FROM t GROUP BY 1, 2
"""


def monthly_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    return A.monthly_zone_revenue(_both(spark, root), read_zones(spark, root))


MONTHLY_ZONE_REVENUE_SQL = """
WITH t AS (
  SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup, PULocationID, total_amount, tip_amount
  FROM yellow_trips
  UNION ALL
  SELECT 'green', lpep_pickup_datetime, PULocationID, total_amount, tip_amount FROM green_trips),
g AS (
  SELECT service, strftime(pickup, '%Y-%m') AS month, PULocationID, count(*) AS trips,
         CAST(sum(CAST(total_amount AS DECIMAL(38,9))) AS DOUBLE) AS total_revenue,
         CAST(sum(CAST(tip_amount AS DECIMAL(38,9))) AS DOUBLE) AS tip_total
  FROM t GROUP BY 1, 2, 3)
SELECT g.service, g.month, g.PULocationID, z.Borough, z.Zone, g.trips, g.total_revenue, g.tip_total
FROM g LEFT JOIN taxi_zones z ON g.PULocationID = z.LocationID
"""


def zone_pair_flows(spark: SparkSession, root: str) -> DataFrame:
    return A.zone_pair_flows(read_trips(spark, root, YELLOW), read_zones(spark, root), YELLOW)


ZONE_PAIR_FLOWS_SQL = """
SELECT strftime(t.tpep_pickup_datetime, '%Y-%m') AS month, zpu.Borough AS pickup_borough,
       zdo.Borough AS dropoff_borough, count(*) AS trips,
       CAST(sum(CAST(t.trip_distance AS DECIMAL(38,9))) AS DOUBLE) / count(t.trip_distance) AS avg_distance,
       CAST(sum(CAST(t.total_amount AS DECIMAL(38,9))) AS DOUBLE) AS total_revenue
FROM yellow_trips t LEFT JOIN taxi_zones zpu ON t.PULocationID = zpu.LocationID
LEFT JOIN taxi_zones zdo ON t.DOLocationID = zdo.LocationID
GROUP BY 1, 2, 3
"""


def write_month_output(spark: SparkSession, root: str, out_root: str | None = None,
                       month: str = "2024-01") -> DataFrame:
    """Per-day passenger sums of one month, written to ``output_{month}``
    (replacing an earlier output) and read back."""
    from cabstack.operators.sinks import replace_table
    from cabstack.session import work_dir
    out_root = out_root or work_dir(spark, "month-output")
    summary = A.daily_passengers(read_trips(spark, root, YELLOW), YELLOW, month)
    name = f"output_{month}"
    return replace_table(summary.coalesce(1), name.replace("-", "_"), os.path.join(out_root, name))


WRITE_MONTH_OUTPUT_SQL = """
SELECT CAST(day(tpep_pickup_datetime) AS BIGINT) AS day,
       CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS num_passengers
FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-02-01'
GROUP BY 1
"""



# ---------------------------------------------------------------- SQL over frames

TRIPS_BY_SERVICE_AND_BOROUGH_SQL = """
WITH t AS (
  SELECT 'yellow' AS service, PULocationID FROM yellow_trips
  UNION ALL
  SELECT 'green' AS service, PULocationID FROM green_trips)
SELECT s.label AS service, z.Borough AS borough, count(*) AS trips
FROM t JOIN services s ON t.service = s.service
LEFT JOIN zones z ON t.PULocationID = z.LocationID
GROUP BY s.label, z.Borough
"""

SERVICE_LABELS = ([("yellow", "Yellow cab"), ("green", "Green cab")], "service string, label string")


def sql_over_frames(spark: SparkSession, root: str, sql: str = TRIPS_BY_SERVICE_AND_BOROUGH_SQL,
                    **frames) -> DataFrame:
    """Run caller-written SQL over the trip tables (as views), the zone lookup
    as an in-memory frame named ``zones``, a literal frame ``services`` and any
    further frames given by name."""
    from cabstack.sources.tables import query_tables
    read_trips(spark, root, YELLOW).createOrReplaceTempView("yellow_trips")
    read_trips(spark, root, GREEN).createOrReplaceTempView("green_trips")
    defaults = {"zones": read_zones(spark, root), "services": SERVICE_LABELS}
    defaults.update(frames)
    return query_tables(spark, sql, **defaults)


SQL_OVER_FRAMES_SQL = TRIPS_BY_SERVICE_AND_BOROUGH_SQL.replace(
    "FROM t JOIN services s", "FROM t JOIN (VALUES ('yellow', 'Yellow cab'), ('green', 'Green cab')) "
    "s(service, label)").replace("LEFT JOIN zones z", "LEFT JOIN taxi_zones z")


# ---------------------------------------------------------------- planning reports

def zone_hourly_demand(spark: SparkSession, root: str, svc: str = "yellow") -> DataFrame:
    """Trips and revenue per pickup zone id and hour of pickup (0-23), the
    demand profile used to plan where and when cabs are needed."""
    df, s = _trips(spark, root, svc)
    return A.zone_hourly_demand(df, s)


ZONE_HOURLY_DEMAND_SQL = """
SELECT PULocationID, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips,
       CAST(sum(CAST(total_amount AS DECIMAL(38,9))) AS DOUBLE) AS total_revenue
FROM yellow_trips GROUP BY 1, 2
"""


def payment_type_mix(spark: SparkSession, root: str, svc: str = "yellow") -> DataFrame:
    """Per pickup month and payment type: trips and their share of the month's trips."""
    df, s = _trips(spark, root, svc)
    return A.payment_type_mix(df, s)


PAYMENT_TYPE_MIX_SQL = """
WITH g AS (SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, payment_type, count(*) AS trips
           FROM yellow_trips GROUP BY 1, 2)
SELECT month, payment_type, trips, trips / CAST(sum(trips) OVER (PARTITION BY month) AS DOUBLE) AS share
FROM g
"""


def tip_rate_by_borough(spark: SparkSession, root: str, svc: str = "yellow") -> DataFrame:
    """Tips as a share of fares on card-paid trips with a positive fare, per
    pickup borough (NULL for unknown or missing zones)."""
    df, s = _trips(spark, root, svc)
    return A.tip_rate_by_borough(df, read_zones(spark, root))


TIP_RATE_BY_BOROUGH_SQL = """
SELECT z.Borough AS borough, count(*) AS card_trips,
       CAST(sum(CAST(t.tip_amount AS DECIMAL(38,9))) AS DOUBLE)
         / CAST(sum(CAST(t.fare_amount AS DECIMAL(38,9))) AS DOUBLE) AS tip_rate
FROM yellow_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.payment_type = 1 AND t.fare_amount > 0
GROUP BY 1
"""

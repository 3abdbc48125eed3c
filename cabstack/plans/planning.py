"""Jobs over both services that planners use: one fact table, daily volumes, travel times, fares."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstack.operators import analytics as A
from cabstack.operators import sinks as W
from cabstack.schemas import GREEN, GREEN_COLUMNS, YELLOW, YELLOW_COLUMNS
from cabstack.session import stored_side, work_dir
from cabstack.sources.tables import read_trips, read_zones

#: Columns of the fact table that only green trips have.
GREEN_ONLY = {"ehail_fee": "double", "trip_type": "bigint"}
#: Columns that both services have under the same name, in yellow order.
SHARED = [c for c in YELLOW_COLUMNS if c in GREEN_COLUMNS]


def _both(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    return A.both_services(read_trips(spark, root, YELLOW), read_trips(spark, root, GREEN), YELLOW, GREEN, cols)


def _deliveries(spark: SparkSession, root: str) -> DataFrame:
    """All rows of both services with every column; those that only green trips have are NULL in yellow ones."""
    yellow = read_trips(spark, root, YELLOW).withColumns({c: F.lit(None).cast(t) for c, t in GREEN_ONLY.items()})
    return A.both_services(yellow, read_trips(spark, root, GREEN), YELLOW, GREEN, [*SHARED, *GREEN_ONLY, "source_file"])


def _file_month() -> Column:
    return F.regexp_extract("source_file", r"_tripdata_([0-9]{4}-[0-9]{2})", 1)


def _calendar(files: DataFrame) -> DataFrame:
    """Every ``day`` of each ``service``, from the first to the last ``month`` (yyyy-MM) of its files."""
    first = F.to_date(F.min("month"), "yyyy-MM")
    last = F.last_day(F.to_date(F.max("month"), "yyyy-MM"))
    return (files.where("month <> ''").groupBy("service").agg(first.alias("first"), last.alias("last"))
            .select("service", F.explode(F.sequence("first", "last")).alias("day")))


# ---------------------------------------------------------------- fact table

def distinct_trips(trips: DataFrame) -> DataFrame:
    """Rows equal in all but ``source_file`` as one, with the first of their files in text order."""
    return (trips.groupBy(*(c for c in trips.columns if c != "source_file"))
            .agg(F.min("source_file").alias("source_file")))


def with_zone_names(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Adds borough and zone of both ends; NULL where an id is NULL or unknown."""
    for end, key in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        names = zones.select(F.col("LocationID").alias("_id"), F.col("Borough").alias(f"{end}_borough"),
                             F.col("Zone").alias(f"{end}_zone"))
        trips = trips.join(names, F.col(key) == F.col("_id"), "left").drop("_id")
    return trips


def build_trip_facts(spark: SparkSession, root: str, path: str | None = None, table: str = "trip_facts") -> DataFrame:
    """Every trip of both services once, with zone names, stored by pickup day as ``table``.

    Monthly files overlap, so the same trip may have been delivered in several of them."""
    facts = with_zone_names(distinct_trips(_deliveries(spark, root)), read_zones(spark, root))
    W.write_partitioned(facts, path or os.path.join(work_dir(spark, "facts"), table), "pickup_datetime", "pickup_day",
                        table=table)
    before_times, after_times = SHARED[:1], SHARED[1:]
    return spark.table(table).select("service", "source_file", *before_times, "pickup_datetime", "dropoff_datetime",
                                     *after_times, *GREEN_ONLY, "pickup_borough", "pickup_zone", "dropoff_borough",
                                     "dropoff_zone")


_FACT_COLUMNS = ", ".join(SHARED[1:])
BUILD_TRIP_FACTS_SQL = f"""
WITH t AS (
  SELECT 'yellow' AS service, source_file, VendorID, tpep_pickup_datetime AS pickup_datetime,
         tpep_dropoff_datetime AS dropoff_datetime, {_FACT_COLUMNS},
         CAST(NULL AS DOUBLE) AS ehail_fee, CAST(NULL AS BIGINT) AS trip_type FROM yellow_trips
  UNION ALL
  SELECT 'green', source_file, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, {_FACT_COLUMNS},
         ehail_fee, trip_type FROM green_trips),
f AS (
  SELECT service, min(source_file) AS source_file, VendorID, pickup_datetime, dropoff_datetime, {_FACT_COLUMNS},
         ehail_fee, trip_type
  FROM t GROUP BY service, VendorID, pickup_datetime, dropoff_datetime, {_FACT_COLUMNS}, ehail_fee, trip_type)
SELECT f.*, pu.Borough AS pickup_borough, pu.Zone AS pickup_zone, d.Borough AS dropoff_borough, d.Zone AS dropoff_zone
FROM f LEFT JOIN taxi_zones pu ON f.PULocationID = pu.LocationID LEFT JOIN taxi_zones d ON f.DOLocationID = d.LocationID
"""


# ---------------------------------------------------------------- daily volume

def daily_volume_check(spark: SparkSession, root: str, weeks: int = 4) -> DataFrame:
    """Trips per service and day against the mean of the same weekday in the ``weeks`` before.

    A ratio far from 1 points to a file that is missing or was loaded twice. Each service's
    calendar spans the months its files are named after; days without trips count as 0."""
    counts = stored_side(_both(spark, root, ["source_file"])
                         .groupBy("service", _file_month().alias("month"), F.to_date("pickup_datetime").alias("day"))
                         .agg(F.count(F.lit(1)).alias("n")))
    daily = (_calendar(counts).join(counts.groupBy("service", "day").agg(F.sum("n").alias("n")), ["service", "day"], "left")
             .select("service", "day", F.coalesce("n", F.lit(0)).alias("trips")))
    # the calendar has no gaps, so the rows before a day are the same weekday of the weeks before
    before = Window.partitionBy("service", F.dayofweek("day")).orderBy("day").rowsBetween(-weeks, -1)
    return (daily.withColumn("usual_trips", F.avg("trips").over(before))
            .withColumn("ratio", F.when(F.col("usual_trips") > 0, F.col("trips") / F.col("usual_trips"))))


DAILY_VOLUME_CHECK_SQL = """
WITH t AS (
  SELECT 'yellow' AS service, source_file, CAST(tpep_pickup_datetime AS DATE) AS day FROM yellow_trips
  UNION ALL
  SELECT 'green', source_file, CAST(lpep_pickup_datetime AS DATE) FROM green_trips),
m AS (
  SELECT service, CAST(min(regexp_extract(source_file, '_tripdata_([0-9]{4}-[0-9]{2})', 1)) || '-01' AS DATE) AS first,
         last_day(CAST(max(regexp_extract(source_file, '_tripdata_([0-9]{4}-[0-9]{2})', 1)) || '-01' AS DATE)) AS last
  FROM t GROUP BY service),
c AS (SELECT service, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM m),
d AS (SELECT c.service, c.day, count(t.day) AS trips FROM c LEFT JOIN t ON t.service = c.service AND t.day = c.day
      GROUP BY c.service, c.day)
SELECT d.service, d.day, d.trips, avg(p.trips) AS usual_trips, d.trips / nullif(avg(p.trips), 0) AS ratio
FROM d LEFT JOIN d p ON p.service = d.service AND p.day IN (d.day - 7, d.day - 14, d.day - 21, d.day - 28)
GROUP BY d.service, d.day, d.trips
"""


# ---------------------------------------------------------------- travel times

def seconds_between(start: str, end: str) -> Column:
    """Whole seconds from one wall-clock time to another, fractions cut off."""
    return (F.col(end) - F.col(start)).cast("interval second").cast("bigint")


def zone_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th-percentile travel time per pair of pickup and drop-off zone.

    Both are times that occur. Trips are first counted per pair and second, so a busy
    pair is reduced before its times are put in order."""
    pair = ["PULocationID", "DOLocationID"]
    times = (_both(spark, root, pair).where("PULocationID IS NOT NULL AND DOLocationID IS NOT NULL")
             .select(*pair, seconds_between("pickup_datetime", "dropoff_datetime").alias("s")).where("s >= 1")
             .groupBy(*pair, "s").agg(F.count(F.lit(1)).alias("n")))
    ordered = times.select("*", F.sum("n").over(Window.partitionBy(*pair).orderBy("s")).alias("up_to"),
                           F.sum("n").over(Window.partitionBy(*pair)).alias("all"))
    return ordered.groupBy(*pair).agg(
        F.sum("n").alias("trips"),
        F.min(F.when(F.col("up_to") * 2 >= F.col("all"), F.col("s"))).alias("median_seconds"),
        F.min(F.when(F.col("up_to") * 10 >= F.col("all") * 9, F.col("s"))).alias("p90_seconds"))


ZONE_TRAVEL_TIMES_SQL = """
WITH t AS (
  SELECT PULocationID, DOLocationID, epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS us FROM yellow_trips
  UNION ALL
  SELECT PULocationID, DOLocationID, epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime) FROM green_trips)
SELECT PULocationID, DOLocationID, count(*) AS trips,
       quantile_disc(us // 1000000, 0.5) AS median_seconds, quantile_disc(us // 1000000, 0.9) AS p90_seconds
FROM t WHERE us >= 1000000 AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY PULocationID, DOLocationID
"""


# ---------------------------------------------------------------- fare estimates

#: Trips are put in bands of half a mile, up to this many miles.
LONGEST_BAND = 100
#: A group's median counts when it rests on at least this many fares.
MIN_FARES = 20


def fare_table(trips: DataFrame) -> DataFrame:
    """Median fares of ``trips`` per (``rate``, ``band``), per ``band`` and overall.

    ``level`` is 0, 1 and 3 for the three kinds of rows; groups with few fares are left out,
    save the overall one."""
    return (trips.where("fare_amount IS NOT NULL AND NOT isnan(fare_amount)")
            .groupingSets([["rate", "band"], ["band"], []], "rate", "band")
            .agg(F.grouping_id().alias("level"), F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("fare_amount", 0.5, 10_000).alias("fare"))
            .where((F.col("n") >= MIN_FARES) | (F.col("level") == 3)))


def estimate_fares(spark: SparkSession, root: str, month: str = "2025-12") -> DataFrame:
    """Estimated fare of every yellow trip picked up in ``month``.

    The estimate is the median fare of earlier trips with the same rate code and about the
    same distance, or of that distance alone where such trips are few, or of all. Medians
    aren't moved by refunds and absurd fares. Without earlier fares every estimate is 0."""
    miles = F.least(F.greatest("trip_distance", F.lit(0.0)), F.lit(float(LONGEST_BAND)))
    trips = (read_trips(spark, root, YELLOW)
             .select(YELLOW.pickup, YELLOW.dropoff, "PULocationID", "DOLocationID", "trip_distance", "fare_amount",
                     F.coalesce("RatecodeID", F.lit(-1)).alias("rate"),
                     F.when(F.col("trip_distance").isNull(), -1).otherwise(F.floor(miles * 2)).alias("band")))
    start = F.lit(f"{month}-01").cast("date")
    at = F.col(YELLOW.pickup)
    fares = stored_side(fare_table(trips.where(at < start.cast("timestamp_ntz"))))
    overall = fares.where("level = 3").first()
    close = fares.where("level = 0").select("rate", "band", F.col("fare").alias("close"))
    wide = fares.where("level = 1").select("band", F.col("fare").alias("wide"))
    new = trips.where((at >= start.cast("timestamp_ntz")) & (at < F.add_months(start, 1).cast("timestamp_ntz")))
    usual = F.lit(float(overall.fare) if overall and overall.fare is not None else 0.0)
    return (new.join(close, ["rate", "band"], "left").join(wide, "band", "left")
            .select(YELLOW.pickup, YELLOW.dropoff, "PULocationID", "DOLocationID", "trip_distance", "fare_amount",
                    F.coalesce("close", "wide", usual).alias("estimated_fare")))


# ---------------------------------------------------------------- trips under way

def peak_trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    """Each service's largest number of simultaneous trips per day, and the first moment with it.

    A trip delivered in several files counts once; it is under way from its pickup until just before its
    drop-off. Starts and ends are first summed per moment, and a day begins with the sum of all days
    before it, so days are followed in parallel, each with at most one row per moment."""
    trips = distinct_trips(_deliveries(spark, root)).where("dropoff_datetime > pickup_datetime")
    ends = F.array(F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("step")),
                   F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("step")))
    moments = stored_side(trips.select("service", F.inline(ends)).groupBy("service", "at").agg(F.sum("step").alias("step"))
                          .withColumn("day", F.to_date("at")))
    files = _both(spark, root, ["source_file"]).select("service", _file_month().alias("month"))
    midnights = _calendar(files).select("service", F.col("day").cast("timestamp_ntz").alias("at"), F.lit(0).cast("bigint").alias("step"),
                                        "day", F.lit(True).alias("listed"))
    # one row per day: where the days before left off
    days = moments.groupBy("service", "day").agg(F.sum("step").alias("change")).unionByName(
        midnights.select("service", "day", F.col("step").alias("change"))).groupBy("service", "day").agg(F.sum("change").alias("change"))
    before = Window.partitionBy("service").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.select("service", "day", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("open"))
    steps = (moments.withColumn("listed", F.lit(False)).unionByName(midnights).groupBy("service", "day", "at")
             .agg(F.sum("step").alias("step"), F.max("listed").alias("listed")))
    so_far = Window.partitionBy("service", "day").orderBy("at")
    level = steps.select("service", "day", "at", "listed", F.sum("step").over(so_far).alias("level"))
    return (level.groupBy("service", "day").agg(F.max("level").alias("most"), F.max("listed").alias("listed"),
                                                F.min_by("at", F.struct(-F.col("level"), "at")).alias("peak_at"))
            .where("listed").join(opening, ["service", "day"])
            .select("service", "day", (F.col("open") + F.col("most")).alias("peak_trips"), "peak_at"))


_TRIP_FIELDS = f"VendorID, {_FACT_COLUMNS}"
PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH t AS (
  SELECT DISTINCT 'yellow' AS service, tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b, {_TRIP_FIELDS},
         NULL AS ehail_fee, NULL AS trip_type FROM yellow_trips
  UNION ALL
  SELECT DISTINCT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, {_TRIP_FIELDS}, ehail_fee, trip_type FROM green_trips),
m AS (SELECT 'yellow' AS service, regexp_extract(source_file, '_tripdata_([0-9]{{4}}-[0-9]{{2}})', 1) AS month FROM yellow_trips
      UNION ALL SELECT 'green', regexp_extract(source_file, '_tripdata_([0-9]{{4}}-[0-9]{{2}})', 1) FROM green_trips),
c AS (SELECT service, unnest(generate_series(CAST(min(month) || '-01' AS TIMESTAMP),
             CAST(last_day(CAST(max(month) || '-01' AS DATE)) AS TIMESTAMP), INTERVAL 1 DAY)) AS moment FROM m WHERE month <> '' GROUP BY 1),
e AS (SELECT service, a AS moment, 1 AS step FROM t WHERE b > a UNION ALL SELECT service, b, -1 FROM t WHERE b > a
      UNION ALL SELECT service, moment, 0 FROM c),
l AS (SELECT DISTINCT service, moment, sum(step) OVER (PARTITION BY service ORDER BY moment) AS level FROM e)
SELECT l.service, CAST(l.moment AS DATE) AS day, CAST(max(level) AS BIGINT) AS peak_trips, arg_min(l.moment, (-level, l.moment)) AS peak_at
FROM l JOIN c ON c.service = l.service AND CAST(c.moment AS DATE) = CAST(l.moment AS DATE) GROUP BY 1, 2
"""


# ---------------------------------------------------------------- demand forecast

#: A forecast learns from this many weeks before its month.
PAST_WEEKS = 52
#: So many expected trips of the general pattern weigh as much as the zone's own trips at an hour of the week.
PATTERN_TRUST = 20.0


def forecast_zone_demand(spark: SparkSession, root: str, month: str = "2025-12") -> DataFrame:
    """Expected and actual pickups per zone and clock hour of ``month``.

    A zone's trips a week are spread over the hours of the week as all zones' trips are; the more trips
    a zone has, the more its own hours count instead. Only trips before the month are learnt from.
    Without any, nothing is expected."""
    start = F.lit(f"{month}-01").cast("date")
    slot = (F.dayofweek("day") * 24 + F.col("hour")).alias("slot")
    hourly = stored_side(_both(spark, root, ["PULocationID"])
                         .where((F.col("pickup_datetime") >= F.date_sub(start, 7 * PAST_WEEKS).cast("timestamp_ntz"))
                                & (F.col("pickup_datetime") < F.add_months(start, 1).cast("timestamp_ntz")))
                         .groupBy(F.col("PULocationID").alias("LocationID"), F.to_date("pickup_datetime").alias("day"),
                                  F.hour("pickup_datetime").alias("hour")).agg(F.count(F.lit(1)).alias("trips")))
    past = hourly.where((F.col("day") < start) & F.col("LocationID").isNotNull())
    span = past.agg((F.datediff(start, F.min("day")) / 7.0).alias("weeks"), F.sum("trips").alias("trips")).first()
    weeks, total = max(span.weeks or 0.0, 1.0), span.trips or 1
    own = past.groupBy("LocationID", slot).agg(F.sum("trips").alias("own"))
    zone = past.groupBy("LocationID").agg(F.sum("trips").alias("zone_trips"))
    pattern = past.groupBy(slot).agg((F.sum("trips") / F.lit(total)).alias("share"))
    actual = hourly.where(F.col("day") >= start)
    days = F.explode(F.sequence(start, F.last_day(start))).alias("day")
    grid = (read_zones(spark, root).select("LocationID", days)
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")).select("*", slot))
    usual = F.coalesce(F.col("zone_trips") * F.col("share"), F.lit(0.0))  # the general pattern's trips over all past weeks
    trust = F.lit(PATTERN_TRUST)
    # own trips and the pattern's, weighted by how many trips there are to learn from
    expected = (usual * trust + F.coalesce("own", F.lit(0)) * usual) / (trust + usual) / F.lit(weeks)
    return (grid.join(actual, ["LocationID", "day", "hour"], "left").join(own, ["LocationID", "slot"], "left")
            .join(zone, "LocationID", "left").join(pattern, "slot", "left")
            .select(F.col("LocationID").cast("bigint"),
                    (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))).alias("hour"),
                    F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"), expected.alias("expected_trips")))

"""Trip filters, aggregates and top-k reports.

Every function takes a trip DataFrame and the :class:`Service` whose column
names it uses (yellow ``tpep_*`` or green ``lpep_*`` times), and returns a
lazy DataFrame.  Time bounds are typed ``timestamp_ntz`` literals so the
filters reach the Parquet scan as pushed predicates; day ranges are written
as timestamp ranges for the same reason.  Money is summed as decimal and cast
to double last, so sums do not depend on the order rows arrive in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstack.functions.expressions import day_of, money, month_label
from cabstack.schemas import Service


def ts_literal(value: str | dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal (wall-clock time, no zone)."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def _next_day(day: str | dt.date) -> str:
    d = dt.date.fromisoformat(str(day)) if not isinstance(day, dt.date) else day
    return (d + dt.timedelta(days=1)).isoformat()


# ---------------------------------------------------------------- filters

def filter_time_range(df: DataFrame, col: str, start, end) -> DataFrame:
    """Half-open range: ``start <= col < end``."""
    return df.where((F.col(col) >= ts_literal(start)) & (F.col(col) < ts_literal(end)))


def filter_day_between(df: DataFrame, col: str, first, last, day_col: str | None = None) -> DataFrame:
    """Calendar day of ``col`` within [first, last], both ends included.

    With ``day_col`` (a stored day partition column) the filter is on that
    column, so only those partitions are listed and read."""
    if day_col is not None:
        return df.where(F.col(day_col).between(F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date")))
    return filter_time_range(df, col, first, _next_day(last))


def null_key_rows(df: DataFrame, keys=("PULocationID", "DOLocationID")) -> DataFrame:
    cond = F.col(keys[0]).isNull()
    for k in keys[1:]:
        cond = cond | F.col(k).isNull()
    return df.where(cond)


# ---------------------------------------------------------------- counts

def count_short_trips(df: DataFrame, svc: Service, start, end, max_miles: float = 1.0) -> DataFrame:
    return (filter_time_range(df, svc.pickup, start, end)
            .where(F.col("trip_distance") <= F.lit(max_miles))
            .agg(F.count(F.lit(1)).alias("short_trips")))


def profile_trips(df: DataFrame, svc: Service) -> DataFrame:
    """One pass: first/last pickup, rows, NULL distances, short trips (<= 1)."""
    return df.agg(
        F.min(svc.pickup).alias("min_pickup"),
        F.max(svc.pickup).alias("max_pickup"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("trip_distance").isNull()).alias("null_trip_distance"),
        F.count_if(F.col("trip_distance") <= 1).alias("short_trips_raw"),
    )


def count_zero_fare(df: DataFrame) -> DataFrame:
    return df.where(F.col("fare_amount") == 0).agg(F.count(F.lit(1)).alias("trips"))


def count_vendor_trips(df: DataFrame, svc: Service, vendor, first, last, day_col: str | None = None) -> DataFrame:
    vcol = F.col("VendorID")
    lit = F.lit(vendor).cast(df.schema["VendorID"].dataType)
    return (filter_day_between(df, svc.pickup, first, last, day_col)
            .where(vcol == lit)
            .agg(F.count(F.lit(1)).alias("trips")))


def count_distinct_pickup_zones(df: DataFrame) -> DataFrame:
    return df.agg(F.count_distinct("PULocationID").alias("distinct_zones"))


def distinct_vendors(df: DataFrame, svc: Service, time_col: str = "pickup", first="2024-06-01",
                     last="2024-06-30", sort: bool = True, day_col: str | None = None) -> DataFrame:
    col = svc.pickup if time_col == "pickup" else svc.dropoff
    out = filter_day_between(df, col, first, last, day_col).select("VendorID").distinct()
    return out.orderBy(F.col("VendorID").asc_nulls_last()) if sort else out


# ---------------------------------------------------------------- daily reports

def daily_trip_counts(df: DataFrame, svc: Service, sort: bool = False) -> DataFrame:
    out = df.groupBy(day_of(svc.dropoff).alias("day")).agg(F.count(F.lit(1)).alias("trip_count"))
    return out.orderBy("day") if sort else out


def _day_measures():
    return (F.count(F.lit(1)).alias("count"),
            F.max("total_amount").alias("total_amount"),
            F.max("passenger_count").alias("passenger_count"))


def busiest_days(df: DataFrame, svc: Service, k: int = 100) -> DataFrame:
    """Top-k drop-off days by trips; plans as a partial aggregate plus TakeOrderedAndProject."""
    return (df.groupBy(day_of(svc.dropoff).alias("day")).agg(*_day_measures())
            .orderBy(F.col("count").desc(), F.col("day").asc_nulls_last())
            .limit(k))


def daily_zone_stats(df: DataFrame, svc: Service, k: int = 100) -> DataFrame:
    return (df.groupBy(day_of(svc.dropoff).alias("day"), "DOLocationID").agg(*_day_measures())
            .orderBy(F.col("day").asc_nulls_last(), F.col("DOLocationID").asc_nulls_last())
            .limit(k)
            .select("day", "DOLocationID", "count", "total_amount", "passenger_count"))


def daily_max_distance(df: DataFrame, svc: Service, start, end, cap: float = 100.0, k: int = 10) -> DataFrame:
    return (filter_time_range(df, svc.pickup, start, end)
            .where(F.col("trip_distance") < F.lit(cap))
            .groupBy(day_of(svc.pickup).alias("pickup_day"))
            .agg(F.max("trip_distance").alias("max_trip_distance"))
            .orderBy(F.col("max_trip_distance").desc(), F.col("pickup_day").asc())
            .limit(k))


def longest_trips(df: DataFrame, svc: Service, start, end, cap: float = 100.0, k: int = 10) -> DataFrame:
    """k longest trips under the cap; ties go to the earlier pickup (not returned)."""
    return (filter_time_range(df, svc.pickup, start, end)
            .where(F.col("trip_distance") < F.lit(cap))
            .orderBy(F.col("trip_distance").desc(), F.col(svc.pickup).asc())
            .limit(k)
            .select(day_of(svc.pickup).alias("pickup_day"), "trip_distance"))


def daily_passengers(df: DataFrame, svc: Service, month: str) -> DataFrame:
    """Per day of ``month`` (yyyy-MM): the sum of passenger counts of its pickups."""
    start = dt.date.fromisoformat(f"{month}-01")
    end = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return (filter_time_range(df, svc.pickup, start, end)
            .groupBy(F.dayofmonth(svc.pickup).cast("bigint").alias("day"))
            .agg(F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("bigint").alias("num_passengers")))


# ---------------------------------------------------------------- zone revenue

def _zone_names(zones: DataFrame, id_alias: str, name_alias: str) -> DataFrame:
    return zones.select(F.col("LocationID").alias(id_alias), F.col("Zone").alias(name_alias))


def _pickup_revenue_by_name(df: DataFrame, zones: DataFrame, extra_keys: list[Column]) -> DataFrame:
    """Sum of total_amount per (extra keys, pickup zone name).

    Trips are first reduced per pickup id (a partial aggregate on the map
    side, so a hot zone never reaches one task whole), then the small result
    is joined to zone names and re-summed, which pools ids sharing a name."""
    by_id = (df.where(F.col("PULocationID").isNotNull())
             .groupBy(*extra_keys, "PULocationID")
             .agg(F.sum(money("total_amount")).alias("_rev")))
    names = _zone_names(zones, "_zid", "pickup_zone")
    keys = [c for c in by_id.columns if c not in ("PULocationID", "_rev")]
    return (by_id.join(names, by_id["PULocationID"] == names["_zid"], "inner")
            .groupBy(*keys, "pickup_zone")
            .agg(F.sum("_rev").cast("double").alias("total_revenue")))


def top_revenue_zones(df: DataFrame, zones: DataFrame, svc: Service, day, k: int = 5) -> DataFrame:
    one_day = filter_time_range(df, svc.pickup, day, _next_day(day))
    return (_pickup_revenue_by_name(one_day, zones, [])
            .orderBy(F.col("total_revenue").desc(), F.col("pickup_zone").asc_nulls_last())
            .limit(k))


def daily_top_revenue_zones(df: DataFrame, zones: DataFrame, svc: Service, k: int = 5) -> DataFrame:
    rev = _pickup_revenue_by_name(df, zones, [day_of(svc.pickup).alias("day")])
    w = Window.partitionBy("day").orderBy(F.col("total_revenue").desc(), F.col("pickup_zone").asc_nulls_last())
    return (rev.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("day", "rank", "pickup_zone", "total_revenue"))


def _tip_rows(df: DataFrame, zones: DataFrame, pickup_zones: DataFrame | None = None) -> DataFrame:
    pu = pickup_zones if pickup_zones is not None else zones
    pu = pu.select(F.col("LocationID").alias("_pu_id"), F.col("Zone").alias("pickup_zone"))
    do = _zone_names(zones, "_do_id", "dropoff_zone")
    return (df.select("PULocationID", "DOLocationID", "tip_amount", *[c for c in df.columns if c.endswith("pickup_datetime")])
            .join(pu, F.col("PULocationID") == pu["_pu_id"], "inner")
            .join(do, F.col("DOLocationID") == do["_do_id"], "inner"))


def top_tips_from_zone(df: DataFrame, zones: DataFrame, svc: Service, start, end,
                       zone_name: str | None = None, zone_of_id: int = 74, k: int = 10) -> DataFrame:
    """Largest single tips picked up in a named zone (all ids with that name)."""
    if zone_name is None:
        wanted = zones.where(F.col("LocationID") == zone_of_id).select(F.col("Zone").alias("_want"))
    else:
        wanted = zones.sparkSession.createDataFrame([(zone_name,)], "_want string")
    pick = zones.join(wanted, zones["Zone"] == wanted["_want"], "left_semi")
    rows = _tip_rows(filter_time_range(df, svc.pickup, start, end), zones, pick)
    return (rows.orderBy(F.col("tip_amount").desc(), F.col("dropoff_zone").asc_nulls_last())
            .limit(k)
            .select("pickup_zone", "dropoff_zone", F.col("tip_amount").alias("tip")))


def largest_tips_per_zone(df: DataFrame, zones: DataFrame, svc: Service, k: int = 3) -> DataFrame:
    """Per pickup zone name, the k largest single tips.

    ``row_number() <= k`` plans with a partial WindowGroupLimit before the
    shuffle, so each map task sends at most k rows per zone: a zone holding a
    third of all trips still reaches the final window as a handful of rows."""
    rows = _tip_rows(df, zones)
    w = Window.partitionBy("pickup_zone").orderBy(F.col("tip_amount").desc(), F.col("dropoff_zone").asc_nulls_last())
    return (rows.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("pickup_zone", "rank", "dropoff_zone", F.col("tip_amount").alias("tip")))


# ---------------------------------------------------------------- multi-service

def both_services(yellow: DataFrame, green: DataFrame, yellow_svc: Service, green_svc: Service,
                  cols: list[str]) -> DataFrame:
    """Yellow and green rows with a ``service`` column and common time names."""
    def norm(df, svc):
        return df.select(F.lit(svc.name).alias("service"),
                         F.col(svc.pickup).alias("pickup_datetime"),
                         F.col(svc.dropoff).alias("dropoff_datetime"), *cols)
    return norm(yellow, yellow_svc).unionByName(norm(green, green_svc))


def daily_trips_both_services(trips: DataFrame) -> DataFrame:
    return (trips.groupBy(day_of("pickup_datetime").alias("day"), "service")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum(money("total_amount")).cast("double").alias("total_revenue")))


def monthly_zone_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate per (service, month, pickup id) first, then attach names by a
    broadcast left join of the small result; unknown and NULL ids are kept."""
    agg = (trips.groupBy("service", month_label("pickup_datetime").alias("month"), "PULocationID")
           .agg(F.count(F.lit(1)).alias("trips"),
                F.sum(money("total_amount")).cast("double").alias("total_revenue"),
                F.sum(money("tip_amount")).cast("double").alias("tip_total")))
    z = zones.select(F.col("LocationID").alias("_zid"), "Borough", "Zone")
    return (agg.join(z, agg["PULocationID"] == z["_zid"], "left")
            .select("service", "month", "PULocationID", "Borough", "Zone", "trips", "total_revenue", "tip_total"))


def zone_pair_flows(df: DataFrame, zones: DataFrame, svc: Service) -> DataFrame:
    """Trips, mean distance and revenue per month and borough pair.

    Rows are first reduced per (month, pickup id, drop-off id) - at most
    months x zones^2 groups - with exact decimal partial sums, and only that
    result is joined to boroughs and re-aggregated."""
    dist = F.col("trip_distance").cast("decimal(38,9)")
    pre = (df.groupBy(month_label(svc.pickup).alias("month"), "PULocationID", "DOLocationID")
           .agg(F.count(F.lit(1)).alias("_n"), F.sum(dist).alias("_dsum"), F.count(dist).alias("_dn"),
                F.sum(money("total_amount")).alias("_rev")))
    pu = zones.select(F.col("LocationID").alias("_pu"), F.col("Borough").alias("pickup_borough"))
    do = zones.select(F.col("LocationID").alias("_do"), F.col("Borough").alias("dropoff_borough"))
    return (pre.join(pu, pre["PULocationID"] == pu["_pu"], "left")
            .join(do, F.col("DOLocationID") == do["_do"], "left")
            .groupBy("month", "pickup_borough", "dropoff_borough")
            .agg(F.sum("_n").cast("bigint").alias("trips"),
                 (F.sum("_dsum").cast("double") / F.sum("_dn")).alias("avg_distance"),
                 F.sum("_rev").cast("double").alias("total_revenue")))


def approx_distinct_pickup_zones(df: DataFrame, svc: Service, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct pickup ids per pickup day from an HLL sketch.

    The sketch keeps exact coupons while a day has few distinct ids and
    switches to HLL registers beyond that (relative error about
    1.04 / sqrt(2^lg_config_k), 0.8% at the default), so small days are
    exact and large ones cost a fixed few KiB per group.  Sketches are
    mergeable, so partial aggregation absorbs a hot day on the map side."""
    return (df.groupBy(day_of(svc.pickup).alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("PULocationID", lg_config_k)).cast("bigint")
                 .alias("distinct_zones")))


# ---------------------------------------------------------------- planning reports

def zone_hourly_demand(df: DataFrame, svc: Service) -> DataFrame:
    return (df.groupBy("PULocationID", F.hour(svc.pickup).alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum(money("total_amount")).cast("double").alias("total_revenue")))


def payment_type_mix(df: DataFrame, svc: Service) -> DataFrame:
    """The month total comes from a window over the already aggregated rows
    (a handful per month), so no raw trip is shuffled twice."""
    g = (df.groupBy(month_label(svc.pickup).alias("month"), "payment_type")
         .agg(F.count(F.lit(1)).alias("trips")))
    total = F.sum("trips").over(Window.partitionBy("month"))
    return g.withColumn("share", F.col("trips") / total.cast("double"))


def tip_rate_by_borough(df: DataFrame, zones: DataFrame) -> DataFrame:
    card = df.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0))
    pre = (card.groupBy("PULocationID")
           .agg(F.count(F.lit(1)).alias("_n"), F.sum(money("tip_amount")).alias("_tip"),
                F.sum(money("fare_amount")).alias("_fare")))
    z = zones.select(F.col("LocationID").alias("_zid"), F.col("Borough").alias("borough"))
    return (pre.join(z, pre["PULocationID"] == z["_zid"], "left")
            .groupBy("borough")
            .agg(F.sum("_n").cast("bigint").alias("card_trips"),
                 (F.sum("_tip").cast("double") / F.sum("_fare").cast("double")).alias("tip_rate")))

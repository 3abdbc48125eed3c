"""Data checks a loader must know about before trusting monthly files.

All checks are single aggregations or filters.  Repeats are found by grouping
on every column (NULL equal to NULL, -0.0 equal to 0.0, as Spark's grouping
normalises them); the map-side partial aggregate collapses copies before the
shuffle, so a record repeated a million times costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstack.session import stored_side
from cabstack.schemas import Service

FILE_MONTH = r"_tripdata_([0-9]{4}-[0-9]{2})"


def file_month(col: str = "source_file"):
    """The yyyy-MM in a monthly file name."""
    return F.nullif(F.regexp_extract(F.col(col), FILE_MONTH, 1), F.lit(""))


def out_of_month(df: DataFrame, svc: Service) -> DataFrame:
    """Rows whose pickup month differs from the month in their file name."""
    return (df.withColumn("file_month", file_month())
            .withColumn("pickup_month", F.date_format(svc.pickup, "yyyy-MM"))
            .where(~F.col("file_month").eqNullSafe(F.col("pickup_month"))))


def duplicate_records(df: DataFrame, cols: list[str]) -> DataFrame:
    """Records (over ``cols``) held by two or more rows, with n_rows and n_files."""
    return (df.groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.size(F.collect_set("source_file")).cast("bigint").alias("n_files"))
            .where(F.col("n_rows") >= 2))


def file_quality(df: DataFrame, zones: DataFrame, svc: Service) -> DataFrame:
    """Per source file: rows and counts of each fault (see the column names)."""
    keys = zones.select("LocationID").where(F.col("LocationID").isNotNull()).distinct()
    pu = keys.select(F.col("LocationID").alias("_pu"), F.lit(True).alias("_pu_ok"))
    do = keys.select(F.col("LocationID").alias("_do"), F.lit(True).alias("_do_ok"))
    t = (df.join(pu, df["PULocationID"] == pu["_pu"], "left")
         .join(do, F.col("DOLocationID") == do["_do"], "left"))
    orphan = ((F.col("PULocationID").isNotNull() & F.col("_pu_ok").isNull())
              | (F.col("DOLocationID").isNotNull() & F.col("_do_ok").isNull()))
    fm = file_month()
    per_file = t.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("PULocationID").isNull() | F.col("DOLocationID").isNull()).alias("null_location_rows"),
        F.count_if(orphan).alias("orphan_location_rows"),
        F.count_if(F.col("fare_amount") == 0).alias("zero_fare_rows"),
        F.count_if(F.col("trip_distance").isNull()).alias("null_distance_rows"),
        F.count_if(F.col("trip_distance") >= 100).alias("absurd_distance_rows"),
        F.count_if(F.col(svc.dropoff) < F.col(svc.pickup)).alias("negative_duration_rows"),
        F.count_if(~fm.eqNullSafe(F.date_format(svc.pickup, "yyyy-MM"))).alias("out_of_month_rows"),
    )
    distinct_rows = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
                     .groupBy("source_file").agg(F.count(F.lit(1)).alias("_distinct")))
    return (per_file.join(distinct_rows, "source_file", "left")
            .withColumn("repeated_rows", F.col("rows") - F.col("_distinct"))
            .drop("_distinct"))


def fare_rate_outliers(df: DataFrame, svc: Service, low: float = 0.01, high: float = 0.99,
                       accuracy: int = 10_000) -> DataFrame:
    """Trips whose fare per mile lies outside their pickup zone's [low, high]
    percentile band.

    The band comes from ``percentile_approx`` per zone - a mergeable sketch,
    so a zone holding a third of all trips is summarised map-side - and the
    per-zone bounds (one row per zone) are joined back behind a size check."""
    from cabstack.session import stored_side
    rated = (df.where((F.col("trip_distance") > 0) & (F.col("fare_amount") > 0) & F.col("PULocationID").isNotNull())
             .withColumn("fare_per_mile", F.col("fare_amount") / F.col("trip_distance")))
    bands = (rated.groupBy("PULocationID")
             .agg(F.percentile_approx("fare_per_mile", [low, high], accuracy).alias("_b"))
             .select("PULocationID", F.col("_b")[0].alias("low_rate"), F.col("_b")[1].alias("high_rate")))
    return (rated.join(stored_side(bands), "PULocationID")
            .where((F.col("fare_per_mile") < F.col("low_rate")) | (F.col("fare_per_mile") > F.col("high_rate")))
            .select("PULocationID", svc.pickup, "trip_distance", "fare_amount", "fare_per_mile",
                    "low_rate", "high_rate", "source_file"))

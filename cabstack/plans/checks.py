"""Data-quality jobs over the delivered trip tables and file names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstack.operators import quality as Q
from cabstack.schemas import GREEN, YELLOW, YELLOW_COLUMNS
from cabstack.session import row_count
from cabstack.sources.csv_lines import file_name_parts
from cabstack.sources.tables import read_table, read_trips, read_zones


def file_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly source file (both services): rows and fault counts."""
    zones = read_zones(spark, root)
    y = Q.file_quality(read_trips(spark, root, YELLOW), zones, YELLOW)
    g = Q.file_quality(read_trips(spark, root, GREEN), zones, GREEN)
    return y.unionByName(g)


def _quality_sql(table: str, pickup: str, dropoff: str) -> str:
    return f"""
SELECT source_file, count(*) AS rows,
  count(*) FILTER (WHERE PULocationID IS NULL OR DOLocationID IS NULL) AS null_location_rows,
  count(*) FILTER (WHERE (PULocationID IS NOT NULL AND PULocationID NOT IN (SELECT LocationID FROM taxi_zones
                                                                        WHERE LocationID IS NOT NULL))
                      OR (DOLocationID IS NOT NULL AND DOLocationID NOT IN (SELECT LocationID FROM taxi_zones
                                                                        WHERE LocationID IS NOT NULL)))
    AS orphan_location_rows,
  count(*) FILTER (WHERE fare_amount = 0) AS zero_fare_rows,
  count(*) FILTER (WHERE trip_distance IS NULL) AS null_distance_rows,
  count(*) FILTER (WHERE trip_distance >= 100) AS absurd_distance_rows,
  count(*) FILTER (WHERE {dropoff} < {pickup}) AS negative_duration_rows,
  count(*) FILTER (WHERE regexp_extract(source_file, '_tripdata_([0-9]{{4}}-[0-9]{{2}})', 1)
                         IS DISTINCT FROM strftime({pickup}, '%Y-%m')) AS out_of_month_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table} d WHERE d.source_file = t.source_file))
    AS repeated_rows
FROM {table} t GROUP BY source_file"""


FILE_QUALITY_REPORT_SQL = (_quality_sql("yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime")
                           + "\nUNION ALL" + _quality_sql("green_trips", "lpep_pickup_datetime",
                                                           "lpep_dropoff_datetime"))


def out_of_month_trips(spark: SparkSession, root: str) -> DataFrame:
    return Q.out_of_month(read_trips(spark, root, YELLOW), YELLOW)


OUT_OF_MONTH_TRIPS_SQL = """
SELECT *, regexp_extract(source_file, '_tripdata_([0-9]{4}-[0-9]{2})', 1) AS file_month,
       strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month
FROM yellow_trips
WHERE regexp_extract(source_file, '_tripdata_([0-9]{4}-[0-9]{2})', 1) <> strftime(tpep_pickup_datetime, '%Y-%m')
"""


def duplicate_trip_rows(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_records(read_trips(spark, root, YELLOW), list(YELLOW_COLUMNS))


_ALL = ", ".join(YELLOW_COLUMNS)
DUPLICATE_TRIP_ROWS_SQL = f"""
SELECT {_ALL}, count(*) AS n_rows, count(DISTINCT source_file) AS n_files
FROM (SELECT * REPLACE (
        CASE WHEN trip_distance = 0 THEN 0.0 ELSE trip_distance END AS trip_distance,
        CASE WHEN fare_amount = 0 THEN 0.0 ELSE fare_amount END AS fare_amount,
        CASE WHEN extra = 0 THEN 0.0 ELSE extra END AS extra,
        CASE WHEN mta_tax = 0 THEN 0.0 ELSE mta_tax END AS mta_tax,
        CASE WHEN tip_amount = 0 THEN 0.0 ELSE tip_amount END AS tip_amount,
        CASE WHEN tolls_amount = 0 THEN 0.0 ELSE tolls_amount END AS tolls_amount,
        CASE WHEN improvement_surcharge = 0 THEN 0.0 ELSE improvement_surcharge END AS improvement_surcharge,
        CASE WHEN total_amount = 0 THEN 0.0 ELSE total_amount END AS total_amount,
        CASE WHEN congestion_surcharge = 0 THEN 0.0 ELSE congestion_surcharge END AS congestion_surcharge)
      FROM yellow_trips)
GROUP BY ALL HAVING count(*) >= 2
"""


def describe_trip_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per column: position, name, Spark SQL type, and the table's row
    and column counts.  The counts come from one aggregate over the table."""
    df = read_trips(spark, root, YELLOW)
    n_rows = row_count(df)
    fields = df.schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString(), n_rows, len(fields)) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, "
                                       "n_rows bigint, n_columns int")


def source_file_months(spark: SparkSession, root: str) -> DataFrame:
    """Parse every distinct source file name of the CSV landings and both trip tables."""
    names = (read_table(spark, root, "trip_csv_lines").select("source_file")
             .unionByName(read_trips(spark, root, YELLOW).select("source_file"))
             .unionByName(read_trips(spark, root, GREEN).select("source_file"))
             .distinct())
    parts = file_name_parts()
    return names.select("source_file", *[parts[c].alias(c) for c in
                                         ("filename", "service", "month", "month_underscore", "chunk", "format")])


SOURCE_FILE_MONTHS_SQL = r"""
WITH n AS (
  SELECT source_file FROM trip_csv_lines UNION SELECT source_file FROM yellow_trips
  UNION SELECT source_file FROM green_trips),
p AS (SELECT source_file,
        regexp_matches(source_file, '^(yellow|green)_tripdata_([0-9]{4})-([0-9]{2})(-[0-9]+)?\.(csv\.gz|csv|parquet)$') AS ok
      FROM n)
SELECT source_file, regexp_replace(source_file, '\.gz$', '') AS filename,
  CASE WHEN ok THEN regexp_extract(source_file, '^(yellow|green)_', 1) END AS service,
  CASE WHEN ok THEN regexp_extract(source_file, '_tripdata_([0-9]{4}-[0-9]{2})', 1) END AS month,
  CASE WHEN ok THEN replace(regexp_extract(source_file, '_tripdata_([0-9]{4}-[0-9]{2})', 1), '-', '_') END
    AS month_underscore,
  CASE WHEN ok THEN TRY_CAST(nullif(regexp_extract(source_file, '_tripdata_[0-9]{4}-[0-9]{2}-([0-9]+)\.', 1), '')
                             AS INTEGER) END AS chunk,
  CASE WHEN ok THEN regexp_extract(source_file, '\.(csv\.gz|csv|parquet)$', 1) END AS format
FROM p
"""


DESCRIBE_TRIP_TABLE_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
       (SELECT count(*) FROM yellow_trips) AS n_rows,
       CAST(count(*) OVER () AS INTEGER) AS n_columns
FROM information_schema.columns WHERE table_name = 'yellow_trips'
"""


def fare_outliers(spark: SparkSession, root: str, svc: str = "yellow", low: float = 0.01,
                  high: float = 0.99) -> DataFrame:
    """Trips whose fare per mile is outside their pickup zone's 1st-99th
    percentile band: likely keying errors or meter faults to review."""
    from cabstack.schemas import service
    s = service(svc)
    return Q.fare_rate_outliers(read_trips(spark, root, s), s, low, high)

"""Service column lists and type profiles.

Yellow and green trips differ only in data: column order, the prefix of the
two time columns and two extra green columns.  A column's *kind* (integer,
time, text, decimal) decides how CSV text is validated; a *profile* decides
the Spark type a kind becomes:

    frame      integers bigint, money double, times timestamp_ntz
    staged     ids and codes text, counts int, money double, times timestamp_ntz
    warehouse  ids and codes text, counts bigint, money decimal(38,9), times timestamp
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Column order of the yellow monthly files.
YELLOW_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
)

# Column order of the green monthly files.
GREEN_COLUMNS = (
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
    "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type",
    "congestion_surcharge",
)

# Columns holding whole numbers in the source files.
INTEGER_COLUMNS = frozenset({
    "VendorID", "passenger_count", "RatecodeID", "PULocationID", "DOLocationID",
    "payment_type", "trip_type",
})
# Columns the staged and warehouse tables keep as text (ids and codes).
TEXT_CODE_COLUMNS = frozenset({"VendorID", "RatecodeID", "PULocationID", "DOLocationID"})
TEXT_COLUMNS = frozenset({"store_and_fwd_flag"})

MONEY = T.DecimalType(38, 9)


# What the columns of a loaded table mean.
DESCRIPTIONS = {
    "unique_row_id": "Content key of the trip",
    "filename": "File the trip came from",
    "VendorID": "Provider of the trip record",
    "tpep_pickup_datetime": "When the meter was switched on",
    "tpep_dropoff_datetime": "When the meter was switched off",
    "lpep_pickup_datetime": "When the meter was switched on",
    "lpep_dropoff_datetime": "When the meter was switched off",
    "passenger_count": "Passengers, as entered by the driver",
    "trip_distance": "Miles by the meter",
    "RatecodeID": "Rate in force at the end of the trip",
    "store_and_fwd_flag": "Y if the record waited in the vehicle for a connection",
    "PULocationID": "Zone where the trip began",
    "DOLocationID": "Zone where the trip ended",
    "payment_type": "How the passenger paid",
    "fare_amount": "Fare by time and distance",
    "extra": "Other extras and surcharges",
    "mta_tax": "Tax charged by the metered rate",
    "tip_amount": "Tips paid by card",
    "tolls_amount": "All tolls of the trip",
    "ehail_fee": "Fee for trips hailed by app",
    "improvement_surcharge": "Surcharge at the start of the trip",
    "total_amount": "All charges but cash tips",
    "trip_type": "Street hail or dispatch",
    "congestion_surcharge": "Surcharge for driving in the congestion zone",
    "pickup_day": "Day the trip began; the table is partitioned by it",
}


def described(schema: T.StructType) -> T.StructType:
    """``schema`` with a comment on each column that has a description."""
    return T.StructType([T.StructField(f.name, f.dataType, f.nullable, {"comment": DESCRIPTIONS[f.name]})
                         if f.name in DESCRIPTIONS else f for f in schema.fields])


@dataclass(frozen=True)
class Service:
    name: str
    columns: tuple[str, ...]
    pickup: str
    dropoff: str
    table: str

    def kind(self, col: str) -> str:
        if col in (self.pickup, self.dropoff):
            return "time"
        if col in INTEGER_COLUMNS:
            return "integer"
        if col in TEXT_COLUMNS:
            return "text"
        return "decimal"

    def spark_type(self, col: str, profile: str) -> T.DataType:
        kind = self.kind(col)
        if kind == "text":
            return T.StringType()
        if kind == "time":
            return T.TimestampType() if profile == "warehouse" else T.TimestampNTZType()
        if kind == "decimal":
            return MONEY if profile == "warehouse" else T.DoubleType()
        # integers
        if profile == "frame":
            return T.LongType()
        if col in TEXT_CODE_COLUMNS:
            return T.StringType()
        if col == "trip_type" and profile == "warehouse":
            return T.StringType()
        return T.IntegerType() if profile == "staged" else T.LongType()

    def schema(self, profile: str) -> T.StructType:
        return T.StructType([T.StructField(c, self.spark_type(c, profile), True) for c in self.columns])


YELLOW = Service("yellow", YELLOW_COLUMNS, "tpep_pickup_datetime", "tpep_dropoff_datetime", "yellow_trips")
GREEN = Service("green", GREEN_COLUMNS, "lpep_pickup_datetime", "lpep_dropoff_datetime", "green_trips")
SERVICES = {"yellow": YELLOW, "green": GREEN}


def service(name: str) -> Service:
    try:
        return SERVICES[name]
    except KeyError:
        raise ValueError(f"unknown service {name!r}; expected one of {sorted(SERVICES)}") from None


def target_schema(svc: Service, profile: str) -> T.StructType:
    """Schema of a keyed target table: unique_row_id and filename first."""
    key_type = T.BinaryType() if profile == "warehouse" else T.StringType()
    fields = [T.StructField("unique_row_id", key_type, True), T.StructField("filename", T.StringType(), True)]
    return T.StructType(fields + list(svc.schema(profile).fields))

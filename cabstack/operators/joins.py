"""Zone lookups and the join shapes used to label trips.

The zone table is a small dimension read from its own file, so Spark knows its
size and broadcasts it by itself; trips are then not shuffled for a lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstack.functions.expressions import zone_label

def zone_columns(zones: DataFrame, prefix: str, cols=("LocationID", "Borough", "Zone", "service_zone")) -> DataFrame:
    return zones.select(*[F.col(c).alias(f"{prefix}{c}") for c in cols])


def with_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Inner lookup of each trip's pickup zone: adds pickup_borough, pickup_zone."""
    z = zones.select(F.col("LocationID").alias("_pu_id"),
                                       F.col("Borough").alias("pickup_borough"),
                                       F.col("Zone").alias("pickup_zone"))
    return trips.join(z, trips["PULocationID"] == z["_pu_id"], "inner").drop("_pu_id")


def with_all_zone_columns(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip column, then the pickup zone's columns (pu_) and drop-off's (do_).

    Equivalent to the comma join ``FROM trips t, zones zpu, zones zdo WHERE
    t.PULocationID = zpu.LocationID AND t.DOLocationID = zdo.LocationID``."""
    pu = zone_columns(zones, "pu_")
    do = zone_columns(zones, "do_")
    return (trips.join(pu, trips["PULocationID"] == pu["pu_LocationID"], "inner")
            .join(do, F.col("DOLocationID") == do["do_LocationID"], "inner"))


def _labels(zones: DataFrame, id_name: str, label_name: str) -> DataFrame:
    return zones.select(F.col("LocationID").alias(id_name),
                        zone_label("Borough", "Zone").alias(label_name))


def labelled_trips(trips: DataFrame, zones: DataFrame, how: str = "inner") -> DataFrame:
    """Trips with pickup_loc and dropoff_loc labels.

    ``inner`` keeps trips whose two ids are known; ``left`` keeps every trip and
    labels a NULL or unknown id with the separator alone."""
    pu = _labels(zones, "_pu_id", "pickup_loc")
    do = _labels(zones, "_do_id", "dropoff_loc")
    out = (trips.join(pu, trips["PULocationID"] == pu["_pu_id"], how)
           .join(do, F.col("DOLocationID") == do["_do_id"], how))
    empty = zone_label(F.lit(None), F.lit(None))
    return out.select(
        *trips.columns,
        F.coalesce("pickup_loc", empty).alias("pickup_loc"),
        F.coalesce("dropoff_loc", empty).alias("dropoff_loc"),
    )


def labelled_trips_right(trips: DataFrame, zones: DataFrame, keep: list[str]) -> DataFrame:
    """``trips RIGHT JOIN zones pu ... RIGHT JOIN zones do ...`` without shuffling trips.

    The first right join keeps unused pickup zones with NULL drop-off ids, which
    the second right join then loses; so the result is (a) the inner-labelled
    trips plus (b) one row per zone that no row of (a) has as drop-off zone.
    (b) is computed from the distinct drop-off ids of (a) - a set no larger
    than the zone table - so trips are only scanned, never shuffled."""
    inner = labelled_trips(trips, zones, "inner")
    matched = inner.select(F.col("DOLocationID").alias("_do_id")).distinct()
    empty = zone_label(F.lit(None), F.lit(None))
    unmatched_do = (zones.join(matched, zones["LocationID"] == matched["_do_id"], "left_anti")
                    .select(*[F.lit(None).cast(trips.schema[c].dataType).alias(c) for c in keep],
                            empty.alias("pickup_loc"),
                            zone_label("Borough", "Zone").alias("dropoff_loc")))
    return inner.select(*keep, "pickup_loc", "dropoff_loc").unionByName(unmatched_do)


def zone_key_stats(zones: DataFrame) -> tuple[int, int]:
    """(rows, rows with a NULL LocationID) of a dimension: one small aggregate."""
    r = zones.agg(F.count(F.lit(1)).alias("n"),
                  F.count_if(F.col("LocationID").isNull()).alias("nn")).first()
    return int(r["n"]), int(r["nn"])


def not_in_zones(trips: DataFrame, zones: DataFrame, cols=("PULocationID", "DOLocationID")) -> DataFrame:
    """Rows where any of ``cols`` is ``NOT IN (SELECT LocationID FROM zones)``.

    SQL's NOT IN is not an anti join: a NULL trip id is never an orphan, one
    NULL key in the dimension makes every NOT IN unknown (no rows), and an
    empty dimension makes every NOT IN true (all rows).  The dimension's size
    and NULL count are read first; the lookups are then left joins on its
    distinct non-NULL keys, broadcast when proved small."""
    n, nn = zone_key_stats(zones)
    if n == 0:
        return trips
    if nn > 0:
        return trips.where(F.lit(False))
    keys = zones.select("LocationID").where(F.col("LocationID").isNotNull()).distinct()
    out = trips
    conds = []
    for i, c in enumerate(cols):
        k = keys.select(F.col("LocationID").alias(f"_k{i}"), F.lit(True).alias(f"_f{i}"))
        out = out.join(k, out[c] == k[f"_k{i}"], "left")
        conds.append(F.col(c).isNotNull() & F.col(f"_f{i}").isNull())
    cond = conds[0]
    for c in conds[1:]:
        cond = cond | c
    return out.where(cond).select(*trips.columns)

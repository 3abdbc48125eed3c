"""Zone joins: NOT IN null logic, labels for unknown ids, and the right-join shape."""

from __future__ import annotations

import pytest

from cabstack.operators import joins as J

TRIPS = "PULocationID bigint, DOLocationID bigint, total_amount double"
ZONES = "LocationID bigint, Borough string, Zone string, service_zone string"


@pytest.fixture(scope="module")
def trips(spark):
    # made-up trips: known ids, an unknown id (99), NULL ids
    return spark.createDataFrame([(1, 2, 10.0), (1, 99, 11.0), (None, 2, 12.0), (99, None, 13.0), (None, None, 14.0)],
                                 TRIPS)


def _totals(df):
    return sorted(r.total_amount for r in df.collect())


def test_not_in_ordinary(spark, trips):
    zones = spark.createDataFrame([(1, "B", "Z", None), (2, None, "Y", None)], ZONES)
    assert _totals(J.not_in_zones(trips, zones)) == [11.0, 13.0]


def test_not_in_with_null_key_returns_nothing(spark, trips):
    zones = spark.createDataFrame([(1, "B", "Z", None), (None, "N", "N", None)], ZONES)
    assert J.not_in_zones(trips, zones).count() == 0


def test_not_in_with_empty_dimension_returns_everything(spark, trips):
    zones = spark.createDataFrame([], ZONES)
    assert J.not_in_zones(trips, zones).count() == 5


def test_left_labels_keep_every_trip(spark, trips):
    zones = spark.createDataFrame([(1, "B", "Z", None), (2, None, "Y", None)], ZONES)
    got = sorted((r.total_amount, r.pickup_loc, r.dropoff_loc) for r in J.labelled_trips(trips, zones, "left").collect())
    assert got == [(10.0, "B | Z", " | Y"), (11.0, "B | Z", " | "), (12.0, " | ", " | Y"), (13.0, " | ", " | "),
                   (14.0, " | ", " | ")]


def test_right_labels(spark, trips):
    zones = spark.createDataFrame([(1, "B", "Z", None), (2, None, "Y", None), (3, "C", "X", None)], ZONES)
    out = J.labelled_trips_right(trips, zones, ["total_amount"])
    got = sorted(((r.total_amount or 0.0), r.pickup_loc, r.dropoff_loc) for r in out.collect())
    # trip 10 is fully matched; zones 1 and 3 are drop-off zones of no matched trip
    assert got == [(0.0, " | ", "B | Z"), (0.0, " | ", "C | X"), (10.0, "B | Z", " | Y")]


def test_stored_side_is_broadcast_by_its_size(spark):
    from cabstack.session import stored_side
    from tests.plans import plan_text
    big = spark.range(0, 1000).withColumnRenamed("id", "k")
    joined = big.join(stored_side(spark.range(0, 10).withColumnRenamed("id", "k")), "k")
    assert "BroadcastHashJoin" in plan_text(joined) and joined.count() == 10

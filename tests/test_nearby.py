"""Totals around positions against brute force.  All places are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F
from abode.operators import amenities as A
from tests.conftest import listing, listings_df


def spots(seed, n):
    """Most in a crowded square kilometer, some far off and some beyond the pole."""
    rng = random.Random(seed)
    some = [(25.04 + rng.random() / 100, 121.5 + rng.random() / 100) for _ in range(n)]
    return some + [(25.04, 121.5), (25.1, 121.5), (24.0, 120.0), (121.5, 25.04), (90.0, 0.0)]


def test_amenities_are_counted_without_a_row_per_pair(spark):
    homes = [listing(i, lat=a, lon=b) for i, (a, b) in enumerate(spots(4, 50))]
    pois = spark.createDataFrame([(i, a, b, None, "cafe") for i, (a, b) in enumerate(spots(5, 50))],
                                 "poi_id BIGINT, lat DOUBLE, lon DOUBLE, station_type STRING, category STRING")
    counts = A.amenity_counts(listings_df(spark, homes), pois)
    assert "ATAN2" not in counts._jdf.queryExecution().executedPlan().toString()
    near = A.nearby_pairs(listings_df(spark, homes), pois).groupBy("listing_id").agg(F.count("*").alias("n"), F.min("poi_id").alias("first"))
    assert {(r.listing_id, r.n, r.first_poi_id) for r in counts.collect()} == {tuple(r) for r in near.collect()}

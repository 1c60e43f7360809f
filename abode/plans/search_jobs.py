"""Listing search jobs with the example criteria the service documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abode.functions.geo import haversine_km
from abode.operators import search as S
from abode.sources import tables as T

# The documented example request: a point by Taipei Main Station, a 5 km
# radius, the three example conditions and the example label lists.
PROBE_POINT = (25.0479, 121.5173)
PROBE_RADIUS_KM = 5.0
EXAMPLE_CRITERIA = S.Criteria(
    location=PROBE_POINT,
    distance=PROBE_RADIUS_KM,
    price="price <= 24000000",
    age="age <= 10",
    size="size >= 30",
    labels_to_exclude=("temple", "funeral_home"),
    labels_to_include=("hospital", "MRT station"),
)


def haversine_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance in km from every listing with coordinates to the probe point."""
    lat, lon = PROBE_POINT
    return (T.listings(spark, root)
            .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select("listing_id", haversine_km(F.col("latitude"), F.col("longitude"),
                                               F.lit(lat), F.lit(lon)).alias("distance_km"))
            .dropDuplicates(["listing_id"]))


def _ids(spark: SparkSession, root: str, criteria: S.Criteria) -> DataFrame:
    return S.matching_ids(T.listings(spark, root), criteria)


def radius_filter(spark: SparkSession, root: str) -> DataFrame:
    """Listings within 5 km of the probe point."""
    return _ids(spark, root, S.Criteria(location=PROBE_POINT, distance=PROBE_RADIUS_KM))


def price_filter(spark: SparkSession, root: str) -> DataFrame:
    return _ids(spark, root, S.Criteria(price=EXAMPLE_CRITERIA.price))


def age_filter(spark: SparkSession, root: str) -> DataFrame:
    return _ids(spark, root, S.Criteria(age=EXAMPLE_CRITERIA.age))


def size_filter(spark: SparkSession, root: str) -> DataFrame:
    return _ids(spark, root, S.Criteria(size=EXAMPLE_CRITERIA.size))


def labels_exclude(spark: SparkSession, root: str) -> DataFrame:
    return _ids(spark, root, S.Criteria(labels_to_exclude=EXAMPLE_CRITERIA.labels_to_exclude))


def labels_include(spark: SparkSession, root: str) -> DataFrame:
    return _ids(spark, root, S.Criteria(labels_to_include=EXAMPLE_CRITERIA.labels_to_include))


def listing_search(spark: SparkSession, root: str) -> DataFrame:
    """The first ten listings meeting the example criteria, ``(rank, listing_id)``."""
    return S.first_matches(T.listings(spark, root), EXAMPLE_CRITERIA)


def first_n(spark: SparkSession, root: str) -> DataFrame:
    """At most ten listings per stored address, smallest listing_id first."""
    pairs = (T.listings(spark, root).where(F.col("address").isNotNull())
             .select("address", "listing_id").distinct())
    return S.first_per_group(pairs, "address", "listing_id").select("address", "rank", "listing_id")


# Reference SQL (DuckDB dialect, over the input tables as views) stating what
# the jobs above return; the test suite compares each job with it.

_PROBE_DISTANCE_SQL = """
    6371.0 * 2 * atan2(sqrt(pow(sin((radians(25.0479) - radians(latitude)) / 2), 2)
                           + cos(radians(latitude)) * cos(radians(25.0479))
                             * pow(sin((radians(121.5173) - radians(longitude)) / 2), 2)),
                      sqrt(greatest(0, 1 - (pow(sin((radians(25.0479) - radians(latitude)) / 2), 2)
                           + cos(radians(latitude)) * cos(radians(25.0479))
                             * pow(sin((radians(121.5173) - radians(longitude)) / 2), 2)))))
"""

HAVERSINE_DISTANCE_SQL = f"""
SELECT DISTINCT listing_id, {_PROBE_DISTANCE_SQL} AS distance_km
FROM listings WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

RADIUS_FILTER_SQL = f"""
SELECT DISTINCT listing_id FROM listings
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND {_PROBE_DISTANCE_SQL} <= 5.0
"""

PRICE_FILTER_SQL = "SELECT DISTINCT listing_id FROM listings WHERE price IS NULL OR price <= 24000000"
AGE_FILTER_SQL = "SELECT DISTINCT listing_id FROM listings WHERE age IS NULL OR age <= 10"
SIZE_FILTER_SQL = "SELECT DISTINCT listing_id FROM listings WHERE size IS NULL OR size >= 30"

_EXCLUDES_SQL = ("NOT coalesce(list_contains(label, 'temple'), false) "
                 "AND NOT coalesce(list_contains(label, 'funeral_home'), false)")
_INCLUDES_SQL = ("coalesce(list_contains(label, 'hospital'), false) "
                 "AND coalesce(list_contains(label, 'MRT station'), false)")

LABELS_EXCLUDE_SQL = f"SELECT DISTINCT listing_id FROM listings WHERE {_EXCLUDES_SQL}"
LABELS_INCLUDE_SQL = f"SELECT DISTINCT listing_id FROM listings WHERE {_INCLUDES_SQL}"

LISTING_SEARCH_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY listing_id) AS INTEGER) AS rank, listing_id
FROM (SELECT DISTINCT listing_id FROM listings
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND {_PROBE_DISTANCE_SQL} <= 5.0
        AND (price IS NULL OR price <= 24000000) AND (age IS NULL OR age <= 10)
        AND (size IS NULL OR size >= 30) AND {_EXCLUDES_SQL} AND {_INCLUDES_SQL}
      ORDER BY listing_id LIMIT 10) t
"""

FIRST_N_SQL = """
SELECT address, rank, listing_id FROM (
  SELECT address, listing_id,
         CAST(row_number() OVER (PARTITION BY address ORDER BY listing_id) AS INTEGER) AS rank
  FROM (SELECT DISTINCT address, listing_id FROM listings WHERE address IS NOT NULL) d) t
WHERE rank <= 10
"""

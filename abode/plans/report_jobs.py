"""Data-quality and inventory reports over the listing scrape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from abode.functions.text import normalized_address
from abode.operators import snapshot as SN
from abode.operators.medians import medians
from abode.plans import amenity_jobs, request_jobs
from abode.session import materialize
from abode.sources import tables as T

QUALITY_COLUMNS = T.LISTING_COLUMNS[1:]


def listing_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Null counts per listing column over distinct listings."""
    listings = T.distinct_listings(spark, root)
    counts = listings.agg(F.count(F.lit(1)).alias("n_listings"),
                          *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in QUALITY_COLUMNS])
    return counts.select("n_listings", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_null")) for c in QUALITY_COLUMNS])).alias("s")
    ).select("s.column_name", "n_listings", "s.n_null")


def listing_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return (T.listings(spark, root).groupBy("listing_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


AREA = ["cell_lat", "cell_lon"]


def area_market_report(spark: SparkSession, root: str) -> DataFrame:
    """Listings, typical price and rail access per 0.01-degree cell, next to the
    number of searches centered there."""
    cell = [(F.floor(F.col(c) * 100) / 100).alias(name) for c, name in zip(("latitude", "longitude"), AREA)]
    placed = SN.snapshot(T.listings(spark, root)).where("coords_ok").select("listing_id", "price", *cell)
    placed = materialize(placed.join(amenity_jobs.transit_score(spark, root).select("listing_id", "score"), "listing_id"))
    supply = placed.groupBy(*AREA).agg(F.count(F.lit(1)).alias("n_listings"), F.avg("score").alias("avg_score"))
    prices = medians(placed.where("price > 0"), AREA, "price", "median_price")
    return (supply.join(prices, AREA, "left").join(request_jobs.popular_search_centers(spark, root), AREA, "full")
            .select(*AREA, F.coalesce("n_listings", F.lit(0)).cast("bigint").alias("n_listings"), "median_price", "avg_score",
                    F.coalesce("n_requests", F.lit(0)).cast("bigint").alias("n_requests")))


REPOST_KEYS = ["address", "price", "size", "bedroom", "living_room", "bathroom"]


def listing_repost_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of distinct listings sharing normalized address, price, size and rooms."""
    listings = T.distinct_listings(spark, root).withColumn("address", normalized_address(F.col("address")))
    complete = listings.where(F.greatest(*[F.col(c).isNull() for c in REPOST_KEYS]) == F.lit(False))
    return (complete.groupBy(*REPOST_KEYS)
            .agg(F.count(F.lit(1)).alias("n_listings"), F.array_sort(F.collect_list("listing_id")).alias("listing_ids"))
            .where(F.col("n_listings") >= 2))


def coordinate_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return (T.listings(spark, root).select("listing_id", SN.coordinate_issue().alias("issue"))
            .where(F.col("issue").isNotNull()).distinct())


def label_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listings carrying each exact label."""
    return (T.listings(spark, root).select("listing_id", F.explode("label").alias("label"))
            .where(F.col("label").isNotNull()).distinct()
            .groupBy("label").agg(F.count(F.lit(1)).alias("n_listings")))


HOT_SITES = 20


def hot_listing_sites(spark: SparkSession, root: str) -> DataFrame:
    """The twenty normalized addresses with the most distinct listings."""
    per = (T.listings(spark, root).where(F.col("address").isNotNull())
           .select("listing_id", normalized_address(F.col("address")).alias("address")).distinct()
           .groupBy("address").agg(F.count(F.lit(1)).alias("n_listings")))
    top = per.orderBy(F.desc("n_listings"), F.asc("address")).limit(HOT_SITES)
    return top.select(F.row_number().over(Window.orderBy(F.desc("n_listings"), F.asc("address")))
                      .cast("int").alias("rank"), "address", "n_listings")


QUANTILES = (0.25, 0.5, 0.75, 0.9)


def listing_price_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate price quartiles and 90th percentile (rank error well under 1%)."""
    prices = T.distinct_listings(spark, root).where(F.col("price") > 0)
    agg = prices.agg(F.percentile_approx("price", list(QUANTILES), 10000).alias("p"),
                     F.count(F.lit(1)).alias("n_listings"))
    return agg.select(F.posexplode("p").alias("i", "price"), "n_listings").select(
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("q"), "price", "n_listings")


# Reference SQL (DuckDB dialect).

LISTING_EXACT_DUPLICATES_SQL = """
SELECT listing_id, count(*) AS copies FROM listings GROUP BY listing_id HAVING count(*) >= 2
"""

COORDINATE_ANOMALIES_SQL = """
SELECT DISTINCT listing_id,
  CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'null'
       WHEN latitude = 0 AND longitude = 0 THEN 'zero'
       ELSE 'out_of_range' END AS issue
FROM listings
WHERE latitude IS NULL OR longitude IS NULL OR (latitude = 0 AND longitude = 0)
   OR latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180
"""

LABEL_FREQUENCY_SQL = """
SELECT label, count(*) AS n_listings
FROM (SELECT DISTINCT listing_id, unnest(label) AS label FROM listings) t
WHERE label IS NOT NULL GROUP BY label
"""

LISTING_QUALITY_REPORT_SQL = "SELECT column_name, n_listings, n_null FROM (SELECT count(*) AS n_listings, " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in QUALITY_COLUMNS) + \
    " FROM (SELECT DISTINCT * FROM listings) d) a UNPIVOT (n_null FOR column_name IN (" + \
    ", ".join(QUALITY_COLUMNS) + "))"

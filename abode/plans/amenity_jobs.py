"""Neighborhood jobs: current map nodes, amenity selection and counts, rail
scores and reports for every listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abode.operators import amenities as A
from abode.session import materialize, work_dir
from abode.sources import tables as T


def current_pois(spark: SparkSession, root: str) -> DataFrame:
    return A.current_pois(T.map_exports(spark, root))


def classified_pois(spark: SparkSession, root: str) -> DataFrame:
    """Selected current POIs with their station class and category,
    materialized once for the jobs that pair them with listings."""
    return materialize(A.classify_pois(A.select_pois(current_pois(spark, root))))


def listing_ids(spark: SparkSession, root: str) -> DataFrame:
    return T.listings(spark, root).select("listing_id").distinct()


def map_export_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Write the current POI table and the failed-export report; return the POIs."""
    exports = T.map_exports(spark, root)
    out = work_dir(spark, "map_export_ingest")
    A.current_pois(exports).write.mode("overwrite").parquet(f"{out}/current_pois")
    A.export_failures(exports).write.mode("overwrite").parquet(f"{out}/failed_exports")
    return spark.read.parquet(f"{out}/current_pois")


def poi_json_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every export element as received."""
    return A.flatten_exports(T.map_exports(spark, root))


def amenity_select(spark: SparkSession, root: str) -> DataFrame:
    return current_pois(spark, root).where(A.amenity_rule()).select("poi_id")


def station_select(spark: SparkSession, root: str) -> DataFrame:
    return current_pois(spark, root).where(A.station_rule()).select(
        "poi_id", A.tag("network").alias("network"), A.tag("operator").alias("operator"))


def poi_union(spark: SparkSession, root: str) -> DataFrame:
    return A.select_pois(current_pois(spark, root)).select("poi_id", "lat", "lon", "tags")


def station_classify(spark: SparkSession, root: str) -> DataFrame:
    return A.select_pois(current_pois(spark, root)).select("poi_id", A.station_type().alias("station_type"))


def amenity_classify(spark: SparkSession, root: str) -> DataFrame:
    return (A.select_pois(current_pois(spark, root))
            .select("poi_id", A.category().alias("category")).where(F.col("category").isNotNull()))


def poi_radius_join(spark: SparkSession, root: str) -> DataFrame:
    """Every listing and selected POI within 1000 m."""
    return A.nearby_pairs(T.listings(spark, root), classified_pois(spark, root))


def amenity_counts_table(spark: SparkSession, root: str) -> DataFrame:
    return A.amenity_counts(T.listings(spark, root), classified_pois(spark, root))


def amenity_counts(spark: SparkSession, root: str) -> DataFrame:
    return amenity_counts_table(spark, root)


def amenity_report_weekly(spark: SparkSession, root: str) -> DataFrame:
    """How each listing's amenity counts changed from one week of exports to the next."""
    return A.amenity_changes(T.listings(spark, root), T.map_exports(spark, root))


def amenity_ranking(spark: SparkSession, root: str) -> DataFrame:
    return A.rank_amenities(amenity_counts_table(spark, root)).select("listing_id", "category", "n", "rank")


def transit_score(spark: SparkSession, root: str) -> DataFrame:
    """Rail scores.  Other categories don't change them, so those aren't counted."""
    rail = classified_pois(spark, root).where(A.is_rail())
    return A.transit_scores(listing_ids(spark, root), A.amenity_counts(T.listings(spark, root), rail))


def amenity_report(spark: SparkSession, root: str) -> DataFrame:
    ranked = A.rank_amenities(amenity_counts_table(spark, root))
    return A.amenity_reports(listing_ids(spark, root), ranked)


def score_explanation(spark: SparkSession, root: str) -> DataFrame:
    return A.explain_scores(transit_score(spark, root))


def transit_score_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Listings per rail score 0 to 3, zeros included."""
    counts = transit_score(spark, root).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    scores = spark.range(4).select(F.col("id").cast("int").alias("score"))
    return scores.join(counts, "score", "left").select(
        "score", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_listings"))


def poi_category_totals(spark: SparkSession, root: str) -> DataFrame:
    return amenity_classify(spark, root).groupBy("category").agg(F.count(F.lit(1)).alias("n_pois"))


def amenity_density(spark: SparkSession, root: str) -> DataFrame:
    per = amenity_counts_table(spark, root).groupBy("listing_id").agg(
        F.sum("n").alias("s"), F.count(F.lit(1)).alias("c"))
    return listing_ids(spark, root).join(per, "listing_id", "left").select(
        "listing_id", F.coalesce(F.col("s"), F.lit(0)).cast("bigint").alias("n_amenities"),
        F.coalesce(F.col("c"), F.lit(0)).cast("int").alias("n_categories"))


def multi_radius_amenity_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.multi_radius_counts(T.listings(spark, root), classified_pois(spark, root))


def nearest_station_distance(spark: SparkSession, root: str) -> DataFrame:
    return A.nearest_stations(T.listings(spark, root), classified_pois(spark, root))


def station_spelling_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rail stations on the map that the station rules miss."""
    pois = current_pois(spark, root)
    return (pois.where(F.coalesce(A.tag("railway") == "station", F.lit(False)) & ~A.station_rule())
            .select("poi_id", A.tag("network").alias("network"), A.tag("operator").alias("operator")))


def export_failure_report(spark: SparkSession, root: str) -> DataFrame:
    return A.export_failures(T.map_exports(spark, root))


def listing_map_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How often and how recently the map around each listing was fetched."""
    return A.map_coverage(T.listings(spark, root), T.map_exports(spark, root))


def poi_version_changes(spark: SparkSession, root: str) -> DataFrame:
    return A.tag_versions(T.map_exports(spark, root))


def rating_tables(spark: SparkSession, listings: DataFrame, exports: DataFrame, out: str) -> DataFrame:
    """Score, amenity counts and report per listing, written under ``out``.

    Fails when no export succeeded: empty POIs would silently score every
    listing 0.
    """
    ok = exports.where((F.col("http_status") == 200) & F.col("elements").isNotNull())
    if ok.isEmpty():
        raise RuntimeError("no map export succeeded; refusing to score every listing 0")
    return rating_from_pois(spark, listings, A.current_pois(exports), out)


def rating_from_pois(spark: SparkSession, listings: DataFrame, pois: DataFrame, out: str) -> DataFrame:
    """Score, amenity counts and report per listing from current POIs."""
    classified = materialize(A.classify_pois(A.select_pois(pois)))
    return rating_from_counts(spark, listings, A.amenity_counts(listings, classified), out)


def rating_from_counts(spark: SparkSession, listings: DataFrame, counts: DataFrame, out: str) -> DataFrame:
    """Score, amenity totals, top category and report per listing from its
    amenity counts ``(listing_id, category, n, first_poi_id)``, with both
    tables written under ``out``."""
    counts.write.mode("overwrite").parquet(f"{out}/amenity_counts")
    ratings(listings, spark.read.parquet(f"{out}/amenity_counts")).write.mode("overwrite").parquet(f"{out}/listing_scores")
    return spark.read.parquet(f"{out}/listing_scores")


def ratings(listings: DataFrame, counts: DataFrame) -> DataFrame:
    """Score, amenity totals, top category and report per distinct listing."""
    ids = listings.select("listing_id").distinct()
    ranked = A.rank_amenities(counts)
    scores = A.transit_scores(ids, counts)
    totals = counts.groupBy("listing_id").agg(F.sum("n").alias("n_amenities"))
    top = ranked.where(F.col("rank") == 1).select("listing_id", F.col("category").alias("top_category"))
    reports = A.amenity_reports(ids, ranked)
    return (scores.join(totals, "listing_id", "left").join(top, "listing_id", "left")
             .join(reports, "listing_id", "left")
             .select("listing_id", "score", "has_mrt", "has_tra", "has_hsr",
                     F.coalesce(F.col("n_amenities"), F.lit(0)).cast("bigint").alias("n_amenities"),
                     "top_category", "report"))


def amenity_rating_batch(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end neighborhood rating from map exports and listings."""
    return rating_tables(spark, T.listings(spark, root), T.map_exports(spark, root),
                         work_dir(spark, "amenity_rating"))


# Reference SQL (DuckDB dialect, over the input tables as views) stating what
# the jobs above return; the test suite compares each job with it.

def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Great-circle km between two points, as SQL text."""
    a = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
    return f"(6371.0 * 2 * atan2(sqrt({a}), sqrt(greatest(0, 1 - {a}))))"


_AMENITY_RULE_SQL = """(
    coalesce(contains(tags['food'], 'restaurant') OR contains(tags['food'], 'cafe')
             OR contains(tags['food'], 'fast_food'), false)
 OR coalesce(contains(tags['shop'], 'convenience') OR contains(tags['shop'], 'supermarket'), false)
 OR coalesce(tags['health'] = 'hospital|clinic|dentist|pharmacy', false)
 OR coalesce(tags['leisure'] = 'park|cinema', false)
 OR coalesce(tags['amenity'] = 'fuel|post_office|atm|bank', false)
 OR coalesce(tags['transport'] = 'bus_stop', false))"""

_NAMED_SQL = " OR ".join(f"contains(coalesce(tags['{k}'], ''), '{n}')" for k in ("network", "operator")
                         for n in ("捷運", "臺灣鐵路", "台鐵", "台灣高速鐵路", "高鐵"))
_STATION_RULE_SQL = f"(coalesce(tags['railway'] = 'station', false) AND ({_NAMED_SQL}))"


def _either_contains(*needles: str) -> str:
    return " OR ".join(f"contains(coalesce(tags['{k}'], ''), '{n}')" for n in needles
                       for k in ("network", "operator"))


_STATION_TYPE_SQL = f"""CASE WHEN {_either_contains('捷運')} THEN 'mrt_station'
     WHEN {_either_contains('臺灣鐵路', '台鐵')} THEN 'tra_station'
     WHEN {_either_contains('台灣高速鐵路', '高鐵')} THEN 'hsr_station' END"""

_CATEGORY_SQL = (f"coalesce({_STATION_TYPE_SQL}, nullif(tags['amenity'], ''), nullif(tags['shop'], ''), "
                 "nullif(tags['leisure'], ''), nullif(tags['highway'], ''))")

CURRENT_POIS_SQL = """
SELECT poi_id, lat, lon, tags, export_id, fetched_at FROM (
  SELECT e.id AS poi_id, e.lat AS lat, e.lon AS lon,
         coalesce(e.tags, map([]::VARCHAR[], []::VARCHAR[])) AS tags, export_id, fetched_at,
         row_number() OVER (PARTITION BY e.id ORDER BY fetched_at DESC, export_id DESC) AS rn
  FROM (SELECT export_id, fetched_at, unnest(elements) AS e FROM map_exports
        WHERE http_status = 200 AND elements IS NOT NULL) x
  WHERE e.type = 'node' AND e.lat IS NOT NULL AND e.lon IS NOT NULL) t
WHERE rn = 1
"""

MAP_EXPORT_INGEST_SQL = CURRENT_POIS_SQL

POI_JSON_SCAN_SQL = """
SELECT export_id, CAST(pos - 1 AS INTEGER) AS pos, fetched_at, e.type AS type, e.id AS poi_id,
       e.lat AS lat, e.lon AS lon, coalesce(e.tags, map([]::VARCHAR[], []::VARCHAR[])) AS tags
FROM (SELECT export_id, fetched_at, unnest(elements) AS e,
             unnest(generate_series(1, len(elements))) AS pos
      FROM map_exports WHERE elements IS NOT NULL) x
"""

AMENITY_SELECT_SQL = f"SELECT poi_id FROM ({CURRENT_POIS_SQL}) c WHERE {_AMENITY_RULE_SQL}"

STATION_SELECT_SQL = (f"SELECT poi_id, tags['network'] AS network, tags['operator'] AS operator "
                      f"FROM ({CURRENT_POIS_SQL}) c WHERE {_STATION_RULE_SQL}")

_SELECTED_SQL = f"SELECT * FROM ({CURRENT_POIS_SQL}) c WHERE {_AMENITY_RULE_SQL} OR {_STATION_RULE_SQL}"

POI_UNION_SQL = f"SELECT poi_id, lat, lon, tags FROM ({_SELECTED_SQL}) s"

STATION_CLASSIFY_SQL = f"SELECT poi_id, {_STATION_TYPE_SQL} AS station_type FROM ({_SELECTED_SQL}) s"

_CLASSIFIED_SQL = (f"SELECT poi_id, lat, lon, {_STATION_TYPE_SQL} AS station_type, {_CATEGORY_SQL} AS category "
                   f"FROM ({_SELECTED_SQL}) s")

AMENITY_CLASSIFY_SQL = f"SELECT poi_id, category FROM ({_CLASSIFIED_SQL}) c WHERE category IS NOT NULL"

_POINTS_SQL = ("SELECT DISTINCT listing_id, latitude AS lat, longitude AS lon FROM listings "
               "WHERE latitude IS NOT NULL AND longitude IS NOT NULL")

_PAIRS_SQL = f"""
SELECT p.listing_id, c.poi_id, c.category, c.station_type,
       {haversine_sql('p.lat', 'p.lon', 'c.lat', 'c.lon')} AS distance_km
FROM ({_POINTS_SQL}) p, ({_CLASSIFIED_SQL}) c
"""

POI_RADIUS_JOIN_SQL = f"SELECT listing_id, poi_id, distance_km FROM ({_PAIRS_SQL}) x WHERE distance_km <= 1.0"

AMENITY_COUNTS_SQL = f"""
SELECT listing_id, category, count(*) AS n, min(poi_id) AS first_poi_id
FROM ({_PAIRS_SQL}) x WHERE distance_km <= 1.0 AND category IS NOT NULL
GROUP BY listing_id, category
"""

AMENITY_RANKING_SQL = f"""
SELECT listing_id, category, n,
       CAST(row_number() OVER (PARTITION BY listing_id ORDER BY n DESC, first_poi_id) AS INTEGER) AS rank
FROM ({AMENITY_COUNTS_SQL}) c
"""

TRANSIT_SCORE_SQL = f"""
SELECT l.listing_id,
       coalesce(bool_or(c.category = 'mrt_station'), false) AS has_mrt,
       coalesce(bool_or(c.category = 'tra_station'), false) AS has_tra,
       coalesce(bool_or(c.category = 'hsr_station'), false) AS has_hsr,
       CAST(coalesce(bool_or(c.category = 'mrt_station'), false) AS INTEGER)
     + CAST(coalesce(bool_or(c.category = 'tra_station'), false) AS INTEGER)
     + CAST(coalesce(bool_or(c.category = 'hsr_station'), false) AS INTEGER) AS score
FROM (SELECT DISTINCT listing_id FROM listings) l
LEFT JOIN ({AMENITY_COUNTS_SQL}) c USING (listing_id)
GROUP BY l.listing_id
"""

TRANSIT_SCORE_DISTRIBUTION_SQL = f"""
SELECT s.score, coalesce(t.n, 0) AS n_listings
FROM (SELECT CAST(range AS INTEGER) AS score FROM range(4)) s
LEFT JOIN (SELECT score, count(*) AS n FROM ({TRANSIT_SCORE_SQL}) x GROUP BY score) t USING (score)
"""

POI_CATEGORY_TOTALS_SQL = f"SELECT category, count(*) AS n_pois FROM ({AMENITY_CLASSIFY_SQL}) a GROUP BY category"

AMENITY_DENSITY_SQL = f"""
SELECT l.listing_id, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS n_amenities,
       CAST(count(c.category) AS INTEGER) AS n_categories
FROM (SELECT DISTINCT listing_id FROM listings) l
LEFT JOIN ({AMENITY_COUNTS_SQL}) c USING (listing_id)
GROUP BY l.listing_id
"""

MULTI_RADIUS_AMENITY_COUNTS_SQL = f"""
SELECT listing_id, r.radius_m, category, count(*) AS n
FROM ({_PAIRS_SQL}) x, (SELECT CAST(unnest([500, 1000, 2000]) AS INTEGER) AS radius_m) r
WHERE category IS NOT NULL AND distance_km <= r.radius_m / 1000.0
GROUP BY listing_id, r.radius_m, category
"""

NEAREST_STATION_DISTANCE_SQL = f"""
SELECT listing_id, station_type, poi_id, distance_km FROM (
  SELECT listing_id, station_type, poi_id, distance_km,
         row_number() OVER (PARTITION BY listing_id, station_type ORDER BY distance_km, poi_id) AS rn
  FROM ({_PAIRS_SQL}) x WHERE station_type IS NOT NULL) t
WHERE rn = 1
"""

STATION_SPELLING_AUDIT_SQL = (f"SELECT poi_id, tags['network'] AS network, tags['operator'] AS operator "
                              f"FROM ({CURRENT_POIS_SQL}) c "
                              f"WHERE coalesce(tags['railway'] = 'station', false) AND NOT {_STATION_RULE_SQL}")

EXPORT_FAILURE_REPORT_SQL = """
SELECT export_id, fetched_at, http_status,
       CASE WHEN http_status <> 200 THEN 'http_error' WHEN elements IS NULL THEN 'no_elements'
            ELSE 'empty' END AS problem
FROM map_exports WHERE http_status <> 200 OR elements IS NULL OR len(elements) = 0
"""

POI_VERSION_CHANGES_SQL = """
SELECT poi_id, CAST(count(DISTINCT tk) AS INTEGER) AS n_versions,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (SELECT e.id AS poi_id, fetched_at,
             list_sort(map_entries(coalesce(e.tags, map([]::VARCHAR[], []::VARCHAR[])))) AS tk
      FROM (SELECT fetched_at, unnest(elements) AS e FROM map_exports
            WHERE http_status = 200 AND elements IS NOT NULL) x
      WHERE e.type = 'node' AND e.lat IS NOT NULL AND e.lon IS NOT NULL) t
GROUP BY poi_id HAVING count(DISTINCT tk) >= 2
"""

LISTING_MAP_COVERAGE_SQL = f"""
SELECT l.listing_id, count(x.export_id) AS n_exports, max(x.fetched_at) AS last_fetched_at
FROM (SELECT DISTINCT listing_id, latitude, longitude FROM listings) l
LEFT JOIN (SELECT * FROM map_exports WHERE http_status = 200 AND len(elements) > 0) x
  ON {haversine_sql('l.latitude', 'l.longitude', 'x.center_lat', 'x.center_lon')} <= x.radius_m / 1000
GROUP BY l.listing_id
"""

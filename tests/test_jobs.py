"""Whole jobs over the sample tables, compared with their reference SQL in
DuckDB, plus laws between jobs."""

import datetime
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from abode.plans import amenity_jobs as AJ
from abode.plans import chat_jobs as CJ
from abode.plans import report_jobs as RJ
from abode.plans import request_jobs as QJ
from abode.plans import search_jobs as SJ

TABLES = ["listings", "listing_updates", "map_exports", "chat_requests", "model_outputs"]

WITH_SQL = [
    (SJ.haversine_distance, SJ.HAVERSINE_DISTANCE_SQL), (SJ.radius_filter, SJ.RADIUS_FILTER_SQL),
    (SJ.price_filter, SJ.PRICE_FILTER_SQL), (SJ.age_filter, SJ.AGE_FILTER_SQL),
    (SJ.size_filter, SJ.SIZE_FILTER_SQL), (SJ.labels_exclude, SJ.LABELS_EXCLUDE_SQL),
    (SJ.labels_include, SJ.LABELS_INCLUDE_SQL), (SJ.listing_search, SJ.LISTING_SEARCH_SQL),
    (SJ.first_n, SJ.FIRST_N_SQL),
    (QJ.model_attempt_select, QJ.MODEL_ATTEMPT_SELECT_SQL), (QJ.json_block_extract, QJ.JSON_BLOCK_EXTRACT_SQL),
    (QJ.model_retry_stats, QJ.MODEL_RETRY_STATS_SQL), (QJ.request_latency, QJ.REQUEST_LATENCY_SQL),
    (AJ.listing_map_coverage, AJ.LISTING_MAP_COVERAGE_SQL),
    (AJ.map_export_ingest, AJ.MAP_EXPORT_INGEST_SQL), (AJ.poi_json_scan, AJ.POI_JSON_SCAN_SQL),
    (AJ.amenity_select, AJ.AMENITY_SELECT_SQL), (AJ.station_select, AJ.STATION_SELECT_SQL),
    (AJ.poi_union, AJ.POI_UNION_SQL), (AJ.station_classify, AJ.STATION_CLASSIFY_SQL),
    (AJ.amenity_classify, AJ.AMENITY_CLASSIFY_SQL), (AJ.poi_radius_join, AJ.POI_RADIUS_JOIN_SQL),
    (AJ.amenity_counts, AJ.AMENITY_COUNTS_SQL), (AJ.amenity_ranking, AJ.AMENITY_RANKING_SQL),
    (AJ.transit_score, AJ.TRANSIT_SCORE_SQL), (AJ.transit_score_distribution, AJ.TRANSIT_SCORE_DISTRIBUTION_SQL),
    (AJ.poi_category_totals, AJ.POI_CATEGORY_TOTALS_SQL), (AJ.amenity_density, AJ.AMENITY_DENSITY_SQL),
    (AJ.multi_radius_amenity_counts, AJ.MULTI_RADIUS_AMENITY_COUNTS_SQL),
    (AJ.nearest_station_distance, AJ.NEAREST_STATION_DISTANCE_SQL),
    (AJ.station_spelling_audit, AJ.STATION_SPELLING_AUDIT_SQL),
    (AJ.export_failure_report, AJ.EXPORT_FAILURE_REPORT_SQL),
    (AJ.poi_version_changes, AJ.POI_VERSION_CHANGES_SQL),
    
    
    (RJ.listing_exact_duplicates, RJ.LISTING_EXACT_DUPLICATES_SQL),
    (RJ.coordinate_anomalies, RJ.COORDINATE_ANOMALIES_SQL), (RJ.label_frequency, RJ.LABEL_FREQUENCY_SQL),
    (RJ.listing_quality_report, RJ.LISTING_QUALITY_REPORT_SQL),
]


def norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows(values):
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


def duck(sql, root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("job,sql", WITH_SQL, ids=[j.__name__ for j, _ in WITH_SQL])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_dir, job, sql, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables next to the sample folders")
    assert rows(job(spark, root).collect()) == rows(duck(sql, root))


def test_flagship_ids(spark, sf001):
    got = [tuple(r) for r in SJ.listing_search(spark, sf001).collect()]
    assert [r[0] for r in got] == list(range(1, len(got) + 1))
    assert [r[1] for r in got] == sorted(r[1] for r in got)


def test_reply_laws(spark, sf001):
    replies = {r.request_id: r for r in CJ.reply_assembly(spark, sf001).collect()}
    requests = {r.request_id for r in spark.read.parquet(f"{sf001}/chat_requests.parquet").collect()}
    assert set(replies) == requests
    counts = {r.request_id: r.n_results for r in QJ.result_counts(spark, sf001).collect()}
    for rid, r in replies.items():
        assert (r.error is not None) == (r.status == "empty_message")
        assert (r.reply is None) == (r.status == "empty_message")
        assert r.n_results == len(r.listing_ids) == counts[rid]
        assert (r.n_results > 0) == (r.status == "ok")


def test_search_results_keep_order(spark, sf001):
    plain = sorted(tuple(r) for r in QJ.batch_search(spark, sf001).collect())
    scored = sorted(tuple(r)[:3] for r in CJ.search_results_with_score(spark, sf001).collect())
    assert plain == scored


def test_score_distribution_sums(spark, sf001):
    dist = {r.score: r.n_listings for r in AJ.transit_score_distribution(spark, sf001).collect()}
    n = spark.read.parquet(f"{sf001}/listings.parquet").select("listing_id").distinct().count()
    assert sorted(dist) == [0, 1, 2, 3] and sum(dist.values()) == n


def test_multi_radius_is_monotone(spark, sf001):
    df = AJ.multi_radius_amenity_counts(spark, sf001)
    by = {}
    for r in df.collect():
        by.setdefault((r.listing_id, r.category), {})[r.radius_m] = r.n
    for counts in by.values():
        seq = [counts.get(m, 0) for m in (500, 1000, 2000)]
        assert seq == sorted(seq)


def test_quantiles_within_error(spark, sf001):
    prices = sorted(r[0] for r in spark.read.parquet(f"{sf001}/listings.parquet")
                    .dropDuplicates(["listing_id"]).where("price > 0").select("price").collect())
    n = len(prices)
    for r in RJ.listing_price_quantiles_approx(spark, sf001).collect():
        assert r.n_listings == n
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, p in enumerate(prices) if p == r.price]
        assert any(abs(k - target) <= max(1, 0.01 * n) for k in ranks)


def test_approx_distinct_within_error(spark, sf001):
    exact = {r.day: r.n for r in QJ.validated_requests(spark, sf001).where("status = 'ok'")
             .groupBy(QJ.utc_day(F.col("received_at")).alias("day"))
             .agg(F.count_distinct("message").alias("n")).collect()}
    approx = {r.day: r.n_messages for r in QJ.distinct_messages_approx(spark, sf001).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_conditions_and_daily_statuses(spark, sf001):
    criteria = QJ.criteria_decode(spark, sf001).where("status = 'decoded'").collect()
    from abode.functions.conditions import parse_condition
    want = [(r.request_id, f, r[f], parse_condition(r[f]) is not None, *(parse_condition(r[f]) or (None, None)))
            for r in criteria for f in ("price", "age", "size") if r[f] is not None]
    assert rows(QJ.condition_normalize(spark, sf001).collect()) == rows(want) != []
    replies = {r.request_id: r.status for r in CJ.reply_assembly(spark, sf001).select("request_id", "status").collect()}
    logged = duck("SELECT DISTINCT request_id, CAST(received_at AT TIME ZONE 'UTC' AS DATE) FROM chat_requests", sf001)
    from collections import Counter
    days = Counter((day, replies[request]) for request, day in logged)
    assert rows(CJ.request_status_daily(spark, sf001).collect()) == rows((*key, n) for key, n in days.items())

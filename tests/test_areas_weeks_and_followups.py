"""Area medians, weekly amenity changes, grid pair totals and follow-up searches,
each against a plain calculation.  All rows built here are made up for the tests."""

import datetime as dt
import math
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from abode.operators import amenities as A
from abode.operators import search as S
from abode.operators.medians import medians
from abode.plans import amenity_jobs, chat_jobs, report_jobs, request_jobs
from abode.sources import tables as T
from tests.conftest import listing, listings_df


def test_medians_of_groups_cut_into_slices(spark):
    rows = [("crowded", float(i * 7919 % 501)) for i in range(2000)] + [("even", 1.0), ("even", 4.0), ("one", 3.0), ("none", None)]
    rows += [("tied", 2.0)] * 50 + [("tied", 9.0)] * 50
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.k: r["median"] for r in medians(spark.createDataFrame(rows, "k STRING, v DOUBLE"), ["k"], "v").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    values = defaultdict(list)
    for k, v in rows:
        if v is not None:
            values[k].append(v)
    assert got == {k: median(v) for k, v in values.items()} and got["tied"] == 5.5


def test_area_report(spark, sf001):
    got = {(r.cell_lat, r.cell_lon): r for r in report_jobs.area_market_report(spark, sf001).collect()}
    scores = {r.listing_id: r.score for r in amenity_jobs.transit_score(spark, sf001).collect()}
    searches = {(r.cell_lat, r.cell_lon): r.n_requests for r in request_jobs.popular_search_centers(spark, sf001).collect()}
    homes = defaultdict(list)
    for r in T.distinct_listings(spark, sf001).collect():
        lat, lon = r.latitude, r.longitude
        if lat is not None and lon is not None and (lat, lon) != (0, 0) and abs(lat) <= 90 and abs(lon) <= 180:
            homes[math.floor(lat * 100) / 100, math.floor(lon * 100) / 100].append(r)
    assert set(got) == set(homes) | set(searches)
    for cell, r in got.items():
        prices = [h.price for h in homes[cell] if h.price is not None and h.price > 0]
        assert (r.n_listings, r.n_requests) == (len(homes[cell]), searches.get(cell, 0))
        assert r.median_price == (median(prices) if prices else None)
        ratings = [scores[h.listing_id] for h in homes[cell]]
        assert r.avg_score == (pytest.approx(sum(ratings) / len(ratings)) if ratings else None)


def test_weekly_changes_equal_counts_of_each_week(spark):
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)  # a Monday

    def node(i, lat=25.05, **tags):
        return ("node", i, lat, 121.52, tags)
    food, metro = {"food": "cafe", "amenity": "cafe"}, {"railway": "station", "network": "捷運"}
    exports = [
        (1, 0, 200, [node(1, **food), node(2, **metro)]),
        (2, 6.99, 200, [node(3, **food)]),
        (3, 7, 200, [node(1, lat=25.2, **food), node(4, **food), node(2, **metro)]),  # one moves away, one opens
        (4, 8, 500, [node(9, **food)]),
        (5, 28, 200, [node(1, **food), node(2, amenity="cafe"), node(4, **metro)]),
        (6, 29, 200, [node(4, **food), ("way", 7, 25.05, 121.52, food)]),
        (7, 40, 200, []),
    ]
    table = spark.createDataFrame([(i, start + dt.timedelta(days=d), 25.05, 121.52, 1000, status, nodes) for i, d, status, nodes in exports],
                                  T.SCHEMAS["map_exports"])
    homes = listings_df(spark, [listing(1), listing(1), listing(2), listing(3, lat=25.2), listing(4, lat=None)])
    got = {(r.listing_id, r.week, r.category): (r.n_before, r.n_after) for r in A.amenity_changes(homes, table).collect()}

    def counts(until):
        known = table.where(F.col("fetched_at") < F.lit(until))
        classified = A.classify_pois(A.select_pois(A.current_pois(known)))
        return Counter({(r.listing_id, r.category): r.n for r in A.amenity_counts(homes, classified).collect()})
    want, before = {}, counts(start + dt.timedelta(days=7))
    for week in (1, 4, 5):
        after = counts(start + dt.timedelta(days=7 * week + 7))
        want |= {(home, (start + dt.timedelta(days=7 * week)).date(), kind): (before[home, kind], after[home, kind])
                 for home, kind in before | after if before[home, kind] != after[home, kind]}
        before = after
    assert got == want and len(want) > 4


def test_weekly_changes_add_up(spark, sf001):
    changes = amenity_jobs.amenity_report_weekly(spark, sf001).collect()
    final = {(r.listing_id, r.category): r.n for r in amenity_jobs.amenity_counts(spark, sf001).collect()}
    latest = {}
    for r in sorted(changes, key=lambda r: r.week):
        key = r.listing_id, r.category
        assert r.n_before != r.n_after and latest.get(key, r.n_before) == r.n_before
        latest[key] = r.n_after
    assert latest and all(final.get(key, 0) == n for key, n in latest.items())


def test_pair_totals_equal_counted_pairs(spark, sf001):
    def cube(lat, lon, level):
        a, b = math.radians(lat), math.radians(lon)
        return [math.floor(round(6371 * v, 6) / 2.0 ** level) for v in (math.cos(a) * math.cos(b), math.cos(a) * math.sin(b), math.sin(a))]
    homes = [(r.latitude, r.longitude) for r in T.distinct_listings(spark, sf001).collect() if None not in (r.latitude, r.longitude)]
    want, radii = Counter(), defaultdict(list)
    at = {}
    for r in request_jobs.decoded_criteria(spark, sf001).collect():
        if r.location and r.distance and r.distance > 0:
            level = next((x for x in range(-10, 15) if r.distance <= 2.0 ** x), 15)
            radii[level].append(r.distance)
            if level not in at:
                at[level] = Counter(tuple(cube(*h, level)) for h in homes)
            x, y, z = cube(*r.location, level)
            want[level] += sum(at[level][x + i, y + j, z + k] for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1))
    got = {r.level: tuple(r)[1:] for r in request_jobs.search_radius_levels(spark, sf001).collect()}
    assert got == {x: (len(d), min(d), max(d), want[x]) for x, d in radii.items()}


def test_followups_keep_what_was_asked_before(spark):
    at = dt.datetime(2026, 4, 1)
    ddl = ("request_id BIGINT, session_id BIGINT, received_at TIMESTAMP, location ARRAY<DOUBLE>, distance DOUBLE, price STRING, "
           "age STRING, size STRING, labels_to_exclude ARRAY<STRING>, labels_to_include ARRAY<STRING>")
    rows = [
        (5, 1, at, [25.0, 121.5], 2.0, "price <= 5", None, None, None, ["park"]),
        (4, 1, at + dt.timedelta(1), None, None, "price <= 3", None, None, ["temple"], None),
        (3, 1, at + dt.timedelta(2), [1.0], 0.0, None, "age <= 9", None, [], None),
        (6, 1, at + dt.timedelta(2), None, None, "", None, None, None, None),
        (7, None, at, None, 5.0, None, None, None, None, None),
        (8, None, at + dt.timedelta(3), None, None, None, None, None, None, None),
    ]
    got = {r.request_id: r for r in S.with_earlier_criteria(spark.createDataFrame(rows, ddl)).collect()}
    assert len(got) == 6 and not (got[5].inherited or got[7].inherited or got[8].inherited)
    assert got[4].inherited == ["location", "distance", "labels_to_include"] and got[4].price == "price <= 3"
    assert got[3].inherited == ["location", "price", "labels_to_include"] and (got[3].distance, got[3].labels_to_exclude) == (0.0, [])
    assert got[6].inherited == ["location", "distance", "age", "labels_to_exclude", "labels_to_include"]
    assert (got[6].location, got[6].distance, got[6].price, got[6].age) == ([25.0, 121.5], 0.0, "", "age <= 9")


def test_searches_without_earlier_ones_stay_the_same(spark, sf001):
    plain = defaultdict(list)
    for r in sorted(request_jobs.batch_search(spark, sf001).collect(), key=lambda r: r["rank"]):
        plain[r.request_id].append(r.listing_id)
    got = chat_jobs.followup_search(spark, sf001).collect()
    assert len(got) == request_jobs.decoded_criteria(spark, sf001).count() and any(r.inherited for r in got)
    for r in got:
        assert r.n_results == len(r.listing_ids) and r.listing_ids == sorted(r.listing_ids)
        assert r.inherited or r.listing_ids == plain[r.request_id]

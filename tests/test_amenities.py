"""Map tags, the grid distance join, counts and scores."""

import datetime as dt
import math

from pyspark.sql import functions as F

from abode.functions.geo import haversine_py
from abode.operators import amenities as A
from abode.operators import spatial
from abode.plans import amenity_jobs
from abode.sources.tables import SCHEMAS
from tests.conftest import listing, listings_df

POI_DDL = "poi_id BIGINT, lat DOUBLE, lon DOUBLE, tags MAP<STRING,STRING>"

TAG_CASES = [
    ({"shop": "convenience"}, True, "convenience"),
    ({"shop": "convenience;tobacco"}, True, "convenience;tobacco"),
    ({"shop": "supermarket", "amenity": ""}, True, "supermarket"),
    ({"shop": "convenience", "operator": "臺北大眾捷運"}, True, "mrt_station"),
    ({"food": "cafe", "amenity": "cafe"}, True, "cafe"),
    ({"food": "fast_food"}, True, None),
    ({"transport": "bus_stop", "highway": "bus_stop"}, True, "bus_stop"),
    ({"amenity": "restaurant"}, False, None),
    ({"amenity": "bank"}, False, None),
    ({"leisure": "park"}, False, None),
    ({"health": "hospital"}, False, None),
    ({"highway": "bus_stop"}, False, None),
    ({"railway": "station", "network": "臺北捷運", "operator": "臺北大眾捷運"}, True, "mrt_station"),
    ({"railway": "station", "network": "台鐵;捷運"}, True, "mrt_station"),
    ({"railway": "station", "network": "台灣高速鐵路", "operator": "台鐵"}, True, "tra_station"),
    ({"railway": "station", "operator": "台灣高鐵"}, True, "hsr_station"),
    ({"railway": "station", "network": "臺鐵"}, False, None),
    ({"railway": "subway_entrance", "network": "臺北捷運"}, False, None),
    ({"leisure": "park|cinema"}, True, "park|cinema"),
    ({}, False, None),
]


def test_tag_rules_and_categories(spark):
    pois = spark.createDataFrame([(i, 25.0, 121.5, t) for i, (t, _, _) in enumerate(TAG_CASES)], POI_DDL)
    selected = {r.poi_id for r in A.select_pois(pois).collect()}
    cats = {r.poi_id: r.category for r in A.classify_pois(A.select_pois(pois)).collect()}
    for i, (tags, sel, cat) in enumerate(TAG_CASES):
        assert (i in selected) == sel, tags
        if sel:
            assert cats[i] == cat, tags


def test_grid_join_equals_brute_force(spark):
    pts = [(i, 25.0 + (i % 7) * 0.004, 121.5 + (i // 7) * 0.004) for i in range(49)]
    pts += [(100, 89.9999, 10.0), (101, -89.9995, -170.0), (102, 0.0, 179.9995), (103, 121.0, 25.0),
            (104, None, 121.5)]
    tgs = [(i, 25.0 + (i % 5) * 0.006, 121.5 + (i // 5) * 0.006) for i in range(25)]
    tgs += [(200, 89.9995, -170.0), (201, -89.9999, 10.0), (202, 0.0, -179.9995), (203, 59.0, -155.002)]
    p = spark.createDataFrame(pts, "pid BIGINT, lat DOUBLE, lon DOUBLE")
    t = spark.createDataFrame(tgs, "tid BIGINT, lat DOUBLE, lon DOUBLE")
    for radius in (0.5, 1.0, 2.5):
        got = {(r.pid, r.tid) for r in spatial.pairs_within(p, t, radius, "pid", "tid").collect()}
        want = {(a, b) for a, la, lo in pts for b, lb, lob in tgs
                if la is not None and haversine_py(la, lo, lb, lob) <= radius}
        assert got == want, radius
    assert (100, 200) in got and (101, 201) in got and (102, 202) in got and (103, 203) in got


def _classified(spark, rows):
    return A.classify_pois(spark.createDataFrame(rows, POI_DDL))


def test_counts_scores_and_reports(spark):
    from tests.conftest import listing, listings_df
    listings = listings_df(spark, [listing(1, lat=25.0, lon=121.5), listing(2, lat=25.0, lon=121.5),
                                   listing(3, lat=None), listing(4, lat=30.0, lon=121.5)])
    mrt = {"railway": "station", "network": "捷運"}
    rows = [(10, 25.001, 121.5, mrt), (11, 25.002, 121.5, mrt), (12, 25.0, 121.501, {"shop": "supermarket"}),
            (13, 25.0, 121.502, {"railway": "station", "operator": "台鐵"}),
            (14, 25.0, 121.503, {"railway": "station", "operator": "高鐵"}),
            (9, 25.0, 121.504, {"shop": "convenience"}), (15, 25.0, 121.5, {"shop": "convenience"})]
    counts = A.amenity_counts(listings, _classified(spark, rows))
    got = sorted(tuple(r) for r in counts.collect())
    assert (1, "mrt_station", 2, 10) in got and (1, "convenience", 2, 9) in got
    ids = listings.select("listing_id").distinct()
    scores = {r.listing_id: r.score for r in A.transit_scores(ids, counts).collect()}
    assert scores == {1: 3, 2: 3, 3: 0, 4: 0}
    ranked = {(r.listing_id, r.category): r.rank for r in A.rank_amenities(counts).collect()}
    assert ranked[(1, "convenience")] == 1 and ranked[(1, "mrt_station")] == 2
    reports = {r.listing_id: r for r in A.amenity_reports(ids, A.rank_amenities(counts)).collect()}
    assert reports[3].report == A.NO_AMENITY_REPORT and reports[3].n_categories == 0
    lines = reports[1].report.split("\n")
    assert lines[0].startswith("- convenience") and lines[1].startswith("- mrt_station")
    expl = {r.listing_id: r for r in A.explain_scores(A.transit_scores(ids, counts)).collect()}
    assert expl[1].reasons == ["mrt", "tra", "hsr"] and expl[4].reasons == []
    assert expl[1].summary.endswith("3/3")


def test_nearest_station_equals_brute_force(spark):
    from tests.conftest import listing, listings_df
    homes = [(1, 25.0, 121.5), (2, 25.3, 121.9), (3, -33.0, 151.0), (4, 25.0, 121.5)]
    listings = listings_df(spark, [listing(i, lat=a, lon=b) for i, a, b in homes])
    st = [(10, 25.01, 121.5, {"railway": "station", "network": "捷運"}),
          (11, 25.2, 121.8, {"railway": "station", "network": "捷運"}),
          (12, 40.0, -74.0, {"railway": "station", "operator": "高鐵"})]
    got = {(r.listing_id, r.station_type): (r.poi_id, round(r.distance_km, 6))
           for r in A.nearest_stations(listings, _classified(spark, st)).collect()}
    for i, a, b in homes:
        for kind, cands in (("mrt_station", st[:2]), ("hsr_station", st[2:])):
            best = min(cands, key=lambda s: (haversine_py(a, b, s[1], s[2]), s[0]))
            assert got[(i, kind)] == (best[0], round(haversine_py(a, b, best[1], best[2]), 6))


def test_current_pois_pick_latest_export(spark):
    el = "ARRAY<STRUCT<type: STRING, id: BIGINT, lat: DOUBLE, lon: DOUBLE, tags: MAP<STRING,STRING>>>"
    exports = spark.createDataFrame([
        (1, 1, 200, [("node", 5, 25.0, 121.0, {"shop": "a"}), ("way", 6, None, None, None)]),
        (2, 2, 200, [("node", 5, 25.0, 121.0, {"shop": "b"}), ("node", 7, 25.1, 121.1, None)]),
        (3, 2, 200, [("node", 5, 25.0, 121.0, {"shop": "c"})]),
        (4, 3, 504, None), (5, 3, 200, []),
    ], f"export_id BIGINT, t INT, http_status INT, elements {el}").withColumn(
        "fetched_at", F.timestamp_seconds(F.col("t"))).drop("t")
    cur = {r.poi_id: (r.tags, r.export_id) for r in A.current_pois(exports).collect()}
    assert cur == {5: ({"shop": "c"}, 3), 7: ({}, 2)}
    fails = {r.export_id: r.problem for r in A.export_failures(exports).collect()}
    assert fails == {4: "http_error", 5: "empty"}
    versions = {r.poi_id: r.n_versions for r in A.tag_versions(exports).collect()}
    assert versions == {5: 3}


def test_corrected_rules_can_be_passed(spark):
    pois = spark.createDataFrame([(1, 25.0, 121.5, {"amenity": "bank"}), (2, 25.0, 121.5, {"shop": "bakery"})],
                                 POI_DDL)
    assert A.select_pois(pois).count() == 0
    fixed = A.select_pois(pois, equals_rules={"amenity": "bank"})
    assert [r.poi_id for r in fixed.collect()] == [1]


def test_rail_scores_count_only_rail_stations(spark, tmp_path, monkeypatch):
    tags = [{"railway": "station", "network": "台鐵"}, {"food": "cafe", "amenity": "cafe"}, {"food": "cafe", "amenity": "mrt_station"}]
    elements = [("node", i, 25.05, 121.52, t) for i, t in enumerate(tags)]
    exports = [(1, dt.datetime(2026, 4, 1), 25.05, 121.52, 1000, 200, elements)]
    spark.createDataFrame(exports, SCHEMAS["map_exports"]).write.parquet(f"{tmp_path}/map_exports.parquet")
    listings_df(spark, [listing(1, lat=25.05, lon=121.52), listing(2, lat=None, lon=None)]).write.parquet(f"{tmp_path}/listings.parquet")
    counted, count = [], A.amenity_counts
    monkeypatch.setattr(A, "amenity_counts", lambda listings, pois: counted.append(pois) or count(listings, pois))
    scores = {r.listing_id: (r.has_mrt, r.has_tra, r.has_hsr, r.score) for r in amenity_jobs.transit_score(spark, str(tmp_path)).collect()}
    assert scores == {1: (True, True, False, 2), 2: (False, False, False, 0)}
    assert sorted(r.category for r in counted[0].collect()) == ["mrt_station", "tra_station"]

"""Chat, inventory and rating jobs on a few rows, with results worked out by hand.

All listings, chat messages and model answers are made up for these tests.
"""

import datetime as dt
import json

import pytest
from abode.operators.search import Criteria, matching_ids, search_many
from abode.plans import amenity_jobs, chat_jobs, report_jobs, request_jobs
from abode.sources.tables import SCHEMAS
from tests.conftest import listing, listings_df


def at(day, hour):
    return dt.datetime(2026, 4, day, hour)


NEAR = {"location": [25.05, 121.52], "distance": 1, "price": "price <= 10000000", "labels_to_include": ["park"]}
ANSWERS = {1: NEAR, 3: NEAR, 4: {"price": "price < cheap", "age": "", "size": 30, "labels_to_include": ["castle"]},
           5: {"location": [25.30, 121.52], "distance": 4}}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))

    def write(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")

    listings = [listing(1, price=9e6, label=["park"]), listing(2, price=2e7, label=["park"]),
                listing(3, lat=None, lon=None, price=9e6)]
    for r in listings[:1] + listings[2:]:
        r["address"] = " No. １ "
    listings_df(spark, listings + listings[:1]).write.parquet(f"{folder}/listings.parquet")

    def request(i, session, message, received):
        return i, session, received, received, json.dumps({"message": message})
    requests = [request(1, 7, "near the station", at(1, 10)), request(2, 7, " \t", at(1, 11)),
                request(3, 8, "a cheap home", at(2, 9)), request(4, None, "a castle", at(2, 10)),
                request(5, 8, "far away", at(2, 12))]
    write("chat_requests", requests + requests[:1])
    write("model_outputs", [(i, 1, at(2, 13), 200, json.dumps(a)) for i, a in ANSWERS.items()])
    new = listing(9, price=5e6, label=["park"])
    fields = ["name", "address", "latitude", "longitude", "price", "age", "size", "bedroom", "living_room",
              "bathroom", "link", "label"]
    write("listing_updates", [(1, 1, "delete", at(3, 1), at(3, 1), *[None] * 12),
                              (2, 9, "upsert", at(3, 2), at(3, 2), *[new[f] for f in fields])])
    write("map_exports", [(1, at(1, 1), 25.05, 121.52, 1000, 504, None)])
    return folder


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_request_reports(spark, root):
    assert rows(request_jobs.session_activity(spark, root), "session_id", "n_requests", "n_empty") == [(7, 2, 1), (8, 2, 0)]
    assert [n for _, n in rows(request_jobs.distinct_sessions_daily_approx(spark, root), "day", "n_sessions")] == [1, 1]
    assert rows(request_jobs.condition_audit(spark, root), "field", "reason", "n_requests") == [
        ("age", "empty", 1), ("price", "applied", 2), ("price", "no_match", 1), ("size", "not_string", 1)]


def test_search_reports(spark, root):
    assert [n for n, in rows(request_jobs.criteria_dedup(spark, root), "n_requests")] == [1, 1, 2]
    centers = rows(request_jobs.popular_search_centers(spark, root), "cell_lat", "cell_lon", "n_requests")
    assert centers == [(25.05, 121.52, 2), (25.3, 121.52, 1)]
    assert rows(request_jobs.unmatched_include_labels(spark, root), "label", "n_requests") == [("castle", 1)]


def test_searches_and_replies(spark, root):
    assert rows(chat_jobs.reply_cards_written(spark, root), "request_id", "rank", "listing_id") == [(1, 1, 1), (3, 1, 1)]
    assert rows(chat_jobs.batch_search_current(spark, root), "request_id", "rank", "listing_id") == [(1, 1, 9), (3, 1, 9)]
    assert rows(chat_jobs.radius_widening_search(spark, root), "request_id", "k", "radius_km", "listing_ids") == [
        (5, 3, 32.0, [1, 2])]


def test_listing_reports(spark, root):
    assert rows(report_jobs.hot_listing_sites(spark, root), "rank", "address", "n_listings") == [
        (1, "No. 1", 2), (2, "No. 2", 1)]
    assert rows(report_jobs.listing_repost_candidates(spark, root), "address", "listing_ids") == [("No. 1", [1, 3])]


def test_rating_needs_an_export(spark, root):
    with pytest.raises(RuntimeError, match="no map export"):
        amenity_jobs.amenity_rating_batch(spark, root)


@pytest.mark.parametrize("center", [(25.05, 121.52), (121.0, 25.0), (-95.0, 10.0)])
def test_literal_search_equals_batch_search(spark, center):
    table = listings_df(spark, [listing(1), listing(2, lat=59.0, lon=-155.002), listing(3, lat=121.0, lon=25.0),
                                listing(4, lat=-85.01, lon=-170.0), listing(5, lat=None)])
    wanted = spark.createDataFrame([(1, list(center), 5.0, None, None, None, None, None)],
                                   "request_id BIGINT, location ARRAY<DOUBLE>, distance DOUBLE, price STRING, age STRING, "
                                   "size STRING, labels_to_exclude ARRAY<STRING>, labels_to_include ARRAY<STRING>")
    literal = rows(matching_ids(table, Criteria(location=center, distance=5.0)), "listing_id")
    assert literal == rows(search_many(table, wanted), "listing_id") and literal

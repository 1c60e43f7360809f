"""Relaxed searches, search alerts and the model-driven reply stream.  All
listings, chat messages and model answers are made up for these tests."""

import datetime as dt
import json
import os
import subprocess
import sys

import pytest

from abode.operators import search as S
from abode.plans import request_jobs
from abode.sources import tables as T
from tests.conftest import listing, listings_df
from tests.test_search import CRITERIA_DDL


def test_relaxed_matches_equal_separate_searches(spark):
    listings = listings_df(spark, [listing(i, lat=25.0 + i % 7 / 100, lon=121.5, price=float(i % 5 * 1e6) if i % 9 else None,
                                           age=float(i % 20), label=[["park"], ["temple", "park"], None, [None]][i % 4]) for i in range(120)])
    rows = [
        (1, [25.0, 121.5], 1.0, "price <= 1000000", "age >= 18", None, ["temple"], ["park"]),
        (2, [25.0, 121.5], 1.0, "price <= 1000000", "age >= 18", None, ["temple"], ["park"]),
        (3, None, 5.0, "price > 9000000", None, "size != 30", None, None),
        (4, None, None, None, None, None, None, ["airport"]),
        (5, [10.0, 10.0], -3.0, None, "age == 3", None, [None], None),
        (6, [10.0, 10.0], 3.0, None, None, None, ["temple"], ["park", None]),
    ]
    got = {(r.request_id, r.criterion): r.n_matches for r in S.relaxed_matches(listings, spark.createDataFrame(rows, CRITERIA_DDL)).collect()}
    want = {}
    for request, location, distance, price, age, size, exclude, include in rows:
        full = {"location": location, "distance": distance, "price": price, "age": age, "size": size,
                "labels_to_exclude": exclude or (), "labels_to_include": include or ()}
        applied = {"radius": location and distance, "price": price, "age": age and "==" not in age, "size": size,
                   "labels_to_exclude": exclude, "labels_to_include": include}
        for criterion in [c for c, given in applied.items() if given]:
            rest = full | ({"location": None} if criterion == "radius" else {criterion: () if "labels" in criterion else None})
            want[request, criterion] = S.matching_ids(listings, S.Criteria(**rest)).count()
    assert got == want
    assert want[4, "labels_to_include"] == 120 and want[5, "radius"] == 120 and want[5, "labels_to_exclude"] == 0


@pytest.fixture(scope="module")
def decoded(spark, sf001):
    criteria = request_jobs.decoded_criteria(spark, sf001)
    return {r.request_id: S.Criteria(r.location, r.distance, r.price, r.age, r.size, tuple(r.labels_to_exclude or ()), tuple(r.labels_to_include or ()))
            for r in criteria.collect()}


# The service as a process of its own.  Its model writes down every prompt, and
# the first process ends without warning once some answers have been saved.
SERVICE = """
import os, sys
from abode.operators import inference
from abode.session import local_session
from abode.sources import tables
from abode.streaming import jobs, outputs

root, base, saves = sys.argv[1], sys.argv[2], int(sys.argv[3])

def noting_model(settings):
    def model(prompt):
        with open(f"{base}/prompts", "a") as f:
            f.write(repr(prompt[-40:]) + "\\n")
        return '{"price": "price <= 10000000"}'
    return model

write = outputs.BatchTable.write
def write_and_stop(self, rows, batch_id):
    global saves
    write(self, rows, batch_id)
    saves -= 1
    if not saves:
        os._exit(3)
outputs.BatchTable.write = write_and_stop

spark = local_session(cores=2)
query = jobs.answer_with_model(jobs.table_stream(spark, root, "chat_requests"), tables.distinct_listings(spark, root), noting_model,
                               f"{base}/output", f"{base}/checkpoint", answers_per_save=10)
query.processAllAvailable()
assert query.isActive
query.stop()
"""

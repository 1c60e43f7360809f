"""Listing filters, the literal search and the batch search against brute force."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from abode.functions.geo import haversine_km, haversine_py
from abode.operators import search as S
from abode.operators import skew
from abode.session import materialize
from tests.conftest import listing, listings_df

LABEL_CASES = [
    (["park", "temple"], ("temple", "funeral_home"), (), False),
    (["park", None], ("temple",), (), True),
    (None, ("temple",), (), True),
    (None, (), ("park",), False),
    (["park"], (), (), True),
    (["park"], (), ("park", "park"), True),
    (["park"], (), ("park", "hospital"), False),
    (["mrt_station"], (), ("MRT station",), False),
    (["park"], ("park",), ("park",), False),
    (["Temple", " temple"], ("temple",), (), True),
]


def test_label_rules(spark):
    for i, (labels, ex, inc, want) in enumerate(LABEL_CASES):
        df = listings_df(spark, [listing(1, label=labels)])
        got = S.matching_ids(df, S.Criteria(labels_to_exclude=ex, labels_to_include=inc)).count() == 1
        assert got == want, LABEL_CASES[i]


def test_distance_values(spark):
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 0.0), (0.0, 179.5, 0.0, -179.5), (0.0, 0.0, 0.0, 180.0),
                                (25.0, 121.0, 25.0, 121.0)], "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE")
    got = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert abs(got[0] - 111.194927) < 1e-6 and abs(got[1] - 111.194927) < 1e-6
    assert abs(got[2] - 20015.086796) < 1e-6 and got[3] == 0.0


def test_radius_rules(spark):
    rows = [listing(1, lat=25.0, lon=121.0), listing(2, lat=None, lon=121.0), listing(3, lat=25.03, lon=121.0),
            listing(4, lat=121.0, lon=25.0)]
    df = listings_df(spark, rows)
    ids = lambda c: sorted(r[0] for r in S.matching_ids(df, c).collect())
    assert ids(S.Criteria(location=(25.0, 121.0), distance=5.0)) == [1, 3]
    assert ids(S.Criteria(location=(25.0, 121.0), distance=0.0)) == [1, 2, 3, 4]
    assert ids(S.Criteria(location=None, distance=5.0)) == [1, 2, 3, 4]
    assert ids(S.Criteria(location=(25.0, 121.0), distance=-1.0)) == []
    # An out-of-range latitude is still a point on the sphere: (121, 25) is (59, -155).
    assert ids(S.Criteria(location=(59.0, -155.002), distance=1.0)) == [4]


def _brute_force(spark, listings, criteria_rows):
    """Every request against every listing, ranked; only for tiny inputs."""
    keyed = S.canonical_criteria(criteria_rows)
    prep = S.prepared_criteria(keyed)
    radius_ok = (F.when(F.col("radius_km").isNull(), True).when(F.col("radius_km") < 0, False)
                 .otherwise(haversine_km(F.col("latitude"), F.col("longitude"), F.col("c_lat"), F.col("c_lon"))
                            <= F.col("radius_km")))
    pairs = (listings.select(*S.MATCH_COLUMNS).crossJoin(prep)
             .where(F.coalesce(radius_ok, F.lit(False)) & S.pair_predicate()))
    w = Window.partitionBy("criteria_id").orderBy("listing_id")
    top = pairs.withColumn("rank", F.row_number().over(w)).where("rank <= 10")
    out = keyed.select("request_id", "criteria_id").join(top, "criteria_id")
    return sorted(tuple(r) for r in out.select("request_id", "rank", "listing_id").collect())


CRITERIA_DDL = ("request_id BIGINT, location ARRAY<DOUBLE>, distance DOUBLE, price STRING, age STRING, "
                "size STRING, labels_to_exclude ARRAY<STRING>, labels_to_include ARRAY<STRING>")


def test_batch_search_equals_brute_force(spark, monkeypatch):
    rows = []
    for i in range(1, 241):
        lat = 25.0 + (i * 37 % 100) / 2000.0
        lon = 121.5 + (i * 53 % 100) / 2000.0
        labels = [["park", "hospital"], ["MRT station"], None, ["park", None], ["temple", "park"]][i % 5]
        rows.append(listing(i, lat=None if i % 41 == 0 else lat, lon=lon,
                            price=None if i % 17 == 0 else float(i * 100000),
                            age=float(i % 30), size=None if i % 13 == 0 else float(10 + i % 50), label=labels))
    # A crowded complex: many listings at one position.
    rows += [listing(1000 + j, lat=25.02, lon=121.52, price=float(j * 50000), label=["park"]) for j in range(60)]
    listings = listings_df(spark, rows)
    criteria = spark.createDataFrame([
        (1, [25.02, 121.52], 1.0, "price <= 2000000", None, None, None, None),
        (2, [25.02, 121.52], 1.0, "price <= 2000000", None, None, None, None),
        (3, [25.03, 121.53], 3.0, None, "age >= 10", "size > 30", ["temple"], ["park"]),
        (4, None, None, "price = 500000", None, None, None, None),
        (5, None, 0.0, None, None, None, None, ["hospital", "park"]),
        (6, [25.0, 121.5], -2.0, None, None, None, None, None),
        (7, [25.0, 121.5], 0.3, None, None, None, None, None),
        (8, None, None, None, None, None, None, ["airport"]),
        (9, [25.02, 121.52], 50.0, "price != 100000", None, None, None, ["MRT station"]),
        (10, None, None, "age == 3", "size < 1.2.3", None, [None], None),
    ], CRITERIA_DDL)
    got = sorted(tuple(r) for r in S.search_many(listings, criteria).collect())
    assert got == _brute_force(spark, listings, criteria)
    # Several passes over the listings, with every join salted, find the same.
    monkeypatch.setattr(S, "PASS_MIN_LISTINGS", 1)
    monkeypatch.setattr(S, "PASS_FRACTIONS", (1 / 20, 1 / 5, 1 / 2))
    monkeypatch.setattr(skew, "PAIRS_PER_BUCKET", 20)
    assert sorted(tuple(r) for r in S.search_many(listings, criteria).collect()) == got
    assert {r[0] for r in got} >= {1, 2, 3, 4, 5, 9, 10}
    assert not [r for r in got if r[0] in (6, 8)]


def test_conditions_meet_values_on_ranges(spark):
    """Criteria without a radius, every operator, and values at the edges."""
    values = [None, -1.0, 0.0, 0.5, 1.0, 7.0, 7.5, 1e3, 24e6, 24000001.0, 1e300, float("inf")]
    listings = listings_df(spark, [listing(i, price=v, age=values[-i], size=values[i % 5]) for i, v in enumerate(values)])
    conditions = [f"{f} {op} {bound}" for f in ("price", "age", "size") for op in ("<", "<=", ">", ">=", "=", "!=")
                  for bound in ("0", "0.5", "7", "24000000", "9" * 60)]
    rows = [(i, None, None, *[c if c.startswith(f) else None for f in ("price", "age", "size")], None, None)
            for i, c in enumerate(conditions)]
    rows += [(900, None, None, "price >= 1", "age <= 7", "size != 0", ["temple"], None), (901, None, None, None, None, None, ["park"], None)]
    criteria = spark.createDataFrame(rows, CRITERIA_DDL)
    found = S.search_many(listings, criteria)
    assert sorted(tuple(r) for r in found.collect()) == _brute_force(spark, listings, criteria)
    assert "NestedLoop" not in found._jdf.queryExecution().toString()
    pairs = S.search_pairs(listings, S.prepared_criteria(S.canonical_criteria(criteria)))
    plan = pairs._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert pairs.count() == pairs.distinct().count() > 0


def test_first_matches_is_ranked_and_capped(spark):
    listings = listings_df(spark, [listing(i, price=float(i)) for i in range(30, 0, -1)])
    got = [tuple(r) for r in S.first_matches(listings, S.Criteria(price="price > 5")).collect()]
    assert got == [(k, 5 + k) for k in range(1, 11)]


def test_funnel_counts_are_monotone_and_match_search(spark):
    listings = listings_df(spark, [listing(i, lat=25.0 + i / 1000, lon=121.5, price=float(i * 1e6),
                                           label=["park"] if i % 2 else None) for i in range(1, 60)])
    criteria = spark.createDataFrame([
        (1, [25.0, 121.5], 3.0, "price <= 20000000", "age >= 0", None, ["temple"], ["park"]),
        (2, None, None, None, None, "size >= 30", None, None),
        (3, None, None, None, None, None, None, None),
    ], CRITERIA_DDL)
    funnel = {r.request_id: r for r in S.search_funnel(listings, criteria).collect()}
    results = S.search_many(listings, criteria).groupBy("request_id").count().collect()
    n_results = {r[0]: r[1] for r in results}
    for rid, r in funnel.items():
        steps = [r.n_radius, r.n_price, r.n_age, r.n_size, r.n_exclude, r.n_include]
        assert steps == sorted(steps, reverse=True)
        assert min(r.n_include, 10) == n_results.get(rid, 0)
    assert funnel[3].n_include == 59
    assert funnel[1].n_radius == sum(1 for i in range(1, 60)
                                     if haversine_py(25.0, 121.5, 25.0 + i / 1000, 121.5) <= 3.0)


def test_salted_join_equals_plain_join(spark, monkeypatch):
    big = spark.createDataFrame([(i, 0 if i < 600 else i % 50) for i in range(1000)], "id BIGINT, k INT")
    small = spark.createDataFrame([(k, f"v{k}") for k in range(0, 50, 2)] + [(0, "extra")] + [(2, f"w{i}") for i in range(99)], "k INT, v STRING")
    want = sorted(tuple(r) for r in big.join(small, "k").select("id", "k", "v").collect())
    monkeypatch.setattr(skew, "ROWS_PER_BUCKET", 100)
    assert [(r.k, r._salts) for r in skew.hot_keys(big, ["k"]).collect()] == [(0, 7)]
    # Few listings of a key count as much if many searches want it.
    monkeypatch.setattr(skew, "PAIRS_PER_BUCKET", 300)
    assert {r.k: r._salts for r in skew.hot_keys(big, ["k"], small).collect()} == {0: 7, 2: 3}
    got = sorted(tuple(r) for r in skew.salted_join(big, small, ["k"], "id").select("id", "k", "v").collect())
    assert got == want


def test_searches_are_not_copied_whole_to_every_task(spark):
    # Rows that repeat long values take far less room in a file than in memory.
    criteria = materialize(spark.range(50_000).select((F.col("id") % 500).alias("term"), F.repeat(F.lit("x"), 300).alias("test")))
    assert _broadcasts(skew.salted_join(spark.range(500).withColumn("term", F.col("id")), criteria, ["term"], "id")) == 0
    asked = spark.createDataFrame([(1, [25.05, 121.52], 1.0, None, None, None, [], [])],
                                  "request_id BIGINT, location ARRAY<DOUBLE>, distance DOUBLE, price STRING, age STRING, "
                                  "size STRING, labels_to_exclude ARRAY<STRING>, labels_to_include ARRAY<STRING>")
    found = S.search_many(listings_df(spark, [listing(1), listing(2, lat=24.0)]), asked)
    assert _broadcasts(found) == 0 and [tuple(r) for r in found.collect()] == [(1, 1, 1)]


def _broadcasts(df):
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin")

"""Listing search: radius, price, age, size and label filters, the first
ten matches in listing order, and the same search run for a whole table of
requests at once.

Rules shared by every form of the search:

* a criterion applies only when truthy; the radius only when both a center
  and a non-zero distance are given, and a negative distance matches nothing;
* NULL coordinates fail a radius, a NULL numeric value passes every
  condition except ``=``, a NULL label list is the empty set;
* labels match exactly (case, white space and width matter);
* results are ranked by ascending ``listing_id`` and cut at ten.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from abode.functions.conditions import PASS_ALL, condition_predicate, literal_condition_predicate, passed_values
from abode.functions.geo import haversine_km, latitude_window
from abode.operators import spatial
from abode.operators.skew import salted_join
from abode.operators.terms import criteria_terms, first_step_terms, listing_terms
from abode.session import materialize, shuffled

RESULT_LIMIT = 10
CRITERIA_COLUMNS = ["location", "distance", "price", "age", "size", "labels_to_exclude", "labels_to_include"]
MATCH_COLUMNS = ["listing_id", "latitude", "longitude", "price", "age", "size", "label"]

# Cube side, in km, of the finest grid level used for per-request radii.
BASE_CELL_KM = 1.0


@dataclass(frozen=True)
class Criteria:
    """One request's criteria, as decoded from the model's answer."""

    location: tuple[float, float] | None = None
    distance: float | None = None
    price: str | None = None
    age: str | None = None
    size: str | None = None
    labels_to_exclude: tuple[str, ...] = field(default_factory=tuple)
    labels_to_include: tuple[str, ...] = field(default_factory=tuple)


def _empty_labels() -> Column:
    return F.array().cast("array<string>")


def _labels(col: Column) -> Column:
    return F.coalesce(col, _empty_labels())


def radius_predicate(lat: float, lon: float, distance_km: float) -> Column:
    """Within ``distance_km`` of a point, with a pushable latitude prefilter.

    Where a latitude is out of range, the row's or the center's, the exact test
    alone decides, since the formula still places the point on the sphere.
    """
    if distance_km < 0:
        return F.lit(False)
    exact = haversine_km(F.col("latitude"), F.col("longitude"), F.lit(lat), F.lit(lon)) <= distance_km
    if abs(lat) > 90:
        return exact
    lo, hi = latitude_window(lat, distance_km)
    window = F.col("latitude").between(lo, hi) | (F.abs(F.col("latitude")) > 90)
    return window & exact


def without_labels_predicate(labels: tuple[str, ...]) -> Column:
    """None of the labels present (NULL list: empty set, so kept)."""
    hits = [F.coalesce(F.array_contains(F.col("label"), lab), F.lit(False)) for lab in labels]
    return ~reduce(lambda a, b: a | b, hits)


def with_labels_predicate(labels: tuple[str, ...]) -> Column:
    """All of the labels present (NULL list: empty set, so dropped)."""
    hits = [F.coalesce(F.array_contains(F.col("label"), lab), F.lit(False)) for lab in labels]
    return reduce(lambda a, b: a & b, hits)


def criteria_predicate(c: Criteria) -> Column:
    """The row filter for one set of literal criteria, cheap tests first."""
    tests: list[Column] = []
    for name in ("price", "age", "size"):
        pred = literal_condition_predicate(F.col(name), getattr(c, name))
        if pred is not None:
            tests.append(pred)
    exclude = tuple(x for x in c.labels_to_exclude if x is not None)
    include = tuple(x for x in c.labels_to_include if x is not None)
    if exclude:
        tests.append(without_labels_predicate(exclude))
    if include:
        tests.append(with_labels_predicate(include))
    if c.location and c.distance:
        tests.append(radius_predicate(float(c.location[0]), float(c.location[1]), float(c.distance)))
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def matching_ids(listings: DataFrame, c: Criteria) -> DataFrame:
    """Distinct ``listing_id`` of every listing meeting the criteria."""
    return listings.where(criteria_predicate(c)).select("listing_id").distinct()


def first_matches(listings: DataFrame, c: Criteria, limit: int = RESULT_LIMIT) -> DataFrame:
    """``(rank, listing_id)`` for the first ``limit`` matches by listing_id."""
    top = matching_ids(listings, c).orderBy("listing_id").limit(limit)
    return top.select(F.row_number().over(Window.orderBy("listing_id")).cast("int").alias("rank"),
                      "listing_id")


def first_per_group(df: DataFrame, group: str, order: str, limit: int = RESULT_LIMIT) -> DataFrame:
    """Keep the first ``limit`` rows of each group by ascending ``order``,
    with their rank.  Spark limits each group inside every map task before
    the shuffle, so a huge group moves at most ``limit`` rows per task."""
    w = Window.partitionBy(group).orderBy(order)
    return (df.withColumn("rank", F.row_number().over(w).cast("int"))
              .where(F.col("rank") <= limit))


# ---------------------------------------------------------------------------
# Search for a table of criteria
# ---------------------------------------------------------------------------

def canonical_criteria(criteria: DataFrame) -> DataFrame:
    """Add ``criteria_id``, equal for requests whose criteria are equal
    (label lists as sets, conditions by operator and bound), so each distinct search runs once."""
    from abode.operators.requests import with_condition_columns

    def label_set(name: str) -> Column:
        return F.array_sort(F.array_distinct(F.filter(F.col(name), lambda x: x.isNotNull())))
    parts = [f"{name}_{part}" for name in ("price", "age", "size") for part in ("op", "bound")]
    key = F.struct(F.col("location"), F.col("distance"), *parts,
                   label_set("labels_to_exclude").alias("ex"), label_set("labels_to_include").alias("inc"))
    return with_condition_columns(criteria).withColumn("criteria_id", F.sha2(F.to_json(key), 256)).drop(*parts)


def prepared_criteria(criteria: DataFrame) -> DataFrame:
    """Distinct criteria with parsed conditions, ready to match listings.

    Input columns: criteria_id, location, distance, price, age, size,
    labels_to_exclude, labels_to_include.
    """
    from abode.operators.requests import with_condition_columns
    out = with_condition_columns(criteria.dropDuplicates(["criteria_id"]))
    radius_on = (F.size(F.coalesce(F.col("location"), F.array().cast("array<double>"))) == 2) \
        & F.col("distance").isNotNull() & (F.col("distance") != 0)
    return out.select(
        "criteria_id",
        F.when(radius_on, F.col("location")[0]).alias("c_lat"),
        F.when(radius_on, F.col("location")[1]).alias("c_lon"),
        F.when(radius_on, F.col("distance")).alias("radius_km"),
        *[F.col(f"{f}_{p}") for f in ("price", "age", "size") for p in ("op", "bound")],
        *[passed_values(F.col(f"{f}_op")).alias(f"{f}_passed") for f in ("price", "age", "size")],
        F.filter(_labels(F.col("labels_to_exclude")), lambda x: x.isNotNull()).alias("ex"),
        F.filter(_labels(F.col("labels_to_include")), lambda x: x.isNotNull()).alias("inc"),
    )


def _step_predicates() -> dict[str, Column]:
    """Tests of a criteria/listing pair besides the radius, over a joined row."""
    label = _labels(F.col("label"))
    return {**{f: condition_predicate(F.col(f), F.col(f"{f}_passed"), F.col(f"{f}_bound")) for f in ("price", "age", "size")},
            # Unknown if a label is NULL, which is none of the excluded ones.
            "exclude": (F.size("ex") == 0) | ~F.coalesce(F.arrays_overlap(label, F.col("ex")), F.lit(False)),
            "include": (F.size("inc") == 0) | (F.size(F.array_except(F.col("inc"), label)) == 0)}


def pair_predicate() -> Column:
    """Non-spatial part of a criteria/listing match, cheap tests first."""
    return reduce(lambda a, b: a & b, _step_predicates().values())


def radius_test() -> Column:
    """Radius part of a criteria/listing match, over a joined row."""
    distance = haversine_km(F.col("latitude"), F.col("longitude"), F.col("c_lat"), F.col("c_lon"))
    return F.col("radius_km").isNull() | (distance <= F.col("radius_km"))


def radius_levels(prepared: DataFrame) -> list[int]:
    """Distinct grid levels the radius criteria need (a handful at most)."""
    return [r[0] for r in prepared.where(F.col("radius_km") > 0)
            .select(spatial.radius_level(F.col("radius_km"), BASE_CELL_KM)).distinct().collect()]


def candidate_pairs(listings: DataFrame, criteria: DataFrame, levels: list[int]) -> DataFrame:
    """Listing rows paired with the criteria rows that share a term with them
    (see :mod:`abode.operators.terms`); every match is among them, once."""
    # A few listings lie in few files, but their pairs are work for all tasks.
    tasks = int(listings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listings = listings.repartition(tasks, "listing_id")
    return salted_join(listing_terms(listings, BASE_CELL_KM, levels), criteria, ["term"], "listing_id").drop("term")


def search_pairs(listings: DataFrame, prepared: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All ``(criteria_id, listing_id)`` matches, before any cap, with the
    listings' columns ``keep``."""
    criteria = materialize(criteria_terms(prepared, listings, BASE_CELL_KM))
    return (candidate_pairs(listings, criteria, radius_levels(prepared))
            .where(pair_predicate() & radius_test()).select("criteria_id", "listing_id", *keep))


# Fractions of the listing_id order searched in successive passes, and the
# fewest listings a pass may cover (each pass has a fixed cost).  Broad
# criteria finish in the first slices, so the full table is only searched
# for the few that match little.
PASS_FRACTIONS = (1 / 512, 1 / 64, 1 / 8)
PASS_MIN_LISTINGS = 1_000


def first_matches_many(listings: DataFrame, prepared: DataFrame,
                       limit: int = RESULT_LIMIT) -> DataFrame:
    """The first ``limit`` matches by listing_id of every prepared criteria
    set, ``(criteria_id, rank, listing_id)``.

    Large listing tables are searched in passes over ascending listing_id
    ranges (cut at approximate quantiles).  A criteria set leaves the search once it has
    ``limit`` matches: every later range holds only larger ids, so its first
    matches are final.  Sets that match little keep going until the last
    pass covers the rest of the table, so the answer equals a full scan,
    while broad searches only touch the first slice of the listings.
    """
    n_listings = listings.count()
    fractions = [f for f in PASS_FRACTIONS if f * n_listings >= PASS_MIN_LISTINGS]
    cuts = listings.approxQuantile("listing_id", fractions, 0.001) if fractions else []
    # Whole numbers, as listing_id is, so the bounds reach the table scan.
    bounds = sorted({int(c) for c in cuts}) + [None]
    levels = radius_levels(prepared)
    remaining, found, low = materialize(criteria_terms(prepared, listings, BASE_CELL_KM)), [], None
    for high in bounds:
        part = listings
        if low is not None:
            part = part.where(F.col("listing_id") > F.lit(low))
        if high is not None:
            part = part.where(F.col("listing_id") <= F.lit(high))
        pairs = candidate_pairs(part, remaining, levels).where(pair_predicate() & radius_test())
        top = materialize(first_per_group(pairs.select("criteria_id", "listing_id"), "criteria_id", "listing_id", limit)
                          .select("criteria_id", "listing_id"))
        found.append(top)
        low = high
        if high is None:
            break
        full = (reduce(DataFrame.unionByName, found).groupBy("criteria_id")
                .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= limit))
        remaining = materialize(remaining.join(shuffled(full), "criteria_id", "left_anti"))
        if remaining.isEmpty():
            break
    return first_per_group(reduce(DataFrame.unionByName, found), "criteria_id", "listing_id", limit)


def search_many(listings: DataFrame, criteria: DataFrame, limit: int = RESULT_LIMIT,
                key: str = "request_id") -> DataFrame:
    """The first ``limit`` matches of every request, ``(key, rank, listing_id)``.

    ``listings`` must hold one row per listing_id; ``criteria`` one row per
    request with its ``key`` column and location, distance, price, age,
    size, labels_to_exclude, labels_to_include.  Requests with equal
    criteria are searched once.
    """
    keyed = canonical_criteria(criteria)
    # Every pass reads one range of the listings: keep the narrow projection
    # once, in that order, so a pass skips the files and row groups of others.
    listings = materialize(listings.select(*MATCH_COLUMNS).repartitionByRange("listing_id")
                           .sortWithinPartitions("listing_id"))
    # Matches are sorted by criteria, so these get a number in place of their long id.
    prepared = materialize(prepared_criteria(keyed).withColumn("_number", F.monotonically_increasing_id()))
    top = first_matches_many(listings, prepared.drop("criteria_id").withColumnRenamed("_number", "criteria_id"), limit)
    numbers = keyed.select(key, "criteria_id").join(shuffled(prepared.select("criteria_id", "_number")), "criteria_id")
    return (numbers.drop("criteria_id").join(shuffled(top.withColumnRenamed("criteria_id", "_number")), "_number")
            .select(key, "rank", "listing_id"))


# ---------------------------------------------------------------------------
# Searches that go on from earlier ones
# ---------------------------------------------------------------------------

CRITERIA_FIELDS = ("location", "distance", "age", "size", "price", "labels_to_exclude", "labels_to_include")


def with_earlier_criteria(criteria: DataFrame) -> DataFrame:
    """Criteria completed from the same session's earlier requests.

    ``criteria`` has one row per ``request_id`` with its ``session_id`` and
    ``received_at``.  Each criterion that is NULL takes the latest value given
    before it, ties in time going by request_id; 0, '' and empty label lists are
    values and stay.  A location other than two numbers counts as NULL.
    ``inherited`` names what was taken over.  Requests without a session stand alone.
    """
    pair = (F.size("location") == 2) & ~F.exists("location", lambda x: x.isNull())
    given = criteria.withColumn("location", F.when(pair, F.col("location")))
    # Requests without a session each form a group of their own, not one large one.
    alone = F.when(F.col("session_id").isNull(), F.col("request_id"))
    before = (Window.partitionBy("session_id", alone).orderBy("received_at", "request_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    both = given.select("*", *[F.last(c, ignorenulls=True).over(before).alias(f"_{c}") for c in CRITERIA_FIELDS])
    taken = [F.when(F.col(c).isNull() & F.col(f"_{c}").isNotNull(), F.lit(c)) for c in CRITERIA_FIELDS]
    return both.select("request_id", *[F.coalesce(c, f"_{c}").alias(c) for c in CRITERIA_FIELDS],
                       F.array_compact(F.array(*taken)).alias("inherited"))


# ---------------------------------------------------------------------------
# Searches with one criterion less
# ---------------------------------------------------------------------------

# Tests that each criterion consists of, and their values when it is dropped.
_DROPPED = {"radius": {"c_lat": None, "c_lon": None, "radius_km": None},
            **{f: {f"{f}_op": None, f"{f}_bound": None, f"{f}_passed": PASS_ALL} for f in ("price", "age", "size")},
            "labels_to_exclude": {"ex": []}, "labels_to_include": {"inc": []}}


def relaxed_matches(listings: DataFrame, criteria: DataFrame) -> DataFrame:
    """``(request_id, criterion, n_matches)``: for every criterion that applies to
    a request, how many listings meet all others.

    Requests that become the same search without a criterion are counted once,
    and one without any criteria left is the number of listings.
    """
    listings = materialize(listings.select(*MATCH_COLUMNS))
    keyed = canonical_criteria(criteria)
    prepared = prepared_criteria(keyed)
    tests = [c for c in prepared.columns if c != "criteria_id"]

    def without(criterion: str) -> Column:
        values = {c: _empty_labels() if v == [] else F.lit(v) for c, v in _DROPPED[criterion].items()}
        return F.struct(F.lit(criterion).alias("criterion"),
                        *[values[c].cast(prepared.schema[c].dataType).alias(c) if c in values else F.col(c) for c in tests])

    variants = prepared.select("criteria_id", F.explode(F.array(*map(without, _DROPPED))).alias("v")).select("criteria_id", "v.*")
    order = [F.array_sort(F.array_distinct(c)).alias(c) if c in ("ex", "inc") else F.col(c) for c in tests]
    variants = materialize(variants.withColumn("search", F.sha2(F.to_json(F.struct(*order)), 256)))
    limits = F.greatest(*[F.col(c).isNotNull() for c in ("radius_km", "price_op", "age_op", "size_op")], F.size("ex") > 0, F.size("inc") > 0)
    searches = variants.where(limits).drop("criteria_id", "criterion").withColumnRenamed("search", "criteria_id").dropDuplicates(["criteria_id"])
    counts = search_pairs(listings, materialize(searches)).groupBy("criteria_id").agg(F.count(F.lit(1)).alias("n"))
    n = F.when(limits, F.coalesce("n", F.lit(0))).otherwise(F.lit(listings.count()))
    counted = (variants.join(counts.withColumnRenamed("criteria_id", "search"), "search", "left")
               .select("criteria_id", "criterion", n.cast("bigint").alias("n_matches")))

    radius_on = (F.size("location") > 0) & (F.col("distance") != 0)
    applies = {"radius": radius_on, **{f: F.col(f"{f}_op").isNotNull() for f in ("price", "age", "size")},
               **{c: F.size(c) > 0 for c in ("labels_to_exclude", "labels_to_include")}}
    from abode.operators.requests import with_condition_columns
    asked = with_condition_columns(keyed).select("request_id", "criteria_id", F.explode(F.array_compact(F.array(
        *[F.when(test, F.lit(c)) for c, test in applies.items()]))).alias("criterion"))
    return asked.join(counted, ["criteria_id", "criterion"]).select("request_id", "criterion", "n_matches")


# ---------------------------------------------------------------------------
# Search funnel: how many listings survive each step
# ---------------------------------------------------------------------------

_STEPS = ["price", "age", "size", "exclude", "include"]


def _step_applies() -> dict[str, Column]:
    return {"price": F.col("price_op").isNotNull(), "age": F.col("age_op").isNotNull(),
            "size": F.col("size_op").isNotNull(), "exclude": F.size("ex") > 0,
            "include": F.size("inc") > 0}


def search_funnel(listings: DataFrame, criteria: DataFrame) -> DataFrame:
    """Per request, distinct listings passing radius, then price, age, size,
    excluded labels and included labels, cumulatively, before any cap.

    Radius criteria count the pairs of the grid join.  Radius-free criteria
    are joined on their first applied step only, so just the listings that
    pass it are paired; the steps before it keep every listing.  Criteria
    with no applied step at all keep every listing throughout.
    """
    spark = listings.sparkSession
    listings = listings.select(*MATCH_COLUMNS)
    keyed = canonical_criteria(criteria)
    prepared = materialize(prepared_criteria(keyed))
    preds, applies = _step_predicates(), _step_applies()
    n_total = listings.select(F.count(F.lit(1))).scalar()

    def cumulative_counts(pairs: DataFrame) -> DataFrame:
        # How many steps a pair passes before the first that it fails.
        passed = F.lit(len(_STEPS))
        for i in reversed(range(len(_STEPS))):
            passed = F.when(~preds[_STEPS[i]], F.lit(i)).otherwise(passed)
        return (pairs.groupBy("criteria_id", passed.alias("_passed")).agg(F.count(F.lit(1)).alias("_n")).groupBy("criteria_id")
                .agg(F.sum("_n").alias("c_radius"),
                     *[F.sum(F.when(F.col("_passed") > i, F.col("_n"))).alias(f"c_{step}") for i, step in enumerate(_STEPS)]))

    first = F.lit(len(_STEPS))
    for i in reversed(range(len(_STEPS))):
        first = F.when(applies[_STEPS[i]], F.lit(i)).otherwise(first)
    gate = F.lit(True)
    for i in reversed(range(len(_STEPS))):
        gate = F.when(F.col("_first") == i, preds[_STEPS[i]]).otherwise(gate)
    counted = prepared.withColumn("_first", first).where(F.col("radius_km").isNotNull() | (F.col("_first") < len(_STEPS)))
    pairs = candidate_pairs(listings, materialize(first_step_terms(counted, BASE_CELL_KM)), radius_levels(prepared))
    counts = cumulative_counts(pairs.where(F.when(F.col("radius_km").isNull(), gate).otherwise(radius_test())))
    joined = prepared.select("criteria_id", "radius_km", "price_op", "age_op", "size_op", "ex", "inc") \
        .withColumn("_first", first).join(counts, "criteria_id", "left")
    is_open = F.col("radius_km").isNull()
    out_cols = [F.when(is_open, F.lit(n_total)).otherwise(F.coalesce(F.col("c_radius"), F.lit(0)))
                .cast("bigint").alias("n_radius")]
    for i, step in enumerate(_STEPS):
        val = F.when(is_open & (F.col("_first") > i), F.lit(n_total)).otherwise(
            F.coalesce(F.col(f"c_{step}"), F.lit(0)))
        out_cols.append(val.cast("bigint").alias(f"n_{step}"))
    per_criteria = joined.select("criteria_id", *out_cols)
    return keyed.select("request_id", "criteria_id").join(per_criteria, "criteria_id").drop("criteria_id")

"""Points of interest around listings: flatten saved map exports, keep the
current version of each node, select amenities and rail stations by tag
rules, classify them, pair them with nearby listings and count, rank and
score what is nearby.

Listings are paired with POIs through their distinct coordinates, so a
building complex whose many listings share one position is joined once and
fanned out afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from abode.functions.dates import utc_week
from abode.functions.geo import cell_of
from abode.operators import spatial
from abode.operators.nearby import NO_LOW, cube_totals, totals_around
from abode.operators.skew import hot_keys, salted_join
from abode.session import materialize
from abode.sources.tables import empty_map

AMENITY_RADIUS_KM = 1.0

# Amenity rules, exactly as the service's map query writes them.  The first
# two are substring tests; the other four compare against the whole string,
# pipes included, so 'amenity=bank' alone is not selected.
AMENITY_CONTAINS_RULES = {
    "food": ("restaurant", "cafe", "fast_food"),
    "shop": ("convenience", "supermarket"),
}
AMENITY_EQUALS_RULES = {
    "health": "hospital|clinic|dentist|pharmacy",
    "leisure": "park|cinema",
    "amenity": "fuel|post_office|atm|bank",
    "transport": "bus_stop",
}

# Rail classes and the network/operator substrings naming them, in the order
# they are tried: metro (MRT), conventional rail (TRA), high-speed rail (HSR).
STATION_CLASSES = (
    ("mrt_station", ("捷運",)),
    ("tra_station", ("臺灣鐵路", "台鐵")),
    ("hsr_station", ("台灣高速鐵路", "高鐵")),
)

# Tags whose first non-empty value names a non-station amenity, in order.
CATEGORY_TAGS = ("amenity", "shop", "leisure", "highway")


def tag(name: str) -> Column:
    """A tag's value, NULL when absent."""
    return F.try_element_at(F.col("tags"), F.lit(name))


def _contains_any(col: Column, needles) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(col.contains(n), F.lit(False)) for n in needles])


# ---------------------------------------------------------------------------
# Exports
# ---------------------------------------------------------------------------

def flatten_exports(exports: DataFrame) -> DataFrame:
    """One row per element of every export with a non-NULL element list."""
    return (exports.where(F.col("elements").isNotNull())
            .select("export_id", "fetched_at", F.posexplode("elements").alias("pos", "e"))
            .select("export_id", F.col("pos").cast("int").alias("pos"), "fetched_at",
                    F.col("e.type").alias("type"), F.col("e.id").alias("poi_id"),
                    F.col("e.lat").alias("lat"), F.col("e.lon").alias("lon"),
                    F.coalesce(F.col("e.tags"), empty_map()).alias("tags")))


def node_versions(exports: DataFrame) -> DataFrame:
    """Nodes with coordinates from successful exports, one row per sighting."""
    ok = exports.where((F.col("http_status") == 200) & F.col("elements").isNotNull())
    return (flatten_exports(ok)
            .where((F.col("type") == "node") & F.col("lat").isNotNull() & F.col("lon").isNotNull()))


def current_pois(exports: DataFrame) -> DataFrame:
    """One row per node: its sighting in the latest export (ties to the
    larger export_id).  A single aggregation with partial combine, so a node
    seen in thousands of exports is reduced inside each task first."""
    return latest_nodes(node_versions(exports))


def latest_nodes(versions: DataFrame) -> DataFrame:
    """The latest of several versions of each node."""
    latest = F.max_by(F.struct("lat", "lon", "tags", "export_id", "fetched_at"),
                      F.struct("fetched_at", "export_id"))
    return (versions.groupBy("poi_id").agg(latest.alias("v"))
            .select("poi_id", "v.lat", "v.lon", "v.tags", "v.export_id", "v.fetched_at"))


def export_failures(exports: DataFrame) -> DataFrame:
    """Exports that returned nothing usable, with the first problem found."""
    problem = (F.when(F.col("http_status") != 200, F.lit("http_error"))
                .when(F.col("elements").isNull(), F.lit("no_elements"))
                .when(F.size("elements") == 0, F.lit("empty")))
    return (exports.select("export_id", "fetched_at", "http_status", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def tag_versions(exports: DataFrame) -> DataFrame:
    """Nodes seen with two or more distinct tag maps across exports."""
    canon = F.array_sort(F.map_entries(F.col("tags")))
    per_version = (node_versions(exports).groupBy("poi_id", canon.alias("_tags"))
                   .agg(F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")))
    return (per_version.groupBy("poi_id")
            .agg(F.count(F.lit(1)).cast("int").alias("n_versions"),
                 F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
            .where(F.col("n_versions") >= 2))


# ---------------------------------------------------------------------------
# Selection and classification
# ---------------------------------------------------------------------------

def amenity_rule(contains_rules: dict | None = None, equals_rules: dict | None = None) -> Column:
    """Any amenity rule holds.  The rules default to the service's own;
    callers can pass corrected ones (say ``{"amenity": "bank"}``)."""
    contains_rules = AMENITY_CONTAINS_RULES if contains_rules is None else contains_rules
    equals_rules = AMENITY_EQUALS_RULES if equals_rules is None else equals_rules
    tests = [_contains_any(tag(k), v) for k, v in contains_rules.items()]
    tests += [F.coalesce(tag(k) == v, F.lit(False)) for k, v in equals_rules.items()]
    return reduce(lambda a, b: a | b, tests, F.lit(False))


def station_rule() -> Column:
    names = [n for _, group in STATION_CLASSES for n in group]
    named = _contains_any(tag("network"), names) | _contains_any(tag("operator"), names)
    return F.coalesce(tag("railway") == "station", F.lit(False)) & named


def select_pois(pois: DataFrame, contains_rules: dict | None = None,
                equals_rules: dict | None = None) -> DataFrame:
    """Current POIs meeting any amenity or station rule, each once."""
    return pois.where(amenity_rule(contains_rules, equals_rules) | station_rule())


def station_type() -> Column:
    """Rail class from network or operator (absent reads as ''), first match wins."""
    network, operator = F.coalesce(tag("network"), F.lit("")), F.coalesce(tag("operator"), F.lit(""))
    out = F.lit(None).cast("string")
    for name, needles in reversed(STATION_CLASSES):
        out = F.when(_contains_any(network, needles) | _contains_any(operator, needles), F.lit(name)) \
               .otherwise(out)
    return out


def category() -> Column:
    """Station class, else the first non-empty amenity, shop, leisure or highway tag."""
    return F.coalesce(station_type(), *[F.nullif(tag(k), F.lit("")) for k in CATEGORY_TAGS])


def classify_pois(selected: DataFrame) -> DataFrame:
    """Selected POIs with ``station_type`` and ``category`` (NULL when none),
    computed once per POI so tag maps never travel through later joins."""
    return selected.select("poi_id", "lat", "lon", station_type().alias("station_type"),
                           category().alias("category"))


# ---------------------------------------------------------------------------
# Pairing listings with nearby POIs
# ---------------------------------------------------------------------------

def listing_points(listings: DataFrame) -> DataFrame:
    """Distinct ``(listing_id, lat, lon)`` of listings with coordinates."""
    return (listings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select("listing_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
            .distinct())


def point_pairs(points: DataFrame, pois: DataFrame, radius_km: float, keep: tuple[str, ...] = (),
                on: tuple[str, ...] = ()) -> DataFrame:
    """``(lat, lon, poi_id, distance_km)`` for distinct listing positions, with
    the POI columns ``keep``; pairs agree in the columns ``on``."""
    coords = points.select("lat", "lon", *on).distinct()
    keyed = coords.withColumn("_pt", F.struct("lat", "lon"))
    pairs = spatial.pairs_within(keyed, pois.select("poi_id", "lat", "lon", *keep, *on), radius_km, "_pt",
                                 "poi_id", keep, on)
    return pairs.select(F.col("_pt.lat").alias("lat"), F.col("_pt.lon").alias("lon"),
                        "poi_id", "distance_km", *keep, *on)


def nearby_pairs(listings: DataFrame, pois: DataFrame, radius_km: float = AMENITY_RADIUS_KM) -> DataFrame:
    """``(listing_id, poi_id, distance_km)`` for every listing and POI within
    ``radius_km``; equal to testing every pair."""
    points = listing_points(listings)
    return salted_join(points, point_pairs(points, pois, radius_km), ["lat", "lon"], "listing_id").select(
        "listing_id", "poi_id", "distance_km")


def at_listings(points: DataFrame, per_point: DataFrame) -> DataFrame:
    """A few rows per position, once for every listing there.  A position shared
    by a large share of the listings is salted so no single task takes it all."""
    return salted_join(points, per_point, ["lat", "lon"], "listing_id", materialize(hot_keys(points, ["lat", "lon"])))


def amenity_counts(listings: DataFrame, classified: DataFrame,
                   radius_km: float = AMENITY_RADIUS_KM) -> DataFrame:
    """``(listing_id, category, n, first_poi_id)`` for categorized POIs nearby.

    Counted per distinct position first, then fanned out to listings, so a
    crowded address costs one count per category."""
    points = listing_points(listings)
    cats = classified.where(F.col("category").isNotNull()).withColumn("low", F.col("poi_id"))
    per_point = totals_around(points, cats, radius_km, by=("category",))
    return at_listings(points, per_point).select("listing_id", "category", "n", F.col("low").alias("first_poi_id"))


def amenity_changes(listings: DataFrame, exports: DataFrame, radius_km: float = AMENITY_RADIUS_KM) -> DataFrame:
    """``(listing_id, week, category, n_before, n_after)`` for every week of
    exports, after the first, that changed a listing's amenity count.

    A node counts as last seen until an export shows it otherwise.  So each of its
    states holds for a period, and only the states that begin or end in a week
    are paired with listings, not the whole map of each week.
    """
    usable = exports.where((F.col("http_status") == 200) & F.col("elements").isNotNull())
    first_week = usable.agg(F.min(utc_week(F.col("fetched_at")))).first()[0]
    state = F.struct("lat", "lon", F.when(amenity_rule() | station_rule(), category()).alias("category"))
    states = (node_versions(exports).groupBy("poi_id", utc_week(F.col("fetched_at")).alias("week"))
              .agg(F.max_by(state, F.struct("fetched_at", "export_id")).alias("new")))
    replaced = F.lag("new").over(Window.partitionBy("poi_id").orderBy("week"))
    steps = (states.withColumn("old", replaced)
             .select("poi_id", "week", F.explode(F.array(*[F.struct(F.col(c).alias("at"), F.lit(n).alias("step")) for c, n in (("new", 1), ("old", -1))])).alias("s"))
             .select("poi_id", "week", "s.at.*", "s.step").where(F.col("category").isNotNull())
             .groupBy("poi_id", "week", "lat", "lon", "category").agg(F.sum("step").alias("step")).where(F.col("step") != 0))
    points = listing_points(listings)
    steps = materialize(steps.withColumn("low", F.col("poi_id")))
    changes = totals_around(points, steps, radius_km, by=("category", "week")).withColumnRenamed("n", "change")
    upto = F.sum("change").over(Window.partitionBy("lat", "lon", "category").orderBy("week"))
    per_point = materialize(changes.withColumn("n_after", upto).where(F.col("week") > F.lit(first_week)))
    return at_listings(points, per_point).select(
        "listing_id", "week", "category", (F.col("n_after") - F.col("change")).alias("n_before"), "n_after")


def multi_radius_counts(listings: DataFrame, classified: DataFrame, radii_m=(500, 1000, 2000)) -> DataFrame:
    """Amenity counts at several radii: one circle for each around every POI."""
    points = listing_points(listings)
    circles = (classified.where(F.col("category").isNotNull()).withColumn("low", F.col("poi_id"))
               .withColumn("radius_m", F.explode(F.array(*[F.lit(r) for r in radii_m])))
               .withColumn("radius_km", F.col("radius_m") / F.lit(1000.0)))
    per_point = totals_around(points, circles, max(radii_m) / 1000.0, by=("radius_m", "category"))
    return at_listings(points, per_point).select("listing_id", "radius_m", "category", "n")


def rank_amenities(counts: DataFrame) -> DataFrame:
    """Rank each listing's categories by descending count, ties to the one seen first."""
    w = Window.partitionBy("listing_id").orderBy(F.desc("n"), F.asc("first_poi_id"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def is_rail() -> Column:
    """Whether a category is one that rail scores count."""
    return F.col("category").isin([name for name, _ in STATION_CLASSES])


def transit_scores(listing_ids: DataFrame, counts: DataFrame) -> DataFrame:
    """One point each for nearby metro, conventional and high-speed rail."""
    flags = (counts.where(is_rail())
             .groupBy("listing_id")
             .agg(*[F.max(F.col("category") == c).alias(f) for c, f in
                    (("mrt_station", "has_mrt"), ("tra_station", "has_tra"), ("hsr_station", "has_hsr"))]))
    out = listing_ids.join(flags, "listing_id", "left")
    cols = {f: F.coalesce(F.col(f), F.lit(False)) for f in ("has_mrt", "has_tra", "has_hsr")}
    score = reduce(lambda a, b: a + b, [c.cast("int") for c in cols.values()])
    return out.select("listing_id", *[c.alias(f) for f, c in cols.items()], score.alias("score"))


NO_AMENITY_REPORT = "No amenities found nearby."


def amenity_reports(listing_ids: DataFrame, ranked: DataFrame) -> DataFrame:
    """``(listing_id, n_categories, report)``: one 'category: n' line per
    ranked category, or a nothing-found message."""
    lines = (ranked.groupBy("listing_id")
             .agg(F.array_sort(F.collect_list(F.struct(
                 "rank", F.concat_ws("", F.lit("- "), F.col("category"), F.lit(": "),
                                     F.col("n").cast("string")).alias("line")))).alias("lines")))
    out = listing_ids.join(lines, "listing_id", "left")
    n = F.coalesce(F.array_size("lines"), F.lit(0))
    return out.select("listing_id", n.cast("int").alias("n_categories"),
                      F.when(n > 0, F.array_join(F.col("lines.line"), "\n"))
                       .otherwise(F.lit(NO_AMENITY_REPORT)).alias("report"))


SCORE_REASONS = (("has_mrt", "mrt", "near a metro (MRT) station"),
                 ("has_tra", "tra", "near a conventional rail (TRA) station"),
                 ("has_hsr", "hsr", "near a high-speed rail (HSR) station"))


def explain_scores(scores: DataFrame) -> DataFrame:
    """``(listing_id, score, reasons, summary)`` for rail scores."""
    reasons = F.filter(F.array(*[F.when(F.col(f), F.lit(code)) for f, code, _ in SCORE_REASONS]),
                       lambda x: x.isNotNull())
    phrases = F.concat_ws("; ", *[F.when(F.col(f), F.lit(text)) for f, _, text in SCORE_REASONS])
    summary = F.concat(F.when(F.col("score") > 0, F.concat(F.lit("Transit: "), phrases, F.lit(". ")))
                        .otherwise(F.lit("Transit: no rail station nearby. ")),
                       F.lit("Score: "), F.col("score").cast("string"), F.lit("/3"))
    return scores.select("listing_id", "score", reasons.alias("reasons"), summary.alias("summary"))


# ---------------------------------------------------------------------------
# How well the map around each listing is known
# ---------------------------------------------------------------------------

def map_coverage(listings: DataFrame, exports: DataFrame) -> DataFrame:
    """``(listing_id, n_exports, last_fetched_at)``: usable exports whose circle
    holds the listing, and when the latest of them was fetched.

    Circles meet positions on grid cubes.  Exports are counted per distinct
    position, so a crowded address is looked up once."""
    points = listing_points(listings)
    usable = exports.join(export_failures(exports).select("export_id"), "export_id", "left_anti")
    # The latest export has the smallest ``low``.
    latest = F.coalesce(-F.unix_micros("fetched_at"), F.lit(int(NO_LOW)))
    circles = usable.select(latest.alias("low"), F.lit(1).cast("long").alias("step"), F.col("center_lat").alias("c_lat"), F.col("center_lon").alias("c_lon"),
                            (F.col("radius_m") / 1000).alias("radius_km")).where("radius_km >= 0")
    # A radius of 0 still covers its own center.
    cells = materialize(spatial.center_cells(circles.withColumn("radius_km", F.greatest("radius_km", F.lit(1e-9))), 1.0))
    levels = [r[0] for r in cells.select("_level").distinct().collect()]
    if not levels:
        return listings.select("listing_id", F.lit(0).cast("bigint").alias("n_exports"), F.lit(None).cast("timestamp").alias("last_fetched_at")).distinct()
    at = [cell_of(points.select("lat", "lon").distinct(), "lat", "lon", 2.0 ** level).withColumn("_level", F.lit(level)) for level in levels]
    cells = cells.withColumnsRenamed({"c_lat": "t_lat", "c_lon": "t_lon"}).where("t_lat is not null and t_lon is not null")
    per_point = cube_totals(reduce(DataFrame.unionByName, at), cells, ["_level", "cx", "cy", "cz"], once=len(levels) == 1)
    last = F.when(F.col("low") < int(NO_LOW), F.timestamp_micros(-F.col("low")))
    covered = at_listings(points, per_point).select("listing_id", F.col("n").alias("n_exports"), last.alias("last_fetched_at"))
    return (listings.select("listing_id").distinct().join(covered, "listing_id", "left")
            .select("listing_id", F.coalesce("n_exports", F.lit(0)).cast("bigint").alias("n_exports"), "last_fetched_at"))


# ---------------------------------------------------------------------------
# Nearest station at any range
# ---------------------------------------------------------------------------

# Search radii (km) tried in turn; the last covers the whole sphere, whose
# largest distance is 6371 * pi ~ 20015.1 km.
NEAREST_RADII_KM = (0.03125, 0.125, 0.5, 2.0, 8.0, 32.0, 128.0, 512.0, 2048.0, 20016.0)


def nearest_stations(listings: DataFrame, classified: DataFrame) -> DataFrame:
    """``(listing_id, station_type, poi_id, distance_km)`` to the nearest
    station of each class, smallest poi_id on ties.

    Positions are searched with growing radii; a position and class leave
    the search once a station of that class is within the radius, since the
    nearest one is then among those found.  Only positions far from every
    station of a class reach the last, whole-sphere radius.
    """
    points = listing_points(listings)
    stations = materialize(classified.where(F.col("station_type").isNotNull())
                           .select("poi_id", "lat", "lon", "station_type"))
    # At most the three rail classes: a bounded list.
    present = [r[0] for r in stations.select("station_type").distinct().collect()]
    coords = points.select("lat", "lon").distinct()
    pending = coords.withColumn("station_type", F.explode(F.array(*[F.lit(t) for t in present])))
    found = []
    for radius in NEAREST_RADII_KM:
        if not present:
            break
        pairs = point_pairs(pending, stations, radius, on=("station_type",))
        order = F.struct("distance_km", "poi_id")
        best = materialize(pairs.groupBy("lat", "lon", "station_type")
                           .agg(F.min_by(order, order).alias("b"))
                           .select("lat", "lon", "station_type", F.col("b.poi_id").alias("poi_id"),
                                   F.col("b.distance_km").alias("distance_km")))
        found.append(best)
        pending = materialize(pending.join(best.select("lat", "lon", "station_type"),
                                           ["lat", "lon", "station_type"], "left_anti"))
        if pending.isEmpty():
            break
    if not found:
        return listings.sparkSession.createDataFrame(
            [], "listing_id bigint, station_type string, poi_id bigint, distance_km double")
    best_all = reduce(DataFrame.unionByName, found)
    return salted_join(points, best_all, ["lat", "lon"], "listing_id").select(
        "listing_id", "station_type", "poi_id", "distance_km")

"""An inverted index in which listings and search criteria meet.

Criteria are listed under the terms of one of their tests: the grid cubes that a
radius touches (together with a required label, if there is one), else a required
label, else the ranges that a price, age or size condition covers.  Of several
tests the one that the fewest listings pass is taken.  A listing has a term for
every cube, label and range it lies in.  A listing that meets the criteria shares
exactly one term with them, so one equi-join finds all candidates, for any number
of criteria and without a nested loop.

Ranges are nodes of a tree over each value's logarithm: 4096 leaves, eight to a
node.  A condition covers at most seven nodes of each level, and a value lies in
one.  Missing values have a node of their own, since they pass all conditions
but ``=``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abode.functions.geo import with_xyz
from abode.operators import spatial
from abode.session import shuffled

VALUES = ("price", "age", "size")
LEVELS = 5
LEAVES = 8 ** (LEVELS - 1)


def _leaf(value: Column) -> Column:
    """Leaf of a value; a larger value never has a smaller one."""
    place = F.floor(64 * F.log2(1 + F.greatest(value, F.lit(0.0))))
    return F.when(F.isnan(value), LEAVES - 1).otherwise(F.least(place, F.lit(LEAVES - 1))).cast("int")


def _node(field: str, level: int, index: Column | int) -> Column:
    return (F.lit((VALUES.index(field) * 8 + level) * 2 * LEAVES) + index).cast("long")


def _missing(field: str) -> Column:
    return _node(field, LEVELS, 0)


def value_nodes(field: str) -> Column:
    """Nodes that hold a listing's value."""
    leaf = _leaf(F.col(field))
    held = F.array(*[_node(field, level, F.shiftright(leaf, 3 * level)) for level in range(LEVELS)])
    return F.when(F.col(field).isNull(), F.array(_missing(field))).otherwise(held)


def with_condition_nodes(criteria: DataFrame) -> DataFrame:
    """Add ``price_nodes``, ``age_nodes`` and ``size_nodes``: disjoint nodes over
    all values that may pass each parsed condition, which are all nodes for one
    that is ignored or a ``!=``."""
    def nodes(field: str) -> Column:
        # The first ``end`` leaves, or in mirror image the last: as many nodes of
        # each level as the digit of ``end`` in base 8 says.
        end, mirror = f"shiftright({field}_end, 3 * level)", f"{field}_op in ('>', '>=')"
        place = f"if({mirror}, shiftright({LEAVES}, 3 * level) - 1 - {end} + k, {end} - k)"
        return F.expr(f"""flatten(transform(sequence(0, {LEVELS - 1}), level -> transform(
            filter(sequence(1, 7), k -> k <= ({end} & 7)),
            k -> cast(({VALUES.index(field) * 8} + level) * {2 * LEAVES} + {place} as bigint))))""")

    leaves = criteria.withColumns({f"{f}_leaf": _leaf(F.col(f"{f}_bound")) for f in VALUES})
    ends = leaves.withColumns({f"{f}_end": F.when(F.col(f"{f}_op").isin("<", "<="), F.col(f"{f}_leaf") + 1)
                               .when(F.col(f"{f}_op").isin(">", ">="), LEAVES - F.col(f"{f}_leaf")).otherwise(LEAVES)
                               for f in VALUES})
    return ends.withColumns({f"{f}_nodes": F.when(F.col(f"{f}_op") == "=", F.array(_node(f, 0, F.col(f"{f}_leaf"))))
                             .otherwise(F.concat(nodes(f), F.array(_missing(f)))) for f in VALUES}
                            ).drop(*[f"{f}_{part}" for f in VALUES for part in ("leaf", "end")])


def listing_terms(listings: DataFrame, cell_km: float, levels: list[int], open_criteria: bool = True) -> DataFrame:
    """Listings once per ``term``: cubes of each grid level in ``levels``, alone and
    with each label, and labels and ranges if there are criteria without a radius."""
    labels = F.array_distinct(F.filter(F.coalesce("label", F.array().cast("array<string>")), lambda x: x.isNotNull()))
    rows = with_xyz(listings, "latitude", "longitude", "_p").withColumn("_labels", labels)
    terms = []
    either = F.concat(F.array(F.lit(None).cast("string")), F.col("_labels"))
    for level in levels:
        cube = [F.floor(F.col(f"_p{axis}") / F.lit(cell_km * 2.0 ** level)) for axis in "xyz"]
        found = F.transform(either, lambda label: F.xxhash64(F.lit(level), *cube, label))
        terms.append(F.when(F.col("_px").isNotNull(), found).otherwise(F.array().cast("array<bigint>")))
    if open_criteria:
        terms += [F.transform("_labels", lambda label: F.xxhash64(label)), *map(value_nodes, VALUES)]
    return (rows.select(*listings.columns, F.explode(F.concat(*terms)).alias("term")) if terms
            else listings.withColumn("term", F.lit(0).cast("long")).limit(0))


def label_frequency(listings: DataFrame) -> DataFrame:
    """``(key_label, freq)``: listings carrying each exact label."""
    return (listings.select(F.explode(F.array_distinct("label")).alias("key_label"))
            .where(F.col("key_label").isNotNull())
            .groupBy("key_label").agg(F.count(F.lit(1)).alias("freq")))


def _cube_terms(keyed: DataFrame, cell_km: float, columns: list[str]) -> DataFrame:
    return (spatial.center_cells(keyed.where("radius_km > 0"), cell_km)
            .select(*columns, F.xxhash64("_level", "cx", "cy", "cz", "_label").alias("term")))


def first_step_terms(prepared: DataFrame, cell_km: float) -> DataFrame:
    """Prepared criteria once per ``term`` of the radius or, without one, of the
    first condition that applies; with no condition either, of all listings."""
    keyed = prepared.withColumn("_label", F.lit(None).cast("string"))
    nodes = F.coalesce(*[F.when(F.col(f"{f}_op").isNotNull(), F.col(f"{f}_nodes")) for f in VALUES], "price_nodes")
    return _cube_terms(keyed, cell_km, prepared.columns).unionByName(
        with_condition_nodes(prepared.where("radius_km is null")).select(*prepared.columns, F.explode(nodes).alias("term")))


def criteria_terms(prepared: DataFrame, listings: DataFrame, cell_km: float) -> DataFrame:
    """Prepared criteria once per ``term``.  Criteria that no listing can meet,
    since a required label or a range is found nowhere, have none."""
    wanted = prepared.select("criteria_id", F.explode("inc").alias("key_label"))
    label = (wanted.join(shuffled(label_frequency(listings)), "key_label", "left").fillna(0, ["freq"])
             .groupBy("criteria_id").agg(F.min_by("key_label", F.struct("freq", "key_label")).alias("_label"), F.min("freq").alias("_freq")))
    keyed = prepared.join(shuffled(label), "criteria_id", "left").where("_freq is null or _freq > 0")

    near = _cube_terms(keyed, cell_km, prepared.columns)

    # How many listings pass each test; the tree has a fixed number of nodes.
    sizes = (listings.select(F.explode(F.concat(*map(value_nodes, VALUES))).alias("term"))
             .groupBy("term").agg(F.count(F.lit(1)).alias("n")))
    open_criteria = with_condition_nodes(keyed.where("radius_km is null"))
    tests = open_criteria.select("criteria_id", F.posexplode(F.array(*[f"{f}_nodes" for f in VALUES])).alias("test", "nodes"))
    passing = (tests.select("criteria_id", "test", F.explode("nodes").alias("term")).join(F.broadcast(sizes), "term", "left")
               .groupBy("criteria_id", "test").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
               .groupBy("criteria_id").agg(F.min(F.struct("n", "test")).alias("_least")).where("_least.n > 0"))
    nodes = F.get(F.array(*[f"{f}_nodes" for f in VALUES]), F.col("_least.test"))
    terms = F.when(F.col("_freq") <= F.col("_least.n"), F.array(F.xxhash64("_label"))).otherwise(nodes)
    return near.unionByName(open_criteria.join(shuffled(passing), "criteria_id").select(*prepared.columns, F.explode(terms).alias("term")))

"""Distance joins planned as equi-joins on a 3D grid (see ``functions.geo``).

A bare ``distance <= r`` join condition plans as a nested loop over all
pairs.  Here one side is binned into cubes and the other is exploded to the
cubes its search ball touches, so Spark can shuffle-hash or sort-merge on the
cube key and evaluate the exact distance only on nearby candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abode.functions.geo import cell_of, haversine_km, reachable_cells, with_xyz
from abode.operators.skew import salted_join
from abode.session import materialize

_CELL_KEYS = ["cx", "cy", "cz"]


def pairs_within(points: DataFrame, targets: DataFrame, radius_km: float,
                 point_id: str, target_id: str, keep: tuple[str, ...] = (),
                 on: tuple[str, ...] = ()) -> DataFrame:
    """All ``(point_id, target_id, distance_km)`` with great-circle distance
    at most ``radius_km``, with the target's ``keep`` columns.

    Only rows that agree in the columns ``on``, which both sides have, pair.

    Both inputs carry ``lat`` and ``lon``; rows with a NULL coordinate never
    pair.  ``targets`` is the side exploded to neighboring cubes, so pass the
    smaller table there.  Equal to comparing every pair.
    """
    radius = float(radius_km)
    if radius < 0:
        return points.sparkSession.createDataFrame(
            [], f"{point_id} bigint, {target_id} bigint, distance_km double")
    side = max(radius, 1e-3)
    p = cell_of(points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
                .select(point_id, "lat", "lon", *on), "lat", "lon", side)
    t = reachable_cells(targets.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
                        .select(target_id, F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon"), *keep, *on),
                        "t_lat", "t_lon", radius, side)
    d = haversine_km(F.col("lat"), F.col("lon"), F.col("t_lat"), F.col("t_lon"))
    return (p.join(t, [*_CELL_KEYS, *on])
             .select(point_id, target_id, d.alias("distance_km"), *keep, *on)
             .where(F.col("distance_km") <= F.lit(radius)))


# Cubes searched on each side of a center for per-center radii: the side is
# at least radius / RADIUS_REACH.
RADIUS_REACH = 2


def radius_level(radius_km: F.Column, base_cell_km: float) -> F.Column:
    """Smallest level ``L >= 0`` whose cube side ``base * 2**L`` is at least
    ``radius / RADIUS_REACH``."""
    ratio = F.greatest(radius_km / F.lit(base_cell_km * RADIUS_REACH), F.lit(1.0))
    return F.ceil(F.log2(ratio) - F.lit(1e-12)).cast("int")


def center_cells(centers: DataFrame, base_cell_km: float) -> DataFrame:
    """Centers carrying their own positive ``radius_km``, exploded to the
    cubes they touch: each uses the level whose side first reaches
    ``radius / RADIUS_REACH`` and gets ``_level, cx, cy, cz``."""
    c = centers.withColumn("_level", radius_level(F.col("radius_km"), base_cell_km))
    c = c.withColumn("_side", F.lit(base_cell_km) * F.pow(F.lit(2.0), F.col("_level")))
    return reachable_cells(c, "c_lat", "c_lon", F.col("radius_km"), F.col("_side"), RADIUS_REACH).drop("_side")


# Grid levels for sizing: cubes of 2**level km, from about a meter to beyond the Earth's diameter.
FINEST_LEVEL, COARSEST_LEVEL = -10, 15


def width_level(radius_km: Column) -> Column:
    """Smallest level whose cubes are at least as wide as the radius; the
    coarsest one for longer radii."""
    narrower = [F.when(radius_km > 2.0 ** level, F.lit(1)).otherwise(F.lit(0)) for level in range(FINEST_LEVEL, COARSEST_LEVEL)]
    return sum(narrower, F.lit(FINEST_LEVEL))


def count_neighbours(centers: DataFrame, points: DataFrame) -> DataFrame:
    """``(level, n_pairs)``: how many pairs of a center and a point lie in the
    same or touching cubes of the center's ``level``.

    Both sides have ``lat`` and ``lon``; rows with a NULL coordinate never pair.
    Pairs are products of cube totals and are never built.  Points are counted
    once on the finest grid, and wider cubes are sums of those.
    """
    def finest(df: DataFrame, *keep: str) -> DataFrame:
        # Dividing by a power of two is exact, so halving a cube's number
        # gives the number of the cube around it.
        placed = with_xyz(df.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()), "lat", "lon")
        return (placed.select(*keep, *[F.floor(F.round(f"_{a}", 6) * 2.0 ** -FINEST_LEVEL).alias(f"c{a}") for a in "xyz"])
                .groupBy(*keep, *_CELL_KEYS).agg(F.count(F.lit(1)).alias("n")))

    def widened(df: DataFrame) -> DataFrame:
        wider = [F.expr(f"shiftright({c}, level - ({FINEST_LEVEL}))").alias(c) for c in _CELL_KEYS]
        return df.select("level", *wider, "n").groupBy("level", *_CELL_KEYS).agg(F.sum("n").alias("n"))

    around = materialize(widened(finest(centers, "level")))
    levels = [r.level for r in around.select("level").distinct().collect()]
    if not levels:
        return around.select("level", F.col("n").alias("n_pairs"))
    totals = widened(finest(points).withColumn("level", F.explode(F.array(*[F.lit(x) for x in levels]))))
    near = around.withColumnRenamed("n", "n_centers")
    for c in _CELL_KEYS:
        near = near.withColumn(c, F.explode(F.array(F.col(c) - 1, F.col(c), F.col(c) + 1)))
    return (near.join(totals, ["level", *_CELL_KEYS]).groupBy("level")
            .agg(F.sum(F.col("n_centers") * F.col("n")).alias("n_pairs")))

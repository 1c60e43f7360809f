"""Great-circle distance and the grid used to turn distance predicates into
equi-joins.

Points are placed on a sphere of radius 6371 km as ``(x, y, z)`` and binned
into cubes of a chosen side.  A chord is never longer than its arc, so every
point within arc distance ``r`` of a center lies in a cube that the ball of
radius ``r`` around the center touches.  With a side of at least ``r`` those
cubes are among the 27 around the center's own cube.  The haversine formula
depends only on the two points' unit vectors, so the grid is exact for any
latitude and longitude, including the poles, the antimeridian and swapped or
out-of-range coordinates.
"""

from __future__ import annotations

import math
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180.0

# Slack added to cube reachability so rounding never drops a boundary pair.
_REACH_SLACK_KM = 1e-6


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    dphi = phi2 - phi1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    # 1 - a can round below zero for antipodal points; sqrt would give NaN.
    return F.lit(EARTH_RADIUS_KM) * 2 * F.atan2(F.sqrt(a), F.sqrt(F.greatest(F.lit(0.0), 1 - a)))


def haversine_py(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """The same distance for plain Python values (used in tests)."""
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2) - math.radians(lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    if a < 0:  # out-of-range latitudes can round below zero; SQL sqrt gives NaN
        return math.nan
    return EARTH_RADIUS_KM * 2 * math.atan2(math.sqrt(a), math.sqrt(max(0.0, 1 - a)))


def with_xyz(df: DataFrame, lat: str, lon: str, prefix: str = "_") -> DataFrame:
    """Add the point's position on the sphere, in km."""
    phi = F.radians(F.col(lat))
    lmb = F.radians(F.col(lon))
    return (df.withColumn(f"{prefix}x", F.lit(EARTH_RADIUS_KM) * F.cos(phi) * F.cos(lmb))
              .withColumn(f"{prefix}y", F.lit(EARTH_RADIUS_KM) * F.cos(phi) * F.sin(lmb))
              .withColumn(f"{prefix}z", F.lit(EARTH_RADIUS_KM) * F.sin(phi)))


def cell_of(df: DataFrame, lat: str, lon: str, cell_km: Column | float) -> DataFrame:
    """Add ``cx, cy, cz``: the cube holding each point, for cubes of ``cell_km``."""
    side = cell_km if isinstance(cell_km, Column) else F.lit(float(cell_km))
    out = with_xyz(df, lat, lon, "_p")
    return (out.withColumn("cx", F.floor(F.col("_px") / side))
               .withColumn("cy", F.floor(F.col("_py") / side))
               .withColumn("cz", F.floor(F.col("_pz") / side))
               .drop("_px", "_py", "_pz"))


def _gap_sql(axis: str, offset: str) -> str:
    """Distance along one axis from the point to the cube ``offset`` steps away."""
    return (f"CASE WHEN {offset} = 0 THEN 0D "
            f"WHEN {offset} < 0 THEN _p{axis} - (_b{axis} + {offset} + 1) * _side "
            f"ELSE (_b{axis} + {offset}) * _side - _p{axis} END")


def reachable_cells(df: DataFrame, lat: str, lon: str, radius_km: Column | float,
                    cell_km: Column | float, reach: int = 1) -> DataFrame:
    """Explode each point to the cubes of side ``cell_km`` that its ball of
    ``radius_km`` touches, as ``cx, cy, cz`` rows.

    The side must be at least ``radius_km / reach``; cubes up to ``reach``
    steps away on each axis are considered and only those the ball reaches
    are kept.  A larger reach with smaller cubes trims the candidate area
    around the circle at the price of more, smaller join keys.
    """
    side = cell_km if isinstance(cell_km, Column) else F.lit(float(cell_km))
    radius = radius_km if isinstance(radius_km, Column) else F.lit(float(radius_km))
    out = with_xyz(df, lat, lon, "_p")
    out = out.withColumns({"_side": side, "_reach": radius + F.lit(_REACH_SLACK_KM)})
    out = out.withColumns({"_bx": F.floor(F.col("_px") / F.col("_side")),
                           "_by": F.floor(F.col("_py") / F.col("_side")),
                           "_bz": F.floor(F.col("_pz") / F.col("_side"))})
    # Constant offsets and a plain filter compile to one loop per row.
    steps = range(-reach, reach + 1)
    offsets = ", ".join(f"struct({i}L as dx, {j}L as dy, {k}L as dz)" for i in steps for j in steps for k in steps)
    gaps = " + ".join(f"pow({_gap_sql(a, '_o.d' + a)}, 2)" for a in "xyz")
    return (out.withColumn("_o", F.explode(F.expr(f"array({offsets})"))).where(F.expr(f"{gaps} <= _reach * _reach"))
            .select(*df.columns, *[F.expr(f"_b{a} + _o.d{a} as c{a}") for a in "xyz"]))


def latitude_window(lat: float, radius_km: float) -> tuple[float, float]:
    """Latitude bounds that every point within ``radius_km`` of a center at
    ``lat`` satisfies; used as a cheap, pushable prefilter."""
    margin = radius_km / KM_PER_DEGREE * (1 + 1e-9) + 1e-9
    return lat - margin, lat + margin

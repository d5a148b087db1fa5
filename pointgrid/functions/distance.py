"""Great-circle distance on a sphere as a Spark column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius in metres used for every distance (WGS84 semi-major axis).
EARTH_RADIUS_M = 6378137.0


def great_circle_m(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Distance in metres between (x1, y1) and (x2, y2), degrees in, on a sphere.

    This is the spherical law of cosines, cos d = sin y1 sin y2 + cos y1 cos y2 cos dx,
    written in its half-angle form (1 - cos d) / 2 = sin^2(dy/2) + cos y1 cos y2 sin^2(dx/2).
    Both give the same distance; the half-angle form keeps full precision for close
    points (equal fixes give 0, not a rounding residue of some centimetres). The term
    is clamped to [0, 1], the same clamp as the cosine to [-1, 1], so the result is
    never NaN. NULL when any input is NULL.
    """
    p1, p2 = F.radians(y1), F.radians(y2)
    dp = p2 - p1
    dl = F.radians(x2) - F.radians(x1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    h = F.when(h > F.lit(1.0), F.lit(1.0)).when(h < F.lit(0.0), F.lit(0.0)).otherwise(h)
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(h))

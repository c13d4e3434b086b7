"""Great-circle distance between points given as latitude and longitude, and grid cells to find near ones."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Mean Earth radius of the spherical model, in kilometres.
EARTH_RADIUS_KM = 6371.01


def distance_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine distance on a sphere; null if any coordinate is null, 0 for equal points.

    The haversine term is clamped to 1 with ``when`` rather than ``least``,
    because ``least(1, null)`` is 1 and would turn a missing point into half
    the globe.
    """
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    half_dphi = F.sin((phi2 - phi1) / F.lit(2.0))
    half_dlambda = F.sin((F.radians(lng2) - F.radians(lng1)) / F.lit(2.0))
    h = half_dphi * half_dphi + F.cos(phi1) * F.cos(phi2) * half_dlambda * half_dlambda
    h = F.when(h > F.lit(1.0), F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))


def with_cell(places: DataFrame, edge_km: float) -> DataFrame:
    """``places`` with the cube of the given edge that holds each one; the globe stands in a grid of such cubes."""
    phi, lam = F.radians("lat"), F.radians("lng")
    axes = {"x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi)}
    return places.withColumns({axis: F.floor(place * EARTH_RADIUS_KM / edge_km) for axis, place in axes.items()})


def with_cells_around(places: DataFrame, edge_km: float) -> DataFrame:
    """``places`` once for its own cube and once for each of the 26 around it; together they hold all within one edge."""
    around = F.array(*[F.struct(*[F.lit(d).alias(f"d{axis}") for d, axis in zip(step, "xyz")]) for step in product((-1, 0, 1), repeat=3)])
    cells = with_cell(places, edge_km).withColumn("step", F.explode(around))
    return cells.withColumns({axis: F.col(axis) + F.col(f"step.d{axis}") for axis in "xyz"}).drop("step")

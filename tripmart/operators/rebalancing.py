"""Where to fetch bikes for the stations that lose them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.geo import EARTH_RADIUS_KM, distance_km, with_cell, with_cells_around

# Edge of the first grid cells, and how many times longer it gets with each ring of cells searched.
FIRST_CELL_KM = 1.0
GROWTH = 4
HALF_CIRCUMFERENCE_KM = 3.1416 * EARTH_RADIUS_KM


def nearest_places(places: DataFrame, targets: DataFrame, first_cell_km: float = FIRST_CELL_KM) -> DataFrame:
    """(id, target, distance_km): the target nearest to any of an id's places on the sphere; ties go to the lowest target.

    Both tables have (id, lat, lng), with one row or more for each id. A place is
    compared with the targets in its own grid cell and those around it. A target
    found within one cell's edge is the nearest; ids without one are searched for
    again with larger cells. Cells are cubes, so the poles and the date line are
    places like any other. Without targets the result is empty.
    """
    targets = targets.select(F.col("id").alias("target"), "lat", "lng").distinct().checkpoint()
    left = places.select("id", "lat", "lng").distinct().checkpoint()
    edge, found = first_cell_km, None
    while found is None or (edge < GROWTH * HALF_CIRCUMFERENCE_KM and not left.isEmpty()):
        cells = with_cells_around(left, edge)
        others = with_cell(targets, edge).withColumnsRenamed({"lat": "target_lat", "lng": "target_lng"})
        distance = distance_km(F.col("lat"), F.col("lng"), F.col("target_lat"), F.col("target_lng"))
        nearest = cells.join(others, ["x", "y", "z"]).groupBy("id").agg(F.min(F.struct(distance.alias("distance_km"), "target")).alias("nearest"))
        sure = nearest.where(F.col("nearest.distance_km") <= edge).select("id", "nearest.target", "nearest.distance_km").checkpoint()
        found = sure if found is None else found.union(sure)
        left = left.join(sure, "id", "left_anti").checkpoint()
        edge *= GROWTH
    return found


def rebalancing_sources(daily: DataFrame, stations: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """For every station that loses bikes between two dates (inclusive), the nearest one that gains them.

    ``daily`` holds the flows per station and day, ``stations`` the locations.
    Stations without a location take no part; of several locations of an id, the
    closest pair counts. The source is null where no station gains bikes.
    """
    in_range = F.lit(True)
    for bound, inside in ((start, F.col("date_day") >= F.lit(start)), (end, F.col("date_day") <= F.lit(end))):
        in_range = in_range if bound is None else in_range & inside
    flows = daily.where(in_range).groupBy(F.col("station_id").alias("id")).agg(F.sum("net_flow").alias("net_flow_sum"))
    places = stations.select(F.col("station_id").alias("id"), F.col("station_lat").alias("lat"), F.col("station_lng").alias("lng"))
    placed = flows.join(places.dropna(), "id").checkpoint()
    losing, gaining = placed.where("net_flow_sum < 0"), placed.where("net_flow_sum > 0")
    nearest = nearest_places(losing, gaining)
    gains = gaining.select(F.col("id").alias("target"), F.col("net_flow_sum").alias("source_net_flow_sum")).distinct()
    rows = losing.select("id", "net_flow_sum").distinct().join(nearest, "id", "left").join(gains, "target", "left")
    return rows.select(F.col("id").alias("station_id"), "net_flow_sum", F.col("target").alias("source_station_id"), "source_net_flow_sum", "distance_km")

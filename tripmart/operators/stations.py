"""Station views: the current snapshot, stations seen in trips, the station dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CURRENT_COLUMNS = [
    "station_id", "gbfs_station_id", "station_name", "region_id", "capacity",
    "is_charging", "station_lat", "station_lng", "_snapshot_date",
]


def latest_snapshot(staged: DataFrame, date_col: str = "_snapshot_date") -> DataFrame:
    """Rows of the single greatest snapshot date (not the latest row per station).

    The max is a one-row aggregate, so joining it back is a broadcast of one
    row; on a table partitioned by the date, dynamic partition pruning then
    reads only the newest partition.
    """
    newest = staged.agg(F.max(date_col).alias(date_col))
    return staged.join(F.broadcast(newest), date_col)


def stations_current(staged: DataFrame) -> DataFrame:
    """The current station list: staged rows of the newest snapshot date."""
    return latest_snapshot(staged).select(*CURRENT_COLUMNS)


def station_events(dedup: DataFrame) -> DataFrame:
    """Each trip unpivoted into a start and an end event, dropping null station ids.

    One scan produces both sides (``inline`` of a two-element array), instead
    of a union of two scans.
    """
    start = F.struct(
        F.lit("start").alias("side"),
        F.col("start_station_id").alias("station_id"),
        F.col("start_station_name").alias("station_name"),
        F.col("start_lat").alias("station_lat"),
        F.col("start_lng").alias("station_lng"),
        F.col("started_at").alias("event_at"),
    )
    end = F.struct(
        F.lit("end").alias("side"),
        F.col("end_station_id").alias("station_id"),
        F.col("end_station_name").alias("station_name"),
        F.col("end_lat").alias("station_lat"),
        F.col("end_lng").alias("station_lng"),
        F.col("ended_at").alias("event_at"),
    )
    events = dedup.select("ride_id", F.inline(F.array(start, end)))
    return events.where(F.col("station_id").isNotNull())


def stations_from_trips(dedup: DataFrame) -> DataFrame:
    """Each station's latest name and coordinates, and its first and last trip instants.

    Name and coordinates come together from one event: the latest instant,
    then the smallest name (nulls first), then the smallest coordinates. All of
    it is one grouped aggregate (a ``min`` over an ordering struct), so the hub
    station is reduced map-side rather than sorted in one window partition.
    """
    events = station_events(dedup)
    pick = F.struct(
        F.col("event_at").isNull(),
        -F.unix_micros("event_at"),
        F.col("station_name"),
        F.col("station_lat"),
        F.col("station_lng"),
    ).alias("_pick")
    agg = events.groupBy("station_id").agg(
        F.min(pick).alias("_pick"),
        F.min("event_at").alias("first_trip_at"),
        F.max("event_at").alias("last_trip_at"),
    )
    return agg.select(
        "station_id",
        F.col("_pick.station_name").alias("station_name"),
        F.col("_pick.station_lat").alias("station_lat"),
        F.col("_pick.station_lng").alias("station_lng"),
        "first_trip_at",
        "last_trip_at",
    )


def dim_stations(current: DataFrame, from_trips: DataFrame) -> DataFrame:
    """Current station dimension: feed stations full-outer-joined with trip stations.

    The feed wins per column for name and coordinates; ids, region, capacity
    and charging come from the feed only; trip instants from trips. A feed row
    with a null id stays a row of its own.
    """
    f = current.alias("f")
    t = from_trips.alias("t")
    joined = f.join(t, F.col("f.station_id") == F.col("t.station_id"), "full")
    return joined.select(
        F.coalesce(F.col("f.station_id"), F.col("t.station_id")).alias("station_id"),
        F.col("f.gbfs_station_id").alias("gbfs_station_id"),
        F.coalesce(F.col("f.station_name"), F.col("t.station_name")).alias("station_name"),
        F.col("f.region_id").alias("region_id"),
        F.col("f.capacity").alias("capacity"),
        F.col("f.is_charging").alias("is_charging"),
        F.coalesce(F.col("f.station_lat"), F.col("t.station_lat")).alias("station_lat"),
        F.coalesce(F.col("f.station_lng"), F.col("t.station_lng")).alias("station_lng"),
        F.col("f._snapshot_date").isNotNull().alias("is_in_gbfs"),
        F.col("t.first_trip_at").alias("first_trip_at"),
        F.col("t.last_trip_at").alias("last_trip_at"),
    )

"""Builders for small hand-made input rows; every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmart.schemas import RAW_STATIONS, RAW_TRIPS

LOADED = dt.datetime(2026, 1, 5, 7, 0, tzinfo=dt.timezone.utc)


def ts(text: str) -> dt.datetime:
    """A wall-clock time written ``yyyy-mm-dd hh:mm[:ss]``."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return dt.datetime.strptime(text, fmt)


def trip(
    ride_id: str,
    start: str,
    end: str,
    start_id: str | None = "100.10",
    end_id: str | None = "200.20",
    bike: str = "classic_bike",
    rider: str = "member",
    batch: str = "2025-11-01",
    source: str | None = None,
    start_name: str | None = "A St",
    end_name: str | None = "B Ave",
    start_lat: float | None = 40.70,
    start_lng: float | None = -74.00,
    end_lat: float | None = 40.71,
    end_lng: float | None = -74.01,
) -> dict:
    batch_day = dt.date.fromisoformat(batch)
    return {
        "ride_id": ride_id,
        "rideable_type": bike,
        "started_at": ts(start),
        "ended_at": ts(end),
        "start_station_name": start_name,
        "start_station_id": start_id,
        "end_station_name": end_name,
        "end_station_id": end_id,
        "start_lat": start_lat,
        "start_lng": start_lng,
        "end_lat": end_lat,
        "end_lng": end_lng,
        "member_casual": rider,
        "_source_file": source or f"{batch_day:%Y%m}-tripdata_1.csv",
        "_batch_month": batch_day,
        "_loaded_at": LOADED,
    }


def trips_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = RAW_TRIPS.fieldNames()
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], RAW_TRIPS)


def station(
    short_name: str | None,
    day: str,
    name: str = "A St",
    capacity: int | None = 20,
    region: str | None = "71",
    lat: float = 40.70,
    lon: float = -74.00,
    charging: bool | None = False,
    feed_id: str | None = None,
) -> dict:
    d = dt.date.fromisoformat(day)
    moment = dt.datetime(d.year, d.month, d.day, 6, 0, tzinfo=dt.timezone.utc)
    return {
        "station_id": feed_id or f"uuid-{short_name}",
        "short_name": short_name,
        "name": name,
        "lat": lat,
        "lon": lon,
        "region_id": region,
        "capacity": capacity,
        "is_charging": charging,
        "_feed_last_updated": moment,
        "_snapshot_date": d,
        "_loaded_at": moment,
    }


def stations_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = RAW_STATIONS.fieldNames()
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], RAW_STATIONS)


def utc(text: str) -> dt.datetime:
    """A UTC instant as the naive value a UTC session returns."""
    return ts(text)

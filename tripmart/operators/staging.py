"""Staging: rename and type the raw rows, one output row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.time import NEW_YORK, local_to_utc

ONE_HOUR_MICROS = 3_600_000_000


def stage_trips(raw: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """Staged trips: rider type renamed, wall clock turned into UTC instants.

    The raw times are New York wall clock. At the end of daylight time the
    repeated hour makes some trips end "before" they start; any trip whose UTC
    end precedes its UTC start by strictly less than an hour (on any date) is
    flagged ``is_dst_adjusted`` and gets one hour added to ``ended_at``.
    ``ended_at_local`` keeps the raw wall time. Larger negative gaps stay as
    they are and are reported by the range checks.
    """
    start_utc = local_to_utc(F.col("started_at"), tz)
    end_utc = local_to_utc(F.col("ended_at"), tz)
    gap = F.unix_micros(end_utc) - F.unix_micros(start_utc)
    adjusted = (gap < F.lit(0)) & (gap > F.lit(-ONE_HOUR_MICROS))
    shifted_end = F.timestamp_micros(F.unix_micros(end_utc) + F.lit(ONE_HOUR_MICROS))
    return raw.select(
        "ride_id",
        "start_station_id",
        "end_station_id",
        "rideable_type",
        F.col("member_casual").alias("rider_type"),
        "start_station_name",
        "end_station_name",
        "start_lat",
        "start_lng",
        "end_lat",
        "end_lng",
        F.col("started_at").alias("started_at_local"),
        start_utc.alias("started_at"),
        F.col("ended_at").alias("ended_at_local"),
        F.when(adjusted, shifted_end).otherwise(end_utc).alias("ended_at"),
        adjusted.alias("is_dst_adjusted"),
        "_source_file",
        "_batch_month",
        "_loaded_at",
    )


def stage_stations(raw: DataFrame) -> DataFrame:
    """Staged station snapshots with the feed's ids swapped.

    The feed's ``short_name`` is the id trips use, so it becomes
    ``station_id``; the feed's own UUID-like id becomes ``gbfs_station_id``.
    """
    return raw.select(
        F.col("short_name").alias("station_id"),
        F.col("station_id").alias("gbfs_station_id"),
        F.col("name").alias("station_name"),
        "region_id",
        "capacity",
        "is_charging",
        F.col("lat").alias("station_lat"),
        F.col("lon").alias("station_lng"),
        "_feed_last_updated",
        "_snapshot_date",
        "_loaded_at",
    )

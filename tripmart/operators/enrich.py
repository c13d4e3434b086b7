"""Trip measures and flags, and the published trip fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.geo import distance_km
from tripmart.functions.time import duration_minutes
from tripmart.schemas import FCT_TRIPS

OVER_24H_MINUTES = 1440.0


def enrich_trips(dedup: DataFrame) -> DataFrame:
    """Duration, great-circle distance, trip flags and local date and hour parts.

    ``is_round_trip`` is false whenever either station id is null (even both),
    and ``is_over_24h`` is strictly over 1440 minutes, null with the duration.
    Date and hour parts come from the local (wall clock) columns.
    """
    duration = duration_minutes(F.col("started_at"), F.col("ended_at"))
    return dedup.select(
        "ride_id",
        "start_station_id",
        "end_station_id",
        "rideable_type",
        "rider_type",
        "start_station_name",
        "end_station_name",
        "start_lat",
        "start_lng",
        "end_lat",
        "end_lng",
        duration.alias("duration_minutes"),
        distance_km(F.col("start_lat"), F.col("start_lng"), F.col("end_lat"), F.col("end_lng")).alias(
            "distance_km"
        ),
        F.col("end_station_id").isNotNull().alias("has_end_station"),
        F.coalesce(F.col("start_station_id") == F.col("end_station_id"), F.lit(False)).alias("is_round_trip"),
        (duration > F.lit(OVER_24H_MINUTES)).alias("is_over_24h"),
        "is_dst_adjusted",
        F.to_date("started_at_local").alias("started_date_local"),
        F.to_date("ended_at_local").alias("ended_date_local"),
        F.hour("started_at_local").cast("long").alias("started_hour_local"),
        "started_at_local",
        "started_at",
        "ended_at_local",
        "ended_at",
        "_batch_month",
    )


def fct_trips(enriched: DataFrame) -> DataFrame:
    """The published 18-column trip fact (names, coordinates and end date dropped)."""
    return enriched.select(*FCT_TRIPS.fieldNames())

"""Quantiles of trip durations from small summaries that can be merged, since medians cannot be added up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of a quantile sketch; at 1,000, a quantile's rank is off by well under one percent.
SKETCH_SIZE = 1000

# What trips are grouped by, from the columns of a summary.
PROFILES = {
    "month": "date_format(date_day, 'yyyy-MM')",
    "hour": "lpad(string(hour), 2, '0')",
    "rider_type": "rider_type",
}


def duration_summaries(trips: DataFrame) -> DataFrame:
    """One row per local start day, hour and rider type: the number of trips and a quantile sketch of their minutes.

    Trips of more than 24 hours are left out.
    """
    keys = [F.col("started_date_local").alias("date_day"), F.col("started_hour_local").alias("hour"), "rider_type"]
    sketch = F.expr(f"kll_sketch_agg_double(duration_minutes, {SKETCH_SIZE})")
    return trips.where("NOT is_over_24h").groupBy(*keys).agg(F.count("*").alias("trips_cnt"), sketch.alias("minutes"))


def trip_duration_quantiles(summaries: DataFrame) -> DataFrame:
    """(profile, group_value, trips_cnt, median_minutes, p90_minutes) by month, hour of day and rider type."""
    groups = F.explode(F.expr("array(" + ", ".join(f"struct('{name}' AS profile, {value} AS group_value)" for name, value in PROFILES.items()) + ")"))
    rows = summaries.select(groups.alias("group"), "trips_cnt", "minutes").select("group.*", "trips_cnt", "minutes")
    merged = rows.groupBy("profile", "group_value").agg(F.sum("trips_cnt").alias("trips_cnt"), F.expr(f"kll_merge_agg_double(minutes, {SKETCH_SIZE})").alias("minutes"))
    quantiles = {"median_minutes": 0.5, "p90_minutes": 0.9}
    return merged.select("profile", "group_value", "trips_cnt", *[F.expr(f"kll_sketch_get_quantile_double(minutes, {q}D)").alias(name) for name, q in quantiles.items()])

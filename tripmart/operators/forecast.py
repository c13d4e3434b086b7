"""Expected departures and arrivals of every station for the days to come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Days after which a past day counts half in a station's share of all trips.
HALF_LIFE_DAYS = 84
# Days that set the present level, and those that set how weekdays differ; whole weeks both.
LEVEL_DAYS = 28
WEEKDAY_DAYS = 84
# How much of the last change in level is expected to go on: 0 none, 1 all of it.
TREND_KEPT = 0.5

SIDES = ("departures", "arrivals")


def _summary(side: str) -> list[Column]:
    """Present level of a side over all stations, its change from the level before, and its mean on each weekday."""
    age, count = F.col("age"), F.col(side)
    recent = F.sum(F.when(age <= LEVEL_DAYS, count))
    before = F.sum(F.when((age > LEVEL_DAYS) & (age <= 2 * LEVEL_DAYS), count))
    known = (F.max("age") >= 2 * LEVEL_DAYS) & (recent > 0) & (before > 0)
    in_weeks = F.when(age <= WEEKDAY_DAYS, count)
    by_weekday = [F.try_divide(F.avg(F.when(F.dayofweek("date_day") == day, in_weeks)), F.avg(in_weeks)) for day in range(1, 8)]
    return [
        (recent / LEVEL_DAYS * F.when(known, F.pow(F.try_divide(recent, before), F.lit(TREND_KEPT))).otherwise(1.0)).alias(f"{side}_level"),
        F.array(*[F.coalesce(factor, F.lit(1.0)) for factor in by_weekday]).alias(f"{side}_by_weekday"),
    ]


def station_demand_forecast(daily: DataFrame, first_day: dt.date, days: int = 31) -> DataFrame:
    """Expected departures and arrivals per station and day, for ``days`` days from ``first_day`` on.

    ``daily`` holds the counts per station and day; days from ``first_day`` on are
    not read, and days without a row count as idle. A forecast is the station's
    share of all trips, times the trips expected on that day over all stations.
    The share rests on the station's whole history since its first day, with
    recent days counting more. The expected trips are the level of the last four
    weeks, carried on by half of its last change, times the weekday's usual part.
    Stations without a trip in the last four weeks have no row.
    """
    start = F.lit(first_day)
    past = daily.where(F.col("date_day") < start).select(
        "station_id", "date_day", F.datediff(start, "date_day").alias("age"), *[F.col(f"{side}_cnt").alias(side) for side in SIDES]
    )
    weight = F.pow(F.lit(0.5), F.col("age") / HALF_LIFE_DAYS)
    network = past.groupBy("date_day", "age").agg(*[F.sum(side).alias(side) for side in SIDES])
    # One row per day of the calendar, so a single window holds them all.
    later = Window.orderBy("age")
    since = network.select(F.col("age").alias("first_age"), *[F.sum(F.col(side) * weight).over(later).alias(f"{side}_since") for side in SIDES])
    stations = past.groupBy("station_id").agg(
        F.max("age").alias("first_age"), F.min("age").alias("last_age"), *[F.sum(F.col(side) * weight).alias(side) for side in SIDES]
    )
    shares = stations.where(F.col("last_age") <= LEVEL_DAYS).join(since, "first_age").select(
        "station_id", *[F.coalesce(F.try_divide(side, f"{side}_since"), F.lit(0.0)).alias(side) for side in SIDES]
    )
    calendar = F.explode(F.sequence(start, F.lit(first_day + dt.timedelta(days=days - 1))))
    expected = network.agg(*[c for side in SIDES for c in _summary(side)]).withColumn("date_day", calendar).select(
        "date_day", *[(F.coalesce(f"{side}_level", F.lit(0.0)) * F.element_at(f"{side}_by_weekday", F.dayofweek("date_day"))).alias(f"{side}_expected") for side in SIDES]
    )
    rows = shares.withColumn("date_day", calendar).join(F.broadcast(expected), "date_day")
    return rows.select("station_id", "date_day", *[(F.col(side) * F.col(f"{side}_expected")).alias(f"expected_{side}") for side in SIDES])

"""Where and when bikes move: hourly station flows, station pairs, weekday rankings, and bikes in use at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.time import NEW_YORK, local_to_utc

HOUR_MICROS = 3_600_000_000


def station_hourly_flow(fct: DataFrame) -> DataFrame:
    """Departures and arrivals per station and local hour of day, with the net flow since midnight.

    Shows when a station empties within the day. Each trip gives up to two
    events; they are counted before any station's hours meet in a task.
    """
    events = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.hour("started_at_local").alias("hour"), F.lit(1).alias("departed")),
        F.struct(F.col("end_station_id").alias("station_id"), F.hour("ended_at_local").alias("hour"), F.lit(0).alias("departed")),
    )
    counted = (
        fct.select(F.inline(events))
        .where(F.col("station_id").isNotNull())
        .groupBy("station_id", F.col("hour").cast("long").alias("hour_of_day"))
        .agg(F.sum("departed").alias("departures_cnt"), F.sum(1 - F.col("departed")).alias("arrivals_cnt"))
    )
    so_far = Window.partitionBy("station_id").orderBy("hour_of_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    net = counted.withColumn("net_flow", F.col("arrivals_cnt") - F.col("departures_cnt"))
    return net.withColumn("net_flow_since_midnight", F.sum("net_flow").over(so_far))


def rebalancing_by_weekday(daily: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Stations ranked by the bikes they lose, separately for weekdays and weekends, between two dates (inclusive)."""
    if start is not None:
        daily = daily.where(F.col("date_day") >= F.lit(start))
    if end is not None:
        daily = daily.where(F.col("date_day") <= F.lit(end))
    totals = daily.groupBy(F.dayofweek("date_day").isin(1, 7).alias("is_weekend"), "station_id").agg(
        F.sum("net_flow").alias("net_flow_sum"), F.sum("departures_cnt").alias("departures_sum"), F.sum("arrivals_cnt").alias("arrivals_sum")
    )
    # Two groups of at most one row per station.
    most_lost = Window.partitionBy("is_weekend").orderBy("net_flow_sum", "station_id")
    return totals.select(
        "is_weekend", F.row_number().over(most_lost).cast("long").alias("loss_rank"), "station_id", "net_flow_sum", "departures_sum", "arrivals_sum"
    )


def station_pair_flows(fct: DataFrame) -> DataFrame:
    """Trips from each station to each other one, and how many more they are than the trips back."""
    pairs = (
        fct.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy("start_station_id", "end_station_id")
        .agg(
            F.count(F.lit(1)).alias("trips_cnt"),
            F.avg(F.when(~F.col("is_over_24h"), F.col("duration_minutes"))).alias("avg_duration_minutes"),
        )
    )
    back = pairs.select(
        F.col("end_station_id").alias("start_station_id"), F.col("start_station_id").alias("end_station_id"), F.col("trips_cnt").alias("_back")
    )
    reverse = F.coalesce("_back", F.lit(0))
    return pairs.join(back, ["start_station_id", "end_station_id"], "left").select(
        "start_station_id",
        "end_station_id",
        "trips_cnt",
        reverse.alias("reverse_trips_cnt"),
        (F.col("trips_cnt") - reverse).alias("net_trips"),
        "avg_duration_minutes",
    )


def bikes_in_use(fct: DataFrame) -> DataFrame:
    """Most bikes in use at the same moment of each New York day, and the earliest such moment.

    A trip of up to 24 hours uses a bike from its start until just before its
    end. It is cut at full hours, and bikes are counted hour by hour, so that no
    task has to run through a whole day or more of starts and returns.
    """
    begin, end = F.unix_micros("started_at"), F.unix_micros("ended_at")
    used = fct.where(~F.col("is_over_24h") & (F.col("ended_at") > F.col("started_at"))).select("started_at", begin.alias("begin"), end.alias("end"))
    hours = used.withColumn("hour", F.explode(F.expr(f"sequence(begin div {HOUR_MICROS}, (end - 1) div {HOUR_MICROS})")))
    first, next_hour = F.col("hour") * HOUR_MICROS, (F.col("hour") + 1) * HOUR_MICROS
    taken = F.struct(F.greatest("begin", first).alias("at"), F.lit(1).alias("bikes"))
    returned = F.struct(F.col("end").alias("at"), F.when(F.col("end") < next_hour, F.lit(-1)).otherwise(0).alias("bikes"))
    changes = hours.select("hour", F.inline(F.array(taken, returned))).where("bikes != 0").groupBy("hour", "at").agg(F.sum("bikes").alias("change"))
    so_far = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = changes.withColumn("bikes", F.sum("change").over(so_far))

    def local_day(instant):
        return F.from_utc_timestamp(instant, NEW_YORK).cast("date")

    peaks = running.groupBy(local_day(F.timestamp_micros(first)).alias("date_day")).agg(F.max(F.struct("bikes", (-F.col("at")).alias("before"))).alias("peak"))
    span = used.agg(local_day(F.min("started_at")).alias("lo"), local_day(F.max("started_at")).alias("hi")).where("lo IS NOT NULL")
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date_day"))
    return days.join(peaks, "date_day", "left").select(
        "date_day",
        F.coalesce("peak.bikes", F.lit(0)).cast("long").alias("peak_bikes"),
        F.coalesce(F.timestamp_micros(-F.col("peak.before")), local_to_utc(F.col("date_day").cast("timestamp_ntz"))).alias("peak_at"),
    )

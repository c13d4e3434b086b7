"""Calendar, station-day flows, hourly demand and the reports built on them."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.text import station_location
from tripmart.functions.time import NEW_YORK

CALENDAR_START = dt.date(2025, 1, 1)


def _add_years(day: dt.date, years: int) -> dt.date:
    try:
        return day.replace(year=day.year + years)
    except ValueError:  # 29 February
        return day.replace(year=day.year + years, day=28)


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day in ``[start, end)`` (end exclusive), generated by ``range``.

    The row count is known on the driver before anything runs, which is what
    makes the calendar safe to broadcast.
    """
    days = max((end - start).days, 0)
    return spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")
    )


def calendar_end(today: dt.date | None = None, tz: str = NEW_YORK) -> dt.date:
    """Exclusive end of the calendar: New York's today plus one year."""
    if today is None:
        today = dt.datetime.now(ZoneInfo(tz)).date()
    return _add_years(today, 1)


def dim_date(
    spark: SparkSession,
    today: dt.date | None = None,
    start: dt.date = CALENDAR_START,
    tz: str = NEW_YORK,
) -> DataFrame:
    """Calendar dimension from 2025-01-01 to New York's today plus a year (exclusive).

    ``day_of_week`` counts 1 = Sunday; ``iso_week`` is the ISO week while
    ``year`` stays the calendar year; weeks start on Monday.
    """
    d = F.col("date_day")
    dow = F.dayofweek(d).cast("long")
    return date_spine(spark, start, calendar_end(today, tz)).select(
        d,
        F.year(d).cast("long").alias("year"),
        F.quarter(d).cast("long").alias("quarter"),
        F.month(d).cast("long").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).cast("long").alias("iso_week"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        dow.isin(1, 7).alias("is_weekend"),
        F.trunc(d, "month").alias("month_start_date"),
        F.trunc(d, "week").alias("week_start_date"),
    )


def _side_counts(prefix: str, is_side) -> list:
    member = F.col("rider_type") == F.lit("member")
    casual = F.col("rider_type") == F.lit("casual")
    electric = F.col("rideable_type") == F.lit("electric_bike")
    return [
        F.count_if(is_side).alias(f"{prefix}_cnt"),
        F.count_if(is_side & member).alias(f"member_{prefix}_cnt"),
        F.count_if(is_side & casual).alias(f"casual_{prefix}_cnt"),
        F.count_if(is_side & electric).alias(f"electric_{prefix}_cnt"),
    ]


def fct_station_daily(fct: DataFrame) -> DataFrame:
    """Departures and arrivals per station and local day, with net flow.

    Each trip becomes a departure (start id, local start date) and an arrival
    (end id, local end date); both sides are counted in one grouped aggregate,
    so the facts are scanned once and shuffled once, pre-aggregated map-side.
    Idle days have no row; trips over 24 hours count.
    """
    dep = F.struct(
        F.col("start_station_id").alias("station_id"),
        F.col("started_date_local").alias("date_day"),
        F.lit(True).alias("is_departure"),
    )
    arr = F.struct(
        F.col("end_station_id").alias("station_id"),
        F.to_date("ended_at_local").alias("date_day"),
        F.lit(False).alias("is_departure"),
    )
    events = fct.select("rider_type", "rideable_type", F.inline(F.array(dep, arr))).where(
        F.col("station_id").isNotNull()
    )
    is_dep = F.col("is_departure")
    flows = events.groupBy("station_id", "date_day").agg(
        *_side_counts("departures", is_dep), *_side_counts("arrivals", ~is_dep)
    )
    return flows.select(
        "station_id",
        "date_day",
        "departures_cnt",
        "member_departures_cnt",
        "casual_departures_cnt",
        "electric_departures_cnt",
        "arrivals_cnt",
        "member_arrivals_cnt",
        "casual_arrivals_cnt",
        "electric_arrivals_cnt",
        (F.col("arrivals_cnt") - F.col("departures_cnt")).alias("net_flow"),
    )


def rpt_trips_hourly(fct: DataFrame, dates: DataFrame) -> DataFrame:
    """Trips per local date, hour, rider type and bike type, with calendar attributes.

    Aggregates first and joins the calendar afterwards (inner: trips outside
    it vanish). The calendar has one row per day, so broadcasting it is bounded.
    Durations are summed as whole seconds and divided once, so the total does
    not depend on the order rows are added in.
    """
    under = F.col("is_over_24h") == F.lit(False)
    seconds = F.round(F.col("duration_minutes") * F.lit(60.0)).cast("long")
    hourly = fct.groupBy(
        F.col("started_date_local").alias("date_day"),
        F.col("started_hour_local").alias("hour_of_day"),
        "rider_type",
        "rideable_type",
    ).agg(
        F.count(F.lit(1)).alias("trips_cnt"),
        F.count_if(under).alias("trips_under_24h_cnt"),
        F.sum(F.when(under, seconds)).alias("_under_seconds"),
        F.count_if(F.col("is_round_trip")).alias("round_trips_cnt"),
    )
    cal = dates.select("date_day", "month_start_date", "day_name", "day_of_week", "is_weekend")
    return hourly.join(F.broadcast(cal), "date_day").select(
        "date_day",
        "hour_of_day",
        "rider_type",
        "rideable_type",
        "month_start_date",
        "day_name",
        "day_of_week",
        "is_weekend",
        "trips_cnt",
        "trips_under_24h_cnt",
        (F.coalesce(F.col("_under_seconds"), F.lit(0)).cast("double") / F.lit(60.0)).alias(
            "duration_minutes_under_24h_sum"
        ),
        "round_trips_cnt",
    )


def rpt_station_daily(daily: DataFrame, stations: DataFrame, dates: DataFrame) -> DataFrame:
    """Station-day flows with current station attributes and calendar flags (inner joins)."""
    st = stations.select("station_id", "station_name", "region_id", "capacity", "station_lat", "station_lng")
    cal = dates.select("date_day", "month_start_date", "is_weekend")
    joined = daily.join(st, "station_id").join(F.broadcast(cal), "date_day")
    return joined.select(
        "station_id",
        "date_day",
        "station_name",
        "region_id",
        "capacity",
        station_location(F.col("station_lat"), F.col("station_lng")).alias("station_location"),
        "month_start_date",
        "is_weekend",
        "departures_cnt",
        "arrivals_cnt",
        "net_flow",
        "electric_departures_cnt",
        "electric_arrivals_cnt",
    )


def rebalancing_candidates(
    daily: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    k: int = 20,
) -> DataFrame:
    """The ``k`` stations that lost the most bikes between two dates (inclusive).

    Net flow, departures and arrivals are summed per station; the lowest net
    flow ranks first, ties by station id. ``limit`` is the feature here: Spark
    plans it as a per-partition top-k merged once.
    """
    rows = daily
    if start is not None:
        rows = rows.where(F.col("date_day") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("date_day") <= F.lit(end))
    totals = rows.groupBy("station_id").agg(
        F.sum("net_flow").alias("net_flow_sum"),
        F.sum("departures_cnt").alias("departures_sum"),
        F.sum("arrivals_cnt").alias("arrivals_sum"),
    )
    top = totals.orderBy(F.col("net_flow_sum").asc(), F.col("station_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("net_flow_sum").asc(), F.col("station_id").asc())).cast("long"),
    )
    return ranked.select("rank", "station_id", "net_flow_sum", "departures_sum", "arrivals_sum")


def dense_station_days(stations: DataFrame, daily: DataFrame, dates: DataFrame) -> DataFrame:
    """Every current station on every calendar day of the trip span, idle days as zeros.

    The span is the least to the greatest ``date_day`` of the daily flows, a
    one-row aggregate attached to each station. Each station then generates
    its own days with ``sequence`` (no cross join), days missing from the
    calendar are dropped by a join with the bounded calendar, and the flows
    are left-joined on the full key. The grid itself is the feature, so its
    size is stations times days.
    """
    span = daily.agg(F.min("date_day").alias("_lo"), F.max("date_day").alias("_hi")).withColumn("_k", F.lit(1))
    ids = stations.where(F.col("station_id").isNotNull()).select("station_id", F.lit(1).alias("_k")).distinct()
    grid = ids.join(F.broadcast(span), "_k").select(
        "station_id", F.explode(F.sequence("_lo", "_hi")).alias("date_day")
    )
    grid = grid.join(F.broadcast(dates.select("date_day")), "date_day")
    flows = daily.select("station_id", "date_day", "departures_cnt", "arrivals_cnt", "net_flow")
    out = grid.join(flows, ["station_id", "date_day"], "left").select(
        "station_id",
        "date_day",
        F.coalesce(F.col("departures_cnt"), F.lit(0)).cast("long").alias("departures_cnt"),
        F.coalesce(F.col("arrivals_cnt"), F.lit(0)).cast("long").alias("arrivals_cnt"),
        F.coalesce(F.col("net_flow"), F.lit(0)).cast("long").alias("net_flow"),
    )
    return out.withColumn("is_idle", (F.col("departures_cnt") == 0) & (F.col("arrivals_cnt") == 0))


def region_daily_flow(report: DataFrame) -> DataFrame:
    """Station-day report rolled up to region and day (null region is its own group)."""
    return report.groupBy("region_id", "date_day").agg(
        F.count(F.lit(1)).alias("stations_cnt"),
        F.sum("departures_cnt").alias("departures_cnt"),
        F.sum("arrivals_cnt").alias("arrivals_cnt"),
        F.sum("net_flow").alias("net_flow"),
        F.sum("capacity").alias("capacity_sum"),
    )


def station_monthly_flow(daily: DataFrame) -> DataFrame:
    """Monthly flows per station, ranked within the month by net flow (1 = greatest loss).

    The rank window is partitioned by month, so each window partition holds
    one row per active station of that month.
    """
    monthly = daily.groupBy("station_id", F.trunc("date_day", "month").alias("month_start_date")).agg(
        F.sum("departures_cnt").alias("departures_cnt"),
        F.sum("arrivals_cnt").alias("arrivals_cnt"),
        F.sum("net_flow").alias("net_flow"),
        F.count(F.lit(1)).alias("active_days"),
    )
    w = Window.partitionBy("month_start_date").orderBy(F.col("net_flow").asc())
    return monthly.withColumn("loss_rank", F.rank().over(w).cast("long"))


def _avg_duration():
    """Average trip duration under 24 h: summed whole seconds over the trips counted."""
    seconds = F.sum(F.round(F.col("duration_minutes_under_24h_sum") * F.lit(60.0)).cast("long"))
    under = F.sum("trips_under_24h_cnt")
    return F.when(under > 0, seconds.cast("double") / F.lit(60.0) / under)


def demand_by_hour(report: DataFrame) -> DataFrame:
    """Demand by weekday/weekend and local hour: trips, average duration and shares.

    Ratios are ratios of sums over the hourly report, never averages of ratios.
    """
    trips = F.sum("trips_cnt")
    return report.groupBy("is_weekend", "hour_of_day").agg(
        trips.alias("trips_cnt"),
        _avg_duration().alias("avg_duration_minutes"),
        (F.coalesce(F.sum(F.when(F.col("rider_type") == "member", F.col("trips_cnt"))), F.lit(0)) / trips).alias(
            "member_share"
        ),
        (
            F.coalesce(F.sum(F.when(F.col("rideable_type") == "electric_bike", F.col("trips_cnt"))), F.lit(0))
            / trips
        ).alias("electric_share"),
        (F.sum("round_trips_cnt") / trips).alias("round_trip_share"),
    )


def demand_by_season(report: DataFrame) -> DataFrame:
    """Demand by calendar month and rider type: trips, trips per active day, duration, electric share."""
    trips = F.sum("trips_cnt")
    per_rider = report.groupBy("month_start_date", "rider_type").agg(
        trips.alias("trips_cnt"),
        _avg_duration().alias("avg_duration_minutes"),
        (
            F.coalesce(F.sum(F.when(F.col("rideable_type") == "electric_bike", F.col("trips_cnt"))), F.lit(0))
            / trips
        ).alias("electric_share"),
    )
    active_days = report.groupBy("month_start_date").agg(F.countDistinct("date_day").alias("_days"))
    return per_rider.join(active_days, "month_start_date").select(
        "month_start_date",
        "rider_type",
        "trips_cnt",
        (F.col("trips_cnt") / F.col("_days")).alias("trips_per_day"),
        "avg_duration_minutes",
        "electric_share",
    )


def demand_by_rider_type(report: DataFrame) -> DataFrame:
    """Demand by rider type and bike type over the whole history."""
    trips = F.sum("trips_cnt")
    return report.groupBy("rider_type", "rideable_type").agg(
        trips.alias("trips_cnt"),
        (trips - F.sum("trips_under_24h_cnt")).alias("over_24h_cnt"),
        _avg_duration().alias("avg_duration_minutes"),
        (F.sum("round_trips_cnt") / trips).alias("round_trip_share"),
        (F.coalesce(F.sum(F.when(F.col("is_weekend"), F.col("trips_cnt"))), F.lit(0)) / trips).alias(
            "weekend_share"
        ),
    )

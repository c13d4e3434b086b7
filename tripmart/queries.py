"""Named reports and datasets over a folder of raw tables, one function each.

Every function takes a Spark session and a folder holding the stored raw
tables (``trip_rows``, ``station_rows``, ``trip_text_rows``, ``station_feed``)
and returns a lazy DataFrame. They are what a scheduler or a notebook calls;
the operators they compose live in :mod:`tripmart.operators`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmart.datasets import Datasets
from tripmart.operators import audits, flows, forecast, history, marts, nightly, quality, rebalancing, stock
from tripmart.session import configure
from tripmart.sources.tables import read_station_feed, read_trip_rows, read_trip_text_rows, table_path

# Moment the freshness report is measured at unless another is given.
FRESHNESS_NOW = dt.datetime(2026, 6, 10, tzinfo=dt.timezone.utc)
# First day and length of the demand forecast unless others are given.
FORECAST_START = dt.date(2026, 5, 1)
FORECAST_DAYS = 31


def _ds(spark: SparkSession, data_dir: str) -> Datasets:
    return Datasets.from_folder(spark, data_dir)


# Staging and core datasets


def trips_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered trip with UTC instants and the daylight-saving end repair."""
    return _ds(spark, data_dir).trips_staged


def stations_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station snapshot row keyed by the short id trips use."""
    return _ds(spark, data_dir).stations_staged


def stations_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations of the newest snapshot date."""
    return _ds(spark, data_dir).stations_current


def known_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical two-decimal station ids seen in trips."""
    return _ds(spark, data_dir).known_station_ids


def trips_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ride, latest delivery wins, shortened ids repaired."""
    return _ds(spark, data_dir).trips_deduplicated


def trips_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated trips with duration, distance, flags and local time parts."""
    return _ds(spark, data_dir).trips_enriched


def fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published trip fact."""
    return _ds(spark, data_dir).fct_trips


def station_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips unpivoted into departure and arrival events."""
    return _ds(spark, data_dir).station_events


def stations_from_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations as seen in trips: latest name and place, first and last trip."""
    return _ds(spark, data_dir).stations_from_trips


def station_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 station history backfilled from every stored snapshot."""
    return _ds(spark, data_dir).station_versions


def dim_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current station dimension."""
    return _ds(spark, data_dir).dim_stations


def dim_stations_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published station history for point-in-time joins."""
    return _ds(spark, data_dir).dim_stations_history


def fct_station_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published station-day flow fact."""
    return _ds(spark, data_dir).fct_station_daily


def rpt_trips_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published hourly demand report."""
    return _ds(spark, data_dir).rpt_trips_hourly


def rpt_station_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published station-day report with current station attributes."""
    return _ds(spark, data_dir).rpt_station_daily


def trip_only_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations seen in trips but in no snapshot version."""
    d = _ds(spark, data_dir)
    return history.trip_only_stations(d.stations_from_trips, d.station_versions)


# Analysis


def rebalancing_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 stations with the lowest net flow over the whole span."""
    return marts.rebalancing_candidates(_ds(spark, data_dir).fct_station_daily)


def rebalancing_sources(
    spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """For every station that loses bikes, the nearest one that gains them, over the whole span or a range of dates."""
    datasets = _ds(spark, data_dir)
    return rebalancing.rebalancing_sources(datasets.fct_station_daily, datasets.dim_stations, start, end)


def nightly_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every night, the bikes to carry between stations so that each starts the next day as it started this one."""
    datasets = _ds(spark, data_dir)
    return nightly.nightly_rebalancing_plan(datasets.fct_station_daily, datasets.stations_from_trips)


def station_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: dt.date = FORECAST_START, days: int = FORECAST_DAYS
) -> DataFrame:
    """Expected departures and arrivals per station and day, learned from the days before ``first_day``."""
    return forecast.station_demand_forecast(_ds(spark, data_dir).fct_station_daily, first_day, days)


def station_stock_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each station's stock of bikes would fall and rise without trucks."""
    return stock.station_stock_range(_ds(spark, data_dir).station_events)


def station_outage_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long stretches with only departures or only arrivals, a sign of an empty or full station."""
    return stock.station_outage_hours(_ds(spark, data_dir).station_events)


def demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.demand_by_hour(_ds(spark, data_dir).rpt_trips_hourly)


def demand_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.demand_by_season(_ds(spark, data_dir).rpt_trips_hourly)


def demand_by_rider_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.demand_by_rider_type(_ds(spark, data_dir).rpt_trips_hourly)


def dense_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _ds(spark, data_dir)
    return marts.dense_station_days(d.dim_stations, d.fct_station_daily, d.dim_date)


def region_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.region_daily_flow(_ds(spark, data_dir).rpt_station_daily)


def station_monthly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.station_monthly_flow(_ds(spark, data_dir).fct_station_daily)


def station_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.station_hourly_flow(_ds(spark, data_dir).fct_trips)


def rebalancing_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.rebalancing_by_weekday(_ds(spark, data_dir).fct_station_daily)


def station_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.station_pair_flows(_ds(spark, data_dir).fct_trips)


def bikes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.bikes_in_use(_ds(spark, data_dir).fct_trips)


def trips_with_station_version(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _ds(spark, data_dir)
    return history.trips_with_station_version(d.fct_trips, d.dim_stations_history)


def station_daily_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _ds(spark, data_dir)
    return history.station_daily_as_of(d.fct_station_daily, d.dim_stations_history)


# Audits


def dst_adjusted_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.dst_adjusted_trips(_ds(spark, data_dir).trips_staged)


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duration_outliers(_ds(spark, data_dir).trips_enriched)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return audits.duplicate_deliveries(read_trip_rows(spark, data_dir))


def late_delivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return audits.late_delivered_rows(read_trip_rows(spark, data_dir))


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return audits.batch_profile(read_trip_rows(spark, data_dir))


def trip_volume_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.trip_volume_gaps(_ds(spark, data_dir).fct_trips)


def station_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.station_attribute_changes(_ds(spark, data_dir).station_versions)


def zero_capacity_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _ds(spark, data_dir)
    return audits.zero_capacity_stations(d.stations_staged, d.stations_current, d.stations_from_trips)


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.snapshot_gaps(_ds(spark, data_dir).stations_staged)


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.station_coverage(spark, _ds(spark, data_dir).dim_stations)


def station_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _ds(spark, data_dir)
    return audits.station_id_repairs(d.trips_staged, d.known_station_ids)


# Checks


def check_trip_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_trip_not_null(_ds(spark, data_dir).trips_staged)


def check_station_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_station_not_null(_ds(spark, data_dir).stations_staged)


def check_unique_current_station(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _ds(spark, data_dir)
    return quality.check_unique_current_station(d.stations_current, d.dim_stations)


def check_unique_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique_grain(_ds(spark, data_dir).published())


def check_start_station_required(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_start_station_required(_ds(spark, data_dir).trips_staged)


def check_unique_ride_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique_ride_id(_ds(spark, data_dir).trips_staged)


def check_unique_station_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique_station_snapshot(_ds(spark, data_dir).stations_staged)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_trip_accepted_values(_ds(spark, data_dir).trips_staged)


def check_negative_values(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _ds(spark, data_dir)
    return quality.check_negative_values(d.stations_staged, d.trips_enriched)


def check_station_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _ds(spark, data_dir)
    return quality.check_station_relationships(d.fct_trips, d.fct_station_daily, d.dim_stations, d.dim_date)


def check_history_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_history_ranges(_ds(spark, data_dir).dim_stations_history)


def check_null_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_fact_null_proportion(_ds(spark, data_dir).fct_trips)


def check_truncated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_truncated_ids(_ds(spark, data_dir).trips_deduplicated)


def reconcile_trips_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _ds(spark, data_dir)
    return quality.reconcile_trips_hourly(d.rpt_trips_hourly, d.fct_trips)


def reconcile_station_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _ds(spark, data_dir)
    return quality.reconcile_station_daily(d.rpt_station_daily, d.fct_station_daily)


def enforce_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.enforce_contracts(spark, _ds(spark, data_dir).published())


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _ds(spark, data_dir)
    return quality.check_freshness(spark, {"trips": d.raw_trips, "stations": d.raw_stations}, FRESHNESS_NOW)


# Loads


LANDED_MONTH = "202606"
LANDED_LOAD_TIME = dt.datetime(2026, 7, 7, 7, 0, tzinfo=dt.timezone.utc)

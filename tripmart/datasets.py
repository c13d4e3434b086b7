"""Every dataset of the warehouse, derived lazily from the raw tables.

``Datasets`` wires the operators in dependency order: staged trips ->
deduplicated -> enriched -> trip fact -> station-day fact -> reports, and
staged stations -> current stations / history -> station dimensions. Nothing
runs until a DataFrame is acted on; each property is built once per instance.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import dedup, enrich, history, marts, staging, stations
from tripmart.session import configure
from tripmart.sources.tables import read_station_rows, read_trip_rows


class Datasets:
    """The derived datasets over one pair of raw tables (trips and station snapshots).

    ``today`` pins the calendar's end (New York's today by default).
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_trips: DataFrame | None = None,
        raw_stations: DataFrame | None = None,
        today: dt.date | None = None,
    ):
        self.spark = configure(spark)
        self._raw_trips = raw_trips
        self._raw_stations = raw_stations
        self.today = today

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, today: dt.date | None = None) -> "Datasets":
        """Datasets over the ``trip_rows`` and ``station_rows`` tables stored in ``folder``."""
        configure(spark)
        return cls(spark, read_trip_rows(spark, folder), read_station_rows(spark, folder), today)

    @property
    def raw_trips(self) -> DataFrame:
        if self._raw_trips is None:
            raise ValueError("no raw trips were given")
        return self._raw_trips

    @property
    def raw_stations(self) -> DataFrame:
        if self._raw_stations is None:
            raise ValueError("no raw station snapshots were given")
        return self._raw_stations

    # Trips
    @cached_property
    def trips_staged(self) -> DataFrame:
        return staging.stage_trips(self.raw_trips)

    @cached_property
    def known_station_ids(self) -> DataFrame:
        # Staging passes station ids through unchanged, so raw ids are the staged ids.
        return dedup.known_station_ids(self.raw_trips)

    @cached_property
    def trips_deduplicated(self) -> DataFrame:
        return dedup.deduplicate_raw_trips(self.raw_trips, self.known_station_ids)

    @cached_property
    def trips_enriched(self) -> DataFrame:
        return enrich.enrich_trips(self.trips_deduplicated)

    @cached_property
    def fct_trips(self) -> DataFrame:
        return enrich.fct_trips(self.trips_enriched)

    @cached_property
    def fct_station_daily(self) -> DataFrame:
        return marts.fct_station_daily(self.fct_trips)

    @cached_property
    def station_events(self) -> DataFrame:
        return stations.station_events(self.trips_deduplicated)

    @cached_property
    def stations_from_trips(self) -> DataFrame:
        return stations.stations_from_trips(self.trips_deduplicated)

    # Calendar and reports
    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.spark, today=self.today)

    @cached_property
    def rpt_trips_hourly(self) -> DataFrame:
        return marts.rpt_trips_hourly(self.fct_trips, self.dim_date)

    # Stations
    @cached_property
    def stations_staged(self) -> DataFrame:
        return staging.stage_stations(self.raw_stations)

    @cached_property
    def stations_current(self) -> DataFrame:
        return stations.stations_current(self.stations_staged)

    @cached_property
    def station_versions(self) -> DataFrame:
        return history.station_versions(self.stations_staged)

    @cached_property
    def dim_stations(self) -> DataFrame:
        return stations.dim_stations(self.stations_current, self.stations_from_trips)

    @cached_property
    def dim_stations_history(self) -> DataFrame:
        return history.dim_stations_history(self.station_versions, self.stations_from_trips)

    @cached_property
    def rpt_station_daily(self) -> DataFrame:
        return marts.rpt_station_daily(self.fct_station_daily, self.dim_stations, self.dim_date)

    def published(self) -> dict[str, DataFrame]:
        """The seven tables with enforced contracts, by name."""
        return {
            "fct_trips": self.fct_trips,
            "fct_station_daily": self.fct_station_daily,
            "dim_stations": self.dim_stations,
            "dim_stations_history": self.dim_stations_history,
            "dim_date": self.dim_date,
            "rpt_trips_hourly": self.rpt_trips_hourly,
            "rpt_station_daily": self.rpt_station_daily,
        }

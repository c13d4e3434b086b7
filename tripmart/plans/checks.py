"""The data checks of each dataset, run right after the dataset is built."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.datasets import Datasets
from tripmart.operators import quality


class CheckFailed(RuntimeError):
    """A data check returned violations; the run stops."""


def _grain(name: str) -> Callable[[Datasets], DataFrame]:
    return lambda d: quality.check_unique_grain({name: getattr(d, name)})


# Every check returns its violations, for the dataset it stands under alone.
DATASET_CHECKS: dict[str, dict[str, Callable[[Datasets], DataFrame]]] = {
    "trips_staged": {
        "check_trip_not_null": lambda d: quality.check_trip_not_null(d.trips_staged),
        "check_accepted_values": lambda d: quality.check_trip_accepted_values(d.trips_staged),
        "check_start_station_required": lambda d: quality.check_start_station_required(d.trips_staged),
    },
    "stations_staged": {
        "check_station_not_null": lambda d: quality.check_station_not_null(d.stations_staged),
        "check_unique_station_snapshot": lambda d: quality.check_unique_station_snapshot(d.stations_staged),
        "check_negative_values": lambda d: quality.negative_capacities(d.stations_staged),
    },
    "trips_deduplicated": {
        "check_unique_ride_id": lambda d: quality.check_unique_ride_id(d.trips_deduplicated),
        "check_truncated_ids": lambda d: quality.check_truncated_ids(d.trips_deduplicated),
    },
    "trips_enriched": {"check_negative_values": lambda d: quality.negative_durations(d.trips_enriched)},
    "stations_current": {"check_unique_current_station": lambda d: quality.check_unique(d.stations_current, "station_id")},
    "dim_stations": {"check_unique_current_station": lambda d: quality.check_unique(d.dim_stations, "station_id")},
    "dim_stations_history": {
        "check_unique_grain": _grain("dim_stations_history"),
        "check_history_ranges": lambda d: quality.check_history_ranges(d.dim_stations_history),
    },
    "fct_trips": {
        "check_unique_ride_id": lambda d: quality.check_unique_ride_id(d.fct_trips),
        "check_null_proportion": lambda d: quality.check_fact_null_proportion(d.fct_trips),
        "check_station_relationships": lambda d: quality.trip_orphans(d.fct_trips, d.dim_stations, d.dim_date),
    },
    "fct_station_daily": {
        "check_unique_grain": _grain("fct_station_daily"),
        "check_station_relationships": lambda d: quality.station_day_orphans(d.fct_station_daily, d.dim_stations, d.dim_date),
    },
    "rpt_trips_hourly": {
        "check_unique_grain": _grain("rpt_trips_hourly"),
        "reconcile_trips_hourly": lambda d: quality.reconcile_trips_hourly(d.rpt_trips_hourly, d.fct_trips),
    },
    "rpt_station_daily": {
        "check_unique_grain": _grain("rpt_station_daily"),
        "reconcile_station_daily": lambda d: quality.reconcile_station_daily(d.rpt_station_daily, d.fct_station_daily),
    },
}

# Checks of what was delivered. The source is known to hold such rows (trips that end before
# they start, classic trips without a start station), so scheduled jobs report them and go on.
REPORTED_ONLY = {"trips_staged", "stations_staged", "trips_enriched"}


def count_violations(datasets: Datasets, name: str) -> dict[str, int]:
    """Number of violations per check of one dataset, counted in one job; empty for a dataset without checks."""
    checks = DATASET_CHECKS.get(name, {})
    if not checks:
        return {}
    counts = [find(datasets).agg(F.count("*").alias("n")).select(F.lit(check).alias("check"), "n") for check, find in checks.items()]
    return {r.check: r.n for r in reduce(DataFrame.union, counts).collect()}


class CheckReport:
    """Runs the checks of datasets as a job builds them, and keeps what they find.

    ``found`` maps (dataset, check) to the number of violations, passed checks
    included. With ``stop`` set, violations in a dataset outside
    ``REPORTED_ONLY`` raise :class:`CheckFailed`.
    """

    def __init__(self, stop: bool = True):
        self.stop = stop
        # What the checks read besides the dataset itself; a job opens its stored tables once and updates them here.
        self.datasets: Datasets | None = None
        self.found: dict[tuple[str, str], int] = {}

    def run(self, datasets: Datasets, name: str) -> None:
        counts = count_violations(datasets, name)
        self.found |= {(name, check): n for check, n in counts.items()}
        failed = {check: n for check, n in counts.items() if n}
        if failed and self.stop and name not in REPORTED_ONLY:
            raise CheckFailed(f"{name}: violations by check: {failed}")

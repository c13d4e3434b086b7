"""Audit reports against rows worked out by hand. All trips and stations are made up for the tests."""

import datetime as dt

import pytest

from tests.rows import station, stations_df, trip, trips_df, utc
from tripmart.datasets import Datasets
from tripmart.operators import audits


def _day(text):
    return dt.date.fromisoformat(text)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def small(spark):
    trips = [
        trip("a", "2025-11-10 08:00", "2025-11-10 08:30", start_id="5.1", end_id="7.3"),
        trip("a", "2025-11-10 08:00", "2025-11-10 08:30", start_id="5.1", end_id="7.3", batch="2025-12-01"),
        trip("b", "2025-11-10 09:00", "2025-11-12 09:00", start_id="5.10", end_id=None),
        trip("c", "2025-11-11 09:00", "2025-11-11 07:00", start_id=None, end_id="9.99", bike="electric_bike"),
        trip("d", "2025-09-30 09:00", "2025-09-30 09:10", start_id="5.10", end_id="5.10", source="202511-tripdata_2.csv"),
        trip("e", "2025-11-10 09:00", "2025-11-11 09:00", start_id="5.10", end_id="5.1"),
    ]
    stations = [
        station("5.10", "2026-01-01", capacity=0),
        station("5.10", "2026-01-02", capacity=9, name="A St"),
        station("5.10", "2026-01-05", capacity=0, name="Anna St"),
        station("5.10", "2026-01-06", capacity=0, name="Anna St"),
        station("8.80", "2026-01-05", capacity=4),
        station("8.80", "2026-01-06", capacity=4, region="70"),
    ]
    return Datasets(spark, trips_df(spark, trips), stations_df(spark, stations))


def test_duration_outliers_are_negative_or_over_a_day(small):
    got = {(r.ride_id, r.kind, r.duration_minutes) for r in audits.duration_outliers(small.trips_enriched).collect()}
    assert got == {("b", "over_24h", 2880.0), ("c", "negative", -120.0)}


def test_late_rows_by_months_after_their_trip_ended(small):
    assert _rows(audits.late_delivered_rows(small.raw_trips)) == [(_day("2025-11-01"), 2, 1), (_day("2025-12-01"), 1, 1)]


def test_batch_profile_counts_each_delivered_month(small):
    november, december = _rows(audits.batch_profile(small.raw_trips))
    assert november == (_day("2025-11-01"), 5, 5, 2, 1, 1, 3, utc("2025-09-30 09:00"), utc("2025-11-12 09:00"))
    assert december == (_day("2025-12-01"), 1, 1, 1, 0, 0, 2, utc("2025-11-10 08:00"), utc("2025-11-10 08:30"))


def test_short_ids_are_repaired_only_where_the_long_one_is_known(small):
    got = _rows(audits.station_id_repairs(small.trips_staged, small.known_station_ids))
    assert got == [("5.1", "5.10", 1, 1), ("7.3", None, 0, 1)]


def test_volume_gaps_compare_a_day_with_the_median_around_it(spark):
    days = [(_day("2026-01-01") + dt.timedelta(days=i), n) for i, n in enumerate([10, 10, 4, 10, 0, 5, 10, 10])]
    trips = spark.createDataFrame([(day,) for day, n in days for _ in range(n)], "started_date_local date")
    # The fourth day after the first has no trip at all; five of ten is no gap.
    assert _rows(audits.trip_volume_gaps(trips)) == [(_day("2026-01-03"), 4, 10.0), (_day("2026-01-05"), 0, 10.0)]


def test_snapshot_gaps_count_from_the_last_stored_day(small):
    assert _rows(audits.snapshot_gaps(small.stations_staged)) == [(_day("2026-01-03"), 1), (_day("2026-01-04"), 2)]


def test_zero_capacity_since_the_last_other_value(small):
    got = audits.zero_capacity_stations(small.stations_staged, small.stations_current, small.stations_from_trips)
    ((station_id, name, since, last_trip),) = _rows(got)
    assert (station_id, name, since) == ("5.10", "Anna St", _day("2026-01-05"))
    assert last_trip == utc("2025-11-11 14:00")  # nine in the morning in New York


def test_coverage_and_changed_attributes(small, spark):
    assert _rows(audits.station_coverage(spark, small.dim_stations)) == [("feed_and_trips", 1), ("feed_only", 1), ("trips_only", 2)]
    got = {(r.station_id, frozenset(r.changed.split(",")), r.had_gap) for r in audits.station_attribute_changes(small.station_versions).collect()}
    assert got == {
        ("5.10", frozenset({"capacity"}), False),
        ("5.10", frozenset({"capacity", "station_name"}), False),
        ("8.80", frozenset({"region_id"}), False),
    }

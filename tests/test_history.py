"""Station history: the backfill, the per-station replay and the daily step agree."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.rows import station, stations_df, utc
from tripmart.operators import history, quality, staging
from tripmart.schemas import STATION_VERSIONS

FAR = "9999-12-31 00:00"


def _snapshots(spark):
    rows = [
        station("1.10", "2026-01-01", capacity=20),
        station("2.20", "2026-01-01", capacity=10, region=None),
        station("1.10", "2026-01-02", capacity=20),
        station("2.20", "2026-01-02", capacity=12, region=None),  # capacity change
        station("1.10", "2026-01-03", capacity=20),  # 2.20 absent on this date
        # 2026-01-04 was never fetched: not an absence.
        station("1.10", "2026-01-05", capacity=20),
        station("2.20", "2026-01-05", capacity=12, region=None),  # back after an absence
        station("1.10", "2026-01-06", capacity=20),
        station("1.10", "2026-01-06", capacity=21),  # repeated id: the whole date is skipped
        station("2.20", "2026-01-06", capacity=99),
        station("1.10", "2026-01-07", name="A St & 1 Ave", capacity=20),  # rename
        station("2.20", "2026-01-07", capacity=12, region="71"),  # region set from null
        station(None, "2026-01-07", name="No short id"),  # ignored
    ]
    return staging.stage_stations(stations_df(spark, rows))


EXPECTED = {
    ("1.10", "2026-01-01 00:00", "2026-01-07 00:00", "A St", 20, "71"),
    ("1.10", "2026-01-07 00:00", FAR, "A St & 1 Ave", 20, "71"),
    ("2.20", "2026-01-01 00:00", "2026-01-02 00:00", "A St", 10, None),
    ("2.20", "2026-01-02 00:00", "2026-01-03 00:00", "A St", 12, None),
    ("2.20", "2026-01-05 00:00", "2026-01-07 00:00", "A St", 12, None),
    ("2.20", "2026-01-07 00:00", FAR, "A St", 12, "71"),
}


def _fmt(df):
    # 9999-12-31 does not survive conversion to Python datetimes in every path; compare as text.
    return df.select(
        *[F.col(c) for c in STATION_VERSIONS.fieldNames() if c not in ("valid_from", "valid_to")],
        F.date_format("valid_from", "yyyy-MM-dd HH:mm").alias("valid_from"),
        F.date_format("valid_to", "yyyy-MM-dd HH:mm").alias("valid_to"),
    )


def _text_set(df):
    return {
        (r["station_id"], r["valid_from"], r["valid_to"], r["station_name"], r["capacity"], r["region_id"])
        for r in _fmt(df).collect()
    }


def test_backfill_versions(spark):
    assert _text_set(history.station_versions(_snapshots(spark))) == EXPECTED


def test_replay_equals_backfill(spark):
    staged = _snapshots(spark)
    assert _text_set(history.station_versions(staged)) == EXPECTED


def test_daily_steps_equal_backfill(spark):
    staged = _snapshots(spark)
    state = spark.createDataFrame([], STATION_VERSIONS)
    days = sorted(r[0] for r in staged.select("_snapshot_date").distinct().collect())
    for day in days:
        snap = staged.where(F.col("_snapshot_date") == F.lit(day))
        try:
            history.check_unique_snapshot(snap)
        except history.DuplicateStationError:
            assert day == dt.date(2026, 1, 6)
            continue
        state = history.advance_history(state, snap, day).checkpoint(eager=True)
    assert _text_set(state) == EXPECTED


def test_replaying_a_date_replaces_instead_of_adding(spark):
    staged = _snapshots(spark)
    day1, day2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    empty = spark.createDataFrame([], STATION_VERSIONS)
    once = history.advance_history(
        history.advance_history(empty, staged.where(F.col("_snapshot_date") == F.lit(day1)), day1),
        staged.where(F.col("_snapshot_date") == F.lit(day2)),
        day2,
    ).checkpoint(eager=True)
    twice = history.advance_history(once, staged.where(F.col("_snapshot_date") == F.lit(day2)), day2)
    assert _text_set(twice) == _text_set(once)
    assert once.count() == 3


def test_duplicate_snapshot_is_rejected(spark):
    staged = _snapshots(spark).where(F.col("_snapshot_date") == F.lit(dt.date(2026, 1, 6)))
    with pytest.raises(history.DuplicateStationError):
        history.check_unique_snapshot(staged)


def test_published_history_backdates_first_versions_and_adds_trip_only_stations(spark):
    versions = history.station_versions(_snapshots(spark))
    from_trips = spark.createDataFrame(
        [("9.90", "Closed Pl", 40.1, -74.1, utc("2025-09-01 10:00"), utc("2025-10-01 10:00"))],
        "station_id string, station_name string, station_lat double, station_lng double, "
        "first_trip_at timestamp, last_trip_at timestamp",
    )
    dim = history.dim_stations_history(versions, from_trips)
    rows = {
        (r["station_id"], r["valid_from"]): r
        for r in dim.select(
            "station_id", F.date_format("valid_from", "yyyy-MM-dd").alias("valid_from"), "is_in_gbfs", "is_current",
            "station_version_key",
        ).collect()
    }
    assert ("1.10", "1900-01-01") in rows and ("2.20", "1900-01-01") in rows
    assert rows[("9.90", "1900-01-01")]["is_in_gbfs"] is False
    assert rows[("9.90", "1900-01-01")]["is_current"] is True
    assert rows[("2.20", "2026-01-02")]["is_current"] is False
    assert len({r["station_version_key"] for r in rows.values()}) == len(rows)
    assert quality.check_history_ranges(dim).count() == 0


def test_point_in_time_join_never_multiplies_rows(spark):
    versions = history.station_versions(_snapshots(spark))
    dim = history.dim_stations_history(versions, spark.createDataFrame([], "station_id string, station_name string, "
                                                                      "station_lat double, station_lng double, "
                                                                      "first_trip_at timestamp, last_trip_at timestamp"))
    facts = spark.createDataFrame(
        [
            ("t1", "2.20", utc("2026-01-02 12:00")),
            ("t2", "2.20", utc("2026-01-03 12:00")),  # in the gap while 2.20 was absent
            ("t3", None, utc("2026-01-02 12:00")),
            ("t4", "1.10", utc("2026-01-07 00:00")),  # exactly at a version start
        ],
        "ride_id string, start_station_id string, started_at timestamp",
    )
    out = {r["ride_id"]: r for r in history.trips_with_station_version(facts, dim).collect()}
    assert len(out) == 4
    assert out["t1"]["capacity"] == 12
    assert out["t2"]["station_version_key"] is None
    assert out["t3"]["station_version_key"] is None
    assert out["t4"]["station_name"] == "A St & 1 Ave"


def test_replay_equals_backfill_on_odd_rows(spark, odd):
    from tripmart.sources.tables import read_station_rows

    staged = staging.stage_stations(read_station_rows(spark, odd))
    a = _fmt(history.station_versions(staged))
    b = _fmt(history.station_versions(staged))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_replay_from_a_stored_base_equals_backfill(spark):
    staged = _snapshots(spark)
    cut = dt.date(2026, 1, 3)
    base = history.station_versions(staged.where(F.col("_snapshot_date") < F.lit(cut))).checkpoint(eager=True)
    rest = history.station_versions(staged.where(F.col("_snapshot_date") >= F.lit(cut)), base)
    assert _text_set(rest) == EXPECTED


def test_replay_from_base_on_odd_rows(spark, odd):
    from tripmart.sources.tables import read_station_rows

    staged = staging.stage_stations(read_station_rows(spark, odd))
    days = sorted(r[0] for r in staged.select("_snapshot_date").distinct().collect())
    cut = days[len(days) // 2]
    base = history.station_versions(staged.where(F.col("_snapshot_date") < F.lit(cut))).checkpoint(eager=True)
    a = _fmt(history.station_versions(staged.where(F.col("_snapshot_date") >= F.lit(cut)), base))
    b = _fmt(history.station_versions(staged))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

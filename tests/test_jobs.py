"""Loads, refreshes, history replays and arrivals on small stored tables. All rows are made up for the tests."""

import datetime as dt
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from tests.rows import LOADED, station, stations_df, trip, trips_df
from tripmart.operators import history, marts, quality, staging
from tripmart.plans import runs
from tripmart.plans.warehouse import SchemaChangedError, write_table
from tripmart.schemas import FCT_TRIPS, RAW_STATIONS, RAW_TRIPS, STATION_FEED, STG_TRIPS, TRIP_TEXT_COLUMNS, TRIP_TEXT_ROWS


def _text(member, line, **fields):
    values = dict(ride_id=f"r{line}", rideable_type="classic_bike", started_at="2026-06-01 08:00:00.000", ended_at="2026-06-01 08:10:00.000", member_casual="member") | fields
    row = {"member_path": member, "archive_name": "202606-tripdata.zip", "line_no": line} | {c: values.get(c) for c in TRIP_TEXT_COLUMNS}
    return tuple(row[n] for n in TRIP_TEXT_ROWS.fieldNames())


def _lines(spark, rows):
    return spark.createDataFrame(rows, TRIP_TEXT_ROWS)


def test_load_refuses_other_stored_columns(spark, scratch):
    wh = runs.Warehouse(scratch)
    stored = trips_df(spark, [trip("a", "2025-11-10 08:00", "2025-11-10 08:30")])
    write_table(stored.withColumn("extra", F.lit(1)), wh.path("raw_trips"), "_batch_month")
    with pytest.raises(SchemaChangedError, match="extra"):
        runs.load_trip_month(spark, _lines(spark, [_text("x.csv", 2)]), wh, "202606", LOADED)


def test_schema_differences_are_reported_each_way(spark):
    new = RAW_TRIPS
    stored = spark.createDataFrame([], RAW_TRIPS).drop("start_lat").withColumn("ended_at", F.lit("x")).withColumn("extra", F.lit(1)).schema
    assert {r[0] for r in quality.check_schema_unchanged(spark, stored, new).collect()} == {"start_lat", "ended_at", "extra"}


def test_a_batch_delivered_again_whole_leaves_each_ride_once(spark, scratch):
    wh = runs.Warehouse(scratch)
    old = [trip(r, "2025-11-10 08:00", "2025-11-10 08:30", start_id="5.10") for r in "ab"]
    write_table(trips_df(spark, old), wh.path("raw_trips"), "_batch_month")
    runs.refresh_trips_deduplicated(spark, wh)
    runs.refresh_fct_trips(spark, wh)
    again = [trip(r, "2025-11-10 08:00", "2025-11-10 08:30", start_id="5.10", batch="2025-12-01") for r in "abc"]
    write_table(trips_df(spark, old + again), wh.path("raw_trips"), "_batch_month")
    assert runs.refresh_trips_deduplicated(spark, wh).emptied_partitions == [dt.date(2025, 11, 1)]
    runs.refresh_fct_trips(spark, wh)
    for name, schema in (("trips_deduplicated", STG_TRIPS), ("fct_trips", None)):
        assert sorted(r.ride_id for r in wh.read(spark, name, schema).collect()) == ["a", "b", "c"]


def _states(df):
    return sorted((r.station_id, r.capacity, r.valid_from, r.valid_to) for r in df.collect())


def test_refetched_days_end_in_the_same_history_as_a_backfill(spark, scratch):
    wh = runs.Warehouse(scratch)
    day = {n: [station("1.10", f"2026-01-0{n}", capacity=c), station(None, f"2026-01-0{n}")] for n, c in ((1, 10), (2, 10), (3, 12), (4, 12))}

    def store(changed):
        day.update(changed)
        write_table(stations_df(spark, [r for rows in day.values() for r in rows]), wh.path("raw_stations"), "_snapshot_date")

    store({})
    runs.replay_station_history_from(spark, wh, dt.date(2026, 1, 1))
    changes = {2: [station("1.10", "2026-01-02", capacity=99)], 3: [station(None, "2026-01-03")], 4: [station("1.10", "2026-01-04"), station("1.10", "2026-01-04")]}
    for n, rows in changes.items():
        store({n: rows})
        state, skipped = runs.replay_station_history_from(spark, wh, dt.date(2026, 1, n))
        backfill = history.station_versions(staging.stage_stations(wh.read(spark, "raw_stations", RAW_STATIONS)))
        assert _states(state) == _states(runs.current_history(spark, wh)) == _states(backfill)
    assert skipped == [dt.date(2026, 1, 4)]
    # Day 3 holds null ids only: the station is absent there, so its version ends.
    assert [(s[1], s[3].year) for s in _states(state)] == [(10, 2026), (99, 2026)]


def _land(folder, name, rides):
    with zipfile.ZipFile(os.path.join(folder, name), "w") as z:
        rows = [",".join(_text("x", r, ride_id=f"{name[:6]}-{r}")[3 + i] or "" for i in range(len(TRIP_TEXT_COLUMNS))) for r in range(rides)]
        z.writestr(f"{name[:6]}_1.csv", "\n".join([",".join(TRIP_TEXT_COLUMNS), *rows]))
        z.writestr("notes.txt", "made up")


def test_a_null_key_is_refused_while_writing_and_leaves_the_stored_table(spark, scratch):
    wh = runs.Warehouse(scratch)
    write_table(trips_df(spark, [trip("a", "2025-11-10 08:00", "2025-11-10 08:30")]), wh.path("raw_trips"), "_batch_month")
    runs.refresh_trips_deduplicated(spark, wh)
    runs.refresh_fct_trips(spark, wh)
    rows = wh.read(spark, "trips_deduplicated", STG_TRIPS)
    write_table(rows.withColumn("ride_id", F.lit(None).cast("string")).checkpoint(), wh.path("trips_deduplicated"), "_batch_month")
    with pytest.raises(quality.ContractError, match="fct_trips.ride_id"):
        runs.refresh_fct_trips(spark, wh)
    assert [r.ride_id for r in wh.read(spark, "fct_trips", FCT_TRIPS).collect()] == ["a"]
    with pytest.raises(quality.ContractError, match="dim_date.date_day"):
        runs._publish(spark, wh, "dim_date", marts.dim_date(spark).withColumn("date_day", F.lit(None).cast("date")))
    assert wh.read(spark, "dim_date") is None


def test_a_day_that_repeats_a_station_id_is_reported_and_the_job_goes_on(spark, scratch, capsys):
    wh = runs.Warehouse(scratch)
    write_table(trips_df(spark, [trip("a", "2025-11-10 08:00", "2025-11-10 08:30")]), wh.path("raw_trips"), "_batch_month")
    write_table(stations_df(spark, [station("100.10", "2026-05-31")]), wh.path("raw_stations"), "_snapshot_date")
    runs.rebuild_all(spark, wh, dt.date(2026, 6, 1))

    def feed(day, *listed):
        fetched = dt.datetime(2026, 6, day, 6, tzinfo=dt.timezone.utc)
        rows = [dict(station_id=f"u{i}", short_name=s, name="A St", lat=40.7, lon=-74.0, region_id="71", capacity=c, is_charging=False, has_kiosk=True, rental_methods=[], external_id="") for i, (s, c) in enumerate(listed)]
        return spark.createDataFrame([(fetched, int(fetched.timestamp()), 60, "1.1", {"stations": rows})], STATION_FEED)

    runs.run_station_day(spark, wh, feed(1, ("100.10", 30), ("100.10", 31)), dt.date(2026, 6, 1))
    assert "check_unique_current_station: 1 violations" in capsys.readouterr().out
    out = runs.run_station_day(spark, wh, feed(2, ("100.10", 32)), dt.date(2026, 6, 2))
    history_rows = [r for r in out["dim_stations_history"].orderBy("valid_from").collect() if r.station_id == "100.10"]
    assert [(r.capacity, r.is_current) for r in history_rows] == [(20, False), (32, True)]
    assert out["dim_stations"].where("station_id = '100.10'").count() == 1

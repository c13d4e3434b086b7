"""Checked builds, the catch-up run, unpacked CSV months and clustering. All rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.rows import LOADED, station, stations_df, trip, trips_df
from tripmart.operators.audits import fact_differences
from tripmart.plans import clustering, runs, tested
from tripmart.plans.checks import CheckFailed, CheckReport
from tripmart.plans.warehouse import write_table
from tripmart.schemas import RAW_TRIPS, TRIP_TEXT_COLUMNS
from tripmart.sources.csv_folders import read_trip_csv_folder


def _store(spark, wh, trips, stations):
    write_table(trips_df(spark, trips), wh.path("raw_trips"), "_batch_month")
    write_table(stations_df(spark, stations), wh.path("raw_stations"), "_snapshot_date")


def test_a_fault_holds_back_what_rests_on_it_and_nothing_else(spark, scratch):
    wh = runs.Warehouse(scratch)
    good = [trip("a", "2025-11-10 08:00", "2025-11-10 08:30")]
    _store(spark, wh, good, [station("100.10", "2026-01-01")])
    first = tested.tested_build(spark, wh).collect()
    assert len(first) == 22 and not any(r.violations_cnt or r.is_held_back for r in first)
    # A trip that ends hours before it starts faults the enriched trips.
    _store(spark, wh, good + [trip("b", "2025-11-10 08:00", "2025-11-10 05:00")], [station("100.10", "2026-01-01")])
    second = tested.tested_build(spark, wh).collect()
    assert {(r.dataset, r.violations_cnt) for r in second if r.violations_cnt} == {("trips_enriched", 1)}
    held = {r.dataset for r in second if r.is_held_back}
    assert held == {"fct_trips", "fct_station_daily", "rpt_trips_hourly", "rpt_station_daily"}
    assert wh.read(spark, "trips_deduplicated").count() == 2 and wh.read(spark, "fct_trips").count() == 1


def test_held_back_trips_are_deduplicated_without_shuffling_all(spark, scratch, monkeypatch):
    wh = runs.Warehouse(scratch)
    rides = [trip(f"r{i % 25}", "2025-11-10 08:00", "2025-11-10 08:30", start_id=None) for i in range(27)]
    _store(spark, wh, rides, [station("100.10", "2026-01-01")])
    plans = []
    monkeypatch.setattr(tested, "write_table", lambda df, path, **how: (plans.append((path, df)), write_table(df, path, **how)))
    assert ("trips_deduplicated", True) in {(r.dataset, r.is_held_back) for r in tested.tested_build(spark, wh).collect()}
    (held,) = (df for path, df in plans if "held_back" in path and path.endswith("/trips_deduplicated"))
    assert held.count() == 25
    assert "LeftAnti" in held._jdf.queryExecution().optimizedPlan().toString()


def test_violations_in_derived_tables_stop_a_run(spark):
    twice = runs.Datasets(spark, trips_df(spark, [trip("a", "2025-11-10 08:00", "2025-11-10 05:00", start_id=None)] * 25))
    report = CheckReport()
    report.run(twice, "trips_staged")
    assert report.found["trips_staged", "check_start_station_required"] == 25
    twice.trips_deduplicated = twice.trips_staged
    with pytest.raises(CheckFailed, match="check_unique_ride_id"):
        report.run(twice, "trips_deduplicated")


def _write_csv(path, *lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\r\n".join([",".join(TRIP_TEXT_COLUMNS), *lines, ""]))


LINE = '{ride},classic_bike,2026-06-01 08:00:00.000,2026-06-01 08:10:00.000,{name},1.10,"",,40.7,-74.0,,,member'


def test_unpacked_months_load_like_archives(spark, scratch):
    names = {"b": " A St ", "c": '"x, ""y""\r\nz"'}
    _write_csv(f"{scratch}/in/202606/m 1.csv", LINE.format(ride="b", name=names["b"])[:-6] + '"member"', "", LINE.format(ride="c", name=names["c"]))
    _write_csv(f"{scratch}/in/202606/inner.zip/deep/m_2.csv", *[LINE.format(ride="d", name="")] * 2)
    _write_csv(f"{scratch}/in/202606/__MACOSX/m_3.csv", "junk,,,,,,,,,,,,")
    wh = runs.Warehouse(f"{scratch}/wh")
    assert runs.load_trip_month(spark, read_trip_csv_folder(spark, f"{scratch}/in/202606"), wh, "202606", LOADED) == 4
    rows = wh.read(spark, "raw_trips", RAW_TRIPS).orderBy("ride_id").collect()
    assert [(r.ride_id, r.start_station_name, r._source_file) for r in rows] == [
        ("b", " A St ", "m 1.csv"), ("c", 'x, "y"\r\nz', "m 1.csv"), ("d", None, "m_2.csv"), ("d", None, "m_2.csv")
    ]
    assert {(r.end_station_name, r.end_station_id, r.end_lat) for r in rows} == {(None, None, None)}
    assert {r.member_casual for r in rows} == {"member"}


def test_catch_up_takes_in_each_landed_month_once(spark, scratch):
    wh = runs.Warehouse(f"{scratch}/wh")
    _store(spark, wh, [trip("a", "2026-05-10 08:00", "2026-05-10 08:30", batch="2026-05-01")], [station("1.10", "2026-01-01")])
    runs.rebuild_all(spark, wh)
    landed = {}
    for month in ("202606", "202607"):
        _write_csv(f"{scratch}/in/{month}/m.csv", LINE.format(ride=month, name="A St"))
        landed[month] = read_trip_csv_folder(spark, f"{scratch}/in/{month}")
    got = [tuple(r) for r in runs.run_trip_backlog(spark, wh, landed, LOADED).collect()]
    assert got == [(1, "202606", "loaded", 1, 2), (2, "202607", "loaded", 1, 3), (3, "202608", "skipped", 0, 3)]


def test_reclustering_keeps_rows_and_separates_files(spark, scratch):
    wh = runs.Warehouse(scratch)
    rides = [
        trip(f"{d}-{s}-{n}", f"2025-11-{d:02d} 08:00", f"2025-11-{d:02d} 08:30", start_id=s)
        for d in (1, 2, 3) for s in (None, "1.10", "2.20") for n in range(4)
    ]
    write_table(trips_df(spark, rides + [trip("x", "2025-12-05 08:00", "2025-12-05 08:30", batch="2025-12-01")]), wh.path("raw_trips"), "_batch_month")
    runs.refresh_trips_deduplicated(spark, wh)
    runs.refresh_fct_trips(spark, wh)
    before = sorted(map(str, wh.read(spark, "fct_trips").collect()))
    clustering.recluster_fct_trips(spark, wh, rows_per_file=9)
    assert sorted(map(str, wh.read(spark, "fct_trips").collect())) == before
    files = clustering.file_overlaps(spark, wh).orderBy("_batch_month").collect()
    assert [(r.trips_cnt, r.files_cnt, r.overlaps_cnt) for r in files] == [(36, 4, 0), (1, 1, 0)]


def test_fact_differences_name_each_kind(spark):
    full = trips_df(spark, [trip(r, "2025-11-10 08:00", "2025-11-10 08:30", end_id=None) for r in "abcd"])
    kept = full.where("ride_id != 'a'").unionByName(full.where("ride_id = 'b'"))
    kept = kept.withColumn("start_station_id", F.when(F.col("ride_id") == "c", "9.9").otherwise(F.col("start_station_id")))
    got = {(r.ride_id, r.difference, r.incremental_cnt) for r in fact_differences(kept, full).collect()}
    assert got == {("a", "missing", 0), ("b", "repeated", 2), ("c", "changed", 1)}


def test_fact_differences_compare_rows_without_carrying_them(spark):
    full = trips_df(spark, [trip("a", "2025-11-10 08:00", "2025-11-10 08:30", start_id="1.10", end_id=None)])
    swapped = full.withColumns({"start_station_id": F.col("end_station_id"), "end_station_id": F.col("start_station_id")})
    found = fact_differences(swapped, full)
    assert [(r.ride_id, r.difference) for r in found.collect()] == [("a", "changed")]
    assert "struct(" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_trips_find_their_file_without_being_shuffled(spark):
    days = [dt.date(2026, 1, d) for d in (1, 2, 3)]
    rows = [(i, day, station, dt.date(2026, 1, 1)) for i, (day, station) in enumerate((d, s) for d in [None, *days] for s in [None, "a", "b", "b"])]
    fct = spark.createDataFrame(rows, "n int, started_date_local date, start_station_id string, _batch_month date")
    files = clustering.file_bounds(fct, rows_per_file=4).checkpoint()
    placed = clustering.with_files(fct, files)
    assert "hashpartitioning" not in placed._jdf.queryExecution().executedPlan().toString()
    expected = clustering.file_ranges(fct, rows_per_file=4).collect()
    file_of = {(r.started_date_local, r.start_station_id): r._file for r in expected}
    assert sorted((r.n, r._file) for r in placed.collect()) == [(n, file_of[day, station]) for n, day, station, _ in rows]
    assert len(set(file_of.values())) == 4

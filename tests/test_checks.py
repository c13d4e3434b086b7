"""Each data check once on clean input and once on input with the defect it looks for."""

import datetime as dt

from pyspark.sql import functions as F

from tests.rows import station, stations_df, trip, trips_df
from tripmart.operators import dedup, enrich, marts, quality, staging
from tripmart.schemas import FCT_TRIPS, PUBLISHED


def _fact(spark, rows):
    staged = staging.stage_trips(trips_df(spark, rows))
    return enrich.fct_trips(enrich.enrich_trips(dedup.deduplicate_trips(staged)))


def _clean_trips():
    return [
        trip(f"r{i}", "2025-11-10 10:00", "2025-11-10 10:20", start_id="1.10", end_id="2.20") for i in range(100)
    ]


def test_null_proportion_limit_is_strict(spark):
    rows = _clean_trips()
    for i in range(2):
        rows[i]["end_station_id"] = None
    fct = _fact(spark, rows)
    assert quality.check_null_proportion(fct, "end_station_id", 0.02, "_batch_month").count() == 0
    rows[2]["end_station_id"] = None
    bad = quality.check_null_proportion(_fact(spark, rows), "end_station_id", 0.02, "_batch_month").collect()
    assert len(bad) == 1
    assert (bad[0]["group_value"], bad[0]["total_cnt"], bad[0]["null_cnt"]) == ("2025-11-01", 100, 3)
    ungrouped = quality.check_null_proportion(_fact(spark, rows), "end_station_id", 0.02).collect()
    assert ungrouped[0]["group_value"] == "all rows"


def test_unique_ride_id(spark):
    staged = staging.stage_trips(trips_df(spark, _clean_trips()))
    assert quality.check_unique_ride_id(staged).count() == 0
    repeated = staging.stage_trips(trips_df(spark, _clean_trips() + [_clean_trips()[5]]))
    out = quality.check_unique_ride_id(repeated).collect()
    assert [tuple(r) for r in out] == [("r5", 2)]


def test_accepted_values_count_each_bad_value(spark):
    assert quality.check_trip_accepted_values(staging.stage_trips(trips_df(spark, _clean_trips()))).count() == 0
    rows = _clean_trips()
    rows[0]["rideable_type"] = "scooter"
    rows[1]["rideable_type"] = "scooter"
    rows[2]["member_casual"] = "guest"
    rows[3]["rideable_type"] = None  # nulls pass
    out = {tuple(r)[:2]: r for r in quality.check_trip_accepted_values(staging.stage_trips(trips_df(spark, rows))).collect()}
    assert out[("rideable_type", "scooter")][2] == 2
    assert out[("rider_type", "guest")][2] == 1
    assert len(out) == 2


def test_start_station_required_for_classic_bikes_only(spark):
    rows = _clean_trips()
    rows[0]["start_station_id"] = None
    rows[0]["rideable_type"] = "electric_bike"
    assert quality.check_start_station_required(staging.stage_trips(trips_df(spark, rows))).count() == 0
    rows[1]["start_station_id"] = None
    out = quality.check_start_station_required(staging.stage_trips(trips_df(spark, rows))).collect()
    assert [r["ride_id"] for r in out] == ["r1"]


def test_truncated_ids_found_only_with_twin(spark):
    rows = [
        trip("a", "2025-11-10 10:00", "2025-11-10 10:20", start_id="6000.1", end_id="2.20"),
    ]
    staged = staging.stage_trips(trips_df(spark, rows))
    assert quality.check_truncated_ids(staged).count() == 0
    rows.append(trip("b", "2025-11-10 10:00", "2025-11-10 10:20", start_id="6000.10", end_id="2.20"))
    # Checked on unrepaired rows, as an old partition would hold them.
    staged = staging.stage_trips(trips_df(spark, rows))
    out = quality.check_truncated_ids(staged).collect()
    assert [tuple(r) for r in out] == [("6000.1", "6000.10")]


def test_reconciliation_reports_a_difference(spark):
    fct = _fact(spark, _clean_trips())
    dates = marts.dim_date(spark, today=dt.date(2026, 6, 1))
    report = marts.rpt_trips_hourly(fct, dates)
    assert quality.reconcile_trips_hourly(report, fct).count() == 0
    short = report.withColumn("trips_cnt", F.col("trips_cnt") - 1)
    out = quality.reconcile_trips_hourly(short, fct).collect()
    assert len(out) == 1 and out[0]["difference"] == 1
    empty = report.limit(0)
    assert quality.reconcile_trips_hourly(empty, fct).collect()[0]["difference"] == 100


def test_contract_finds_missing_extra_and_type_problems(spark):
    fct = _fact(spark, _clean_trips())
    assert quality.enforce_contracts(spark, {"fct_trips": fct}).count() == 0
    broken = fct.drop("distance_km").withColumn("capacity", F.lit(1)).withColumn(
        "duration_minutes", F.col("duration_minutes").cast("float")
    )
    issues = {(r["column_name"], r["issue"]) for r in quality.enforce_contracts(spark, {"fct_trips": broken}).collect()}
    assert issues == {("distance_km", "missing"), ("capacity", "extra"), ("duration_minutes", "type")}
    assert set(FCT_TRIPS.fieldNames()) == set(PUBLISHED["fct_trips"][0].fieldNames())


def test_history_ranges_overlap_detected(spark):
    schema = "station_id string, valid_from timestamp, valid_to timestamp"
    ok = spark.createDataFrame(
        [("1", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)), ("1", dt.datetime(2026, 1, 3), dt.datetime(2026, 1, 4))],
        schema,
    )
    assert quality.check_history_ranges(ok).count() == 0
    bad = spark.createDataFrame(
        [("1", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 3)), ("1", dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 4)),
         ("2", dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 5))],
        schema,
    )
    assert quality.check_history_ranges(bad).count() == 2


def test_unique_station_snapshot_and_capacity_range(spark):
    rows = [station("1.10", "2026-01-01"), station("2.20", "2026-01-01")]
    staged = staging.stage_stations(stations_df(spark, rows))
    assert quality.check_unique_station_snapshot(staged).count() == 0
    rows += [station("1.10", "2026-01-01", feed_id="other"), station("3.30", "2026-01-01", capacity=-1)]
    staged = staging.stage_stations(stations_df(spark, rows))
    assert quality.check_unique_station_snapshot(staged).count() == 1
    assert quality.check_range(staged, "capacity", lo=0).count() == 1


def test_freshness_levels(spark):
    loaded = spark.createDataFrame(
        [(dt.datetime(2026, 6, 1, 7, 0),)], "_loaded_at timestamp"
    )
    now = dt.datetime(2026, 6, 4, 7, 0, tzinfo=dt.timezone.utc)
    out = {r["source"]: r["status"] for r in quality.check_freshness(spark, {"stations": loaded}, now).collect()}
    assert out == {"stations": "warn"}

"""Station-day flows, reports, the rebalancing ranking, the dense grid and the loaders."""

import datetime as dt

import pytest

from tests.rows import trip, trips_df
from tripmart.operators import dedup, enrich, marts, stations


def _fact(spark, rows):
    return enrich.fct_trips(enrich.enrich_trips(dedup.deduplicate_raw_trips(trips_df(spark, rows))))


def _daily(spark):
    rows = [
        # Crosses local midnight: a departure on the 10th, an arrival on the 11th.
        trip("a", "2025-11-10 23:50", "2025-11-11 00:10", start_id="1.10", end_id="2.20", rider="casual"),
        trip("b", "2025-11-10 08:00", "2025-11-10 08:30", start_id="1.10", end_id=None, bike="electric_bike"),
        trip("c", "2025-11-12 09:00", "2025-11-12 09:10", start_id="2.20", end_id="1.10"),
        trip("d", "2025-11-12 09:00", "2025-11-14 09:10", start_id="2.20", end_id="2.20"),  # over 24 h counts
    ]
    return marts.fct_station_daily(_fact(spark, rows))


def test_station_daily_flows(spark):
    out = {(r["station_id"], r["date_day"].isoformat()): r for r in _daily(spark).collect()}
    assert set(out) == {
        ("1.10", "2025-11-10"), ("2.20", "2025-11-11"), ("2.20", "2025-11-12"),
        ("1.10", "2025-11-12"), ("2.20", "2025-11-14"),
    }
    day = out[("1.10", "2025-11-10")]
    assert (day["departures_cnt"], day["casual_departures_cnt"], day["electric_departures_cnt"]) == (2, 1, 1)
    assert (day["arrivals_cnt"], day["net_flow"]) == (0, -2)
    assert out[("2.20", "2025-11-11")]["arrivals_cnt"] == 1
    assert out[("2.20", "2025-11-12")]["departures_cnt"] == 2


def test_rebalancing_ranks_lowest_net_flow_then_station(spark):
    out = marts.rebalancing_candidates(_daily(spark), k=2).collect()
    assert [(r["rank"], r["station_id"], r["net_flow_sum"]) for r in out] == [(1, "1.10", -1), (2, "2.20", 0)]
    window = marts.rebalancing_candidates(_daily(spark), start=dt.date(2025, 11, 12), end=dt.date(2025, 11, 14))
    assert [r["station_id"] for r in window.collect()] == ["2.20", "1.10"]


def test_dense_grid_fills_idle_days(spark):
    daily = _daily(spark)
    dim = spark.createDataFrame([("1.10",), ("2.20",), ("3.30",), (None,)], "station_id string")
    dates = marts.dim_date(spark, today=dt.date(2026, 1, 1))
    grid = marts.dense_station_days(dim, daily, dates)
    rows = {(r["station_id"], r["date_day"].isoformat()): r for r in grid.collect()}
    assert len(rows) == 3 * 5  # three stations, 2025-11-10 to 2025-11-14
    assert rows[("3.30", "2025-11-12")]["is_idle"] is True
    assert rows[("1.10", "2025-11-13")]["net_flow"] == 0
    assert rows[("1.10", "2025-11-10")]["departures_cnt"] == 2


def test_calendar(spark):
    dates = marts.dim_date(spark, today=dt.date(2026, 2, 28))
    rows = {r["date_day"]: r for r in dates.collect()}
    assert min(rows) == dt.date(2025, 1, 1) and max(rows) == dt.date(2027, 2, 27)
    sunday = rows[dt.date(2025, 11, 2)]
    assert (sunday["day_of_week"], sunday["day_name"], sunday["is_weekend"]) == (1, "Sunday", True)
    assert rows[dt.date(2025, 12, 29)]["iso_week"] == 1 and rows[dt.date(2025, 12, 29)]["year"] == 2025
    assert rows[dt.date(2025, 11, 5)]["week_start_date"] == dt.date(2025, 11, 3)


def test_hourly_report_sums_durations_under_24h(spark):
    rows = [
        trip("a", "2025-11-10 08:05", "2025-11-10 08:35"),
        trip("b", "2025-11-10 08:10", "2025-11-11 08:10"),  # exactly 24 h counts as under
        trip("c", "2025-11-10 08:20", "2025-11-12 08:20"),
    ]
    report = marts.rpt_trips_hourly(_fact(spark, rows), marts.dim_date(spark, today=dt.date(2026, 1, 1)))
    (r,) = report.collect()
    assert (r["trips_cnt"], r["trips_under_24h_cnt"]) == (3, 2)
    assert r["duration_minutes_under_24h_sum"] == pytest.approx(30 + 1440)


def test_station_attributes_come_from_the_latest_event(spark):
    rows = [
        trip("a", "2025-11-10 08:00", "2025-11-10 08:30", start_id="1.10", start_name="Old Name", end_id="2.20"),
        trip("b", "2025-11-12 08:00", "2025-11-12 08:30", start_id="1.10", start_name="New Name", end_id="2.20",
             start_lat=40.5),
    ]
    out = {r["station_id"]: r for r in stations.stations_from_trips(dedup.deduplicate_raw_trips(trips_df(spark, rows))).collect()}
    assert out["1.10"]["station_name"] == "New Name" and out["1.10"]["station_lat"] == 40.5
    assert out["2.20"]["first_trip_at"] < out["2.20"]["last_trip_at"]

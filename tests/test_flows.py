"""Hourly, weekday and pairwise flows, and bikes in use, against rows worked out by hand. All trips are made up."""

import datetime as dt

from tests.rows import trip, trips_df, utc
from tripmart.operators import dedup, enrich, flows, marts


def _fact(spark, rows):
    return enrich.fct_trips(enrich.enrich_trips(dedup.deduplicate_raw_trips(trips_df(spark, rows))))


def _trips(spark):
    return _fact(
        spark,
        [
            trip("a", "2025-11-10 08:00", "2025-11-10 08:30", start_id="1.10", end_id="2.20"),  # Monday
            trip("b", "2025-11-10 08:10", "2025-11-10 09:10", start_id="1.10", end_id="2.20"),
            trip("c", "2025-11-15 09:00", "2025-11-15 09:20", start_id="2.20", end_id="1.10"),  # Saturday
            trip("d", "2025-11-10 23:50", "2025-11-11 00:10", start_id="2.20", end_id=None),
            trip("e", "2025-11-10 09:10", "2025-11-12 10:00", start_id="2.20", end_id="2.20"),  # over 24 hours
        ],
    )


def test_hourly_flow_adds_up_since_midnight(spark):
    got = {tuple(r) for r in flows.station_hourly_flow(_trips(spark)).collect()}
    assert got == {
        ("1.10", 8, 2, 0, -2, -2), ("1.10", 9, 0, 1, 1, -1),
        ("2.20", 8, 0, 1, 1, 1), ("2.20", 9, 2, 1, -1, 0), ("2.20", 10, 0, 1, 1, 1), ("2.20", 23, 1, 0, -1, 0),
    }


def test_ranking_by_weekday_and_weekend(spark):
    daily = marts.fct_station_daily(_trips(spark))
    assert {tuple(r) for r in flows.rebalancing_by_weekday(daily).collect()} == {
        (False, 1, "1.10", -2, 2, 0), (False, 2, "2.20", 1, 2, 3), (True, 1, "2.20", -1, 1, 0), (True, 2, "1.10", 1, 0, 1),
    }
    one_day = flows.rebalancing_by_weekday(daily, dt.date(2025, 11, 15), dt.date(2025, 11, 15)).collect()
    assert {r.is_weekend for r in one_day} == {True}


def test_pairs_and_their_way_back(spark):
    assert {tuple(r) for r in flows.station_pair_flows(_trips(spark)).collect()} == {
        ("1.10", "2.20", 2, 1, 1, 45.0), ("2.20", "1.10", 1, 2, -1, 20.0), ("2.20", "2.20", 1, 1, 0, None),
    }


def test_most_bikes_in_use_by_day(spark):
    rows = {r.date_day.day: (r.peak_bikes, r.peak_at) for r in flows.bikes_in_use(_trips(spark)).collect()}
    assert rows == {
        10: (2, utc("2025-11-10 13:10")), 11: (1, utc("2025-11-11 05:00")), 12: (0, utc("2025-11-12 05:00")),
        13: (0, utc("2025-11-13 05:00")), 14: (0, utc("2025-11-14 05:00")), 15: (1, utc("2025-11-15 14:00")),
    }
    # One bike is returned at the instant at which another leaves.
    touching = _fact(spark, [trip("a", "2025-11-10 08:00", "2025-11-10 08:30"), trip("b", "2025-11-10 08:30", "2025-11-10 09:30")])
    assert [tuple(r)[1:] for r in flows.bikes_in_use(touching).collect()] == [(1, utc("2025-11-10 13:00"))]
    assert flows.bikes_in_use(touching.limit(0)).count() == 0

"""Staging, deduplication, id repair and trip measures on small hand-made rows."""

import math

import pytest
from pyspark.sql import functions as F

from tests.rows import trip, trips_df, utc
from tripmart.operators import dedup, enrich, staging
from tripmart.plans import runs


def _by_ride(df):
    return {r["ride_id"]: r for r in df.collect()}


def test_dst_repair_shifts_short_negative_gaps_on_any_date(spark):
    rows = [
        # Ends in the repeated hour of 2025-11-02: wall clock shows 40 minutes "before" the start.
        trip("dst", "2025-11-02 01:50", "2025-11-02 01:10"),
        # The same quirk on an ordinary day is shifted too: the repair never tests the date.
        trip("other_day", "2026-03-15 10:30", "2026-03-15 10:00"),
        trip("one_hour", "2025-10-01 10:00", "2025-10-01 09:00"),
        trip("two_hours", "2025-10-01 10:00", "2025-10-01 08:00"),
        trip("normal", "2025-10-01 10:00", "2025-10-01 10:20"),
    ]
    out = _by_ride(staging.stage_trips(trips_df(spark, rows)))
    assert out["dst"]["is_dst_adjusted"] is True
    assert out["dst"]["started_at"] == utc("2025-11-02 05:50")
    assert out["dst"]["ended_at"] == utc("2025-11-02 06:10")
    assert out["dst"]["ended_at_local"] == utc("2025-11-02 01:10")
    assert out["other_day"]["is_dst_adjusted"] is True
    assert out["other_day"]["ended_at"] == utc("2026-03-15 15:00")
    for ride in ("one_hour", "two_hours", "normal"):
        assert out[ride]["is_dst_adjusted"] is False
    assert out["two_hours"]["ended_at"] == utc("2025-10-01 12:00")
    assert out["normal"]["rider_type"] == "member"


def test_duration_flags_and_distance(spark):
    rows = [
        trip("round", "2025-10-01 10:00:00", "2025-10-01 10:00:59", start_id="1.10", end_id="1.10"),
        trip("both_null", "2025-10-01 10:00", "2025-10-01 10:30", start_id=None, end_id=None),
        trip("no_end", "2025-10-01 10:00", "2025-10-01 10:30", end_id=None, end_lat=None, end_lng=None),
        trip("day", "2025-10-01 10:00", "2025-10-02 10:00"),
        trip("over_day", "2025-10-01 10:00:00", "2025-10-02 10:00:01"),
        trip("negative", "2025-10-01 10:00", "2025-10-01 08:30"),
        trip("north", "2025-10-01 10:00", "2025-10-01 11:00", start_lat=40.0, start_lng=-74.0, end_lat=41.0, end_lng=-74.0),
    ]
    staged = staging.stage_trips(trips_df(spark, rows))
    out = _by_ride(enrich.enrich_trips(dedup.deduplicate_trips(staged)))
    assert out["round"]["duration_minutes"] == pytest.approx(59 / 60)
    assert out["round"]["is_round_trip"] is True
    assert out["both_null"]["is_round_trip"] is False
    assert out["no_end"]["is_round_trip"] is False
    assert out["no_end"]["has_end_station"] is False
    assert out["no_end"]["distance_km"] is None
    assert out["day"]["duration_minutes"] == 1440.0
    assert out["day"]["is_over_24h"] is False
    assert out["over_day"]["is_over_24h"] is True
    assert out["negative"]["duration_minutes"] == -90.0
    assert out["north"]["distance_km"] == pytest.approx(6371.01 * math.pi / 180, rel=1e-9)
    assert out["north"]["started_hour_local"] == 10


def test_latest_file_wins_and_exact_repeats_collapse(spark):
    rows = [
        trip("r1", "2025-11-30 23:50", "2025-12-01 00:10", batch="2025-11-01", end_id="200.20"),
        trip("r1", "2025-11-30 23:50", "2025-12-01 00:10", batch="2025-12-01", end_id="300.30"),
        trip("r2", "2025-11-10 10:00", "2025-11-10 10:20", source="202511-tripdata_1.csv", end_id="1.11"),
        trip("r2", "2025-11-10 10:00", "2025-11-10 10:20", source="202511-tripdata_2.csv", end_id="2.22"),
        trip("r3", "2025-11-10 10:00", "2025-11-10 10:20"),
        trip("r3", "2025-11-10 10:00", "2025-11-10 10:20"),
    ]
    out = dedup.deduplicate_raw_trips(trips_df(spark, rows))
    assert out.count() == 3
    kept = _by_ride(out)
    assert kept["r1"]["end_station_id"] == "300.30"
    assert kept["r1"]["_batch_month"].isoformat() == "2025-12-01"
    assert kept["r2"]["end_station_id"] == "2.22"


def test_shortened_ids_repaired_only_when_twin_known(spark):
    rows = [
        trip("a", "2025-11-10 10:00", "2025-11-10 10:20", start_id="5785.1", end_id="RV100"),
        trip("b", "2025-11-10 11:00", "2025-11-10 11:20", start_id="5785.10", end_id="6000.1"),
        trip("c", "2025-11-10 12:00", "2025-11-10 12:20", start_id=None, end_id="5785.1"),
    ]
    raw = trips_df(spark, rows)
    known = {r[0] for r in dedup.known_station_ids(raw).collect()}
    assert known == {"5785.10"}
    out = _by_ride(dedup.deduplicate_raw_trips(raw))
    assert out["a"]["start_station_id"] == "5785.10"
    assert out["a"]["end_station_id"] == "RV100"
    assert out["b"]["end_station_id"] == "6000.1"
    assert out["c"]["start_station_id"] is None
    assert out["c"]["end_station_id"] == "5785.10"


def test_known_ids_reject_trailing_newline_and_letters(spark):
    rows = [
        trip("a", "2025-11-10 10:00", "2025-11-10 10:20", start_id="12.34\n", end_id="AB.12"),
        trip("b", "2025-11-10 10:00", "2025-11-10 10:20", start_id="12.345", end_id="7.77"),
    ]
    known = {r[0] for r in dedup.known_station_ids(trips_df(spark, rows)).collect()}
    assert known == {"7.77"}


def test_raw_and_staged_deduplication_agree(spark, odd):
    from tripmart.sources.tables import read_trip_rows

    raw = read_trip_rows(spark, odd)
    from_raw = dedup.deduplicate_raw_trips(raw)
    from_staged = dedup.deduplicate_trips(staging.stage_trips(raw))
    assert from_raw.exceptAll(from_staged).count() == 0
    assert from_staged.exceptAll(from_raw).count() == 0
    assert from_raw.count() == raw.select("ride_id").distinct().count()


def test_deduplicated_rides_are_unique(spark, sf001):
    from tripmart.sources.tables import read_trip_rows

    out = dedup.deduplicate_raw_trips(read_trip_rows(spark, sf001))
    assert out.groupBy("ride_id").count().where(F.col("count") > 1).count() == 0


def test_duplicate_deliveries_against_brute_force(spark, odd):
    from collections import defaultdict

    from tripmart.operators import audits
    from tripmart.sources.tables import read_trip_rows

    raw = read_trip_rows(spark, odd)
    copies = defaultdict(list)
    for r in raw.collect():
        copies[r["ride_id"]].append(r)
    repeated = {k: v for k, v in copies.items() if len(v) > 1}
    out = audits.duplicate_deliveries(raw).collect()
    assert len(out) == sum(len(v) for v in repeated.values())
    kept = dedup.keep_latest(raw, order=dedup.RAW_LATEST_FIRST).collect()
    kept_by_ride = {r["ride_id"]: (r["_batch_month"], r["_source_file"]) for r in kept}
    by_ride = defaultdict(list)
    for r in out:
        by_ride[r["ride_id"]].append(r)
    assert set(by_ride) == set(repeated)
    for ride, rows in by_ride.items():
        assert all(r["copies"] == len(repeated[ride]) for r in rows)
        marked = [r for r in rows if r["is_kept"]]
        assert len(marked) == 1
        assert (marked[0]["_batch_month"], marked[0]["_source_file"]) == kept_by_ride[ride]
        trips = {(c["started_at"], c["ended_at"], c["start_station_id"], c["end_station_id"]) for c in repeated[ride]}
        assert all(r["same_trip"] == (len(trips) == 1) for r in rows)


def test_only_repeated_rides_are_shuffled_for_a_stored_build(spark):
    rows = [trip(r, "2025-11-10 08:00", "2025-11-10 08:30", start_id="5.1") for r in "aabcd"]
    rows += [trip(r, "2025-11-10 08:00", "2025-11-10 08:30", start_id="5.10", batch="2025-12-01") for r in "ae"] + [trip(None, "2025-11-10 08:00", "2025-11-10 08:30")] * 2
    raw = trips_df(spark, rows)
    built = runs.deduplicated(raw)
    assert sorted(map(str, built.collect())) == sorted(map(str, dedup.deduplicate_raw_trips(raw).collect()))
    plan = built._jdf.queryExecution().sparkPlan().toString()
    once, again = plan.index("LeftAnti"), plan.index("LeftSemi")
    # Grouping by ride stands above the repeated rides alone.
    assert "ride_id" in plan[once:again] and "Aggregate(key=[ride_id" in plan[once:again] and "Aggregate(key=[ride_id" not in plan[:once]

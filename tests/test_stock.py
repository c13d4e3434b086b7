"""Stock ranges, outages and duration quantiles, against plain calculations. All events are made up for the tests."""

import datetime as dt
import random

from tests.rows import utc
from tripmart.operators import durations, stock


def _events(spark, rows):
    return spark.createDataFrame([(s, side, utc(at)) for s, side, at in rows], "station_id string, side string, event_at timestamp")


def _random_events(seed):
    rnd = random.Random(seed)
    at, rows = dt.datetime(2025, 10, 30), []
    side = "start"
    for _ in range(1500):
        at += dt.timedelta(minutes=rnd.choice([0, 1, 20, 60, 119, 120, 121, 300]))
        side = side if rnd.random() < 0.85 else rnd.choice(["start", "end"])
        rows.append((rnd.choice("hhhk"), side, at.strftime("%Y-%m-%d %H:%M")))
    return rows


def test_stock_range_equals_running_sum(spark):
    rows = _random_events(1) + [("only_in", "end", "2026-01-01 08:00"), ("even", "end", "2026-01-01 08:00"), ("even", "start", "2026-01-01 08:00")]
    expected = {}
    for station in {r[0] for r in rows}:
        changes = {}
        for s, side, at in rows:
            if s == station:
                changes[utc(at)] = changes.get(utc(at), 0) + (1 if side == "end" else -1)
        level, low, high = 0, (0, None), (0, None)
        for at, change in sorted(changes.items()):
            level += change
            low = (level, at) if level < low[0] else low
            high = (level, at) if level > high[0] else high
        expected[station] = (*low, *high, high[0] - low[0], level)
    assert {r[0]: tuple(r)[1:] for r in stock.station_stock_range(_events(spark, rows)).collect()} == expected


def _stretches(rows):
    for station in {r[0] for r in rows}:
        at = {}
        for s, side, t in rows:
            if s == station:
                at.setdefault(utc(t), []).append(side)
        run = None
        for t, sides in [*sorted(at.items()), (dt.datetime.max, ["start", "end"])]:
            side = sides[0] if len(set(sides)) == 1 else None
            if run and side == run[0] and t - run[2] <= dt.timedelta(hours=2):
                run = (side, run[1], t, run[3] + len(sides))
                continue
            if run and run[2] - run[1] >= dt.timedelta(hours=3):
                kind = "only_departures" if run[0] == "start" else "only_arrivals"
                yield station, kind, run[1], run[2], run[3], (run[2] - run[1]).total_seconds() / 3600
            run = (side, t, t, len(sides)) if side else None


def test_outages_equal_plain_walk_through_the_events(spark):
    rows = _random_events(2)
    # Short runs around midnight: departures, one arrival, departures again within the hour.
    rows += [("m", s, f"2026-02-0{d} {t}") for s, d, t in [("start", 1, "21:30"), ("start", 1, "23:30"), ("start", 2, "00:30"), ("end", 2, "00:40"), ("start", 2, "00:50"), ("start", 2, "02:50"), ("start", 2, "03:50")]]
    got = sorted(tuple(r) for r in stock.station_outage_hours(_events(spark, rows)).collect())
    assert got == sorted(_stretches(rows))
    assert len(got) > 20 and sum(r[0] == "m" for r in got) == 2
    assert any(r[2].date() != r[3].date() for r in got)


def test_merged_summaries_give_quantiles_within_one_percent(spark):
    rnd = random.Random(3)
    rows = [(dt.date(2026, 1 + i % 3, 1 + i % 28), i % 24, rnd.choice(["member", "casual"]), rnd.expovariate(0.1) - 2, i % 50 == 0) for i in range(30_000)]
    trips = spark.createDataFrame(rows, "started_date_local date, started_hour_local int, rider_type string, duration_minutes double, is_over_24h boolean")
    got = durations.trip_duration_quantiles(durations.duration_summaries(trips)).collect()
    keys = {"month": lambda r: f"{r[0]:%Y-%m}", "hour": lambda r: f"{r[1]:02}", "rider_type": lambda r: r[2]}
    assert len(got) == 3 + 24 + 2
    for r in got:
        own = [x[3] for x in rows if not x[4] and keys[r.profile](x) == r.group_value]
        assert r.trips_cnt == len(own)
        for q, v in ((0.5, r.median_minutes), (0.9, r.p90_minutes)):
            assert sum(x < v for x in own) / len(own) <= q + 0.01 and sum(x <= v for x in own) / len(own) >= q - 0.01

"""Renumbered stations against merging pair after pair. All events are made up for the tests."""

import datetime as dt
import math
import random

from tripmart.operators.renumbering import renumbered_stations

DAY = dt.datetime(2026, 1, 1)


def _km(a, b):
    (p, l), (q, m) = ([math.radians(x) for x in place] for place in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * 6371.01 * math.asin(min(1, math.sqrt(h)))


def _found(spark, ids, **options):
    """``ids`` maps each id to (lat, lng, first day, last day)."""
    rows = [(i, lat, lng, DAY + dt.timedelta(days=d)) for i, (lat, lng, *days) in ids.items() for d in days]
    events = spark.createDataFrame(rows, "station_id string, station_lat double, station_lng double, event_at timestamp")
    return {r.station_id: (r.original_station_id, r.position) for r in renumbered_stations(events, **options).collect()}


def _plain(ids):
    groups = {i: [i] for i in ids}
    pairs = sorted((_km(ids[a][:2], ids[b][:2]), a, b) for a in ids for b in ids if a < b)
    for d, a, b in pairs:
        if d <= 0.1 and groups[a] is not groups[b]:
            if all(ids[x][3] < ids[y][2] or ids[y][3] < ids[x][2] for x in groups[a] for y in groups[b]):
                groups[a] += groups[b]
                for i in groups[b]:
                    groups[i] = groups[a]
    out = {}
    for group in groups.values():
        ordered = sorted(group, key=lambda i: ids[i][2])
        out |= {i: (ordered[0], n) for n, i in enumerate(ordered, 1)}
    return out


def test_equals_merging_pair_after_pair(spark):
    rnd = random.Random(4)
    ids = {}
    for n in range(150):
        first = rnd.randrange(300)
        ids[f"s{n}"] = (40.7 + rnd.random() * 0.006, -74 + rnd.random() * 0.006, first, first + rnd.randrange(60))
    expected = _plain(ids)
    assert max(position for _, position in expected.values()) > 3
    assert _found(spark, ids) == expected


def test_neighbours_in_use_together_and_ids_without_place_stay_apart(spark):
    ids = {
        "1": (40.7, -74.0, 0, 10), "N1": (40.7, -74.0, 11, 20), "NN1": (40.7, -74.0, 30, 31),
        "touches": (40.7, -74.0, 20, 29), "far": (40.702, -74.0, 40, 50),
        "lost": (None, -74.0, 60, 61),
    }
    found = _found(spark, ids)
    assert found["far"] == ("far", 1) and found["lost"] == ("lost", 1)
    # Four ids at one place: equal distances are taken by id, so "1" meets "N1" first, then "NN1".
    assert found["1"] == ("1", 1) and found["N1"] == ("1", 2) and found["NN1"] == ("1", 3)
    assert found["touches"] == ("touches", 1)
    assert _found(spark, {}) == {}

"""Sources for stations that lose bikes, against a full comparison. Stations and flows are made up for the tests."""

import datetime as dt
import math
import random

import pytest

from tripmart.operators import rebalancing

DAY = dt.date(2026, 1, 5)


def _km(a, b):
    (p, l), (q, m) = ([math.radians(x) for x in place] for place in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * 6371.01 * math.asin(min(1, math.sqrt(h)))


def _sources(spark, flows, places, **dates):
    daily = spark.createDataFrame([(i, DAY, n) for i, n in flows], "station_id string, date_day date, net_flow long")
    stations = spark.createDataFrame(places, "station_id string, station_lat double, station_lng double")
    return {r[0]: tuple(r)[1:] for r in rebalancing.rebalancing_sources(daily, stations, **dates).collect()}


@pytest.mark.parametrize("spread", [0.05, 30.0])
def test_nearest_gaining_station_equals_full_comparison(spark, spread):
    rnd = random.Random(7)
    flows = [(f"s{i}", rnd.randrange(-3, 4)) for i in range(150)] + [(f"s{i}", 1) for i in range(20)]
    places = [(f"s{i}", round(40.7 + rnd.gauss(0, spread), 3), round(179.99 + rnd.gauss(0, spread), 3)) for i in [*range(150), *range(30)]]
    places = [(i, max(-90.0, min(90.0, lat)), (lng + 180) % 360 - 180) for i, lat, lng in places]
    places += [("s1", None, 3.0), (None, 1.0, 2.0), ("unused", 40.7, 0.0)]
    net = {}
    for i, n in flows:
        net[i] = net.get(i, 0) + n
    at = {i: [p[1:] for p in places if p[0] == i and None not in p] for i in net}
    expected = {}
    for i, n in net.items():
        if n < 0:
            d, source = min((min(_km(a, b) for a in at[i] for b in at[j]), j) for j in net if net[j] > 0)
            expected[i] = (n, d, source)
    got = _sources(spark, flows, places)
    assert got.keys() == expected.keys()
    for i, (n, source, gain, d) in got.items():
        assert (n, gain) == (expected[i][0], net[source])
        assert d == pytest.approx(expected[i][1], abs=1e-6)
        assert source == expected[i][2] or min(_km(a, b) for a in at[i] for b in at[source]) == pytest.approx(d, abs=1e-6)


def test_ties_dates_and_no_gaining_station(spark):
    places = [("a", 40.0, -74.0), ("b9", 40.0, -73.0), ("b10", 40.0, -73.0), ("far", 0.0, 106.0)]
    assert _sources(spark, [("a", -2), ("b9", 3), ("b10", 1)], places)["a"][1:3] == ("b10", 1)
    assert _sources(spark, [("a", -2), ("far", 3)], places)["a"][1] == "far"
    assert _sources(spark, [("a", -2), ("b9", 0), ("gone", 5)], places) == {"a": (-2, None, None, None)}
    assert _sources(spark, [("a", -2)], places, start=dt.date(2026, 1, 6)) == {}
    assert _sources(spark, [("a", -2)], places, start=DAY, end=DAY).keys() == {"a"}

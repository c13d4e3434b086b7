"""Nightly plans against all possible ones. Stations and flows are made up for the tests."""

import datetime as dt
import random
import time
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from tripmart.operators import nightly

DAY = dt.date(2026, 1, 5)


def test_distance_is_near_the_least_of_all_plans():
    rnd = random.Random(3)
    for _ in range(60):
        needs = np.array([rnd.randrange(1, 3) for _ in range(rnd.randrange(1, 4))])
        offers = np.array([rnd.randrange(1, 4) for _ in range(4)])
        cost = np.array([[rnd.choice([0, rnd.random() * 9]) for _ in offers] for _ in needs])
        if needs.sum() > offers.sum():
            continue
        wanting, offered = np.repeat(range(len(needs)), needs), np.repeat(range(len(offers)), offers)
        least = min(sum(cost[r, c] for r, c in zip(wanting, chosen)) for chosen in set(permutations(offered.tolist(), len(wanting))))
        bikes = nightly.assigned_bikes(cost, needs, offers)
        taken, given = Counter(), Counter()
        for (r, c), n in bikes.items():
            taken[r] += n
            given[c] += n
        assert [taken[r] for r in range(len(needs))] == needs.tolist()
        assert all(given[c] <= n for c, n in enumerate(offers))
        assert sum(cost[p] * n for p, n in bikes.items()) <= 1.05 * least + 1e-6


def test_each_day_carries_all_that_needs_and_offers_allow(spark):
    rnd = random.Random(8)
    places = [(f"s{i}", 40.7 + rnd.random() / 10, -74 + rnd.random() / 10) for i in range(40)] + [("lost", None, -74.0)]
    flows = [(s, DAY + dt.timedelta(days=d), rnd.randrange(-4, 5)) for s, *_ in places for d in range(6)]
    flows += [("s1", dt.date(2026, 2, 1), 4), ("lost", dt.date(2026, 2, 1), -4), ("s2", dt.date(2026, 2, 2), -4)]
    daily = spark.createDataFrame(flows, "station_id string, date_day date, net_flow long")
    stations = spark.createDataFrame(places, "station_id string, station_lat double, station_lng double")
    carried, change = Counter(), defaultdict(int)
    for day, source, to, n, km in nightly.nightly_rebalancing_plan(daily, stations).collect():
        assert n >= 1 and km == pytest.approx(nightly.distances_km(*[np.array([p[1:] for p in places if p[0] == s]) for s in (source, to)])[0, 0])
        carried[day] += n
        change[source, day] += n
        change[to, day] -= n
    net = {(s, d): n for s, d, n in flows if s != "lost"}
    assert all(0 < n / net[key] <= 1 for key, n in change.items())
    for day in {d for _, d in net}:
        own = [n for (_, d), n in net.items() if d == day]
        assert carried[day] == min(sum(n for n in own if n > 0), -sum(n for n in own if n < 0))


def test_thousands_of_stations_with_one_that_empties_take_seconds():
    rng = np.random.default_rng(5)
    lat, flows = np.sort(rng.uniform(40.6, 40.9, 3000)), rng.integers(-3, 5, 3000)
    flows[0] -= flows.sum()
    # Along one meridian, the least total is what has to pass between neighbours.
    least = np.abs(np.cumsum(flows))[:-1] @ nightly.distances_km(np.array([[0, -74.0]]), np.column_stack([np.diff(lat), np.full(2999, -74.0)]))[0]
    night = pd.DataFrame({"station_id": [f"s{i}" for i in range(3000)], "lat": lat, "lng": -74.0, "date_day": DAY, "net_flow": flows})
    began = time.process_time()
    plan = nightly._night(night[night.net_flow != 0])
    assert time.process_time() - began < 30
    assert plan.bikes_cnt.sum() == flows[flows > 0].sum()
    assert least * (1 - 1e-6) <= plan.bikes_cnt @ plan.distance_km <= 1.05 * least

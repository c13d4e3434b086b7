"""Demand forecasts on made-up daily counts."""

import datetime as dt
import random

import pytest

from tripmart.operators.forecast import station_demand_forecast

START = dt.date(2026, 3, 2)  # a Monday


def _forecast(spark, rows, **options):
    daily = spark.createDataFrame(rows, "station_id string, date_day date, departures_cnt long, arrivals_cnt long")
    return {(r[0], r[1]): (r[2], r[3]) for r in station_demand_forecast(daily, START, **options).collect()}


def test_even_demand_goes_on_and_later_days_change_nothing(spark):
    days = [START - dt.timedelta(days=n) for n in range(1, 113)]
    rows = [("a", d, 10 if d.weekday() < 5 else 3, 4) for d in days]
    # Station b opened three weeks ago, c closed long ago.
    rows += [("b", d, 20 if d.weekday() < 5 else 6, 0) for d in days[:21]] + [("c", d, 0, 1) for d in days[60:]]
    got = _forecast(spark, rows, days=14)
    assert got == _forecast(spark, rows + [("a", START, 900, 900), ("new", START, 5, 5)], days=14)
    assert {k[0] for k in got} == {"a", "b"} and len(got) == 28
    assert all(v >= 0 for pair in got.values() for v in pair)
    workday, weekend = got["a", START], got["a", START + dt.timedelta(days=5)]
    assert workday[0] / weekend[0] == pytest.approx(10 / 3)
    assert got["b", START][0] > got["a", START][0]
    assert got["b", START][1] == 0


def test_short_and_empty_histories(spark):
    assert _forecast(spark, []) == {}
    assert _forecast(spark, [("a", START, 5, 5)]) == {}
    got = _forecast(spark, [("a", START - dt.timedelta(days=1), 28, 0)], days=2)
    assert got == {("a", START): (1.0, 0.0), ("a", START + dt.timedelta(days=1)): (1.0, 0.0)}


def test_closer_than_the_mean_of_the_last_four_same_weekdays(spark):
    rnd = random.Random(5)
    counts = {}
    for n in range(-120, 28):
        day = START + dt.timedelta(days=n)
        for s in range(12):
            counts[f"s{s}", day] = sum(rnd.random() < (0.3 if day.weekday() < 5 else 0.15) for _ in range(2 + 2 * s))
    rows = [(s, d, n, n) for (s, d), n in counts.items() if n]
    ours = plain = 0
    for (s, d), (departures, _) in _forecast(spark, rows, days=28).items():
        last = [counts[s, d - dt.timedelta(weeks=w)] for w in range(1, 9) if d - dt.timedelta(weeks=w) < START][:4]
        ours += (departures - counts[s, d]) ** 2
        plain += (sum(last) / 4 - counts[s, d]) ** 2
    assert ours < 0.95 * plain

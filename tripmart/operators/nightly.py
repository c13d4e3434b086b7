"""Which bikes to carry where each night, so that every station starts the next day as it started this one."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.geo import EARTH_RADIUS_KM

# How far a night's total distance may lie above the least possible one.
GAP = 0.05
# Columns that a row keeps at hand, and columns that the rows of one neighbourhood look through together.
LISTED, SHARED = 48, 1024
# Distances held at once.
BLOCK = 2_000_000
# A station with more bikes than this to place bids for all of them together.
FEW = 12
# Nights with fewer stations need no rough plan first; a neighbourhood holds some ten stations.
SMALL_NIGHT, NEIGHBOURS = 300, 10


def _arc_km(lat, lng, to_lat, to_lng) -> np.ndarray:
    h = np.sin((to_lat - lat) / 2) ** 2 + np.cos(lat) * np.cos(to_lat) * np.sin((to_lng - lng) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1)))


def distances_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Great-circle distance of every place in ``a`` from every place in ``b``, both as rows of latitude and longitude."""
    (lat, lng), (to_lat, to_lng) = np.radians(a).T[:, :, None], np.radians(b).T[:, None, :]
    return _arc_km(lat, lng, to_lat, to_lng)


def _on_globe(places: np.ndarray) -> np.ndarray:
    lat, lng = np.radians(places).T
    return np.column_stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)]) * EARTH_RADIUS_KM


def _cells(places: np.ndarray, count: float) -> tuple[np.ndarray, float]:
    """The number of each place's cell in a grid of about ``count`` cubes over all places, and their edge in km."""
    xyz = _on_globe(places)
    spread = np.sort(np.ptp(xyz, axis=0))[1:]
    edge = max(float(np.sqrt(spread.prod() / count)), float(spread.max()) / count, 1e-3)
    return np.unique(np.floor(xyz / edge), axis=0, return_inverse=True)[1].ravel(), edge


class Distances:
    """The matrix of :func:`distances_km`, of which only the rows or entries asked for are computed."""

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.a, self.b, self.shape = a, b, (len(a), len(b))
        self._from, self._to = _on_globe(a), _on_globe(b)
        middle = self._to.mean(axis=0)
        self._from, self._to = self._from - middle, self._to - middle
        self._cell = _cells(a, len(a) / NEIGHBOURS)[0]

    def __getitem__(self, at) -> np.ndarray:
        if isinstance(at, tuple):
            return _arc_km(*np.radians(self.a[at[0]]).T, *np.radians(self.b[at[1]]).T)
        return self._rows(self._from[at])

    def _rows(self, points: np.ndarray) -> np.ndarray:
        squares = points @ (-2 * self._to.T)
        squares += (points**2).sum(axis=1)[:, None]
        squares += (self._to**2).sum(axis=1)
        return self._arcs(squares)

    def _arcs(self, squares: np.ndarray) -> np.ndarray:
        chords = np.sqrt(np.maximum(squares, 0, out=squares), out=squares)
        # Within a region, a straight line is as long as the arc above it.
        return chords if chords.max(initial=0) < 50 else 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chords / (2 * EARTH_RADIUS_KM), 1))

    def neighbourhoods(self, prices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each neighbourhood of rows its middle, the columns cheapest from there, and what any other costs from there at least."""
        middles = np.column_stack([np.bincount(self._cell, x) for x in self._from.T]) / np.bincount(self._cell)[:, None]
        columns, last = np.empty((len(middles), SHARED), dtype=np.int64), np.empty(len(middles))
        for part in np.array_split(np.arange(len(middles)), -(-len(middles) * self.shape[1] // BLOCK)):
            value = self._rows(middles[part]) + prices
            least = np.argpartition(value, SHARED, axis=1)[:, : SHARED + 1]
            columns[part], last[part] = least[:, :-1], np.take_along_axis(value, least[:, -1:], axis=1)[:, 0]
        return middles, columns, last

    def shared(self, rows: np.ndarray, neighbourhoods) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The columns of each row's neighbourhood, their distances, and what any other costs the row at least, since no way is longer than a detour."""
        (middles, columns, last), cell, start = neighbourhoods, self._cell[rows], self._from[rows]
        near = columns[cell]
        detour = self._arcs(((start - middles[cell]) ** 2).sum(axis=1))
        return near, self._arcs(((self._to[near] - start[:, None]) ** 2).sum(axis=2)), last[cell] - detour


class _Lists:
    """For each row the columns that cost it least, price included, and what any other column costs at least.

    Prices only rise, so a list holds until its best column costs more than that.
    """

    def __init__(self, cost, prices: np.ndarray):
        self.cost, (rows, self.columns) = cost, cost.shape
        self.length = min(LISTED, self.columns)
        self.near = np.zeros((rows, self.length), dtype=np.int64)
        self.distance = np.zeros((rows, self.length))
        self.beyond = np.full(rows, -np.inf)
        self.neighbourhoods = cost.neighbourhoods(prices) if isinstance(cost, Distances) and self.columns > 2 * SHARED else None

    def _keep(self, rows, near, distance, beyond, prices) -> None:
        value = distance + prices[near]
        if value.shape[1] > self.length:
            least = np.argpartition(value, self.length, axis=1)[:, : self.length + 1]
            beyond = np.minimum(beyond, np.take_along_axis(value, least[:, -1:], axis=1)[:, 0])
            least = least[:, :-1]
            near, distance = np.take_along_axis(near, least, axis=1), np.take_along_axis(distance, least, axis=1)
        self.near[rows], self.distance[rows], self.beyond[rows] = near, distance, beyond

    def values(self, rows: np.ndarray, prices: np.ndarray, slack: float) -> np.ndarray:
        """What the listed columns cost each row; the best is at most ``slack`` above the least of all columns."""
        value = self.distance[rows] + prices[self.near[rows]]
        old = value.min(axis=1) > self.beyond[rows] + slack
        if old.any() and self.neighbourhoods:
            for part in np.array_split(rows[old], -(-int(old.sum()) * SHARED * 3 // BLOCK)):
                self._keep(part, *self.cost.shared(part, self.neighbourhoods), prices)
            value[old] = self.distance[rows[old]] + prices[self.near[rows[old]]]
            old = value.min(axis=1) > self.beyond[rows] + slack
        if old.any():
            for part in np.array_split(rows[old], -(-int(old.sum()) * self.columns // BLOCK)):
                every = np.broadcast_to(np.arange(self.columns), (len(part), self.columns))
                self._keep(part, every, self.cost[part], np.inf, prices)
            value[old] = self.distance[rows[old]] + prices[self.near[rows[old]]]
        return value


def _auction(cost, needs: np.ndarray, offers: np.ndarray, step: float, prices: np.ndarray):
    """Bikes by row and column, the prices at the end, and a lower bound of the least total cost.

    All rows with bikes to place bid at once, each for the column that costs it
    least, its price included. A column keeps the highest bids, as many as it
    offers bikes; the lowest of these is its price. The others bid again.
    """
    first, column = np.cumsum(offers) - offers, np.repeat(np.arange(len(offers)), offers)
    holder, bid, prices = np.full(len(column), -1), prices[column], prices.copy()
    lists, waiting = _Lists(cost, prices), needs.copy()
    while waiting.any():
        rows = np.flatnonzero(waiting)
        few = rows[waiting[rows] <= FEW]
        bids, raised = [], []
        if len(few):
            value = lists.values(few, prices, step / 2)
            each, best = np.arange(len(few)), value.argmin(axis=1)
            least = value[each, best]
            value[each, best] = np.inf
            others = np.maximum(np.minimum(value.min(axis=1), lists.beyond[few]), least)
            to = lists.near[few, best]
            n = np.minimum(waiting[few], offers[to])
            waiting[few] -= n
            bids.append((np.repeat(to, n), np.repeat(prices[to] + np.where(np.isfinite(others), others - least, 0) + step, n), np.repeat(few, n)))
        # The large ones look at every column, so they wait until most others are served.
        for row in rows[waiting[rows] > FEW] if len(few) < 8 else ():
            own = holder == row
            distance = cost[np.array([row])][0]
            value, room = distance + prices, offers - np.bincount(column[own], minlength=len(offers))
            order = np.argsort(value)
            order = order[room[order] > 0]
            filled = np.cumsum(room[order])
            last = int(np.searchsorted(filled, waiting[row]))
            to, n = order[: last + 1], room[order[: last + 1]]
            n[-1] -= filled[last] - waiting[row]
            worth = value[order[min(last + 1, len(order) - 1)]] - distance + step
            bid[own] = np.maximum(bid[own], worth[column[own]])
            raised.append(column[own])
            bids.append((np.repeat(to, n), np.repeat(worth[to], n), np.full(n.sum(), row)))
            waiting[row] = 0
        to, offered, bidder = map(np.concatenate, zip(*bids))
        wanted = np.unique(np.concatenate([to, *raised]))
        size = offers[wanted]
        held = np.arange(size.sum()) + np.repeat(first[wanted] - np.cumsum(size) + size, size)
        to, offered, bidder = np.append(column[held], to), np.append(bid[held], offered), np.append(holder[held], bidder)
        order = np.lexsort((-offered, to))
        count = np.bincount(np.searchsorted(wanted, to))
        kept = np.arange(len(order)) - np.repeat(np.cumsum(count) - count, count) < np.repeat(size, count)
        bid[held], holder[held] = offered[order[kept]], bidder[order[kept]]
        prices[wanted] = bid[first[wanted] + size - 1]
        lost = bidder[order[~kept]]
        waiting += np.bincount(lost[lost >= 0], minlength=len(needs))
    every = np.arange(len(needs))
    bound = np.minimum(lists.values(every, prices, step / 2).min(axis=1), lists.beyond) @ needs - prices @ offers
    return Counter(zip(holder[holder >= 0].tolist(), column[holder >= 0].tolist())), prices, float(bound)


def _highest(a: np.ndarray, b: np.ndarray, prices: np.ndarray) -> np.ndarray:
    """For every place in ``a`` the highest price left of those in ``b`` after the way there."""
    ways = Distances(a, b)
    parts = np.array_split(np.arange(len(a)), -(-len(a) * len(b) // BLOCK))
    return np.concatenate([(prices - ways[part]).max(axis=1) for part in parts])


def _rough_prices(cost: Distances, needs: np.ndarray, offers: np.ndarray, gap: float) -> tuple[np.ndarray, float, float]:
    """First prices of the columns, the mean distance of a bike and a neighbourhood's edge, from a plan between neighbourhoods in place of stations."""
    places, net = np.concatenate([cost.a, cost.b]), np.concatenate([needs, -offers])
    cell, edge = _cells(places, len(places) / NEIGHBOURS)
    weight = np.abs(net)
    middles = np.column_stack([np.bincount(cell, weight * x) for x in places.T]) / np.bincount(cell, weight)[:, None]
    left = np.bincount(cell, net).astype(np.int64)
    if not (left > 0).any():
        return np.zeros(len(offers)), edge / 3, edge
    between = Distances(middles[left > 0], middles[left < 0])
    _, prices, total = _near_least(between, left[left > 0], -left[left < 0], gap)
    # A little less than there, since prices cannot fall later.
    return np.maximum(_highest(cost.b, between.b, prices) - edge, 0), max(total / needs.sum(), edge / 3), edge


def _near_least(cost, needs: np.ndarray, offers: np.ndarray, gap: float) -> tuple[Counter, np.ndarray, float]:
    """Bikes by row and column, the columns' prices, and the total cost.

    If the total lies further above the lower bound than ``gap`` allows, the
    auction is held again with smaller price steps, at last from prices of 0.
    """
    if isinstance(cost, Distances) and sum(cost.shape) > SMALL_NIGHT:
        start, mean, edge = _rough_prices(cost, needs, offers, gap / 2)
    else:
        every = cost[np.arange(len(needs))]
        # Stations at one place are no distance apart, but a price must always rise.
        start, edge = np.zeros(len(offers)), 0.0
        mean = max(float(every.min(axis=1) @ needs) / needs.sum(), every.mean() / 3, 1e-6)
    step, tries = mean * gap * 1.2, 0
    while True:
        bikes, prices, bound = _auction(cost, needs, offers, step, start)
        pairs = np.array(list(bikes))
        total = float(cost[pairs[:, 0], pairs[:, 1]] @ np.array(list(bikes.values())))
        if total <= (1 + gap) * bound + 1e-9:
            return bikes, prices, total
        tries += 1
        # A bike that nobody takes must be free of charge; if one is not, the first prices were too high.
        start = np.maximum(start - edge * 2**tries, 0) if tries < 3 else np.zeros(len(offers))
        step /= 2


def assigned_bikes(cost, needs: np.ndarray, offers: np.ndarray, gap: float = GAP) -> Counter:
    """(row, column) to number of bikes: all needs of the rows met from the columns' offers, which must suffice.

    ``cost`` is a matrix or :class:`Distances`. The total cost is at most ``gap`` above the least possible.
    """
    return _near_least(cost, needs, offers, gap)[0]


def _night(stations: pd.DataFrame) -> pd.DataFrame:
    """The plan of one day, from its stations with a place and a net flow other than 0."""
    takers, givers = (side.sort_values("station_id") for side in (stations[stations.net_flow < 0], stations[stations.net_flow > 0]))
    columns = ["date_day", "from_station_id", "to_station_id", "bikes_cnt", "distance_km"]
    if takers.empty or givers.empty:
        return pd.DataFrame([], columns=columns)
    needs, offers = -takers.net_flow.to_numpy(), givers.net_flow.to_numpy()
    to, source = takers[["lat", "lng"]].to_numpy(), givers[["lat", "lng"]].to_numpy()
    if needs.sum() <= offers.sum():
        bikes = assigned_bikes(Distances(to, source), needs, offers)
    else:
        bikes = {(taker, giver): n for (giver, taker), n in assigned_bikes(Distances(source, to), offers, needs).items()}
    taker, giver = np.array(list(bikes)).T
    km = Distances(to, source)[taker, giver]
    ids = givers.station_id.to_numpy()[giver], takers.station_id.to_numpy()[taker]
    return pd.DataFrame(dict(zip(columns, (stations.date_day.iloc[0], *ids, list(bikes.values()), km))))


def nightly_rebalancing_plan(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """For every day, how many bikes to carry from which station to which.

    ``daily`` holds the net flow per station and day, ``stations`` one place for
    each station; stations without a place take no part. As many bikes are carried
    as needs and offers allow, and their total distance is at most 5% above the
    least possible. Days are planned apart from each other, each in one task that
    holds one row for each station.
    """
    places = stations.select("station_id", F.col("station_lat").alias("lat"), F.col("station_lng").alias("lng")).dropna()
    flows = daily.where("net_flow != 0").select("station_id", "date_day", "net_flow").join(places, "station_id")
    # Few rows, but much work for each: a stated number of partitions keeps Spark from merging small ones.
    spread = flows.repartition(int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions")), "date_day")
    return spread.groupBy("date_day").applyInPandas(_night, "date_day date, from_station_id string, to_station_id string, bikes_cnt bigint, distance_km double")

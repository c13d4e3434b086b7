"""Station ids that took over from one another at the same place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.geo import distance_km, with_cell, with_cells_around

MAX_DISTANCE_KM = 0.1


def _in_use_together(a: Column, b: Column) -> Column:
    """Whether two periods (first_event_at, last_event_at) share an instant; unknown periods count as shared."""
    return F.coalesce((a["first_event_at"] <= b["last_event_at"]) & (b["first_event_at"] <= a["last_event_at"]), F.lit(True))


def station_periods(events: DataFrame) -> DataFrame:
    """Mean place of each station id, from its events that have one, and its first and last event."""
    placed = F.col("station_lat").isNotNull() & F.col("station_lng").isNotNull()
    return events.groupBy("station_id").agg(
        F.avg(F.when(placed, F.col("station_lat"))).alias("lat"),
        F.avg(F.when(placed, F.col("station_lng"))).alias("lng"),
        F.min("event_at").alias("first_event_at"),
        F.max("event_at").alias("last_event_at"),
    )


def _links(ids: DataFrame, max_km: float) -> DataFrame:
    """Pairs of ids within ``max_km`` that were never in use together; each id stands for its own group."""
    period = F.struct("first_event_at", "last_event_at").alias("period")
    places = ids.dropna(subset=["lat", "lng"]).select("station_id", "lat", "lng", period)
    low, high = with_cells_around(places, max_km).alias("a"), with_cell(places, max_km).alias("b")
    near = low.join(high, [F.col(f"a.{axis}") == F.col(f"b.{axis}") for axis in "xyz"])
    pairs = near.where(F.col("a.station_id") < F.col("b.station_id")).where(~_in_use_together(F.col("a.period"), F.col("b.period")))
    distance = distance_km(F.col("a.lat"), F.col("a.lng"), F.col("b.lat"), F.col("b.lng"))
    link = F.struct(distance.alias("distance_km"), F.col("a.station_id").alias("low"), F.col("b.station_id").alias("high"))
    return pairs.select(link.alias("link"), F.col("a.station_id").alias("left"), F.col("b.station_id").alias("right")).where(F.col("link.distance_km") <= max_km)


def renumbered_stations(events: DataFrame, max_km: float = MAX_DISTANCE_KM) -> DataFrame:
    """For every station id, the id that its station had first, and the id's position among the station's ids.

    Ids within ``max_km`` are merged into one station, closest pairs first, unless
    both sides were in use at the same time. Ids without a place stay alone.

    A pair that is the closest one left for both of its groups can be merged
    without waiting for the others, since no closer pair can change either group.
    Each round merges all such pairs at once, in as many tasks as there are rows
    for, and gives what merging pair after pair would give.
    """
    ids = station_periods(events).checkpoint()
    member = F.struct("first_event_at", "last_event_at", "station_id")
    groups = ids.select(F.col("station_id").alias("group"), F.array(member).alias("members"))
    links = _links(ids, max_km)
    while True:
        sides = [groups.select(F.col("group").alias(side), F.col("members").alias(f"{side}_members")) for side in ("left", "right")]
        together = F.exists("left_members", lambda a: F.exists("right_members", lambda b: _in_use_together(a, b)))
        links = links.where("left != right").join(sides[0], "left").join(sides[1], "right").where(~together).select("link", "left", "right").checkpoint()
        if links.isEmpty():
            break
        closest = links.select("link", F.explode(F.array("left", "right")).alias("group")).groupBy("group").agg(F.min("link").alias("link"))
        # A link that is the closest of both its groups comes up twice.
        chosen = closest.groupBy("link").agg(F.min("group").alias("into"), F.max("group").alias("group")).where("into != group")
        merged = chosen.select("group", "into").checkpoint()
        groups = groups.join(merged, "group", "left").groupBy(F.coalesce("into", "group").alias("group"))
        groups = groups.agg(F.flatten(F.collect_list("members")).alias("members")).checkpoint()
        for side in ("left", "right"):
            links = links.join(merged.withColumnRenamed("group", side), side, "left").withColumn(side, F.coalesce("into", side)).drop("into")
    ordered = groups.select(F.array_sort("members").alias("members"))
    rows = ordered.select(F.col("members")[0]["station_id"].alias("original_station_id"), F.posexplode("members").alias("place", "id"))
    return rows.select(
        F.col("id.station_id").alias("station_id"),
        "original_station_id",
        (F.col("place") + 1).cast("long").alias("position"),
        F.col("id.first_event_at").alias("first_event_at"),
        F.col("id.last_event_at").alias("last_event_at"),
    )

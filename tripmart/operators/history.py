"""Type-2 station history: backfill, the daily step, the published table, as-of joins.

A version is open from ``valid_from`` (inclusive) to ``valid_to`` (exclusive);
open versions end at 9999-12-31. Versions are stamped with midnight UTC of the
snapshot date they come from, so replays are repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.text import surrogate_key
from tripmart.functions.time import (
    FAR_FUTURE,
    FAR_FUTURE_SECONDS,
    FAR_PAST,
    date_midnight_utc,
    local_to_utc,
    timestamp_text,
)
from tripmart.schemas import STATION_VERSIONS

TRACKED = ["station_name", "region_id", "capacity", "is_charging", "station_lat", "station_lng"]
VERSION_COLUMNS = STATION_VERSIONS.fieldNames()


class DuplicateStationError(ValueError):
    """A snapshot lists the same station id twice, so it cannot advance history."""


def _changed(left: str, right: str) -> Column:
    """True when any tracked column differs null-safely between two aliases."""
    diffs = [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in TRACKED]
    out = diffs[0]
    for d in diffs[1:]:
        out = out | d
    return out


def usable_snapshot_dates(staged: DataFrame) -> DataFrame:
    """Snapshot dates that can advance history, numbered in ascending order.

    A date whose rows repeat a non-null station id is skipped whole; dates
    without a snapshot never appear. Skipped dates are not deletions, so the
    numbering (``date_idx``) runs over usable dates only. A date with only null
    ids is usable: every station is absent from it. The numbering window has no
    partition key but runs over one row per date, a calendar-bounded set.
    """
    per_date = staged.groupBy("_snapshot_date").agg(
        (F.count("station_id") == F.countDistinct("station_id")).alias("_unique")
    )
    usable = per_date.where("_unique").select("_snapshot_date")
    return usable.withColumn("date_idx", F.row_number().over(Window.orderBy("_snapshot_date")))


def station_versions(staged: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """The history after every snapshot date of ``staged``, in one pass.

    Starts from ``base``, a stored history older than every date of ``staged``,
    or from nothing. For each station, rows are ordered by the usable-date
    number; a new version starts on its first appearance, after an absence from
    a usable date, or when a tracked value differs null-safely from the day
    before. A version closes at the midnight of the next usable date after its
    last one (the change or the absence), or stays open when it reaches the
    newest date. An open version of ``base`` takes part as the station's row of
    day 0. The window is partitioned by station, one row per station per date.
    """
    dates = usable_snapshot_dates(staged)
    columns = ["station_id", "gbfs_station_id", *TRACKED, "date_idx", "valid_from"]
    rows = (
        staged.where(F.col("station_id").isNotNull())
        .join(dates, "_snapshot_date")
        .withColumn("valid_from", date_midnight_utc(F.col("_snapshot_date")))
        .select(*columns)
    )
    if base is not None:
        is_open = F.col("valid_to") == FAR_FUTURE()
        rows = rows.unionByName(base.where(is_open).withColumn("date_idx", F.lit(0)).select(*columns))
    w = Window.partitionBy("station_id").orderBy("date_idx")
    prev_idx = F.lag("date_idx").over(w)
    starts = prev_idx.isNull() | (prev_idx != F.col("date_idx") - 1)
    for c in TRACKED:
        starts = starts | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    numbered = rows.withColumn("_start", starts.cast("int")).withColumn(
        "_version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    first = F.min(F.struct("date_idx", "valid_from", "gbfs_station_id", *TRACKED))
    versions = numbered.groupBy("station_id", "_version").agg(first.alias("_first"), F.max("date_idx").alias("_last_idx"))
    closing = dates.select(F.col("date_idx").alias("_close_idx"), F.col("_snapshot_date").alias("_close_date"))
    out = versions.join(closing, F.col("_close_idx") == F.col("_last_idx") + 1, "left").select(
        "station_id",
        "_first.gbfs_station_id",
        *[f"_first.{c}" for c in TRACKED],
        "_first.valid_from",
        F.coalesce(date_midnight_utc(F.col("_close_date")), FAR_FUTURE()).alias("valid_to"),
    )
    return out if base is None else base.where(~is_open).select(*VERSION_COLUMNS).unionByName(out)


def check_unique_snapshot(current: DataFrame) -> None:
    """Fail when a snapshot lists a non-null station id more than once."""
    dup = (
        current.where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .count()
        .where(F.col("count") > 1)
        .limit(1)
        .collect()
    )
    if dup:
        raise DuplicateStationError(f"station id {dup[0]['station_id']!r} repeats in the snapshot")


def advance_history(history: DataFrame, current: DataFrame, as_of: dt.date | Column) -> DataFrame:
    """Apply one snapshot to a stored history (the daily step).

    Keys new to the snapshot open a version at ``as_of``; a key whose open
    version differs in a tracked column is closed at ``as_of`` and reopened
    with the new values; a key open in the history but absent from the
    snapshot is closed at ``as_of`` with no tombstone. Versions that started
    at or after ``as_of`` are replaced rather than kept, so replaying the same
    date never adds a zero-length version. ``gbfs_station_id`` is not tracked.
    Callers check the snapshot with :func:`check_unique_snapshot` first.
    """
    at = as_of if isinstance(as_of, Column) else date_midnight_utc(F.lit(as_of))
    base = history.where(F.col("valid_from") < at)
    # Undo anything this date closed, so a replay starts from the same state.
    reopened = base.withColumn(
        "valid_to", F.when(F.col("valid_to") >= at, FAR_FUTURE()).otherwise(F.col("valid_to"))
    )
    is_open = F.col("valid_to") == FAR_FUTURE()
    closed = reopened.where(~is_open).select(*VERSION_COLUMNS)
    snap = current.where(F.col("station_id").isNotNull()).select("station_id", "gbfs_station_id", *TRACKED)
    j = reopened.where(is_open).alias("h").join(
        snap.alias("c"), F.col("h.station_id") == F.col("c.station_id"), "full"
    )
    h_present = F.col("h.station_id").isNotNull()
    c_present = F.col("c.station_id").isNotNull()
    changed = h_present & c_present & _changed("h", "c")

    def version(side: str, valid_from: Column, valid_to: Column) -> Column:
        return F.struct(
            F.col(f"{side}.station_id").alias("station_id"),
            F.col(f"{side}.gbfs_station_id").alias("gbfs_station_id"),
            *[F.col(f"{side}.{c}").alias(c) for c in TRACKED],
            valid_from.alias("valid_from"),
            valid_to.alias("valid_to"),
        )

    # Each joined pair yields the versions it leaves behind: the open version
    # kept or closed at ``as_of``, and a version opened at ``as_of``.
    kept_or_closed = F.when(
        h_present,
        version("h", F.col("h.valid_from"), F.when(~c_present | changed, at).otherwise(F.col("h.valid_to"))),
    )
    opened = F.when(c_present & (~h_present | changed), version("c", at, FAR_FUTURE()))
    outcomes = j.select(F.inline(F.array(kept_or_closed, opened))).where(F.col("station_id").isNotNull())
    return closed.unionByName(outcomes.select(*VERSION_COLUMNS))


def trip_only_stations(from_trips: DataFrame, versions: DataFrame) -> DataFrame:
    """Stations seen in trips that appear in no history version (anti join on the id)."""
    ids = versions.select("station_id").where(F.col("station_id").isNotNull())
    return from_trips.join(ids, "station_id", "left_anti")


def dim_stations_history(versions: DataFrame, from_trips: DataFrame) -> DataFrame:
    """The published history: backdated first versions plus trip-only stations.

    Each station's earliest version is made valid from 1900-01-01 (history
    before the first snapshot is unknown). Stations known only from trips get
    one all-time version with ``is_in_gbfs`` false. The key hashes the station
    id and the backdated ``valid_from``.
    """
    w = Window.partitionBy("station_id").orderBy("valid_from")
    feed = versions.withColumn(
        "valid_from",
        F.when(F.row_number().over(w) == 1, FAR_PAST()).otherwise(F.col("valid_from")),
    ).withColumn("is_in_gbfs", F.lit(True))
    trips_only = trip_only_stations(from_trips, versions).select(
        "station_id",
        "station_name",
        "station_lat",
        "station_lng",
        FAR_PAST().alias("valid_from"),
        FAR_FUTURE().alias("valid_to"),
        F.lit(False).alias("is_in_gbfs"),
    )
    both = feed.unionByName(trips_only, allowMissingColumns=True)
    return both.select(
        surrogate_key(F.col("station_id"), timestamp_text(F.col("valid_from"), "+00")).alias(
            "station_version_key"
        ),
        "station_id",
        "gbfs_station_id",
        "station_name",
        "region_id",
        "capacity",
        "is_charging",
        "station_lat",
        "station_lng",
        "valid_from",
        "valid_to",
        "is_in_gbfs",
        (F.unix_seconds("valid_to") == F.lit(FAR_FUTURE_SECONDS)).alias("is_current"),
    )


def join_as_of(
    facts: DataFrame, history: DataFrame, key: str, instant: Column, columns: list[str]
) -> DataFrame:
    """Left point-in-time join: the history version of ``key`` valid at ``instant``.

    An equi join on the station id with a range condition; versions of one
    station never overlap, so no fact row is multiplied. Facts with a null key
    or falling in a gap keep null version columns.
    """
    h = history.select(
        F.col("station_id").alias("_h_station_id"),
        F.col("valid_from").alias("_h_from"),
        F.col("valid_to").alias("_h_to"),
        *[F.col(c).alias(f"_h_{c}") for c in columns],
    )
    cond = (
        (F.col(key) == F.col("_h_station_id"))
        & (F.col("_h_from") <= instant)
        & (instant < F.col("_h_to"))
    )
    joined = facts.join(h, cond, "left")
    return joined.select(*facts.columns, *[F.col(f"_h_{c}").alias(c) for c in columns])


def trips_with_station_version(fct: DataFrame, history: DataFrame) -> DataFrame:
    """Each trip with the start station's attributes valid at its start instant."""
    cols = ["station_version_key", "station_name", "region_id", "capacity", "is_in_gbfs"]
    trips = fct.select("ride_id", "started_at", "start_station_id")
    return join_as_of(trips, history, "start_station_id", F.col("started_at"), cols)


def station_daily_as_of(daily: DataFrame, history: DataFrame) -> DataFrame:
    """Station-day flows with the attributes valid at that day's New York midnight."""
    cols = ["station_version_key", "station_name", "capacity", "region_id"]
    days = daily.select("station_id", "date_day", "departures_cnt", "arrivals_cnt", "net_flow").withColumn(
        "_moment", local_to_utc(F.col("date_day").cast("timestamp_ntz"))
    )
    joined = join_as_of(days, history, "station_id", F.col("_moment"), cols)
    return joined.select(
        "station_id",
        "date_day",
        "station_version_key",
        "station_name",
        "capacity",
        "region_id",
        "departures_cnt",
        "arrivals_cnt",
        "net_flow",
        F.when(F.col("capacity") != 0, F.col("net_flow") / F.col("capacity")).alias("fill_ratio"),
    )

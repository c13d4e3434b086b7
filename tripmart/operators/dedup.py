"""Deduplication of delivered trips and repair of shortened station ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.text import ONE_DECIMAL_ID, TWO_DECIMAL_ID
from tripmart.functions.time import NEW_YORK
from tripmart.operators.staging import stage_trips
from tripmart.schemas import STG_TRIPS

# Order of "latest file wins": newest batch, then the greatest file name as
# text. The remaining columns only make full ties deterministic.
LATEST_FIRST = ["_batch_month", "_source_file"]

# The same order over raw rows. Staged columns are functions of these (the
# UTC instants and the repair flag follow from the wall-clock times), so the
# copy kept from raw rows is the copy kept from staged rows.
RAW_LATEST_FIRST = LATEST_FIRST + [
    "ride_id", "start_station_id", "end_station_id", "rideable_type", "member_casual",
    "start_station_name", "end_station_name", "start_lat", "start_lng", "end_lat", "end_lng",
    "started_at", "ended_at", "_loaded_at",
]


def station_id_values(trips: DataFrame) -> DataFrame:
    """Every start and end station id of every trip, one column ``station_id``."""
    return trips.select(
        F.explode(F.array("start_station_id", "end_station_id")).alias("station_id")
    )


def known_station_ids(staged: DataFrame) -> DataFrame:
    """Distinct canonical two-decimal ids seen as a start or end station.

    Taken before deduplication; the station feed is not consulted. The
    distinct is a partial-then-final aggregate, so a hub station that starts a
    large share of all trips collapses map-side before the shuffle.
    """
    ids = station_id_values(staged)
    return ids.where(F.col("station_id").rlike(TWO_DECIMAL_ID)).distinct()


def batch_station_ids(trips: DataFrame) -> DataFrame:
    """Distinct two-decimal station ids per ``_batch_month`` (stations times batches rows)."""
    ids = trips.select("_batch_month", F.explode(F.array("start_station_id", "end_station_id")).alias("station_id"))
    return ids.where(F.col("station_id").rlike(TWO_DECIMAL_ID)).select("station_id", "_batch_month").distinct()


def keep_latest(rows: DataFrame, key: str = "ride_id", order: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the copy from the newest batch, then the greatest file name.

    ``order`` lists the columns compared, most significant first; it defaults
    to the batch, the file name, then every other column in table order.
    Expressed as a grouped ``max`` over a struct whose leading fields are the
    ordering, so Spark pre-aggregates per partition before the shuffle; a ride
    delivered many times never lands whole in one task.
    """
    if order is None:
        order = LATEST_FIRST + [c for c in rows.columns if c not in LATEST_FIRST]
    ordered = F.struct(*[F.col(c) for c in order])
    latest = rows.groupBy(key).agg(F.max(ordered).alias("_latest"))
    return latest.select("_latest.*").select(*rows.columns)


def repeated_rides(raw: DataFrame) -> DataFrame:
    """Hashes of the ride ids that occur more than once, one column ``ride``; only hashes are shuffled."""
    rides = raw.groupBy(F.xxhash64("ride_id").alias("ride")).agg(F.count(F.lit(1)).alias("copies"))
    return rides.where("copies > 1").select("ride")


def keep_latest_of(raw: DataFrame, repeated: DataFrame) -> DataFrame:
    """The latest copy of each ride, where only the rides in ``repeated`` are grouped; all other rows stay in their place.

    ``repeated`` is broadcast. Two rides with one hash are grouped by their ids all the same.
    """
    is_repeated = F.xxhash64("ride_id") == F.col("ride")
    once, again = (raw.join(F.broadcast(repeated), is_repeated, how) for how in ("left_anti", "left_semi"))
    return once.unionByName(keep_latest(again, order=RAW_LATEST_FIRST))


def id_repairs(known: DataFrame) -> DataFrame:
    """Mapping ``raw_id -> repaired_id`` for every one-decimal id with a known twin.

    A known id ``5785.10`` allows ``5785.1`` to be repaired; the mapping is at
    most as large as the set of known ids.
    """
    twins = known.where(F.col("station_id").endswith("0"))
    raw_id = F.expr("substring(station_id, 1, length(station_id) - 1)")
    return twins.select(raw_id.alias("raw_id"), F.col("station_id").alias("repaired_id")).where(
        F.col("raw_id").rlike(ONE_DECIMAL_ID)
    )


def repair_station_ids(trips: DataFrame, known: DataFrame) -> DataFrame:
    """Give shortened ids back their trailing zero, when the longer id is known.

    Ids that are genuinely one-decimal (no known twin), letter ids and nulls
    stay as they are. The mapping is small (bounded by the number of stations)
    and is broadcast, so the trips are not shuffled for it.
    """
    repairs = id_repairs(known)
    start = F.broadcast(repairs.select(F.col("raw_id").alias("_s_raw"), F.col("repaired_id").alias("_s_fix")))
    end = F.broadcast(repairs.select(F.col("raw_id").alias("_e_raw"), F.col("repaired_id").alias("_e_fix")))
    joined = (
        trips.join(start, F.col("start_station_id") == F.col("_s_raw"), "left")
        .join(end, F.col("end_station_id") == F.col("_e_raw"), "left")
    )
    fixed = {
        "start_station_id": F.coalesce(F.col("_s_fix"), F.col("start_station_id")),
        "end_station_id": F.coalesce(F.col("_e_fix"), F.col("end_station_id")),
    }
    return joined.select(*[fixed.get(c, F.col(c)).alias(c) for c in trips.columns])


def deduplicate_trips(staged: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Deduplicated trips: one row per ride, latest file wins, ids repaired.

    ``known`` defaults to the two-decimal ids of ``staged`` itself; an
    incremental refresh passes the ids of the stored table as well.
    """
    if known is None:
        known = known_station_ids(staged)
    return repair_station_ids(keep_latest(staged), known).select(*STG_TRIPS.fieldNames())


def deduplicate_raw_trips(
    raw: DataFrame, known: DataFrame | None = None, tz: str = NEW_YORK, repeated: DataFrame | None = None
) -> DataFrame:
    """Deduplicated trips straight from raw rows: the same rows as staging first.

    The latest copy of each ride is chosen on the raw columns and only the
    kept rows are staged, so the shuffle carries the narrower raw rows and the
    time-zone conversion runs after it, once per ride, in parallel. With
    ``repeated`` (from :func:`repeated_rides`), only those rides are shuffled.
    """
    if known is None:
        known = known_station_ids(raw)
    kept = keep_latest(raw, order=RAW_LATEST_FIRST) if repeated is None else keep_latest_of(raw, repeated)
    return repair_station_ids(stage_trips(kept, tz), known).select(*STG_TRIPS.fieldNames())

"""The warehouse's jobs: loads, incremental refreshes, history steps, full rebuilds.

A ``Warehouse`` is a root folder holding one sub-folder per stored table. Jobs
call the operators in dependency order; every published table is checked
against its contract before it is written, and data checks run after the
datasets they cover.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.datasets import Datasets
from tripmart.operators import dedup, enrich, history, marts, quality, staging, stations
from tripmart.plans.checks import CheckReport
from tripmart.plans.warehouse import (
    RefreshResult,
    assert_same_schema,
    empty_partitions,
    read_partitions,
    read_stored,
    refresh_incremental,
    replace_partitions,
    stored_schema,
    write_table,
)
from tripmart.schemas import (
    FCT_TRIPS,
    PUBLISHED,
    RAW_STATIONS,
    RAW_TRIPS,
    STATION_VERSIONS,
    STG_TRIPS,
    struct,
)
from tripmart.session import configure
from tripmart.sources import stations as station_source
from tripmart.sources import trips as trip_source

STATIONS_FROM_TRIPS = struct(
    "station_id string, station_name string, station_lat double, station_lng double, "
    "first_trip_at timestamp, last_trip_at timestamp"
)


@dataclass
class Warehouse:
    """Locations of the stored tables under one root folder."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def read(self, spark: SparkSession, name: str, schema=None) -> DataFrame | None:
        return read_stored(spark, self.path(name), schema)


# Loads


def load_trip_month(
    spark: SparkSession, text_rows: DataFrame, wh: Warehouse, month: str, loaded_at: dt.datetime
) -> int:
    """Validate, type and stamp one landed month, then replace its raw partition.

    Any malformed value fails the whole month before anything is written.
    Returns the number of rows written.
    """
    configure(spark)
    trip_source.require_loadable(text_rows, month)
    rows = trip_source.typed_trip_rows(text_rows, month, loaded_at)
    assert_same_schema(rows.schema, stored_schema(spark, wh.path("raw_trips")), "raw_trips")
    loaded, _ = replace_partitions(rows, wh.path("raw_trips"), "_batch_month")
    if not loaded:
        empty_partitions(spark, wh.path("raw_trips"), "_batch_month", [trip_source.month_start(month)], RAW_TRIPS)
    return loaded


def load_station_snapshot(spark: SparkSession, feed: DataFrame, wh: Warehouse) -> int:
    """Flatten feed documents and replace the partitions of their fetch dates.

    When several documents share a date the latest fetch wins, also one that
    lists no station. Returns rows written.
    """
    configure(spark)
    rows = station_source.flatten_feed(feed)
    dates = [r[0] for r in feed.select(F.to_date("fetched_at")).where("fetched_at IS NOT NULL").distinct().collect()]
    if not dates:
        return 0
    assert_same_schema(rows.schema, stored_schema(spark, wh.path("raw_stations")), "raw_stations")
    loaded, filled = replace_partitions(rows, wh.path("raw_stations"), "_snapshot_date")
    empty_partitions(spark, wh.path("raw_stations"), "_snapshot_date", [d for d in dates if d not in filled], RAW_STATIONS)
    return loaded


# Incremental trip tables


KNOWN_IDS_BY_BATCH = struct("station_id string, _batch_month date")


def store_known_ids(spark: SparkSession, wh: Warehouse, result: RefreshResult) -> None:
    """Keep the two-decimal ids of each stored batch beside the deduplicated trips.

    The side table is partitioned like the trips, so an incremental refresh
    replaces only the batches it rewrote and reads the ids of older batches
    from a table of stations times batches instead of rescanning every trip.
    """
    path = wh.path("trips_deduplicated_ids")
    if result.full_refresh:
        ids = dedup.batch_station_ids(wh.read(spark, "trips_deduplicated", STG_TRIPS))
        write_table(ids, path, "_batch_month")
    elif result.partitions_written:
        rows = read_partitions(
            spark, wh.path("trips_deduplicated"), "_batch_month", result.partitions_written, STG_TRIPS
        )
        replace_partitions(dedup.batch_station_ids(rows), path, "_batch_month")
    empty_partitions(spark, path, "_batch_month", result.emptied_partitions, KNOWN_IDS_BY_BATCH)


# Repeated rides up to this number are sent to all tasks; beyond it, all trips are shuffled to meet their copies.
BROADCAST_RIDES = 1_000_000


def deduplicated(raw: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Deduplicated trips with the rows of a batch close together, as the stored raw trips have them."""
    repeated = dedup.repeated_rides(raw).checkpoint()
    if repeated.count() <= BROADCAST_RIDES:
        return dedup.deduplicate_raw_trips(raw, known, repeated=repeated)
    return dedup.deduplicate_raw_trips(raw, known).hint("rebalance", "_batch_month")


def refresh_trips_deduplicated(spark: SparkSession, wh: Warehouse, full_refresh: bool = False) -> RefreshResult:
    """Recompute deduplicated trips from the last stored batch onwards (inclusive).

    Known ids are those of the recomputed rows plus every two-decimal id of
    the stored table, so a repair learned earlier still applies; the stored
    ids come from the per-batch side table when it exists. Rides stored
    before the watermark and delivered again stay twice, which the uniqueness
    check reports; a full refresh fixes it.
    """
    configure(spark)
    raw = wh.read(spark, "raw_trips", RAW_TRIPS)
    side = wh.read(spark, "trips_deduplicated_ids", KNOWN_IDS_BY_BATCH)

    def build_since(w, stored):
        recent = raw.where(F.col("_batch_month") >= F.lit(w))
        earlier = dedup.known_station_ids(stored) if side is None else side.select("station_id")
        known = dedup.known_station_ids(recent).unionByName(earlier).distinct()
        return deduplicated(recent, known)

    result = refresh_incremental(
        spark,
        "trips_deduplicated",
        wh.path("trips_deduplicated"),
        lambda: deduplicated(raw),
        build_since,
        STG_TRIPS,
        cluster_by=["start_station_id"],
        full_refresh=full_refresh,
        reads_itself=side is None,
        rebalance=False,
    )
    store_known_ids(spark, wh, result)
    return result


def fact_from(dedup_rows: DataFrame) -> DataFrame:
    return quality.require_contract("fct_trips", enrich.fct_trips(enrich.enrich_trips(dedup_rows)))


def refresh_fct_trips(spark: SparkSession, wh: Warehouse, full_refresh: bool = False) -> RefreshResult:
    """Recompute the trip fact for deduplicated batches at or after the fact's watermark."""
    configure(spark)
    source = wh.read(spark, "trips_deduplicated", STG_TRIPS)

    def build_since(w, stored):
        return fact_from(source.where(F.col("_batch_month") >= F.lit(w)))

    with quality.contract_errors():
        return refresh_incremental(
            spark,
            "fct_trips",
            wh.path("fct_trips"),
            lambda: fact_from(source),
            build_since,
            FCT_TRIPS,
            cluster_by=["started_date_local", "start_station_id"],
            full_refresh=full_refresh,
            rebalance=False,
        )


# Station history
#
# Every history state is stored whole in its own folder ``station_history/as_of=<date>``,
# so earlier states stay readable and a replay of a date rewrites only its own folder.
# A small index table lists each write: the date of the state, the first date that was
# replayed for it, and the number of writes before it. A state is current only while no
# later write has replayed its date or an earlier one.

HISTORY_INDEX = struct("as_of date, replayed_from date, number bigint")


def history_folder(wh: Warehouse, as_of: dt.date) -> str:
    return f"{wh.path('station_history')}/as_of={as_of.isoformat()}"


def history_dates(spark: SparkSession, wh: Warehouse) -> list[dt.date]:
    """Dates whose stored history state is current (the index has one row per write, a calendar-bounded list)."""
    index = wh.read(spark, "station_history_index", HISTORY_INDEX)
    valid: set[dt.date] = set()
    for r in sorted(index.collect(), key=lambda r: r.number) if index is not None else []:
        valid = {d for d in valid if d < r.replayed_from} | {r.as_of}
    return sorted(valid)


def read_history(spark: SparkSession, wh: Warehouse, as_of: dt.date) -> DataFrame:
    return spark.read.schema(STATION_VERSIONS).parquet(history_folder(wh, as_of))


def current_history(spark: SparkSession, wh: Warehouse, before: dt.date | None = None) -> DataFrame | None:
    """The newest stored history state (optionally the newest strictly before a date)."""
    dates = [d for d in history_dates(spark, wh) if before is None or d < before]
    return read_history(spark, wh, dates[-1]) if dates else None


def store_history(
    spark: SparkSession, history_df: DataFrame, wh: Warehouse, as_of: dt.date, replayed_from: dt.date
) -> DataFrame:
    """Write a history state to its own folder, then record it in the index.

    States of ``replayed_from`` and later dates that were stored before are no longer current.
    """
    history_df.select(*STATION_VERSIONS.fieldNames()).write.mode("overwrite").parquet(history_folder(wh, as_of))
    index = wh.read(spark, "station_history_index", HISTORY_INDEX)
    entry = (as_of, replayed_from, 0 if index is None else index.count())
    spark.createDataFrame([entry], HISTORY_INDEX).write.mode("append").parquet(wh.path("station_history_index"))
    return read_history(spark, wh, as_of)


def advance_station_history(
    spark: SparkSession, wh: Warehouse, snapshot_date: dt.date, base_as_of: dt.date | None = None
) -> DataFrame:
    """Apply one stored snapshot date to the stored history and store the result.

    The base is the newest state before ``snapshot_date`` (or ``base_as_of``
    when the caller knows it, as a replay does). A snapshot repeating a
    non-null station id fails the step and leaves the history as it was. The
    new state goes to its own folder; replaying a date rewrites that folder.
    """
    configure(spark)
    raw = read_partitions(spark, wh.path("raw_stations"), "_snapshot_date", [snapshot_date], RAW_STATIONS)
    staged = staging.stage_stations(raw)
    history.check_unique_snapshot(staged)
    if base_as_of is not None:
        base = read_history(spark, wh, base_as_of)
    else:
        base = current_history(spark, wh, before=snapshot_date)
    if base is None:
        base = spark.createDataFrame([], STATION_VERSIONS)
    return store_history(spark, history.advance_history(base, staged, snapshot_date), wh, snapshot_date, snapshot_date)


def replay_station_history(
    spark: SparkSession,
    wh: Warehouse,
    days: list[dt.date],
    base_as_of: dt.date | None = None,
):
    """Apply the daily step for several snapshot dates, in ascending order, and store the result.

    Starts from the stored state of ``base_as_of`` (or empty). Dates whose
    snapshot repeats a station id are found in one pass and skipped (their
    step would fail and leave the history unchanged). All dates are replayed
    in one job (:func:`history.station_versions`), rather than one job per
    date. Returns the stored final state and the skipped dates.
    """
    configure(spark)
    days = sorted(days)
    state = spark.createDataFrame([], STATION_VERSIONS) if base_as_of is None else read_history(spark, wh, base_as_of)
    if not days:
        return state, []
    raw = read_partitions(spark, wh.path("raw_stations"), "_snapshot_date", days, RAW_STATIONS)
    staged = staging.stage_stations(raw)
    usable = [r[0] for r in history.usable_snapshot_dates(staged).select("_snapshot_date").collect()]
    skipped = [d for d in days if d not in set(usable)]
    replayed = history.station_versions(staged, state) if usable else state
    # The last date gets the state even if it was skipped, so that no older state of these dates stays current.
    return store_history(spark, replayed, wh, days[-1], days[0]), skipped


def replay_station_history_from(spark: SparkSession, wh: Warehouse, first_day: dt.date):
    """Bring the history up to date after ``first_day`` was loaded again.

    Starts from the newest current state before that day and replays every
    stored snapshot after it, all of them when there is no such state.
    """
    days = wh.read(spark, "raw_stations", RAW_STATIONS).select("_snapshot_date").distinct()
    base = max((d for d in history_dates(spark, wh) if d < first_day), default=None)
    later = days if base is None else days.where(F.col("_snapshot_date") > F.lit(base))
    return replay_station_history(spark, wh, [r[0] for r in later.collect()], base)


def backfill_station_history(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Build the whole history from every stored snapshot at once and store it."""
    configure(spark)
    staged = staging.stage_stations(wh.read(spark, "raw_stations", RAW_STATIONS))
    oldest, newest = staged.agg(F.min("_snapshot_date"), F.max("_snapshot_date")).first()
    return store_history(spark, history.station_versions(staged), wh, newest, oldest)


# Rebuilds


STORED_SCHEMAS = {name: schema for name, (schema, _) in PUBLISHED.items()} | {
    "stations_from_trips": STATIONS_FROM_TRIPS,
    "trips_deduplicated": STG_TRIPS,
}


def stored_datasets(spark: SparkSession, wh: Warehouse, today: dt.date | None = None) -> Datasets:
    """The datasets as stored, where a table exists; the others derive from them."""
    datasets = datasets_of(spark, wh, today)
    for name, schema in STORED_SCHEMAS.items():
        df = wh.read(spark, name, schema)
        if df is not None:
            setattr(datasets, name, df)
    return datasets


def _publish(
    spark: SparkSession, wh: Warehouse, name: str, df: DataFrame, today: dt.date | None = None, checks: CheckReport | None = None
) -> DataFrame:
    """Compute a dataset once under its contract, run its checks, and store it.

    A null key, or a violation that stops the run, leaves the stored table as it was.
    """
    with quality.contract_errors():
        rows = (quality.require_contract(name, df) if name in PUBLISHED else df).checkpoint()
    if checks:
        checks.datasets = checks.datasets or stored_datasets(spark, wh, today)
        setattr(checks.datasets, name, rows)
        checks.run(checks.datasets, name)
    write_table(rows, wh.path(name))
    return wh.read(spark, name, STORED_SCHEMAS[name])


def rebuild_stations_from_trips(spark: SparkSession, wh: Warehouse, today: dt.date | None = None) -> dict[str, DataFrame]:
    """Rebuild the stations seen in trips, and the calendar."""
    rows = wh.read(spark, "trips_deduplicated", STG_TRIPS)
    return {
        "stations_from_trips": _publish(spark, wh, "stations_from_trips", stations.stations_from_trips(rows)),
        "dim_date": _publish(spark, wh, "dim_date", marts.dim_date(spark, today=today)),
    }


def rebuild_station_dimensions(
    spark: SparkSession, wh: Warehouse, today: dt.date | None = None, checks: CheckReport | None = None
) -> dict[str, DataFrame]:
    """Rebuild the station dimension and the published station history from stored tables."""
    current = stations.stations_current(staging.stage_stations(wh.read(spark, "raw_stations", RAW_STATIONS)))
    from_trips = wh.read(spark, "stations_from_trips", STATIONS_FROM_TRIPS)
    built = {
        "dim_stations": stations.dim_stations(current, from_trips),
        "dim_stations_history": history.dim_stations_history(current_history(spark, wh), from_trips),
    }
    return {name: _publish(spark, wh, name, df, today, checks) for name, df in built.items()}


def rebuild_trip_marts(
    spark: SparkSession, wh: Warehouse, today: dt.date | None = None, checks: CheckReport | None = None
) -> dict[str, DataFrame]:
    """Rebuild the station-day fact and the hourly report from the stored trip fact."""
    fct = wh.read(spark, "fct_trips", FCT_TRIPS)
    hourly = marts.rpt_trips_hourly(fct, wh.read(spark, "dim_date", STORED_SCHEMAS["dim_date"]))
    return {
        "fct_station_daily": _publish(spark, wh, "fct_station_daily", marts.fct_station_daily(fct), today, checks),
        "rpt_trips_hourly": _publish(spark, wh, "rpt_trips_hourly", hourly, today, checks),
    }


def rebuild_station_report(
    spark: SparkSession, wh: Warehouse, today: dt.date | None = None, checks: CheckReport | None = None
) -> DataFrame:
    """Rebuild the station-day report from the stored facts and dimensions."""
    tables = [wh.read(spark, name, STORED_SCHEMAS[name]) for name in ("fct_station_daily", "dim_stations", "dim_date")]
    return _publish(spark, wh, "rpt_station_daily", marts.rpt_station_daily(*tables), today, checks)


def rebuild_station_marts(
    spark: SparkSession, wh: Warehouse, today: dt.date | None = None, checks: CheckReport | None = None
) -> dict[str, DataFrame]:
    """Rebuild the station dimensions and the station-day report after new snapshots."""
    out = rebuild_station_dimensions(spark, wh, today, checks)
    return out | {"rpt_station_daily": rebuild_station_report(spark, wh, today, checks)}


def rebuild_all(spark: SparkSession, wh: Warehouse, today: dt.date | None = None) -> DataFrame:
    """Rebuild every dataset from the raw tables alone, incremental ones included.

    Returns one row per dataset with its row count. Running it twice gives
    the same tables.
    """
    configure(spark)
    refresh_trips_deduplicated(spark, wh, full_refresh=True)
    refresh_fct_trips(spark, wh, full_refresh=True)
    trip_marts = rebuild_stations_from_trips(spark, wh, today) | rebuild_trip_marts(spark, wh, today)
    backfill_station_history(spark, wh)
    station_marts = rebuild_station_marts(spark, wh, today)
    raw = wh.read(spark, "raw_stations", RAW_STATIONS)
    counts = {
        "trips_deduplicated": wh.read(spark, "trips_deduplicated").count(),
        "trips_enriched": wh.read(spark, "trips_deduplicated").count(),
        "fct_trips": wh.read(spark, "fct_trips").count(),
        "stations_current": stations.stations_current(staging.stage_stations(raw)).count(),
        "stations_from_trips": trip_marts["stations_from_trips"].count(),
        "station_versions": current_history(spark, wh).count(),
        "dim_stations": station_marts["dim_stations"].count(),
        "dim_stations_history": station_marts["dim_stations_history"].count(),
        "dim_date": trip_marts["dim_date"].count(),
        "fct_station_daily": trip_marts["fct_station_daily"].count(),
        "rpt_trips_hourly": trip_marts["rpt_trips_hourly"].count(),
        "rpt_station_daily": station_marts["rpt_station_daily"].count(),
    }
    return spark.createDataFrame(list(counts.items()), "dataset string, rows_cnt bigint")


@dataclass
class TripRunResult:
    """Outcome of one scheduled trip run."""

    month: str
    status: str  # "loaded", "not_landed" or "failed"
    message: str = ""
    refreshes: list = field(default_factory=list)
    fct_trips: DataFrame | None = None
    rows_loaded: int = 0
    violations: dict = field(default_factory=dict)  # (dataset, check) to count


def run_trip_month(
    spark: SparkSession,
    wh: Warehouse,
    landed: dict[str, DataFrame],
    loaded_at: dt.datetime,
    today: dt.date | None = None,
    first_month: str = "202509",
    stop_on_violations: bool = True,
) -> TripRunResult:
    """The scheduled trip job: next month, load it if landed, refresh and rebuild, check.

    The checks of each dataset run right after it. Violations in derived tables
    stop the run unless ``stop_on_violations`` is false; those in delivered rows
    are only reported.

    ``landed`` maps ``yyyyMM`` to the parsed lines of that month's archive. A
    month that has not landed is skipped quietly; a month that fails to load
    is reported and nothing of it is written.
    """
    configure(spark)
    raw = wh.read(spark, "raw_trips", RAW_TRIPS)
    month = trip_source.next_trip_month(raw, first_month).first()[0]
    if month not in landed:
        return TripRunResult(month, "not_landed", fct_trips=wh.read(spark, "fct_trips", FCT_TRIPS))
    try:
        loaded = load_trip_month(spark, landed[month], wh, month, loaded_at)
    except trip_source.TripLoadError as err:
        return TripRunResult(month, "failed", str(err), fct_trips=wh.read(spark, "fct_trips", FCT_TRIPS))
    checks = CheckReport(stop_on_violations)
    new = read_partitions(spark, wh.path("raw_trips"), "_batch_month", [trip_source.month_start(month)], RAW_TRIPS)
    checks.run(Datasets(spark, new), "trips_staged")
    refreshes = [refresh_trips_deduplicated(spark, wh)]
    checks.run(stored_datasets(spark, wh, today), "trips_deduplicated")
    rebuild_stations_from_trips(spark, wh, today)
    with_stations = current_history(spark, wh) is not None
    if with_stations:
        rebuild_station_dimensions(spark, wh, today, checks)
    refreshes.append(refresh_fct_trips(spark, wh))
    checks.datasets = stored_datasets(spark, wh, today)
    checks.run(checks.datasets, "fct_trips")
    rebuild_trip_marts(spark, wh, today, checks)
    if with_stations:
        rebuild_station_report(spark, wh, today, checks)
    fct = wh.read(spark, "fct_trips", FCT_TRIPS)
    return TripRunResult(month, "loaded", "", refreshes, fct, loaded, checks.found)


def run_trip_backlog(
    spark: SparkSession, wh: Warehouse, landed: dict[str, DataFrame], loaded_at: dt.datetime, today: dt.date | None = None
) -> DataFrame:
    """Repeat the scheduled trip job until a run loads nothing; one row per run, the last included.

    Checks that find rows are printed and stop nothing, so that one faulty month
    does not hold up those behind it.
    """
    rows = []
    while not rows or rows[-1][2] == "loaded":
        run = run_trip_month(spark, wh, landed, loaded_at, today, stop_on_violations=False)
        for (dataset, check), n in run.violations.items():
            if n:
                print(f"{run.month} {dataset} {check}: {n} violations")
        status = "skipped" if run.status == "not_landed" else run.status
        rows.append((len(rows) + 1, run.month, status, run.rows_loaded, 0 if run.fct_trips is None else run.fct_trips.count()))
    return spark.createDataFrame(rows, "run_no bigint, month string, status string, rows_loaded bigint, fct_trips_cnt bigint")


def run_station_day(
    spark: SparkSession, wh: Warehouse, feed: DataFrame, today: dt.date | None = None
) -> dict[str, DataFrame]:
    """The scheduled station job for the documents of one fetch date.

    Loads the day's feed (latest fetch wins), replays the history from that
    date on, rebuilds the station dimensions and the station-day report, and
    runs the station checks. A snapshot that repeats a station id is stored but
    leaves the history as it was. The datasets built on it then repeat the id as
    well, so their violations are reported and don't stop the run.
    """
    configure(spark)
    load_station_snapshot(spark, feed, wh)
    day = feed.agg(F.max(F.to_date("fetched_at"))).first()[0]
    replay_station_history_from(spark, wh, day)
    checks = CheckReport()
    new = read_partitions(spark, wh.path("raw_stations"), "_snapshot_date", [day], RAW_STATIONS)
    checks.run(Datasets(spark, raw_stations=new), "stations_staged")
    checks.stop = not checks.found["stations_staged", "check_unique_station_snapshot"]
    built = rebuild_station_marts(spark, wh, today, checks)
    for (dataset, check), n in checks.found.items():
        if n:
            print(f"{day} {dataset} {check}: {n} violations")
    return built


def datasets_of(spark: SparkSession, wh: Warehouse, today: dt.date | None = None) -> Datasets:
    """Datasets computed from the warehouse's raw tables; a table that was never loaded counts as empty."""
    trips, snapshots = wh.read(spark, "raw_trips", RAW_TRIPS), wh.read(spark, "raw_stations", RAW_STATIONS)
    return Datasets(
        spark,
        spark.createDataFrame([], RAW_TRIPS) if trips is None else trips,
        spark.createDataFrame([], RAW_STATIONS) if snapshots is None else snapshots,
        today,
    )

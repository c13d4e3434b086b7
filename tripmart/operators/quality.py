"""Data checks. Each returns the violating rows; an empty result passes.

The generic checks (not null, unique, accepted values, range, relationship,
exclusive ranges, null proportion) are grouped aggregates or anti joins, so
they scale with the table like any other query. The configured checks of the
warehouse are built from them further down.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.text import ONE_DECIMAL_ID
from tripmart.functions.time import timestamp_text
from tripmart.schemas import PUBLISHED

# Allowed values of the trip categories.
BIKE_TYPES = ["classic_bike", "electric_bike"]
RIDER_TYPES = ["member", "casual"]

# Largest accepted share of nulls per batch, by column of the trip fact.
NULL_PROPORTION_LIMITS = {"start_station_id": 0.005, "end_station_id": 0.02, "distance_km": 0.02}

# Freshness limits (warn, error) of the two sources.
FRESHNESS_LIMITS = {"trips": (dt.timedelta(days=45), dt.timedelta(days=75)),
                    "stations": (dt.timedelta(days=2), dt.timedelta(days=4))}


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def unpivot_counts(df: DataFrame, columns: list[str], name_col: str, value_col: str) -> DataFrame:
    """Turn count columns into (name, value) rows with ``stack``, one row per column."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    keep = [c for c in df.columns if c not in columns]
    return df.selectExpr(*[f"`{k}`" for k in keep], f"stack({len(columns)}, {pairs}) as ({name_col}, {value_col})")


# Generic checks


def check_not_null(df: DataFrame, column: str, where: Column | None = None) -> DataFrame:
    """Rows where ``column`` is null, optionally only among rows matching ``where``."""
    cond = F.col(column).isNull()
    return df.where(cond if where is None else (where & cond))


def null_counts(df: DataFrame, columns: list[str], by: list[str] | None = None) -> DataFrame:
    """``(column_name, null_cnt)`` per column (and group), only where nulls occur; one scan."""
    by = by or []
    counts = df.groupBy(*by).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = unpivot_counts(counts, columns, "column_name", "null_cnt")
    return long.where(F.col("null_cnt") > 0)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values occurring more than once, with ``n_rows``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def check_unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Combinations occurring more than once (nulls group together), with ``n_rows``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def check_accepted_values(df: DataFrame, accepted: dict[str, list[str]]) -> DataFrame:
    """``(column_name, value, n_rows)`` for non-null values outside each column's list."""
    cells = df.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in accepted])
        )
    )
    bad = [(F.col("column_name") == c) & ~F.col("value").isin(*vals) for c, vals in accepted.items()]
    cond = reduce(lambda a, b: a | b, bad)
    return cells.where(F.col("value").isNotNull() & cond).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def check_range(df: DataFrame, column: str, lo=None, hi=None) -> DataFrame:
    """Rows outside the inclusive bounds; nulls pass."""
    c = F.col(column)
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < F.lit(lo))
    if hi is not None:
        cond = cond | (c > F.lit(hi))
    return df.where(cond)


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-null child keys with no parent row, with the child row count."""
    keys = parent.select(F.col(field).alias("_key")).where(F.col("_key").isNotNull())
    # Counted first: the join then sees one row per key, however many rows a key has.
    counts = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(keys, F.col(column) == F.col("_key"), "left_anti")


def check_exclusive_ranges(df: DataFrame, lo: str, hi: str, by: str) -> DataFrame:
    """Ranges that are empty or overlap the next range of the same group (gaps allowed)."""
    w = Window.partitionBy(by).orderBy(lo, hi)
    nxt = df.withColumn("next_" + lo, F.lead(lo).over(w))
    bad = (F.col(lo) >= F.col(hi)) | (F.col(hi) > F.col("next_" + lo))
    return nxt.where(bad)


def check_null_proportion(
    df: DataFrame, column: str, max_proportion: float, group_by: str | None = None
) -> DataFrame:
    """Groups whose share of nulls in ``column`` is strictly above ``max_proportion``.

    ``group_value`` is the group as text (dates as yyyy-MM-dd), or ``all rows``.
    """
    key = F.lit("all rows") if group_by is None else F.col(group_by).cast("string")
    stats = df.groupBy(key.alias("group_value")).agg(
        F.count(F.lit(1)).alias("total_cnt"), F.count_if(F.col(column).isNull()).alias("null_cnt")
    )
    prop = F.col("null_cnt") / F.col("total_cnt")
    return stats.select(
        F.lit(column).alias("column_name"), "group_value", "total_cnt", "null_cnt", prop.alias("null_proportion")
    ).where(F.col("null_proportion") > F.lit(max_proportion))


def reconcile(left: DataFrame, left_name: str, right: DataFrame, right_name: str) -> DataFrame:
    """One row with both totals and ``difference = right - left`` when they differ, else none.

    Each side is a one-row global aggregate; a missing total counts as 0.
    """
    a = left.select(F.coalesce(F.col(left.columns[0]), F.lit(0)).cast("long").alias(left_name))
    b = right.select(F.coalesce(F.col(right.columns[0]), F.lit(0)).cast("long").alias(right_name))
    both = a.withColumn("_k", F.lit(1)).join(b.withColumn("_k", F.lit(1)), "_k")
    diff = F.col(right_name) - F.col(left_name)
    return both.select(left_name, right_name, diff.alias("difference")).where(F.col("difference") != 0)


# Schema checks


def schema_differences(expected: T.StructType, actual: T.StructType) -> list[tuple[str, str | None, str | None]]:
    """``(column, expected_type, actual_type)`` for every name or type that differs."""
    exp = {f.name: f.dataType.simpleString() for f in expected.fields}
    act = {f.name: f.dataType.simpleString() for f in actual.fields}
    out = []
    for name in list(exp) + [n for n in act if n not in exp]:
        if exp.get(name) != act.get(name):
            out.append((name, exp.get(name), act.get(name)))
    return out


def check_schema_unchanged(spark: SparkSession, stored: T.StructType, new: T.StructType) -> DataFrame:
    """``(column_name, stored_type, new_type)`` per difference; order does not matter."""
    schema = "column_name string, stored_type string, new_type string"
    return spark.createDataFrame(schema_differences(stored, new), schema)


NULL_KEY = "null key in"


class ContractError(ValueError):
    """A dataset does not match its declared columns, or a key column holds nulls."""


def enforce_contracts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Problems of the published tables: missing, extra, retyped columns and null keys.

    Schema problems come from the plans' schemas (no data is read); null keys
    are counted with one aggregate per table.
    """
    rows = []
    null_checks = []
    for name, df in tables.items():
        schema, keys = PUBLISHED[name]
        for col, expected, actual in schema_differences(schema, df.schema):
            issue = "missing" if actual is None else "extra" if expected is None else "type"
            rows.append((name, col, issue, 0))
        present = [k for k in keys if k in df.columns]
        if present:
            counts = df.agg(*[F.count_if(F.col(k).isNull()).alias(k) for k in present])
            long = unpivot_counts(counts, present, "column_name", "n_rows")
            null_checks.append(
                long.select(F.lit(name).alias("table_name"), "column_name", F.lit("null").alias("issue"), "n_rows")
            )
    schema_rows = spark.createDataFrame(rows, "table_name string, column_name string, issue string, n_rows bigint")
    nulls = [c.where(F.col("n_rows") > 0) for c in null_checks]
    return _union_all([schema_rows, *nulls])


def require_contract(name: str, df: DataFrame) -> DataFrame:
    """``df`` in its declared column order, guarded against null keys.

    Other columns or types raise at once. A null key fails the job that writes
    the rows, so they are computed only once; :func:`contract_errors` turns that
    failure into a :class:`ContractError`.
    """
    schema, keys = PUBLISHED[name]
    differences = schema_differences(schema, df.schema)
    if differences:
        raise ContractError(f"{name}: " + "; ".join(f"{c}: {expected} expected, {actual} found" for c, expected, actual in differences))
    guarded = {k: F.coalesce(F.col(k), F.raise_error(F.lit(f"{NULL_KEY} {name}.{k}"))).alias(k) for k in keys}
    return df.select(*[guarded.get(c, F.col(c)) for c in schema.fieldNames()])


@contextmanager
def contract_errors() -> Iterator[None]:
    """Raises the failure of a job that met a null key as a :class:`ContractError`."""
    try:
        yield
    except PySparkException as err:
        found = re.search(rf"{NULL_KEY} [\w.]+", str(err))
        if not found:
            raise
        raise ContractError(found[0]) from err


# Configured checks of the warehouse


def check_trip_not_null(staged: DataFrame) -> DataFrame:
    """Null counts of the required staged trip columns."""
    return null_counts(staged, ["ride_id", "rideable_type", "rider_type", "started_at", "ended_at"])


def check_station_not_null(staged_stations: DataFrame) -> DataFrame:
    """Null counts per snapshot date of the required staged station columns."""
    out = null_counts(staged_stations, ["station_id", "gbfs_station_id", "capacity"], by=["_snapshot_date"])
    return out.select("column_name", "_snapshot_date", "null_cnt")


def check_start_station_required(staged: DataFrame) -> DataFrame:
    """Classic-bike trips without a start station."""
    rows = check_not_null(staged, "start_station_id", F.col("rideable_type") == F.lit("classic_bike"))
    return rows.select("ride_id", "_source_file", "_batch_month", "rideable_type")


def check_unique_ride_id(trips: DataFrame) -> DataFrame:
    return check_unique(trips, "ride_id")


def check_unique_station_snapshot(staged_stations: DataFrame) -> DataFrame:
    return check_unique_combination(staged_stations, ["station_id", "_snapshot_date"])


def check_unique_current_station(current: DataFrame, dim: DataFrame) -> DataFrame:
    parts = [
        check_unique(df, "station_id").select(F.lit(name).alias("table_name"), "station_id", "n_rows")
        for name, df in [("stations_current", current), ("dim_stations", dim)]
    ]
    return _union_all(parts)


def check_trip_accepted_values(staged: DataFrame) -> DataFrame:
    return check_accepted_values(staged, {"rideable_type": BIKE_TYPES, "rider_type": RIDER_TYPES})


def negative_capacities(staged_stations: DataFrame) -> DataFrame:
    return check_range(staged_stations, "capacity", lo=0).select(
        F.lit("capacity").alias("check_name"),
        F.concat(F.col("station_id"), F.lit("@"), F.date_format("_snapshot_date", "yyyy-MM-dd")).alias("row_ref"),
        F.col("capacity").cast("double").alias("value"),
    )


def negative_durations(enriched: DataFrame) -> DataFrame:
    return check_range(enriched, "duration_minutes", lo=0).select(
        F.lit("duration_minutes").alias("check_name"),
        F.col("ride_id").alias("row_ref"),
        F.col("duration_minutes").alias("value"),
    )


def check_negative_values(staged_stations: DataFrame, enriched: DataFrame) -> DataFrame:
    """Capacity below zero in snapshots and duration below zero in trips."""
    return negative_capacities(staged_stations).unionByName(negative_durations(enriched))


def _orphans(name: str, child: DataFrame, parents: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Keys of ``child`` without a parent row; ``parents`` maps a column to its parent table and field."""
    parts = []
    for column, (parent, field) in parents.items():
        key = F.col(column).cast("string").alias("key_value")
        found = check_relationship(child, column, parent, field)
        parts.append(found.select(F.lit(f"{name}.{column}").alias("check_name"), key, "n_rows"))
    return _union_all(parts)


def trip_orphans(fct: DataFrame, stations: DataFrame, dates: DataFrame) -> DataFrame:
    station, date = (stations, "station_id"), (dates, "date_day")
    return _orphans("fct_trips", fct, {"start_station_id": station, "end_station_id": station, "started_date_local": date})


def station_day_orphans(daily: DataFrame, stations: DataFrame, dates: DataFrame) -> DataFrame:
    return _orphans("fct_station_daily", daily, {"station_id": (stations, "station_id"), "date_day": (dates, "date_day")})


def check_station_relationships(
    fct: DataFrame, daily: DataFrame, stations: DataFrame, dates: DataFrame
) -> DataFrame:
    """Fact keys with no station or calendar row, per check."""
    return trip_orphans(fct, stations, dates).unionByName(station_day_orphans(daily, stations, dates))


def check_history_ranges(history: DataFrame) -> DataFrame:
    """History versions that are empty or overlap the station's next version."""
    bad = check_exclusive_ranges(history, "valid_from", "valid_to", "station_id")
    return bad.select("station_id", "valid_from", "valid_to", "next_valid_from")


def check_fact_null_proportion(fct: DataFrame, limits: dict[str, float] | None = None) -> DataFrame:
    """Per-batch null shares of the fact's station ids and distance above their limits."""
    limits = limits or NULL_PROPORTION_LIMITS
    columns = list(limits)
    nulls = [F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    counts = fct.groupBy(F.col("_batch_month").cast("string").alias("group_value")).agg(F.count(F.lit(1)).alias("total_cnt"), *nulls)
    shares = unpivot_counts(counts, columns, "column_name", "null_cnt").withColumn("null_proportion", F.col("null_cnt") / F.col("total_cnt"))
    above = reduce(lambda a, b: a | b, [(F.col("column_name") == c) & (F.col("null_proportion") > F.lit(m)) for c, m in limits.items()])
    return shares.where(above).select("column_name", "group_value", "total_cnt", "null_cnt", "null_proportion")


def check_truncated_ids(dedup: DataFrame) -> DataFrame:
    """One-decimal ids whose two-decimal twin also occurs among the trips' ids."""
    ids = (
        dedup.select(F.explode(F.array("start_station_id", "end_station_id")).alias("station_id"))
        .where(F.col("station_id").isNotNull())
        .distinct()
    )
    short = ids.where(F.col("station_id").rlike(ONE_DECIMAL_ID))
    twins = ids.select(F.col("station_id").alias("twin_station_id"))
    return short.join(twins, F.concat(F.col("station_id"), F.lit("0")) == F.col("twin_station_id"))


def reconcile_trips_hourly(report: DataFrame, fct: DataFrame) -> DataFrame:
    """Trips in the hourly report against rows of the trip fact."""
    return reconcile(
        report.agg(F.sum("trips_cnt")), "report_trips", fct.agg(F.count(F.lit(1))), "fact_trips"
    )


def reconcile_station_daily(report: DataFrame, daily: DataFrame) -> DataFrame:
    """Rows of the station-day report against rows of the station-day fact."""
    return reconcile(
        report.agg(F.count(F.lit(1))), "report_rows", daily.agg(F.count(F.lit(1))), "fact_rows"
    )


def _grain_text(df: DataFrame, columns: list[str]) -> Column:
    parts = []
    for f in df.select(*columns).schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            text = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            text = timestamp_text(c)
        else:
            text = c.cast("string")
        parts.append(F.coalesce(text, F.lit("null")))
    return F.concat_ws("|", *parts)


GRAINS = {
    "fct_station_daily": ["station_id", "date_day"],
    "rpt_trips_hourly": ["date_day", "hour_of_day", "rider_type", "rideable_type"],
    "rpt_station_daily": ["station_id", "date_day"],
    "dim_stations_history": ["station_id", "valid_from"],
}


def check_unique_grain(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated grain combinations of the given published tables, printed as text."""
    parts = []
    for name in [n for n in GRAINS if n in tables]:
        cols = GRAINS[name]
        dup = check_unique_combination(tables[name], cols)
        parts.append(dup.select(F.lit(name).alias("table_name"), _grain_text(dup, cols).alias("grain_value"), "n_rows"))
    return _union_all(parts)


def check_freshness(
    spark: SparkSession, sources: dict[str, DataFrame], now: dt.datetime, limits: dict | None = None
) -> DataFrame:
    """Pass, warn or error per source from the age of its newest ``_loaded_at``.

    ``now`` is a timezone-aware instant; an empty source has no load time and errors.
    """
    limits = limits or FRESHNESS_LIMITS
    now_s = now.timestamp()
    parts = []
    for name, df in sources.items():
        warn, error = limits[name]
        newest = df.agg(F.max("_loaded_at").alias("max_loaded_at"))
        age = (F.lit(now_s) - F.unix_micros("max_loaded_at") / F.lit(1_000_000.0)) / F.lit(3600.0)
        status = (
            F.when(F.col("max_loaded_at").isNull(), "error")
            .when(F.col("age_hours") > error.total_seconds() / 3600.0, "error")
            .when(F.col("age_hours") > warn.total_seconds() / 3600.0, "warn")
            .otherwise("pass")
        )
        parts.append(
            newest.select(F.lit(name).alias("source"), "max_loaded_at", age.alias("age_hours")).withColumn("status", status)
        )
    return _union_all(parts)

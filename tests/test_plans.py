"""Physical plans: pruning reaches the Parquet scan and shared work is reused."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.rows import trip, trips_df
from tripmart import queries
from tripmart.plans.warehouse import read_stored, watermark, write_table
from tripmart.schemas import RAW_TRIPS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_watermark_filter_prunes_stored_partitions(spark, scratch):
    rows = [trip(f"r{m}", f"2025-{m:02d}-10 10:00", f"2025-{m:02d}-10 10:20", batch=f"2025-{m:02d}-01") for m in (9, 10, 11)]
    path = os.path.join(scratch, "raw_trips")
    write_table(trips_df(spark, rows), path, "_batch_month")
    stored = read_stored(spark, path, RAW_TRIPS)
    assert stored.columns == RAW_TRIPS.fieldNames()
    w = watermark(stored)
    assert w == dt.date(2025, 11, 1)
    recent = stored.where(F.col("_batch_month") >= F.lit(w))
    text = recent._jdf.queryExecution().sparkPlan().toString()
    assert "PartitionFilters: [isnotnull(_batch_month" in text and "2025-11-01" in text
    assert [r["ride_id"] for r in recent.collect()] == ["r11"]


def test_known_id_branch_reads_only_the_two_id_columns(spark, sf0001):
    df = queries.fct_station_daily(spark, sf0001)
    df.collect()
    schemas = [
        line[line.index("ReadSchema: ") + len("ReadSchema: "):].strip()
        for line in _plan(df).splitlines()
        if "trip_rows.parquet" in line and "ReadSchema" in line
    ]
    assert "struct<start_station_id:string,end_station_id:string>" in schemas


def test_latest_snapshot_prunes_by_the_broadcast_max(spark, sf0001):
    df = queries.stations_current(spark, sf0001)
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_shared_deduplication_is_computed_once_per_query(spark, sf0001):
    df = queries.trips_with_station_version(spark, sf0001)
    df.collect()
    assert "Reused" in _plan(df)

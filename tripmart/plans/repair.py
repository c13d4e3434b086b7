"""Repair of the stored trip tables after rides or station ids were delivered late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import dedup, quality
from tripmart.plans import runs
from tripmart.plans.warehouse import RefreshResult, assert_same_schema, empty_partitions, read_partitions, replace_partitions, stored_aside, stored_schema
from tripmart.schemas import FCT_TRIPS, RAW_TRIPS, STG_TRIPS, struct
from tripmart.session import configure

REPORT = struct("_batch_month date, rows_before bigint, removed_cnt bigint, changed_cnt bigint, is_rewritten boolean")


def _judged(trips: DataFrame, repeated: DataFrame, known: DataFrame) -> DataFrame:
    """``trips`` with repaired station ids, ``is_superseded`` (a later batch holds the ride) and ``is_changed``."""
    ids = ("start_station_id", "end_station_id")
    fixed = dedup.repair_station_ids(trips.withColumns({f"stored_{c}": F.col(c) for c in ids}), known)
    same = [F.col(c).eqNullSafe(F.col(f"stored_{c}")) for c in ids]
    newest = repeated.withColumnRenamed("ride_id", "repeated_id")
    judged = fixed.join(newest, F.col("ride_id").eqNullSafe(F.col("repeated_id")), "left")
    superseded = F.coalesce(F.col("_batch_month") < F.col("newest_batch"), F.lit(False))
    return judged.select(*trips.columns, superseded.alias("is_superseded"), (~(same[0] & same[1])).alias("is_changed"))


def _repeated_rides(trips: DataFrame) -> DataFrame:
    """Rides stored in more than one batch, with the newest of these batches; only two columns are read and moved."""
    rides = trips.groupBy("ride_id").agg(F.max("_batch_month").alias("newest_batch"), F.count(F.lit(1)).alias("copies"))
    repeated = rides.where("copies > 1").select("ride_id", "newest_batch").checkpoint()
    return F.broadcast(repeated) if repeated.count() <= runs.BROADCAST_RIDES else repeated


def _batch_report(judged: DataFrame) -> list:
    """Rows, superseded rows and changed rows of each stored batch."""
    removed, changed = F.col("is_superseded"), ~F.col("is_superseded") & F.col("is_changed")
    counts = judged.groupBy("_batch_month").agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(removed).alias("removed_cnt"), F.count_if(changed).alias("changed_cnt"))
    return counts.withColumn("is_rewritten", F.col("removed_cnt") + F.col("changed_cnt") > 0).orderBy("_batch_month").collect()


def repair_stored_batches(spark: SparkSession, wh: runs.Warehouse) -> DataFrame:
    """Bring the stored deduplicated trips and the trip fact to what a full rebuild would store.

    Incremental refreshes leave older batches as they are. These may so hold
    rides that a later batch delivered again, and shortened station ids whose
    longer form came later. Both are found from a few columns of the stored
    tables, and only the batches that hold some are read whole and rewritten.
    Each table is judged by its own rows, so a repair that was cut short is
    completed by the next one. One row per batch of the fact says what was done.

    Months whose raw rows were replaced after later months had been taken in
    need a full refresh instead.
    """
    configure(spark)
    known = dedup.known_station_ids(wh.read(spark, "raw_trips", RAW_TRIPS)).checkpoint()

    def judge(name, schema):
        assert_same_schema(schema, stored_schema(spark, wh.path(name)), name)
        stored = wh.read(spark, name, schema)
        repeated = _repeated_rides(stored)
        report = _batch_report(_judged(stored.select("ride_id", "start_station_id", "end_station_id", "_batch_month"), repeated, known))
        return repeated, report, [r._batch_month for r in report if r.is_rewritten]

    def replace(name, rows, batches, schema, cluster_by):
        # The rows were read from whole batches, so they lie together already.
        written, filled = replace_partitions(rows, wh.path(name), "_batch_month", cluster_by, rebalance=False)
        emptied = [b for b in batches if b not in filled]
        empty_partitions(spark, wh.path(name), "_batch_month", emptied, schema)
        return RefreshResult(name, False, None, written, filled, emptied)

    repeated, _, batches = judge("trips_deduplicated", STG_TRIPS)
    if batches:
        rows = read_partitions(spark, wh.path("trips_deduplicated"), "_batch_month", batches, STG_TRIPS)
        kept = stored_aside(_judged(rows, repeated, known).where("NOT is_superseded").select(*STG_TRIPS.fieldNames()))
        runs.store_known_ids(spark, wh, replace("trips_deduplicated", kept, batches, STG_TRIPS, ["start_station_id"]))

    _, report, batches = judge("fct_trips", FCT_TRIPS)
    if batches:
        rows = read_partitions(spark, wh.path("trips_deduplicated"), "_batch_month", batches, STG_TRIPS)
        with quality.contract_errors():
            replace("fct_trips", runs.fact_from(rows), batches, FCT_TRIPS, ["started_date_local", "start_station_id"])
    return spark.createDataFrame(report, REPORT)

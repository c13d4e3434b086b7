"""Maintenance of the stored trip fact: files that hold separate ranges of date and station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.plans.runs import Warehouse
from tripmart.schemas import FCT_TRIPS

CLUSTER_BY = ["started_date_local", "start_station_id"]


def file_ranges(fct: DataFrame, rows_per_file: int) -> DataFrame:
    """The file of every (batch, date, station): ``_file`` numbers all files from 0.

    Each batch is cut where its running row count passes the next share, at
    least in two. Cuts lie between stations, so ranges never overlap. The
    windows see one row per station and day, not the trips.
    """
    groups = fct.groupBy("_batch_month", *CLUSTER_BY).agg(F.count(F.lit(1)).alias("_n"))
    batch = Window.partitionBy("_batch_month")
    total = F.sum("_n").over(batch)
    middle = F.sum("_n").over(batch.orderBy(*CLUSTER_BY)) - F.col("_n") / 2
    files = F.greatest(F.lit(2), F.ceil(total / rows_per_file))
    placed = groups.select("_batch_month", *CLUSTER_BY, F.floor(middle * files / total).alias("_part"))
    numbers = placed.select("_batch_month", "_part").distinct()
    numbered = numbers.withColumn("_file", (F.row_number().over(Window.orderBy("_batch_month", "_part")) - 1).cast("int"))
    return placed.join(numbered, ["_batch_month", "_part"]).drop("_part")


def file_bounds(fct: DataFrame, rows_per_file: int) -> DataFrame:
    """The first and last (date, station) of every file, as ``_first`` and ``_last``, with its batch."""
    key = F.struct(*CLUSTER_BY)
    return file_ranges(fct, rows_per_file).groupBy("_batch_month", "_file").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))


def with_files(fct: DataFrame, files: DataFrame) -> DataFrame:
    """Trips with the ``_file`` whose bounds they lie in. Files are few, so they go to the trips, which are not shuffled."""
    inside = F.col("_batch_month").eqNullSafe(F.col("_batch")) & F.struct(*CLUSTER_BY).between(F.col("_first"), F.col("_last"))
    return fct.join(F.broadcast(files.withColumnRenamed("_batch_month", "_batch")), inside).select(*fct.columns, "_file")


def _fingerprint(df: DataFrame) -> tuple:
    """Row count and an order-free sum of row hashes."""
    row = F.xxhash64(*[F.col(c) for c in FCT_TRIPS.fieldNames()]).cast("decimal(38,0)")
    nulls = F.xxhash64(*[F.col(c).isNull() for c in FCT_TRIPS.fieldNames()]).cast("decimal(38,0)")
    return tuple(df.agg(F.count(F.lit(1)), F.sum(row), F.sum(nulls)).first())


def recluster_fct_trips(spark: SparkSession, wh: Warehouse, rows_per_file: int = 5_000_000) -> None:
    """Rewrite the stored trip fact so that date and station filters can skip files.

    The new order is written to the checkpoint folder first and compared with
    the stored rows; the old files are replaced only when no row was lost or
    changed.
    """
    stored = wh.read(spark, "fct_trips", FCT_TRIPS)
    files = file_bounds(stored, rows_per_file).checkpoint(eager=True)
    count = files.agg(F.max("_file")).first()[0]
    if count is None:
        return
    rows = with_files(stored, files).repartitionById(count + 1, F.col("_file")).drop("_file").checkpoint(eager=True)
    if _fingerprint(rows) != _fingerprint(stored):
        raise RuntimeError("the reordered trip fact differs from the stored one; the stored files were kept")
    ordered = rows.sortWithinPartitions("_batch_month", *CLUSTER_BY)
    ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_batch_month").parquet(wh.path("fct_trips"))


def file_overlaps(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Per batch of the stored fact: trips, date span, files, and pairs of files whose ranges overlap.

    Two files overlap when they share more than a boundary value. The pairs are
    formed over files, of which a batch has few.
    """
    fct = wh.read(spark, "fct_trips", FCT_TRIPS)
    key = F.struct(*CLUSTER_BY)
    files = fct.groupBy("_batch_month", F.col("_metadata.file_path").alias("path")).agg(
        F.count(F.lit(1)).alias("n"), F.min(key).alias("lo"), F.max(key).alias("hi")
    )
    a, b = files.alias("a"), files.alias("b")
    crossing = (F.col("a.path") < F.col("b.path")) & (F.col("a.lo") < F.col("b.hi")) & (F.col("b.lo") < F.col("a.hi"))
    pairs = a.join(b, (F.col("a._batch_month") == F.col("b._batch_month")) & crossing)
    overlaps = pairs.groupBy(F.col("a._batch_month").alias("_batch_month")).agg(F.count(F.lit(1)).alias("overlaps_cnt"))
    batches = files.groupBy("_batch_month").agg(
        F.sum("n").alias("trips_cnt"),
        F.min("lo.started_date_local").alias("first_date"),
        F.max("hi.started_date_local").alias("last_date"),
        F.count(F.lit(1)).alias("files_cnt"),
    )
    return batches.join(overlaps, "_batch_month", "left").fillna(0, ["overlaps_cnt"])

"""Stored tables: partitioned Parquet writes, partition replacement and incremental refresh.

Tables are folders of Parquet files partitioned by their batch column
(``_batch_month`` for trips, ``_snapshot_date`` for stations). A load or an
incremental refresh replaces only the partitions it recomputes (dynamic
partition overwrite), so reruns are idempotent and older partitions are never
rewritten. One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from tripmart.operators.quality import schema_differences


# Conditions of a read that mean that nothing was written yet.
MISSING_TABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class SchemaChangedError(ValueError):
    """New rows do not have the stored table's columns; the incremental write is refused."""


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    cluster_by: list[str] | None = None,
    mode: str = "overwrite",
    rebalance: bool = True,
    **options: str,
) -> None:
    """Write ``df`` as Parquet, partitioned and clustered.

    Rows are rebalanced on the partition column (adaptive execution splits a
    partition that is too large and merges small ones, so a hot batch does
    not become one huge task or many tiny files), then sorted within each
    task by the partition and clustering columns, which gives tight min/max
    statistics for skipping. Without ``rebalance`` the rows are written where they
    are, for rows that come in the order of the partition column already. Files are
    compressed with Zstandard, since a refresh rewrites whole batches.
    """
    writer_df = df
    sort_cols = ([partition_by] if partition_by else []) + list(cluster_by or [])
    if partition_by and rebalance:
        writer_df = writer_df.hint("rebalance", partition_by)
    if sort_cols:
        writer_df = writer_df.sortWithinPartitions(*sort_cols)
    writer = writer_df.write.mode(mode).options(compression="zstd", **options)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def stored_aside(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint folder; whole trips take far less room there than in a checkpoint."""
    path = f"{df.sparkSession.sparkContext.getCheckpointDir()}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(
    df: DataFrame, path: str, partition_by: str, cluster_by: list[str] | None = None, rebalance: bool = True
) -> tuple[int, list]:
    """Replace exactly the partitions present in ``df``; all others stay untouched.

    Returns the number of rows and the dates of the partitions written, which the writing job
    itself gathers. If that job fails, the stored table stays as it was.
    """
    written = Observation()
    df = df.observe(written, F.count(F.lit(1)).alias("rows"), F.collect_set(F.col(partition_by).cast("string")).alias("dates"))
    write_table(df, path, partition_by, cluster_by, rebalance=rebalance, partitionOverwriteMode="dynamic")
    try:
        found = written.get
    except Py4JJavaError:
        # Spark gathers nothing if it learns while planning that there are no rows.
        return 0, []
    return found["rows"], sorted(map(dt.date.fromisoformat, found["dates"]))


def empty_partitions(spark: SparkSession, path: str, partition_by: str, values: list, schema: T.StructType) -> None:
    """Replace stored partitions by empty ones, for batches that no longer have any row."""
    columns = T.StructType([f for f in schema.fields if f.name != partition_by])
    for value in values:
        spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_by}={value}")


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """A stored table, or ``None`` when nothing was written there yet."""
    try:
        if schema is None:
            return spark.read.parquet(path)
        # The partition column is read last; restore the declared order.
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as err:
        if err.getCondition() in MISSING_TABLE:
            return None
        raise


def read_partitions(
    spark: SparkSession, path: str, column: str, values: list, schema: T.StructType
) -> DataFrame:
    """Only the named partitions of a stored table, without listing the others.

    ``basePath`` keeps the partition column in the rows. Useful for jobs that
    know their partition (a day's step), where opening the table root would
    list every partition folder.
    """
    folders = [f"{path.rstrip('/')}/{column}={v}" for v in values]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.fieldNames())


def stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The schema the stored files actually have (partition column included)."""
    df = read_stored(spark, path)
    return None if df is None else df.schema


def assert_same_schema(new: T.StructType, stored: T.StructType | None, table: str = "table") -> None:
    """Refuse an incremental write when column names or types differ from the stored table."""
    if stored is None:
        return
    diffs = schema_differences(stored, new)
    if diffs:
        text = ", ".join(f"{c} (stored {s}, new {n})" for c, s, n in diffs)
        raise SchemaChangedError(f"{table}: columns changed: {text}")


def watermark(stored: DataFrame | None, column: str = "_batch_month") -> dt.date | None:
    """Greatest stored batch (inclusive watermark); ``None`` for a missing or empty table.

    One value crosses to the driver so that the filter becomes a literal,
    which prunes partitions of the source.
    """
    if stored is None:
        return None
    return stored.agg(F.max(column)).first()[0]


@dataclass
class RefreshResult:
    """What an incremental refresh did."""

    table: str
    full_refresh: bool
    watermark: dt.date | None
    rows_written: int
    partitions_written: list = field(default_factory=list)
    emptied_partitions: list = field(default_factory=list)


def partitions_of(df: DataFrame, column: str) -> list:
    """Distinct values of the partition column (a short list: one per batch)."""
    return sorted(r[0] for r in df.select(column).distinct().collect())


def refresh_incremental(
    spark: SparkSession,
    name: str,
    path: str,
    build_full,
    build_since,
    schema: T.StructType,
    partition_by: str = "_batch_month",
    cluster_by: list[str] | None = None,
    full_refresh: bool = False,
    reads_itself: bool = False,
    rebalance: bool = True,
) -> RefreshResult:
    """Full build on first run or on request; otherwise recompute from the watermark on.

    ``build_full()`` returns the whole table; ``build_since(w, stored)``
    returns the rows of batches ``>= w``. With ``reads_itself``, these rows are
    derived from the very table they replace and so are checkpointed first.
    Stored partitions at or after the watermark that receive no new rows are
    emptied: all their rows have moved to another batch or are gone.
    """
    stored = read_stored(spark, path, schema)
    w = None if full_refresh else watermark(stored, partition_by)
    if w is None:
        new = build_full().select(*schema.fieldNames())
    else:
        assert_same_schema(schema, stored_schema(spark, path), name)
        new = build_since(w, stored).select(*schema.fieldNames())
        assert_same_schema(new.schema, stored_schema(spark, path), name)
        new = new.checkpoint(eager=True) if reads_itself else new
    old_parts = [] if stored is None else [p for p in partitions_of(stored, partition_by) if w is None or p >= w]
    rows, new_parts = replace_partitions(new, path, partition_by, cluster_by, rebalance)
    emptied = [p for p in old_parts if p not in new_parts]
    empty_partitions(spark, path, partition_by, emptied, schema)
    return RefreshResult(name, w is None, w, rows, new_parts, emptied)

"""The stored summaries of trip durations, one partition for each month of starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import durations
from tripmart.plans.warehouse import replace_partitions


def store_duration_summaries(trips: DataFrame, path: str) -> None:
    """Summarize all trips of one or more months of starts and replace these months in the stored table."""
    rows = durations.duration_summaries(trips).withColumn("month", F.trunc("date_day", "month"))
    replace_partitions(rows, path, "month")


def stored_duration_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Duration quantiles of every profile, from the stored summaries alone."""
    return durations.trip_duration_quantiles(spark.read.parquet(path))

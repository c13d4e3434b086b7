"""Reading the stored raw tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.schemas import RAW_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of a stored table inside a folder of tables (``<folder>/<name>.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw table read with its declared schema, never an inferred one.

    Column selection and filters applied later are pushed into the Parquet
    scan by Catalyst, so callers read only what they use.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(folder, name))


def read_trip_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trip_rows")


def read_trip_text_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trip_text_rows")


def read_station_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "station_rows")


def read_station_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "station_feed")

"""Months of trips that arrive as unpacked CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.schemas import TRIP_TEXT_COLUMNS, TRIP_TEXT_ROWS


def read_trip_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Text rows of every CSV file at any depth under ``folder``, in the layout of parsed archives.

    Each file starts with a header that names the 13 trip columns in order.
    Empty fields are null and all other text stays as it is, line breaks
    inside quotes included. ``line_no`` is null: files are read without
    counting lines. Files under ``__MACOSX`` are left to the load, which
    skips them.
    """
    text = T.StructType([T.StructField(c, T.StringType()) for c in TRIP_TEXT_COLUMNS])
    rows = (
        spark.read.schema(text)
        .options(header=True, multiLine=True, lineSep="\n", quote='"', escape='"', mode="PERMISSIVE")
        .options(nullValue="", emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .options(recursiveFileLookup=True, pathGlobFilter="*.csv")
        .csv(folder)
    )
    # With a fixed line end, breaks inside quotes stay as they are; the \r of a \r\n line end
    # is then left on the last column. A blank line is no row.
    last = TRIP_TEXT_COLUMNS[-1]
    rows = rows.withColumn(last, F.regexp_replace(last, r"\r\z", ""))
    rows = rows.where((F.col(TRIP_TEXT_COLUMNS[0]) != "\r") | F.col(TRIP_TEXT_COLUMNS[0]).isNull())
    # File paths are given percent-encoded, with a plus sign left as it is.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    origin = {
        "member_path": path,
        "archive_name": F.lit(folder.rstrip("/").rsplit("/", 1)[-1]),
        "line_no": F.lit(None),
    }
    fields = {c: F.when(F.col(c) != "", F.col(c)) for c in TRIP_TEXT_COLUMNS} | origin
    return rows.select(*[fields[f.name].cast(f.dataType).alias(f.name) for f in TRIP_TEXT_ROWS.fields])

"""A full build that checks every dataset and holds back what rests on a faulty one."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans import runs
from tripmart.plans.checks import count_violations
from tripmart.plans.runs import Warehouse
from tripmart.plans.warehouse import write_table

# Every dataset with those it is built from, in an order in which each dataset and
# the tables that its checks look up come after what they need.
BUILT_FROM = {
    "trips_staged": [],
    "stations_staged": [],
    "dim_date": [],
    "trips_deduplicated": ["trips_staged"],
    "stations_from_trips": ["trips_deduplicated"],
    "stations_current": ["stations_staged"],
    "station_versions": ["stations_staged"],
    "dim_stations": ["stations_current", "stations_from_trips"],
    "dim_stations_history": ["station_versions", "stations_from_trips"],
    "trips_enriched": ["trips_deduplicated"],
    "fct_trips": ["trips_enriched"],
    "fct_station_daily": ["fct_trips"],
    "rpt_trips_hourly": ["fct_trips", "dim_date"],
    "rpt_station_daily": ["fct_station_daily", "dim_stations", "dim_date"],
}


def _store(spark: SparkSession, wh: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Store a dataset in its own table, by the job that keeps it where it has one."""
    if name == "trips_deduplicated":
        runs.refresh_trips_deduplicated(spark, wh, full_refresh=True)
    elif name == "fct_trips":
        runs.refresh_fct_trips(spark, wh, full_refresh=True)
    elif name == "station_versions":
        return runs.backfill_station_history(spark, wh)
    else:
        write_table(df, wh.path(name))
    return wh.read(spark, name, df.schema)


def tested_build(spark: SparkSession, wh: Warehouse, today: dt.date | None = None) -> DataFrame:
    """Build every dataset from the raw tables and run its checks right after it.

    A dataset is held back when one that it is built from, directly or through
    others, has a violation. Its stored table then stays as it was; the new rows
    go to a folder of their own under ``held_back/``, where they are checked all
    the same. Returns ``(dataset, check_name, violations_cnt, is_held_back)``,
    passed checks included.
    """
    datasets = runs.datasets_of(spark, wh, today)
    aside = f"{wh.path('held_back')}/{uuid.uuid4().hex}"
    tainted: set[str] = set()
    rows = []
    for name, parents in BUILT_FROM.items():
        held_back = not tainted.isdisjoint(parents)
        if held_back and name == "trips_deduplicated":
            # As the job that stores them does: only repeated rides are shuffled.
            datasets.trips_deduplicated = runs.deduplicated(datasets.raw_trips)
        built = getattr(datasets, name)
        if held_back:
            write_table(built, f"{aside}/{name}")
            stored = spark.read.schema(built.schema).parquet(f"{aside}/{name}")
        else:
            stored = _store(spark, wh, name, built)
        # Later datasets and checks read the stored rows instead of computing them again.
        setattr(datasets, name, stored)
        counts = count_violations(datasets, name)
        if held_back or any(counts.values()):
            tainted.add(name)
        rows += [(name, check, n, held_back) for check, n in counts.items()]
    return spark.createDataFrame(rows, "dataset string, check_name string, violations_cnt bigint, is_held_back boolean")

"""Repair of stored batches, compared with a full rebuild. All trips are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.rows import trip, trips_df
from tripmart.plans import repair, runs
from tripmart.plans.warehouse import SchemaChangedError, write_table


def _tables(spark, wh):
    return {name: sorted(map(str, wh.read(spark, name).select(*sorted(wh.read(spark, name).columns)).collect())) for name in ("trips_deduplicated", "fct_trips", "trips_deduplicated_ids")}


def _files(wh, name, batch):
    return sorted(os.listdir(f"{wh.path(name)}/_batch_month={batch}"))


def _take_in(spark, wh, rows):
    write_table(trips_df(spark, rows), wh.path("raw_trips"), "_batch_month")
    runs.refresh_trips_deduplicated(spark, wh)
    runs.refresh_fct_trips(spark, wh)


@pytest.fixture()
def late(spark, scratch):
    """Four months taken in one by one: December repeats a September ride and all of October, and shows a longer id."""
    wh = runs.Warehouse(scratch)
    day = {"09": "2025-09-10", "10": "2025-10-10", "11": "2025-11-10", "12": "2025-12-10"}

    def ride(ride_id, month, batch=None, **fields):
        return trip(ride_id, f"{day[month]} 08:00", f"{day[month]} 08:30", batch=f"2025-{batch or month}-01", **fields)

    rows = []
    for new in (
        [ride("a", "09"), ride("b", "09", start_id="7.1"), ride("c", "09")],
        [ride("d", "10")],
        [ride("e", "11"), ride("f", "11")],
        [ride("a", "09", "12"), ride("d", "10", "12"), ride("g", "12", end_id="7.10")],
    ):
        rows += new
        _take_in(spark, wh, rows)
    return wh


def test_repair_equals_full_rebuild_and_leaves_other_batches_alone(spark, late):
    before = [_files(late, name, "2025-11-01") for name in ("trips_deduplicated", "fct_trips")]
    report = [tuple(r) for r in repair.repair_stored_batches(spark, late).collect()]
    assert report == [
        (dt.date(2025, 9, 1), 3, 1, 1, True),
        (dt.date(2025, 10, 1), 1, 1, 0, True),
        (dt.date(2025, 11, 1), 2, 0, 0, False),
        (dt.date(2025, 12, 1), 3, 0, 0, False),
    ]
    assert [_files(late, name, "2025-11-01") for name in ("trips_deduplicated", "fct_trips")] == before
    repaired = _tables(spark, late)
    again = repair.repair_stored_batches(spark, late).collect()
    assert [r.rows_before for r in again] == [2, 2, 3] and not any(r.is_rewritten for r in again)
    runs.refresh_trips_deduplicated(spark, late, full_refresh=True)
    runs.refresh_fct_trips(spark, late, full_refresh=True)
    assert repaired == _tables(spark, late)


def test_repair_cut_short_between_the_tables_is_completed(spark, late):
    runs.refresh_trips_deduplicated(spark, late, full_refresh=True)
    assert [r.is_rewritten for r in repair.repair_stored_batches(spark, late).collect()] == [True, True, False, False]
    repaired = _tables(spark, late)
    runs.refresh_fct_trips(spark, late, full_refresh=True)
    assert repaired == _tables(spark, late)


def test_repair_refuses_other_stored_columns(spark, late, scratch):
    other = runs.Warehouse(f"{scratch}/other")
    for name in ("raw_trips", "trips_deduplicated"):
        write_table(late.read(spark, name).withColumn("extra", F.lit(1)), other.path(name), "_batch_month")
    with pytest.raises(SchemaChangedError, match="extra"):
        repair.repair_stored_batches(spark, other)

"""Audit reports over the raw and derived tables: how the data arrived and what was repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.text import ONE_DECIMAL_ID
from tripmart.functions.time import local_to_utc
from tripmart.operators.dedup import LATEST_FIRST, id_repairs, keep_latest
from tripmart.operators.history import TRACKED


def dst_adjusted_trips(staged: DataFrame) -> DataFrame:
    """Every delivered trip whose end was shifted by the daylight-saving repair."""
    return staged.where(F.col("is_dst_adjusted")).select(
        "ride_id",
        "_source_file",
        "started_at_local",
        "ended_at_local",
        "started_at",
        local_to_utc(F.col("ended_at_local")).alias("raw_ended_at"),
        "ended_at",
    )


def duration_outliers(enriched: DataFrame) -> DataFrame:
    """Trips with a negative duration or one over 24 hours (kept in the facts, listed here)."""
    kind = F.when(F.col("duration_minutes") < 0, "negative").when(F.col("is_over_24h"), "over_24h")
    return enriched.select(
        "ride_id",
        kind.alias("kind"),
        "duration_minutes",
        "started_at_local",
        "ended_at_local",
        "start_station_id",
        "end_station_id",
    ).where(F.col("kind").isNotNull())


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Every copy of every ride delivered more than once, and which copy deduplication keeps.

    Rides with one row are set aside first. Identical rows are then collapsed
    with their multiplicity, and the per-ride figures (copy count, kept copy,
    agreement) are partial-then-final aggregates, so a ride repeated very many
    times is reduced map-side rather than held in one window partition.
    Copies are expanded back at the end, exactly one of them marked kept.
    """
    cols = raw.columns
    rest = [c for c in cols if c not in LATEST_FIRST]
    # Repeated rides are a small share: find them with a narrow count per ride
    # (partial aggregate on one column), then shuffle only their rows. The
    # repeated-ride set is joined without a hint, so adaptive execution
    # broadcasts it only when its measured size allows.
    repeated = raw.groupBy("ride_id").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1).select("ride_id")
    copies_only = raw.join(repeated, "ride_id", "left_semi")
    distinct_rows = copies_only.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    trip = F.struct("started_at", "ended_at", "start_station_id", "end_station_id")
    per_ride = distinct_rows.groupBy(F.col("ride_id").alias("_ride")).agg(
        F.sum("_n").alias("copies"),
        F.max(F.struct(*[F.col(c) for c in LATEST_FIRST + rest])).alias("_kept"),
        F.min(trip).eqNullSafe(F.max(trip)).alias("same_trip"),
    ).where(F.col("copies") > 1)
    joined = distinct_rows.join(per_ride, F.col("ride_id").eqNullSafe(F.col("_ride")))
    this_row = F.struct(*[F.col(c) for c in LATEST_FIRST + rest])
    expanded = joined.select(
        "ride_id",
        "_batch_month",
        "_source_file",
        "copies",
        "same_trip",
        this_row.eqNullSafe(F.col("_kept")).alias("_is_kept_row"),
        F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_copy"),
    )
    return expanded.select(
        "ride_id",
        "_batch_month",
        "_source_file",
        "copies",
        (F.col("_is_kept_row") & (F.col("_copy") == 1)).alias("is_kept"),
        "same_trip",
    )


def _month_number(day) -> F.Column:
    return F.year(day) * F.lit(12) + F.month(day)


def late_delivered_rows(raw: DataFrame) -> DataFrame:
    """Rows per batch that arrived one or more months after their trip ended."""
    late = (_month_number(F.col("_batch_month")) - _month_number(F.to_date("ended_at"))).cast("long")
    return (
        raw.select("_batch_month", late.alias("months_late"))
        .where(F.col("months_late") >= 1)
        .groupBy("_batch_month", "months_late")
        .agg(F.count(F.lit(1)).alias("rows_cnt"))
    )


def batch_profile(raw: DataFrame) -> DataFrame:
    """Load profile of each delivered month: rows, rides, files, nulls and short ids."""
    def short(c: str) -> F.Column:
        return F.col(c).rlike(ONE_DECIMAL_ID)

    return raw.groupBy("_batch_month").agg(
        F.count(F.lit(1)).alias("rows_cnt"),
        F.countDistinct("ride_id").alias("distinct_rides"),
        F.countDistinct("_source_file").alias("files_cnt"),
        F.count_if(F.col("start_station_id").isNull()).alias("null_start_cnt"),
        F.count_if(F.col("end_station_id").isNull()).alias("null_end_cnt"),
        (F.count_if(short("start_station_id")) + F.count_if(short("end_station_id"))).alias("short_id_cnt"),
        F.min("started_at").alias("min_started_at"),
        F.max("ended_at").alias("max_ended_at"),
    )


def daily_series(counts: DataFrame, day_col: str, value_col: str) -> DataFrame:
    """Counts on every day from the least to the greatest day, missing days as 0."""
    span = counts.agg(F.min(day_col).alias("_lo"), F.max(day_col).alias("_hi"))
    days = span.select(F.explode(F.sequence("_lo", "_hi")).alias(day_col))
    return days.join(counts, day_col, "left").select(
        day_col, F.coalesce(F.col(value_col), F.lit(0)).cast("long").alias(value_col)
    )


def trip_volume_gaps(fct: DataFrame, window_days: int = 7, ratio: float = 0.5) -> DataFrame:
    """Days whose trip count is below ``ratio`` times the median of the surrounding days.

    The baseline is the median of the ``window_days`` days before and after
    (those inside the range). The series has one row per calendar day, so the
    ordered window over it is bounded by the calendar, not by the trips.
    """
    counts = fct.groupBy(F.col("started_date_local").alias("date_day")).agg(F.count(F.lit(1)).alias("trips_cnt"))
    series = daily_series(counts, "date_day", "trips_cnt")
    w = Window.orderBy("date_day")
    before = F.collect_list("trips_cnt").over(w.rowsBetween(-window_days, -1))
    after = F.collect_list("trips_cnt").over(w.rowsBetween(1, window_days))
    vals = F.array_sort(F.concat(before, after))
    n = F.size(vals)
    mid = F.element_at(vals, (n / 2 + 1).cast("int"))
    low_mid = F.element_at(vals, (n / 2).cast("int"))
    median = F.when(n == 0, F.lit(None)).when(n % 2 == 1, mid.cast("double")).otherwise(
        (low_mid + mid).cast("double") / F.lit(2.0)
    )
    with_base = series.withColumn("baseline", median)
    return with_base.where(F.col("trips_cnt") < F.lit(ratio) * F.col("baseline")).select(
        "date_day", "trips_cnt", "baseline"
    )


def station_attribute_changes(versions: DataFrame) -> DataFrame:
    """For each non-first version: the tracked columns that changed and whether a gap preceded it."""
    w = Window.partitionBy("station_id").orderBy("valid_from")
    prev = versions.select(
        "*",
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in TRACKED],
        F.lag("valid_to").over(w).alias("_prev_to"),
        F.lag("valid_from").over(w).alias("_prev_from"),
    ).where(F.col("_prev_from").isNotNull())
    names = [F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")), F.lit(c)) for c in TRACKED]
    return prev.select(
        "station_id",
        "valid_from",
        F.concat_ws(",", *names).alias("changed"),
        (F.col("_prev_to") < F.col("valid_from")).alias("had_gap"),
    )


def zero_capacity_stations(staged_stations: DataFrame, current: DataFrame, from_trips: DataFrame) -> DataFrame:
    """Current stations with zero docks, since when every snapshot says zero, and their last trip."""
    is_zero = F.coalesce(F.col("capacity") == 0, F.lit(False))
    last_nonzero = staged_stations.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(
        F.max(F.when(~is_zero, F.col("_snapshot_date"))).alias("_last_nonzero")
    )
    zero_rows = staged_stations.where(is_zero & F.col("station_id").isNotNull()).select("station_id", "_snapshot_date")
    since = (
        zero_rows.join(last_nonzero, "station_id")
        .where(F.col("_last_nonzero").isNull() | (F.col("_snapshot_date") > F.col("_last_nonzero")))
        .groupBy("station_id")
        .agg(F.min("_snapshot_date").alias("zero_since"))
    )
    zero_now = current.where(F.col("capacity") == 0).select("station_id", "station_name")
    trips = from_trips.select("station_id", "last_trip_at")
    return zero_now.join(since, "station_id", "left").join(trips, "station_id", "left").select(
        "station_id", "station_name", "zero_since", "last_trip_at"
    )


def snapshot_gaps(staged_stations: DataFrame) -> DataFrame:
    """Dates between the first and last stored snapshot with no rows, and days since the previous one."""
    stored = staged_stations.select("_snapshot_date").distinct()
    span = stored.agg(F.min("_snapshot_date").alias("_lo"), F.max("_snapshot_date").alias("_hi"))
    days = span.select(F.explode(F.sequence("_lo", "_hi")).alias("missing_date"))
    flagged = days.join(
        stored.select(F.col("_snapshot_date").alias("missing_date"), F.lit(True).alias("_stored")),
        "missing_date",
        "left",
    )
    w = Window.orderBy("missing_date").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.max(F.when(F.col("_stored"), F.col("missing_date"))).over(w)
    return (
        flagged.withColumn("_prev", prev)
        .where(F.col("_stored").isNull())
        .select("missing_date", F.datediff("missing_date", "_prev").cast("long").alias("days_since_previous"))
    )


def station_coverage(spark: SparkSession, dim: DataFrame) -> DataFrame:
    """Station counts in each coverage category of the station dimension (0 when empty)."""
    category = (
        F.when(F.col("is_in_gbfs") & F.col("first_trip_at").isNotNull(), "feed_and_trips")
        .when(F.col("is_in_gbfs"), "feed_only")
        .otherwise("trips_only")
    )
    counts = dim.groupBy(category.alias("category")).agg(F.count(F.lit(1)).alias("_n"))
    labels = spark.createDataFrame([("feed_and_trips",), ("feed_only",), ("trips_only",)], "category string")
    return labels.join(counts, "category", "left").select(
        "category", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("stations_cnt")
    )


def station_id_repairs(staged: DataFrame, known: DataFrame) -> DataFrame:
    """Each one-decimal id among the kept trips: its repair (or none) and use per side."""
    kept = keep_latest(staged)
    ids = kept.select(
        F.inline(
            F.array(
                F.struct(F.col("start_station_id").alias("raw_id"), F.lit(True).alias("_is_start")),
                F.struct(F.col("end_station_id").alias("raw_id"), F.lit(False).alias("_is_start")),
            )
        )
    ).where(F.col("raw_id").rlike(ONE_DECIMAL_ID))
    counts = ids.groupBy("raw_id").agg(
        F.count_if(F.col("_is_start")).alias("start_cnt"), F.count_if(~F.col("_is_start")).alias("end_cnt")
    )
    return counts.join(id_repairs(known), "raw_id", "left").select("raw_id", "repaired_id", "start_cnt", "end_cnt")


def fact_differences(incremental: DataFrame, full: DataFrame) -> DataFrame:
    """Rides whose rows in an incrementally kept trip fact are not exactly their one row in a full build.

    ``difference`` is ``missing``, ``repeated`` or ``changed``; all columns are
    compared, null equal to null. Each row travels as its ride id and one hash of
    all its columns, never whole.
    """
    # A hash passes over nulls, so it also takes in which columns are null.
    row = F.xxhash64(*[F.col(c) for c in full.columns], *[F.col(c).isNull() for c in full.columns])
    kept = incremental.select("ride_id", row.alias("kept"))
    built = full.select("ride_id", row.alias("built"), "_batch_month")
    rides = built.join(kept, "ride_id", "left").groupBy("ride_id").agg(
        F.count("kept").alias("incremental_cnt"),
        F.bool_and(F.col("kept").eqNullSafe(F.col("built"))).alias("same"),
        F.max("_batch_month").alias("full_batch_month"),
    )
    count = F.col("incremental_cnt")
    difference = F.when(count == 0, "missing").when(count > 1, "repeated").otherwise("changed")
    return rides.where((count != 1) | ~F.col("same")).select(
        "ride_id", difference.alias("difference"), "incremental_cnt", "full_batch_month"
    )

"""What departures and arrivals tell about the bikes that stand at a station.

A hub station can have a large share of all events, so no step here brings a
station's events together. They are followed within each UTC day first; then a
few rows for each station and day are put together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LONGEST_GAP_HOURS = 2
SHORTEST_OUTAGE_HOURS = 3


def station_stock_range(events: DataFrame) -> DataFrame:
    """How far each station's stock of bikes falls and rises from its start, if no truck moves any.

    Events at the same instant take effect together. The start counts as 0, and
    the instants of the lowest and highest stock are null where that is 0.
    """
    change = F.when(F.col("side") == "end", 1).otherwise(-1)
    instants = events.groupBy("station_id", "event_at").agg(F.sum(change).alias("change"))
    instants = instants.withColumn("day", F.to_date("event_at"))
    within_day = Window.partitionBy("station_id", "day").orderBy("event_at").rowsBetween(Window.unboundedPreceding, 0)
    days = instants.withColumn("stock", F.sum("change").over(within_day)).groupBy("station_id", "day").agg(
        F.sum("change").alias("change"),
        F.min(F.struct("stock", "event_at")).alias("low"),
        # The smallest negated stock is the highest one, with its earliest instant.
        F.min(F.struct((-F.col("stock")).alias("stock"), "event_at")).alias("high"),
    )
    earlier = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    stations = days.withColumn("before", before).groupBy("station_id").agg(
        F.min(F.struct((F.col("before") + F.col("low.stock")).alias("stock"), F.col("low.event_at").alias("at"))).alias("low"),
        F.min(F.struct((F.col("high.stock") - F.col("before")).alias("stock"), F.col("high.event_at").alias("at"))).alias("high"),
        F.sum("change").alias("final_change"),
    )
    lowest, highest = F.least(F.col("low.stock"), F.lit(0)), F.greatest(-F.col("high.stock"), F.lit(0))
    return stations.select(
        "station_id",
        lowest.alias("lowest_change"),
        F.when(lowest < 0, F.col("low.at")).alias("lowest_at"),
        highest.alias("highest_change"),
        F.when(highest > 0, F.col("high.at")).alias("highest_at"),
        (highest - lowest).alias("docks_needed"),
        "final_change",
    )


def station_outage_hours(events: DataFrame, longest_gap: float = LONGEST_GAP_HOURS, shortest_outage: float = SHORTEST_OUTAGE_HOURS) -> DataFrame:
    """Long stretches in which a station had only departures or only arrivals, so that it was probably empty or full.

    Events of a stretch follow each other by at most ``longest_gap`` hours. An
    instant with both kinds of events ends a stretch and belongs to none.
    """
    gap = round(longest_gap * 3_600_000_000)
    side = F.when(F.min("side") == F.max("side"), F.min("side")).otherwise("both").alias("side")
    instants = events.groupBy("station_id", "event_at").agg(side, F.count("*").alias("trips"))
    runs = instants.select("station_id", "side", "trips", F.to_date("event_at").alias("day"), F.col("event_at").alias("first"), F.col("event_at").alias("last"))
    runs = _joined_runs(runs, ["station_id", "day"], gap, F.lit(False))
    # A run can only go on in another day if it is the first or last of its own.
    own_day = Window.partitionBy("station_id", "day")
    runs = runs.withColumn("outer", (F.col("run") == F.min("run").over(own_day)) | (F.col("run") == F.max("run").over(own_day)))
    across = _joined_runs(runs.where("outer").drop("run", "outer"), ["station_id"], gap, F.col("day") == F.lag("day").over(Window.partitionBy("station_id").orderBy("first")))
    columns = ["station_id", "side", "first", "last", "trips"]
    stretches = runs.where("NOT outer").select(*columns).union(across.select(*columns)).where("side != 'both'")
    hours = (F.unix_micros("last") - F.unix_micros("first")) / 3_600_000_000
    return stretches.where(hours >= shortest_outage).select(
        "station_id",
        F.when(F.col("side") == "start", "only_departures").otherwise("only_arrivals").alias("kind"),
        F.col("first").alias("started_at"),
        F.col("last").alias("ended_at"),
        F.col("trips").alias("trips_cnt"),
        hours.alias("outage_hours"),
    )


def _joined_runs(runs: DataFrame, within: list[str], gap: int, apart) -> DataFrame:
    """Runs of one side that follow each other closely enough, joined; ``apart`` keeps a run from the one before it."""
    order = Window.partitionBy(*within).orderBy("first")
    wait = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    goes_on = (F.col("side") == F.lag("side").over(order)) & (F.col("side") != "both") & (wait <= gap) & ~F.coalesce(apart, F.lit(False))
    numbered = runs.withColumn("opens", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("opens").over(order))
    day = F.min("day").alias("day")
    keys = [*within, "run"]
    joined = numbered.groupBy(*keys).agg(F.min("side").alias("side"), F.sum("trips").alias("trips"), *([] if "day" in within else [day]), F.min("first").alias("first"), F.max("last").alias("last"))
    return joined

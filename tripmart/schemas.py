"""Fixed schemas for every dataset, written as Spark DDL-style column lists.

Nothing in the library infers a schema: raw tables are read with the schemas
below, and the published tables are checked against theirs before a write.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def struct(columns: str) -> T.StructType:
    """Build a StructType from ``"name type, name type, ..."`` (flat types only)."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


TRIP_TEXT_COLUMNS = [
    "ride_id", "rideable_type", "started_at", "ended_at", "start_station_name",
    "start_station_id", "end_station_name", "end_station_id", "start_lat",
    "start_lng", "end_lat", "end_lng", "member_casual",
]

RAW_TRIPS = struct(
    "ride_id string, rideable_type string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "start_station_name string, start_station_id string, end_station_name string, "
    "end_station_id string, start_lat double, start_lng double, end_lat double, end_lng double, "
    "member_casual string, _source_file string, _batch_month date, _loaded_at timestamp"
)

TRIP_TEXT_ROWS = struct(
    "member_path string, archive_name string, line_no bigint, "
    + ", ".join(f"{c} string" for c in TRIP_TEXT_COLUMNS)
)

RAW_STATIONS = struct(
    "station_id string, short_name string, name string, lat double, lon double, "
    "region_id string, capacity bigint, is_charging boolean, _feed_last_updated timestamp, "
    "_snapshot_date date, _loaded_at timestamp"
)

FEED_STATION = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("short_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("region_id", T.StringType()),
    T.StructField("capacity", T.LongType()),
    T.StructField("is_charging", T.BooleanType()),
    T.StructField("has_kiosk", T.BooleanType()),
    T.StructField("rental_methods", T.ArrayType(T.StringType())),
    T.StructField("external_id", T.StringType()),
])

STATION_FEED = T.StructType([
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("last_updated", T.LongType()),
    T.StructField("ttl", T.LongType()),
    T.StructField("version", T.StringType()),
    T.StructField("data", T.StructType([
        T.StructField("stations", T.ArrayType(FEED_STATION)),
    ])),
])

RAW_SCHEMAS = {
    "trip_rows": RAW_TRIPS,
    "trip_text_rows": TRIP_TEXT_ROWS,
    "station_rows": RAW_STATIONS,
    "station_feed": STATION_FEED,
}

STG_TRIPS = struct(
    "ride_id string, start_station_id string, end_station_id string, rideable_type string, "
    "rider_type string, start_station_name string, end_station_name string, "
    "start_lat double, start_lng double, end_lat double, end_lng double, "
    "started_at_local timestamp_ntz, started_at timestamp, ended_at_local timestamp_ntz, "
    "ended_at timestamp, is_dst_adjusted boolean, _source_file string, _batch_month date, "
    "_loaded_at timestamp"
)

STG_STATIONS = struct(
    "station_id string, gbfs_station_id string, station_name string, region_id string, "
    "capacity bigint, is_charging boolean, station_lat double, station_lng double, "
    "_feed_last_updated timestamp, _snapshot_date date, _loaded_at timestamp"
)

STATION_VERSIONS = struct(
    "station_id string, gbfs_station_id string, station_name string, region_id string, "
    "capacity bigint, is_charging boolean, station_lat double, station_lng double, "
    "valid_from timestamp, valid_to timestamp"
)

# Published tables: exact columns, order and types, plus the key columns that
# must never be null.
FCT_TRIPS = struct(
    "ride_id string, start_station_id string, end_station_id string, rideable_type string, "
    "rider_type string, duration_minutes double, distance_km double, has_end_station boolean, "
    "is_round_trip boolean, is_over_24h boolean, is_dst_adjusted boolean, "
    "started_date_local date, started_hour_local bigint, started_at_local timestamp_ntz, "
    "started_at timestamp, ended_at_local timestamp_ntz, ended_at timestamp, _batch_month date"
)

FCT_STATION_DAILY = struct(
    "station_id string, date_day date, departures_cnt bigint, member_departures_cnt bigint, "
    "casual_departures_cnt bigint, electric_departures_cnt bigint, arrivals_cnt bigint, "
    "member_arrivals_cnt bigint, casual_arrivals_cnt bigint, electric_arrivals_cnt bigint, "
    "net_flow bigint"
)

DIM_STATIONS = struct(
    "station_id string, gbfs_station_id string, station_name string, region_id string, "
    "capacity bigint, is_charging boolean, station_lat double, station_lng double, "
    "is_in_gbfs boolean, first_trip_at timestamp, last_trip_at timestamp"
)

DIM_STATIONS_HISTORY = struct(
    "station_version_key string, station_id string, gbfs_station_id string, "
    "station_name string, region_id string, capacity bigint, is_charging boolean, "
    "station_lat double, station_lng double, valid_from timestamp, valid_to timestamp, "
    "is_in_gbfs boolean, is_current boolean"
)

DIM_DATE = struct(
    "date_day date, year bigint, quarter bigint, month bigint, month_name string, "
    "iso_week bigint, day_of_week bigint, day_name string, is_weekend boolean, "
    "month_start_date date, week_start_date date"
)

RPT_TRIPS_HOURLY = struct(
    "date_day date, hour_of_day bigint, rider_type string, rideable_type string, "
    "month_start_date date, day_name string, day_of_week bigint, is_weekend boolean, "
    "trips_cnt bigint, trips_under_24h_cnt bigint, duration_minutes_under_24h_sum double, "
    "round_trips_cnt bigint"
)

RPT_STATION_DAILY = struct(
    "station_id string, date_day date, station_name string, region_id string, "
    "capacity bigint, station_location string, month_start_date date, is_weekend boolean, "
    "departures_cnt bigint, arrivals_cnt bigint, net_flow bigint, "
    "electric_departures_cnt bigint, electric_arrivals_cnt bigint"
)

# table name -> (schema, not-null key columns)
PUBLISHED = {
    "fct_trips": (FCT_TRIPS, ["ride_id"]),
    "fct_station_daily": (FCT_STATION_DAILY, ["station_id", "date_day"]),
    "dim_stations": (DIM_STATIONS, ["station_id"]),
    "dim_stations_history": (DIM_STATIONS_HISTORY, ["station_version_key"]),
    "dim_date": (DIM_DATE, ["date_day"]),
    "rpt_trips_hourly": (RPT_TRIPS_HOURLY, ["date_day"]),
    "rpt_station_daily": (RPT_STATION_DAILY, ["station_id", "date_day"]),
}

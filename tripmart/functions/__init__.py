"""Column expressions shared by the operators; all are built-in Spark functions."""

from tripmart.functions.geo import distance_km
from tripmart.functions.text import (
    ONE_DECIMAL_ID,
    TWO_DECIMAL_ID,
    number_text,
    station_location,
    surrogate_key,
)
from tripmart.functions.time import (
    NEW_YORK,
    date_midnight_utc,
    duration_minutes,
    local_to_utc,
    timestamp_text,
    FAR_FUTURE,
    FAR_PAST,
)

__all__ = [
    "FAR_FUTURE",
    "FAR_PAST",
    "NEW_YORK",
    "ONE_DECIMAL_ID",
    "TWO_DECIMAL_ID",
    "date_midnight_utc",
    "distance_km",
    "duration_minutes",
    "local_to_utc",
    "number_text",
    "station_location",
    "surrogate_key",
    "timestamp_text",
]

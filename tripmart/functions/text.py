"""Text helpers: station id shapes, printed numbers and the hashed version key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Station id shapes. ``\z`` anchors at the very end (Java's ``$`` would also
# match before a final newline), and ``[0-9]`` keeps digits ASCII-only.
TWO_DECIMAL_ID = r"^[0-9]+\.[0-9]{2}\z"
ONE_DECIMAL_ID = r"^[0-9]+\.[0-9]\z"

# Placeholder the version key uses for a null part.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def number_text(x: Column) -> Column:
    """A double printed as its shortest decimal text, without a trailing ``.0``."""
    return F.regexp_replace(x.cast("string"), r"\.0\z", "")


def station_location(lat: Column, lng: Column) -> Column:
    """``"lat,lng"``; null if either part is null (``concat`` keeps nulls)."""
    return F.concat(number_text(lat), F.lit(","), number_text(lng))


def surrogate_key(*parts: Column) -> Column:
    """MD5 hex of the parts as text joined by ``-``, with nulls replaced by a placeholder."""
    texts = [F.coalesce(p.cast("string"), F.lit(NULL_KEY_PART)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))

"""Column expressions: parsers, cleaners and formatters built from Spark SQL functions.

Each returns a Column, so it runs inside whole-stage code generation and never leaves the JVM.
"""

from dockcast.functions.text import city_key, city_label, clean_zip, rider_type, strip_ws
from dockcast.functions.times import (
    date_time_ts,
    epoch_to_local,
    mdy_date,
    mdy_hm_timestamp,
    minute_floor,
    reading_time,
)
from dockcast.functions.formatting import whole_with_unit

__all__ = [
    "city_key",
    "city_label",
    "clean_zip",
    "date_time_ts",
    "epoch_to_local",
    "mdy_date",
    "mdy_hm_timestamp",
    "minute_floor",
    "reading_time",
    "rider_type",
    "strip_ws",
    "whole_with_unit",
]

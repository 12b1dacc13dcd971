"""Time parsing that never depends on the session time zone.

All parsed times are ``timestamp_ntz`` wall-clock values. Text is checked against its layout
first and then cast with ``try_cast``, so bad text becomes null instead of failing the job
under ANSI mode, and a string such as ``2024-01-01T10:00:00Z`` is not silently accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockcast.config import LOCAL_TIMEZONE

# Dock reading times: yyyy/MM/dd HH:mm:ss (oldest release) or yyyy-MM-dd HH:mm:ss.
READING_LAYOUT = r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}$|^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Trip times: M/d/yyyy H:mm with one- or two-digit month, day and hour.
TRIP_LAYOUT = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$"

# Forecast date and hour: yyyy-MM-dd and HH:mm.
FORECAST_LAYOUT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$"



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reading_time(text: Column | str) -> Column:
    """Reading time to the second, or null when the text fits neither layout or is no real date."""
    t = _col(text)
    return F.when(t.rlike(READING_LAYOUT), F.replace(t, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz"))


def minute_floor(ts: Column | str) -> Column:
    """A whole-second ``timestamp_ntz`` truncated to its minute (stays ``timestamp_ntz``)."""
    t = _col(ts)
    return F.timestamp_add("SECOND", -F.second(t), t)


def mdy_date(text: Column | str) -> Column:
    """A month/day/year date; text after the first space is ignored, failures are null."""
    return F.try_to_date(F.substring_index(_col(text), " ", 1), "M/d/yyyy")


def mdy_hm_timestamp(text: Column | str) -> Column:
    """A M/d/yyyy H:mm local time as ``timestamp_ntz``, null when unreadable."""
    t = _col(text)
    parts = F.regexp_extract_all(t, F.lit(r"(\d+)"), 1)
    return F.when(
        t.rlike(TRIP_LAYOUT),
        F.try_make_timestamp_ntz(
            parts[2].cast("int"),
            parts[0].cast("int"),
            parts[1].cast("int"),
            parts[3].cast("int"),
            parts[4].cast("int"),
            F.lit(0),
        ),
    )


def date_time_ts(date: Column | str, time: Column | str) -> Column:
    """``yyyy-MM-dd`` plus ``HH:mm`` as a local ``timestamp_ntz``, null when unreadable."""
    text = F.concat_ws(" ", _col(date), _col(time))
    return F.when(text.rlike(FORECAST_LAYOUT), F.concat(text, F.lit(":00")).try_cast("timestamp_ntz"))


def epoch_to_local(epoch_seconds: Column | str, tz: str = LOCAL_TIMEZONE) -> Column:
    """Epoch seconds (UTC) as wall-clock time in ``tz``.

    The autumn clock change maps two epochs to the same 01:00 wall-clock hour; callers that
    need one row per local hour keep the smaller epoch.
    """
    utc = F.timestamp_add("SECOND", _col(epoch_seconds), _epoch())
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)

"""Text cleaning: city keys, display labels, rider zips and rider types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(text: Column | str) -> Column:
    """Removes surrounding white space (spaces, tabs and line breaks)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def city_key(display_name: Column | str) -> Column:
    """The weather key of a city: every space becomes an underscore, nothing else changes."""
    return F.translate(_col(display_name), " ", "_")


def city_label(key: Column | str) -> Column:
    """The display name of a city key: every underscore becomes a space."""
    return F.translate(_col(key), "_", " ")


def clean_zip(zip_code: Column | str) -> Column:
    """A typed zip: the trimmed text as an integer when it is only digits, else null.

    ``nil``, empty text, ``ddddd-dddd`` and free text give null; four digits stay four digits.
    """
    t = strip_ws(zip_code)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))


def rider_type(subscriber_type: Column | str) -> Column:
    """``Subscriber`` or ``Customer`` ignoring case and surrounding space, else ``Unknown``."""
    t = F.lower(strip_ws(subscriber_type))
    return (
        F.when(t == "subscriber", F.lit("Subscriber"))
        .when(t == "customer", F.lit("Customer"))
        .otherwise(F.lit("Unknown"))
    )

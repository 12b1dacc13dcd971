"""Display formatting of forecast weather for the board."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_with_unit(value: Column, unit: str, scale: float = 1.0) -> Column:
    """``value * scale`` rounded half away from zero, printed without grouping, plus ``unit``.

    A null value gives null.
    """
    scaled = value * F.lit(scale) if scale != 1.0 else value
    return F.concat(F.round(scaled, 0).cast("long").cast("string"), F.lit(unit))

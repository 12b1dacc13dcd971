"""The availability board: slots, cells, the station-by-hour matrix, weather strip and roster.

All inputs are the newest run's predictions (stations x 48 hours per city). Slots are at
most a dozen rows, so joining them is a broadcast of a fixed-size table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockcast.config import BOARD_SLOTS
from dockcast.functions import city_label, whole_with_unit
from dockcast.schemas import FORECAST_MEASURES


def next_forecast_slots(latest: DataFrame, n: int = BOARD_SLOTS) -> DataFrame:
    """The ``n`` earliest distinct forecast hours, numbered from 1, with board labels.

    ``date_label`` (``MM/dd``) is set on the first slot and where the date changes;
    ``time_label`` is a 12-hour clock, e.g. ``01:00 PM``.
    """
    hours = latest.select("ts").distinct().orderBy("ts").limit(n)
    w = Window.orderBy("ts")
    numbered = hours.select("ts", F.row_number().over(w).alias("slot"), F.lag("ts").over(w).alias("prev"))
    changed = F.col("prev").isNull() | (F.to_date("ts") != F.to_date("prev"))
    text = F.col("ts").cast("string")
    on_clock = F.lpad(((F.hour("ts") + 11) % 12 + 1).cast("string"), 2, "0")
    half = F.when(F.hour("ts") < 12, " AM").otherwise(" PM")
    return numbered.select(
        F.col("slot").cast("int").alias("slot"),
        "ts",
        F.when(changed, F.concat(F.substring(text, 6, 2), F.lit("/"), F.substring(text, 9, 2))).alias("date_label"),
        F.concat(on_clock, F.substring(text, 14, 3), half).alias("time_label"),
    )


def board_cells(latest: DataFrame) -> DataFrame:
    """One cell per city, hour and station name; among rows sharing them the greatest
    station_id wins. Names compare exactly as stored."""
    cell = F.max_by(F.struct("station_id", "prediction", *FORECAST_MEASURES), F.col("station_id"))
    return latest.groupBy("city", "ts", "name").agg(cell.alias("c")).select(
        "city", "ts", "name", "c.station_id", "c.prediction", *[f"c.{m}" for m in FORECAST_MEASURES]
    )


def availability_board(cells: DataFrame, slots: DataFrame, n: int = BOARD_SLOTS) -> DataFrame:
    """Per city and station name, ``slot_1``..``slot_n``: ``available`` when the prediction
    is 0, ``unavailable`` otherwise (null prediction included), null with no cell or slot."""
    placed = cells.join(F.broadcast(slots.select("ts", "slot")), "ts", "left")
    state = F.when(F.col("prediction") == 0, F.lit("available")).otherwise(F.lit("unavailable"))
    board = (
        placed.select("city", "name", "slot", state.alias("state"))
        .groupBy("city", "name")
        .pivot("slot", list(range(1, n + 1)))
        .agg(F.max("state"))
    )
    return board.select("city", "name", *[F.col(str(i)).alias(f"slot_{i}") for i in range(1, n + 1)])


def city_weather_strip(cells: DataFrame, slots: DataFrame) -> DataFrame:
    """Per city and slot with a cell: the formatted weather of the cell with the smallest name."""
    placed = cells.join(F.broadcast(slots.select("ts", "slot")), "ts")
    first = placed.groupBy("city", "slot").agg(F.min_by(F.struct(*FORECAST_MEASURES), F.col("name")).alias("w"))
    return first.select(
        "city",
        "slot",
        city_label("city").alias("city_label"),
        whole_with_unit(F.col("w.temperature"), "°F").alias("temperature"),
        whole_with_unit(F.col("w.humidity"), "%", scale=100.0).alias("humidity"),
        whole_with_unit(F.col("w.precip_intensity"), " in").alias("precipitation"),
        whole_with_unit(F.col("w.visibility"), " mi").alias("visibility"),
        whole_with_unit(F.col("w.wind_speed"), " mph").alias("wind"),
        whole_with_unit(F.col("w.pressure"), " mb").alias("pressure"),
    )


def station_roster(latest: DataFrame) -> DataFrame:
    """Per city, its distinct station names in code-point order."""
    return (
        latest.select("city", "name")
        .distinct()
        .groupBy("city")
        .agg(F.sort_array(F.collect_list("name")).alias("names"))
    )

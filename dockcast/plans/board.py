"""Board jobs: the station-by-hour availability board from the latest predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockcast.operators import board as ops
from dockcast.plans.common import out_dir
from dockcast.plans.scoring import publish_latest_predictions
from dockcast.plans.training import fixed_model


def _latest(spark: SparkSession, tables_dir: str, job: str, out: str | None) -> DataFrame:
    target = out_dir(spark, tables_dir, job, out)
    return publish_latest_predictions(spark, tables_dir, target, fixed_model(spark, tables_dir, out))


def next_forecast_slots(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The twelve earliest forecast hours of the latest run, with board labels."""
    return ops.next_forecast_slots(_latest(spark, tables_dir, "next_forecast_slots", out))


def board_cells(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One board cell per city, hour and station name."""
    return ops.board_cells(_latest(spark, tables_dir, "board_cells", out))


def availability_board(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The station-by-hour availability board of each city."""
    latest = _latest(spark, tables_dir, "availability_board", out)
    return ops.availability_board(ops.board_cells(latest), ops.next_forecast_slots(latest))


def city_weather_strip(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Each city's formatted forecast weather for each board slot."""
    latest = _latest(spark, tables_dir, "city_weather_strip", out)
    return ops.city_weather_strip(ops.board_cells(latest), ops.next_forecast_slots(latest))


def station_roster(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Each city's station names in sorted order."""
    return ops.station_roster(_latest(spark, tables_dir, "station_roster", out))

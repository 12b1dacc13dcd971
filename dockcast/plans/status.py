"""Dock reading jobs: the hourly status table, quality checks and availability summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.operators import episodes, status
from dockcast.operators.joins import tasks_for
from dockcast.plans.common import dimension, hourly, landing, out_dir, readings, stations, weather
from dockcast.sources.tables import write_table


def load_hourly_status(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Loads readings taken in minute 00 into the hourly status table (replacing it)."""
    target = out_dir(spark, tables_dir, "load_hourly_status", out)
    return write_table(hourly(spark, tables_dir), f"{target}/status")


def daily_station_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and station name: median bikes and docks, how often none, and samples."""
    return status.daily_station_availability(readings(spark, tables_dir), stations(spark, tables_dir))


def availability_sketches(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Writes each day's availability as mergeable sketches."""
    target = out_dir(spark, tables_dir, "availability_sketches", out)
    return write_table(status.availability_sketches(readings(spark, tables_dir), stations(spark, tables_dir)), f"{target}/daily")


def approx_daily_availability(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The daily availability summary with approximate medians, for very long histories."""
    return status.sketched_availability(availability_sketches(spark, tables_dir, out))


def approx_monthly_availability(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The availability summary of whole months, merged from the sketches of their days, so that no
    reading is looked at twice; ``date`` is the first of the month."""
    monthly = status.merge_sketches(availability_sketches(spark, tables_dir, out), F.trunc("date", "month"))
    return status.sketched_availability(monthly)


def status_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems in each release's dock readings, counted before loading."""
    return status.status_quality_report(
        landing(spark, tables_dir, "status_readings"), landing(spark, tables_dir, "station_snapshots")
    )


def quarantine_status_rows(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Writes the readings that cannot be loaded, each with its reason, apart from the clean table."""
    target = out_dir(spark, tables_dir, "quarantine_status_rows", out)
    rows = status.quarantine_status_rows(
        landing(spark, tables_dir, "status_readings"), landing(spark, tables_dir, "station_snapshots")
    )
    return write_table(rows, f"{target}/quarantine")


def preview_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first forty hourly readings in a fixed order."""
    return status.preview_status(hourly(spark, tables_dir))


def hourly_empty_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, weekday and hour of day: how often it has no bikes or no docks."""
    return status.hourly_empty_profile(hourly(spark, tables_dir))


def empty_station_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each period during which a station reported no bikes."""
    return episodes.empty_station_episodes(readings(spark, tables_dir))


def top_empty_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, the ten stations most often without bikes at the top of the hour."""
    return status.top_empty_stations(hourly(spark, tables_dir), dimension(spark, tables_dir))


def city_hourly_empty_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and hour, the share of reporting stations with no bikes, beside the weather."""
    landed = landing(spark, tables_dir, "status_readings")
    on_the_hour = status.hourly_readings(status.timed_on_the_hour(landed))
    return status.city_hourly_empty_share(
        on_the_hour, dimension(spark, tables_dir), weather(spark, tables_dir), tasks_for(landed)
    )


def weather_join_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release, how many hourly readings find their station and their city's weather."""
    return status.weather_join_coverage(
        hourly(spark, tables_dir),
        stations(spark, tables_dir),
        dimension(spark, tables_dir),
        weather(spark, tables_dir),
    )

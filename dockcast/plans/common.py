"""Inputs shared by the jobs, derived from the landing tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockcast.config import LOCAL_TIMEZONE
from dockcast.operators.joins import tasks_for
from dockcast.operators.stations import latest_station_dimension, load_station_snapshots
from dockcast.operators.status import load_hourly_status, parse_readings
from dockcast.operators.weather import load_weather_history
from dockcast.session import job_dir
from dockcast.sources.landing import read_landing


def landing(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_landing(spark, tables_dir, name)


def out_dir(spark: SparkSession, tables_dir: str, job: str, out: str | None) -> str:
    return out.rstrip("/") if out else job_dir(spark, tables_dir, job)


def stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_station_snapshots(landing(spark, tables_dir, "station_snapshots"))


def dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_station_dimension(stations(spark, tables_dir))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = landing(spark, tables_dir, "status_readings")
    return parse_readings(landed, tasks_for(landed))


def hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = landing(spark, tables_dir, "status_readings")
    return load_hourly_status(landed, tasks_for(landed))


def weather(spark: SparkSession, tables_dir: str, tz: str = LOCAL_TIMEZONE) -> DataFrame:
    return load_weather_history(landing(spark, tables_dir, "weather_docs"), tz)

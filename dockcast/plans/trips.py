"""Trip jobs: the typed trips table, daily summaries, flows and weather matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockcast.operators import trips as ops
from dockcast.plans.common import dimension, hourly, landing, out_dir, weather
from dockcast.sources.tables import write_table


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing(spark, tables_dir, "trips")


def _matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.trips_with_daily_weather(_trips(spark, tables_dir), landing(spark, tables_dir, "daily_weather"))


def load_trips(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Loads all releases' trips into one typed trips table (replacing it)."""
    target = out_dir(spark, tables_dir, "load_trips", out)
    return write_table(ops.load_trips(_trips(spark, tables_dir)), f"{target}/trips")


def daily_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and median duration per start date."""
    return ops.daily_trip_summary(_trips(spark, tables_dir))


def subscriber_daily_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's trips split by rider type."""
    return ops.subscriber_daily_mix(_trips(spark, tables_dir))


def approx_trip_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily p50, p90 and p99 of trip duration."""
    return ops.approx_trip_duration_quantiles(_trips(spark, tables_dir))


def daily_weather_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shipped daily weather, typed, one row per zip and day."""
    return ops.daily_weather_clean(landing(spark, tables_dir, "daily_weather"))


def trips_with_daily_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip with the daily weather of its rider's zip and date, kept without a match."""
    return _matched(spark, tables_dir).select("trip_id", "date", "start_station", "zip", "mean_temperature_f")


def zip_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release, how many trips can be matched to daily weather by zip."""
    return ops.zip_match_rate(_matched(spark, tables_dir))


def approx_daily_distinct_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct rider zips per day."""
    return ops.approx_daily_distinct_zips(_trips(spark, tables_dir))


def station_daily_trip_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, arrivals and net change per station and day."""
    return ops.station_daily_trip_flow(_trips(spark, tables_dir))


def daily_trips_vs_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's daily trips beside that day's hourly weather."""
    return ops.daily_trips_vs_weather(
        ops.load_trips(_trips(spark, tables_dir)), dimension(spark, tables_dir), weather(spark, tables_dir)
    )


def station_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's daily trips beside how often it had no bikes at the top of the hour."""
    return ops.station_daily_usage(_trips(spark, tables_dir), hourly(spark, tables_dir))


def lost_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips each station probably lost while it had no bikes."""
    return ops.lost_trips(ops.load_trips(_trips(spark, tables_dir)), hourly(spark, tables_dir))

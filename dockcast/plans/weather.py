"""Weather jobs: the hourly weather table, rejects, exports, extremes and fetch planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockcast.config import FETCH_BUDGET, HISTORY_END, HISTORY_START, LOCAL_TIMEZONE
from dockcast.operators import backfill
from dockcast.operators import weather as ops
from dockcast.plans.common import landing, out_dir, weather
from dockcast.schemas import WEATHER_CSV
from dockcast.sources.files import write_weather_csv
from dockcast.sources.tables import read_csv_export, write_table


def load_weather_history(
    spark: SparkSession, tables_dir: str, out: str | None = None, tz: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Writes the hourly weather table and the list of rejected documents (replacing both)."""
    target = out_dir(spark, tables_dir, "load_weather_history", out)
    docs = landing(spark, tables_dir, "weather_docs")
    write_table(ops.weather_doc_rejects(docs), f"{target}/weather_rejects")
    return write_table(ops.load_weather_history(docs, tz), f"{target}/weather")


def weather_doc_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fetched documents that cannot be used, with the reason."""
    return ops.weather_doc_rejects(landing(spark, tables_dir, "weather_docs"))


def daily_weather_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's daily lowest and highest temperature and pressure."""
    return ops.daily_weather_extremes(weather(spark, tables_dir))


def export_weather_csv(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Writes the hourly weather as headerless quoted CSV in the legacy layout; returns it as read back."""
    target = f"{out_dir(spark, tables_dir, 'export_weather_csv', out)}/weather_csv"
    write_weather_csv(ops.weather_csv_rows(weather(spark, tables_dir)), target)
    return read_csv_export(spark, target, WEATHER_CSV, header=False)


def missing_weather_days(
    spark: SparkSession, tables_dir: str, start: str = HISTORY_START, end: str = HISTORY_END
) -> DataFrame:
    """Every city and day of the history range still lacking a usable weather document."""
    return backfill.missing_weather_days(
        landing(spark, tables_dir, "weather_docs"), landing(spark, tables_dir, "locations"), start, end
    )


def weather_backfill_plan(spark: SparkSession, tables_dir: str, budget: int = FETCH_BUDGET) -> DataFrame:
    """The next fetch run: whole missing days in date order within the request budget."""
    missing = missing_weather_days(spark, tables_dir)
    return backfill.weather_backfill_plan(missing, landing(spark, tables_dir, "locations"), budget)


def backfill_run_schedule(spark: SparkSession, tables_dir: str, budget: int = FETCH_BUDGET) -> DataFrame:
    """All missing days scheduled into successive budget-limited fetch runs."""
    return backfill.backfill_run_schedule(missing_weather_days(spark, tables_dir), budget)

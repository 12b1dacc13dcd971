"""Fetched weather documents as a stream into the hourly weather table and the reject list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dockcast.config import LOCAL_TIMEZONE
from dockcast.operators.weather import load_weather_history, weather_doc_rejects
from dockcast.plans.common import out_dir
from dockcast.schemas import HOURLY_WEATHER
from dockcast.sources.landing import stream_landing
from dockcast.sources.tables import read_if_exists
from dockcast.streaming.common import run, write_batch

STORED_WEATHER = StructType([*HOURLY_WEATHER.fields, StructField("batch_id", LongType())])
STORED_REJECTS = StructType(
    [StructField("path", StringType()), StructField("reason", StringType()), StructField("batch_id", LongType())]
)


def stream_weather_history(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    trigger_once: bool = True,
    max_files_per_trigger: int | None = None,
    tz: str = LOCAL_TIMEZONE,
) -> DataFrame:
    """Ingests newly fetched weather documents into the weather table, rejects kept apart.

    Each path is processed once: the set of seen paths is Spark state in the checkpoint (one
    key per city-day, so it stays small), and a path delivered again later adds nothing.
    Documents are independent, so batch boundaries change no row.
    """
    target = out_dir(spark, tables_dir, "stream_weather_history", out)
    weather_table, rejects_table = f"{target}/weather", f"{target}/weather_rejects"
    docs = stream_landing(spark, tables_dir, "weather_docs", max_files_per_trigger).dropDuplicates(["path"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(weather_doc_rejects(batch), rejects_table, batch_id)
        write_batch(load_weather_history(batch, tz), weather_table, batch_id)
        batch.unpersist()

    run(docs.writeStream.foreachBatch(write), f"{target}/_checkpoint", trigger_once)
    stored = read_if_exists(spark, weather_table, STORED_WEATHER)
    if stored is None:
        return spark.createDataFrame([], HOURLY_WEATHER)
    return stored.select(*HOURLY_WEATHER.fieldNames())


def streamed_weather_rejects(spark: SparkSession, out: str) -> DataFrame:
    """The reject list written by ``stream_weather_history`` under ``out``."""
    stored = read_if_exists(spark, f"{out}/weather_rejects", STORED_REJECTS)
    if stored is None:
        return spark.createDataFrame([], "path string, reason string")
    return stored.select("path", "reason")

"""Forecast runs scored as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dockcast.operators.forecast import FORECAST_KEY
from dockcast.operators.model import fixed_weights, latest_version, new_version, save_model
from dockcast.plans.common import out_dir
from dockcast.plans.scoring import publish_latest, read_predictions, score_runs
from dockcast.plans.training import training_stats
from dockcast.schemas import FORECAST_ROWS, PREDICTIONS
from dockcast.sources.landing import stream_landing
from dockcast.sources.tables import read_if_exists
from dockcast.streaming.common import run, write_batch

STORED_FORECASTS = StructType([*FORECAST_ROWS.fields, StructField("batch_id", LongType())])


def fixed_model(spark: SparkSession, tables_dir: str, target: str) -> str:
    """The model version the stream scores with: created once, reused after every restart. A version
    counts only when all of it is stored, so one left half-written by a stop is made anew."""
    store = f"{target}/models"
    known = latest_version(spark, store)
    if known:
        return known
    stats = training_stats(spark, tables_dir, f"{target}/training_work")
    return save_model(new_version(store), stats, weights=fixed_weights())


def score_forecast_stream(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    trigger_once: bool = True,
    max_files_per_trigger: int | None = None,
    model_version: str | None = None,
) -> DataFrame:
    """Scores forecast runs as they land and refreshes the latest export after each batch.

    Landed forecast rows are kept per batch and run. Each batch rescores every run it touched
    from all rows stored for that run so far, replacing that run's predictions, so a run that
    arrives over several batches ends up as if it had arrived whole, and a replayed batch
    rewrites the same files. The run ids a batch touches (a few per batch) filter the stored
    rows by partition, so rescoring reads only those runs, never the whole history. An empty run
    is never published.
    """
    target = out_dir(spark, tables_dir, "score_forecast_stream", out)
    version = model_version or fixed_model(spark, tables_dir, target)
    landed, predictions, export = f"{target}/forecasts", f"{target}/predictions", f"{target}/latest"
    stream = stream_landing(spark, tables_dir, "forecast_rows", max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.dropDuplicates(FORECAST_KEY), landed, batch_id, partition_by=["run_id"])
        runs = [r[0] for r in batch.select("run_id").distinct().collect()]
        stored = spark.read.schema(STORED_FORECASTS).parquet(landed)
        touched = stored.where(F.col("run_id").isin(runs)).drop("batch_id")
        score_runs(spark, tables_dir, touched, version, predictions)
        publish_latest(read_predictions(spark, predictions), export)

    run(stream.writeStream.foreachBatch(write), f"{target}/_checkpoint", trigger_once)
    if read_if_exists(spark, predictions, PREDICTIONS) is None:
        return spark.createDataFrame([], PREDICTIONS)
    return read_predictions(spark, predictions)

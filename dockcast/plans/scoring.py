"""Scoring jobs: forecast runs scored into stored predictions and the latest export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.operators import forecast as ops
from dockcast.operators import model as model_ops
from dockcast.operators.joins import sized_broadcast
from dockcast.plans.common import dimension, landing, out_dir, weather
from dockcast.plans.training import fixed_model, trained_model
from dockcast.schemas import FORECAST_ROWS, PREDICTIONS
from dockcast.sources.files import read_forecast_csv, write_forecast_csv
from dockcast.sources.tables import publish_json, write_partitions, write_table


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Stored predictions (partitioned by run_id)."""
    return spark.read.schema(PREDICTIONS).parquet(path).select(*PREDICTIONS.fieldNames())


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The latest-predictions JSON export."""
    return spark.read.schema(PREDICTIONS).json(path)


def score_runs(
    spark: SparkSession,
    tables_dir: str,
    forecasts: DataFrame,
    version: str,
    predictions_path: str,
    trained: bool = False,
) -> None:
    """Scores ``forecasts`` with a stored model version, replacing only the runs present."""
    stats = model_ops.load_stats(spark, version)
    if trained:
        weights, intercept = model_ops.model_weights(model_ops.load_model(version))
    else:
        weights, intercept = model_ops.load_weights(spark, version)
    preds = ops.score_forecasts(forecasts, dimension(spark, tables_dir), stats, weights, intercept)
    write_partitions(preds, predictions_path, "run_id", clustered=True)


def score_forecast_run(
    spark: SparkSession,
    tables_dir: str,
    run_id: str | None = None,
    out: str | None = None,
    model_version: str | None = None,
) -> DataFrame:
    """Scores one forecast run (default: the newest), stores its predictions replacing only
    that run, and publishes them as the latest export unless the run has no rows."""
    target = out_dir(spark, tables_dir, "score_forecast_run", out)
    version = model_version or fixed_model(spark, tables_dir, out)
    forecasts = landing(spark, tables_dir, "forecast_rows")
    if run_id is None:
        run_id = forecasts.agg(F.max("run_id")).first()[0]
    score_runs(spark, tables_dir, forecasts.where(F.col("run_id") == run_id), version, f"{target}/predictions")
    stored = read_predictions(spark, f"{target}/predictions").where(F.col("run_id") == run_id)
    publish_json(stored, f"{target}/latest")
    return stored


def score_all_forecast_runs(
    spark: SparkSession, tables_dir: str, out: str | None = None, model_version: str | None = None
) -> DataFrame:
    """Scores every forecast run into predictions stored partitioned by run."""
    target = out_dir(spark, tables_dir, "score_all_forecast_runs", out)
    version = model_version or fixed_model(spark, tables_dir, out)
    score_runs(spark, tables_dir, landing(spark, tables_dir, "forecast_rows"), version, f"{target}/predictions")
    return read_predictions(spark, f"{target}/predictions")


def publish_latest(predictions: DataFrame, export_path: str) -> DataFrame:
    """Replaces the latest export with the newest run's rows; with no rows the previous
    export stays and the result is empty."""
    spark = predictions.sparkSession
    latest = ops.latest_run(predictions)
    if not publish_json(latest, export_path):
        return spark.createDataFrame([], PREDICTIONS)
    return read_export(spark, export_path)


def publish_latest_predictions(
    spark: SparkSession, tables_dir: str, out: str | None = None, model_version: str | None = None
) -> DataFrame:
    """Scores the newest run that has a city with stations and publishes it as the
    latest-predictions export; older runs are not scored again."""
    target = out_dir(spark, tables_dir, "publish_latest_predictions", out)
    version = model_version or fixed_model(spark, tables_dir, out)
    forecasts = landing(spark, tables_dir, "forecast_rows")
    cities = sized_broadcast(dimension(spark, tables_dir).select("city").distinct())
    newest = forecasts.join(cities, "city", "left_semi").agg(F.max("run_id")).first()[0]
    newest_rows = forecasts.where(F.col("run_id") == F.lit(newest))
    score_runs(spark, tables_dir, newest_rows, version, f"{target}/predictions")
    scored = read_predictions(spark, f"{target}/predictions").where(F.col("run_id") == F.lit(newest))
    return publish_latest(scored, f"{target}/latest")


def score_forecast_with_trained_model(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Scores every forecast run with the model and statistics saved by training."""
    target = out_dir(spark, tables_dir, "score_forecast_with_trained_model", out)
    version = trained_model(spark, tables_dir, out)
    score_runs(
        spark, tables_dir, landing(spark, tables_dir, "forecast_rows"), version, f"{target}/predictions", trained=True
    )
    return read_predictions(spark, f"{target}/predictions")


def predicted_shortage_summary(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per run and city, how many station-hours are expected to have no bikes."""
    target = out_dir(spark, tables_dir, "predicted_shortage_summary", out)
    version = fixed_model(spark, tables_dir, out)
    return ops.predicted_shortage_summary(score_all_forecast_runs(spark, tables_dir, target, version))


def forecast_run_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cities, hours and measures of each forecast run."""
    return ops.forecast_run_completeness(
        landing(spark, tables_dir, "forecast_rows"), landing(spark, tables_dir, "locations")
    )


def forecast_error_by_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast accuracy against observed hourly weather by hours ahead."""
    return ops.forecast_error_by_lead(landing(spark, tables_dir, "forecast_rows"), weather(spark, tables_dir))


def export_forecast_csv(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Hands over each forecast run as a headerless CSV named after the run, so that scoring can pick
    a run by its name; returns the runs as read back. Repeated rows are written once."""
    target = out_dir(spark, tables_dir, "export_forecast_csv", out)
    rows = landing(spark, tables_dir, "forecast_rows").distinct()
    by_run = write_table(rows.repartition("run_id"), f"{target}/by_run", partition_by=["run_id"])
    run_ids = write_forecast_csv(by_run, f"{target}/runs")
    if not run_ids:
        return spark.createDataFrame([], FORECAST_ROWS)
    return read_forecast_csv(spark, f"{target}/runs", *run_ids)

"""Shortage jobs: the hourly prediction run from raw replies, alerts, alternatives, relocations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.operators import shortages as ops
from dockcast.operators.forecast import flatten_forecast_replies
from dockcast.operators.joins import sized_broadcast
from dockcast.operators.trips import load_trips
from dockcast.plans.common import dimension, landing, out_dir
from dockcast.plans.scoring import publish_latest, publish_latest_predictions, read_predictions, score_all_forecast_runs, score_runs
from dockcast.plans.training import fixed_model
from dockcast.sources.tables import write_table


def run_prediction(
    spark: SparkSession, tables_dir: str, out: str | None = None, model_version: str | None = None
) -> DataFrame:
    """Turns raw forecast replies into stored predictions, publishes the newest run that has some,
    and reports on every run.

    The saved statistics and model are loaded, and made only if there are none. Each run's
    predictions replace only that run's, so repeating the job changes nothing.
    """
    target = out_dir(spark, tables_dir, "run_prediction", out)
    version = model_version or fixed_model(spark, tables_dir, out)
    replies = landing(spark, tables_dir, "forecast_replies")
    forecasts = write_table(flatten_forecast_replies(replies), f"{target}/forecasts")
    score_runs(spark, tables_dir, forecasts, version, f"{target}/predictions")
    runs = replies.groupBy("run_id").agg(F.countDistinct("city").alias("replies"))
    stored = read_predictions(spark, f"{target}/predictions").join(sized_broadcast(runs.select("run_id")), "run_id", "left_semi")
    publish_latest(stored, f"{target}/latest")

    hours = forecasts.groupBy("run_id").agg(F.countDistinct("city").alias("usable"), F.count(F.lit(1)).alias("forecast_hours"))
    scored = stored.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(F.col("prediction") == 1).alias("predicted_empty"),
        F.count_if(F.col("prediction").isNull()).alias("unscored"),
    )
    newest = scored.select(F.max("run_id")).scalar()
    counts = ("forecast_hours", "predictions", "predicted_empty", "unscored")
    return runs.join(hours, "run_id", "left").join(scored, "run_id", "left").select(
        "run_id",
        "replies",
        (F.col("replies") - F.coalesce("usable", F.lit(0))).alias("unusable"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce(F.col("run_id") == newest, F.lit(False)).alias("published"),
    )


def new_shortage_alerts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per forecast run, the stations newly expected to run out of bikes."""
    target = out_dir(spark, tables_dir, "new_shortage_alerts", out)
    version = fixed_model(spark, tables_dir, out)
    return ops.new_shortage_alerts(score_all_forecast_runs(spark, tables_dir, target, version))


def nearest_available_station(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The closest station that should have bikes, for each one predicted to have none."""
    target = out_dir(spark, tables_dir, "nearest_available_station", out)
    latest = publish_latest_predictions(spark, tables_dir, target, fixed_model(spark, tables_dir, out))
    return ops.nearest_available_station(latest, dimension(spark, tables_dir))


def bike_relocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes moved between stations without a ride."""
    return ops.bike_relocations(load_trips(landing(spark, tables_dir, "trips")))

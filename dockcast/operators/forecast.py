"""Forecast runs: flattening replies, completeness checks, accuracy and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.config import LOCAL_TIMEZONE
from dockcast.functions import date_time_ts, epoch_to_local
from dockcast.operators.joins import sized_broadcast
from dockcast.operators.model import predict
from dockcast.operators.training import z_columns
from dockcast.operators.weather import documents, parsing
from dockcast.schemas import FORECAST_MEASURES, PREDICTIONS

# Predictions of one run that a task makes and writes, about.
PREDICTIONS_PER_TASK = 1_000_000

FORECAST_KEY = ["run_id", "city", "date", "time"]

# Reply entry fields of a forecast and their snake_case names, in the forecast table's order.
REPLY_FIELDS = [
    ("temperature", "temperature"),
    ("humidity", "humidity"),
    ("visibility", "visibility"),
    ("pressure", "pressure"),
    ("precipIntensity", "precip_intensity"),
    ("windSpeed", "wind_speed"),
]


def distinct_forecasts(forecast_rows: DataFrame) -> DataFrame:
    """Each forecast row once; rows equal in run, city, date and time are copies."""
    return forecast_rows.dropDuplicates(FORECAST_KEY)


def flatten_forecast_replies(replies: DataFrame, tz: str = LOCAL_TIMEZONE) -> DataFrame:
    """Forecast replies (``run_id``, ``city``, ``body``) as one row per city and forecast hour.

    ``body`` is a forecast reply: a JSON object whose ``hourly.data`` entries carry an epoch
    ``time`` and the six measures. Hours are local wall-clock time in ``tz``; an absent
    measure is null. Where a local hour occurs twice, the earlier entry stands for it, and
    replies that are delivered twice count once.
    """
    bodies = parsing(replies).select("run_id", "city", documents("body").alias("docs"))
    docs = bodies.select("run_id", "city", F.when(F.size("docs") == 1, F.get("docs", F.lit(0))).alias("doc"))
    entries = docs.select(
        "run_id", "city", F.explode(F.try_variant_get("doc", "$.hourly.data", "array<variant>")).alias("e")
    )
    epoch = F.try_variant_get("e", "$.time", "bigint")
    measures = [F.try_variant_get("e", f"$.{src}", "double").alias(name) for src, name in REPLY_FIELDS]
    hours = entries.select("run_id", "city", epoch_to_local(epoch, tz).alias("ts"), F.struct(epoch.alias("epoch"), *measures).alias("e"))
    first = hours.where(F.col("ts").isNotNull()).groupBy("run_id", "city", "ts").agg(F.min("e").alias("e"))
    text = F.col("ts").cast("string")
    return first.select(
        "run_id",
        "city",
        F.substring(text, 1, 10).alias("date"),
        F.substring(text, 12, 5).alias("time"),
        *[f"e.{name}" for _, name in REPLY_FIELDS],
    )


def forecast_run_completeness(forecast_rows: DataFrame, locations: DataFrame, hours: int = 48) -> DataFrame:
    """Per run: cities, expected cities, rows, least and most hours per city, rows with a
    null measure, and whether the run is complete."""
    any_null = F.greatest(*[F.col(m).isNull() for m in FORECAST_MEASURES])
    per_city = (
        distinct_forecasts(forecast_rows)
        .groupBy("run_id", "city")
        .agg(F.count(F.lit(1)).alias("hours"), F.count(F.when(any_null, 1)).alias("nulls"))
    )
    expected = locations.select(F.count(F.lit(1))).scalar()
    per_run = per_city.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("cities"),
        F.sum("hours").cast("long").alias("rows"),
        F.min("hours").alias("min_hours"),
        F.max("hours").alias("max_hours"),
        F.sum("nulls").cast("long").alias("rows_with_null"),
    )
    return per_run.select(
        "run_id",
        "cities",
        expected.alias("expected_cities"),
        "rows",
        "min_hours",
        "max_hours",
        "rows_with_null",
        ((F.col("cities") == expected) & (F.col("min_hours") == hours) & (F.col("rows_with_null") == 0)).alias(
            "complete"
        ),
    )


def run_hour(run_id: str = "run_id") -> F.Column:
    """The hour a run was fetched: its ``yyyy-MM-dd-HH-mm`` name with the minutes dropped."""
    r = F.col(run_id)
    return F.concat(F.substring(r, 1, 10), F.lit(" "), F.substring(r, 12, 2), F.lit(":00:00")).try_cast(
        "timestamp_ntz"
    )


def forecast_error_by_lead(forecast_rows: DataFrame, weather: DataFrame) -> DataFrame:
    """Per lead (whole hours from the run's hour to the forecast hour): matched forecasts and
    the mean absolute errors of temperature and humidity against observed weather."""
    f = distinct_forecasts(forecast_rows).select(
        "city",
        date_time_ts("date", "time").alias("ts"),
        F.col("temperature").alias("f_temperature"),
        F.col("humidity").alias("f_humidity"),
        run_hour().alias("run_hour"),
    )
    w = weather.select("city", "ts", F.col("temperature").alias("o_temperature"), F.col("humidity").alias("o_humidity"))
    j = f.where(F.col("ts").isNotNull()).join(w, ["city", "ts"])
    temps = F.col("f_temperature").isNotNull() & F.col("o_temperature").isNotNull()
    hums = temps & F.col("f_humidity").isNotNull() & F.col("o_humidity").isNotNull()
    return (
        j.groupBy(F.timestamp_diff("HOUR", F.col("run_hour"), F.col("ts")).cast("int").alias("lead"))
        .agg(
            F.count(F.when(temps, 1)).alias("matched"),
            F.avg(F.when(temps, F.abs(F.col("f_temperature") - F.col("o_temperature")))).alias("mae_temperature"),
            F.avg(F.when(hums, F.abs(F.col("f_humidity") - F.col("o_humidity")))).alias("mae_humidity"),
        )
        .where(F.col("matched") > 0)
    )


def by_run(forecasts: DataFrame, dimension: DataFrame) -> DataFrame:
    """``forecasts`` dealt to tasks by run; a run with many station-hours goes to several tasks."""
    hours = forecasts.groupBy("run_id").count().agg(F.max("count")).first()[0] or 0
    stations = dimension.groupBy("city").count().agg(F.max("count")).first()[0] or 0
    part = F.pmod(F.xxhash64("city", "ts"), F.lit(1 + hours * stations // PREDICTIONS_PER_TASK))
    tasks = int(forecasts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return forecasts.repartition(tasks, "run_id", part)


def score_forecasts(
    forecast_rows: DataFrame,
    dimension: DataFrame,
    stats: DataFrame,
    weights: list[float],
    intercept: float,
) -> DataFrame:
    """Every station of a city scored for every forecast hour of every run in ``forecast_rows``.

    The station dimension (one row per station) is broadcast after a size check and fanned
    out by city. ``stats`` are the stored training statistics, never recomputed here. Rows come
    clustered by run: the forecasts are, before each is copied for every station.
    """
    f = distinct_forecasts(forecast_rows).select(
        "run_id", "city", date_time_ts("date", "time").alias("ts"), *FORECAST_MEASURES
    )
    dim = sized_broadcast(dimension.select("station_id", "name", "city", "dock_count"))
    fanned = by_run(f, dim).join(dim, "city").select("*", *z_columns(stats), F.weekday("ts").alias("day_of_week"))
    return fanned.select("*", predict(weights, intercept).alias("prediction")).select(*PREDICTIONS.fieldNames())


def latest_run(predictions: DataFrame) -> DataFrame:
    """The rows of the greatest run_id present (run ids sort as text in time order)."""
    newest = predictions.select(F.max("run_id")).scalar()
    return predictions.where(F.col("run_id") == newest)


def predicted_shortage_summary(predictions: DataFrame) -> DataFrame:
    """Per run and city: station-hours, predicted empty, unscored, and the empty share of the scored."""
    p = F.col("prediction")
    counts = predictions.groupBy("run_id", "city").agg(
        F.count(F.lit(1)).alias("station_hours"),
        F.count(F.when(p == 1, 1)).alias("predicted_empty"),
        F.count(F.when(p.isNull(), 1)).alias("unscored"),
    )
    return counts.select(
        "*",
        F.try_divide(
            F.col("predicted_empty").cast("double"), F.col("station_hours") - F.col("unscored")
        ).alias("empty_share"),
    )

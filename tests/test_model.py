"""The classifier on a planted signal, its store, and clear failure on one label."""

import datetime as dt
import os

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from dockcast.operators import model, training
from dockcast.plans import backtest
from dockcast.plans.training import training_table

JOINED = (
    "station_id bigint, ts timestamp_ntz, bikes_available int, docks_available int, dock_count int, city string, "
    "temperature double, humidity double, pressure double, visibility double, precip_intensity double, wind_speed double"
)


def planted(spark):
    """Made-up readings: 10 stations x 14 days x 24 hours; stations 0-2 are always empty."""
    rows = []
    start = dt.datetime(2024, 1, 1)
    for sid in range(10):
        for h in range(14 * 24):
            ts = start + dt.timedelta(hours=h)
            bikes = 0 if sid < 3 else 5 + (h % 7)
            rows.append((sid, ts, bikes, 10, 15, "X", 50.0 + h % 20, 0.5 + (h % 5) / 10, 1010.0 + h % 9, 9.0, 0.0, 3.0 + h % 4))
    return spark.createDataFrame(rows, JOINED)


def test_planted_signal_is_learned_and_reloads(spark, scratch):
    joined = planted(spark)
    stats = training.weather_normalization_stats(joined)
    rows = training.training_rows(joined, stats)
    feats = training.assemble_features(training.balance_classes(rows, 42))
    fitted = model.fit_linear_svc(feats)
    scored = fitted.transform(feats.select(array_to_vector("features").alias("features"), "label"))
    error = model.training_error(scored).first()["training_error"]
    assert error < 0.05

    version = model.save_model(model.new_version(os.path.join(scratch, "models")), stats, model=fitted)
    reloaded = model.load_model(version)
    w, b = model.load_weights(spark, version)
    expr = rows.select(*training.TRAINING_KEY, model.predict(w, b).alias("expected"))
    by_model = reloaded.transform(
        training.assemble_features(rows).select(*training.TRAINING_KEY, array_to_vector("features").alias("features"))
    )
    mismatches = by_model.join(expr, training.TRAINING_KEY).where(F.col("prediction").cast("int") != F.col("expected"))
    assert mismatches.count() == 0
    assert model.load_stats(spark, version).first()["temperature_mean"] == stats.first()["temperature_mean"]


def test_one_label_fails_clearly(spark):
    joined = planted(spark).where("station_id >= 3")
    stats = training.weather_normalization_stats(joined)
    feats = training.assemble_features(training.training_rows(joined, stats))
    with pytest.raises(ValueError, match="both labels"):
        model.fit_linear_svc(feats)


def test_stats_nulls_for_tiny_input(spark):
    one = planted(spark).limit(1)
    s = training.weather_normalization_stats(one).first()
    assert s["temperature_sd"] is None and s["temperature_mean"] is not None
    empty = training.weather_normalization_stats(planted(spark).where("false")).first()
    assert all(v is None for v in empty)


def test_backtest_trains_on_earlier_releases_only(spark, small_dir, scratch):
    rows = backtest.backtest_no_bikes_model(spark, small_dir, scratch).collect()
    assert [r["release"] for r in rows] == ["202408", "202508"]
    table, _ = training_table(spark, small_dir, os.path.join(scratch, "table"))
    months = {r["m"]: (r["n"], r["p"]) for r in table.groupBy(F.substring(F.col("ts").cast("string"), 1, 7).alias("m")).agg(
        F.count("*").alias("n"), F.count_if(F.col("label") == 1.0).alias("p")).collect()}
    for row, first, last in zip(rows, ("2024-03", "2024-09"), ("2024-08", "9999"), strict=True):
        tested = [v for m, v in months.items() if first <= m <= last]
        assert row["train_rows"] == sum(n for m, (n, _) in months.items() if m < first)
        assert (row["test_rows"], row["positives"]) == tuple(map(sum, zip(*tested, strict=True)))
        assert 0 <= row["balanced_error"] < 0.5


def test_backtest_without_a_label_gives_counts_only(spark, scratch):
    joined = planted(spark).withColumn("release", F.when(F.col("station_id") >= 3, "202402").otherwise("202408"))
    row = backtest.backtest_release(joined, "202408", scratch).first()
    assert row.asDict() == {"release": "202408", "train_rows": 7 * 336, "test_rows": 3 * 336, "positives": 3 * 336,
                            "caught": None, "false_alarms": None, "balanced_error": None}

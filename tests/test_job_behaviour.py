"""Job-level guarantees: reruns replace, single runs replace only themselves, the quarantine
and the clean load cover every reading, and training without both labels saves nothing."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dockcast.functions import reading_time
from dockcast.plans import scoring, status, training
from dockcast.sources.landing import landing_path, read_landing


def test_scoring_one_run_replaces_only_that_run(spark, small_dir, scratch):
    runs = [r[0] for r in read_landing(spark, small_dir, "forecast_rows").select("run_id").distinct().orderBy("run_id").limit(2).collect()]
    a = scoring.score_forecast_run(spark, small_dir, runs[0], scratch).count()
    b = scoring.score_forecast_run(spark, small_dir, runs[1], scratch).count()
    again = scoring.score_forecast_run(spark, small_dir, runs[0], scratch).count()
    stored = scoring.read_predictions(spark, os.path.join(scratch, "predictions"))
    counts = {r["run_id"]: r["count"] for r in stored.groupBy("run_id").count().collect()}
    assert counts == {runs[0]: a, runs[1]: b} and again == a
    latest = scoring.read_export(spark, os.path.join(scratch, "latest"))
    assert {r[0] for r in latest.select("run_id").distinct().collect()} == {runs[0]}


def test_quarantine_and_clean_rows_cover_every_reading(spark, small_dir, scratch):
    raw = read_landing(spark, small_dir, "status_readings")
    quarantined = status.quarantine_status_rows(spark, small_dir, scratch).count()
    listed = read_landing(spark, small_dir, "station_snapshots").select("station_id").distinct()
    clean = (
        raw.join(listed, "station_id", "left_semi")
        .where(reading_time("time").isNotNull())
        .where(F.col("bikes_available").isNotNull() & F.col("docks_available").isNotNull())
        .where((F.col("bikes_available") >= 0) & (F.col("docks_available") >= 0))
        .count()
    )
    assert clean + quarantined == raw.count()


def test_training_without_both_labels_saves_nothing(spark, small_dir, scratch):
    tables = os.path.join(scratch, "tables")
    os.makedirs(tables)
    for t in ["locations", "station_snapshots", "weather_docs", "forecast_rows", "trips", "daily_weather"]:
        os.symlink(landing_path(small_dir, t), landing_path(tables, t))
    readings = pq.read_table(landing_path(small_dir, "status_readings"))
    keep = pc.fill_null(pc.greater(readings["bikes_available"], 0), True)  # no reading without bikes
    pq.write_table(readings.filter(keep), landing_path(tables, "status_readings"))
    out = os.path.join(scratch, "out")
    with pytest.raises(ValueError, match="both labels"):
        training.train_no_bikes_model(spark, tables, out)
    assert not os.path.exists(os.path.join(out, "models"))

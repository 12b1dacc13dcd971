"""Stored models and what uses them: changed inputs, restarts, the hourly run and the round trip."""

import datetime as dt
import os

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from dockcast.operators import forecast, model, training, weather
from dockcast.operators.forecast import flatten_forecast_replies
from dockcast.plans import scoring, shortages
from dockcast.plans import training as plans
from dockcast.schemas import FORECAST_MEASURES
from dockcast.sources.landing import landing_path, read_landing
from dockcast.sources.tables import write_partitions
from dockcast.streaming import forecast as stream


def copied(spark, small_dir, folder, *names):
    for name in names:
        read_landing(spark, small_dir, name).coalesce(1).write.parquet(landing_path(folder, name))
    return folder


def test_changed_tables_lead_to_new_statistics(spark, small_dir, scratch):
    tables = copied(spark, small_dir, f"{scratch}/tables", "status_readings", "station_snapshots", "weather_docs")
    first = plans.fixed_model(spark, tables, f"{scratch}/out")
    assert plans.fixed_model(spark, tables, f"{scratch}/out") == first
    late = read_landing(spark, small_dir, "status_readings").limit(5)
    late.write.mode("append").parquet(landing_path(tables, "status_readings"))
    second = plans.fixed_model(spark, tables, f"{scratch}/out")
    assert second != first and plans.fixed_model(spark, tables, f"{scratch}/out") == second


def test_stream_restarts_after_a_stop_while_its_model_was_stored(spark, small_dir, scratch, monkeypatch):
    create = type(spark).createDataFrame

    def stopped(self, data, schema=None, *args, **options):
        if "coefficients" in str(schema):
            raise KeyboardInterrupt  # between the statistics and the weights
        return create(self, data, schema, *args, **options)

    monkeypatch.setattr(type(spark), "createDataFrame", stopped)
    try:
        stream.score_forecast_stream(spark, small_dir, scratch)
        raise AssertionError("the stop did not happen")
    except KeyboardInterrupt:
        monkeypatch.undo()
    streamed = stream.score_forecast_stream(spark, small_dir, scratch)
    batch = scoring.score_all_forecast_runs(spark, small_dir, f"{scratch}/batch")
    keys = ["run_id", "station_id", "ts", "prediction"]
    assert streamed.count() == batch.count() > 0
    assert streamed.select(keys).exceptAll(batch.select(keys)).count() == 0


def test_round_trip_scores_each_stored_row_both_ways_without_a_join(spark, small_dir, scratch):
    report = plans.model_store_roundtrip(spark, small_dir, scratch)
    assert "Join" not in report._jdf.queryExecution().executedPlan().toString()
    features = spark.read.parquet(f"{scratch}/features")
    version = report.first()["version"]
    weights, intercept = model.load_weights(spark, version)
    other = [-w for w in weights], -intercept
    scored = model.load_model(version).transform(features)
    differing = lambda w, b: scored.where(F.col("prediction").cast("int") != model.predict(w, b)).count()
    assert differing(weights, intercept) == 0 and differing(*other) == features.count() > 0


def test_sparse_vectors_hold_the_assembled_features(spark):
    schema = "station_id long, ts timestamp_ntz, bikes_available int, docks_available int, label double, day_of_week int, " + ", ".join(f"{z} double" for z in training.VECTOR_WEATHER_ORDER)
    rows = [(sid, dt.datetime(2024, 1, 1), 1, 2, 0.0, day, 0.5, 0.0, 1.5, 0.0, 0.0, 2.0) for day, sid in enumerate((0, 99, 100, -1, 7, 84, 50))]
    table = spark.createDataFrame(rows, schema)
    sparse = training.feature_vectors(table)
    assert {type(r["features"]).__name__ for r in sparse.collect()} == {"SparseVector"}
    listed = sparse.withColumn("features", vector_to_array("features"))
    assert sorted(listed.collect()) == sorted(training.assemble_features(table).collect())


def test_features_job_returns_sparse_vectors_of_the_same_values(spark, small_dir, scratch):
    found = plans.assemble_features(spark, small_dir, scratch)
    assert {type(r["features"]).__name__ for r in found.select("features").collect()} == {"SparseVector"}
    joined, stats = (spark.read.parquet(f"{scratch}/{name}") for name in ("joined", "stats"))
    want = training.assemble_features(training.training_rows(joined, stats))
    listed = found.withColumn("features", vector_to_array("features"))
    assert listed.columns == want.columns and listed.count() == want.count()
    assert listed.exceptAll(want).count() == 0


def test_sparse_features_keep_rows_with_unknown_measures(spark):
    schema = "station_id long, ts timestamp_ntz, bikes_available int, docks_available int, label double, day_of_week int, " + ", ".join(f"{z} double" for z in training.VECTOR_WEATHER_ORDER)
    row = (3, dt.datetime(2024, 1, 1), 1, 2, 0.0, 0, float("nan"), None, 1.5, 0.0, 0.0, 2.0)
    features = training.assemble_features(spark.createDataFrame([row], schema), sparse=True).first()["features"]
    assert features.size == 113 and list(features.indices) == [3, 100, 101, 102, 105, 106]
    assert [str(v) for v in features.values] == ["1.0", "nan", "nan", "1.5", "2.0", "1.0"]


def test_hourly_run_reports_publishes_and_repeats(spark, small_dir, scratch):
    report = {r["run_id"]: r for r in shortages.run_prediction(spark, small_dir, scratch).collect()}
    replies = read_landing(spark, small_dir, "forecast_replies")
    hours = {r["run_id"]: (r["n"], r["cities"]) for r in flatten_forecast_replies(replies).groupBy("run_id").agg(F.count("*").alias("n"), F.countDistinct("city").alias("cities")).collect()}
    cities = {r["run_id"]: r["n"] for r in replies.groupBy("run_id").agg(F.countDistinct("city").alias("n")).collect()}
    assert {run: (r["replies"], r["unusable"], r["forecast_hours"]) for run, r in report.items()} == {
        run: (n, n - hours.get(run, (0, 0))[1], hours.get(run, (0, 0))[0]) for run, n in cities.items()}
    published = [run for run, r in report.items() if r["published"]]
    assert published == [max(run for run, r in report.items() if r["predictions"])] and published[0] < max(report)
    latest = scoring.read_export(spark, os.path.join(scratch, "latest"))
    assert {r[0] for r in latest.select("run_id").distinct().collect()} == set(published) and latest.count() == report[published[0]]["predictions"]
    assert {r["run_id"]: r for r in shortages.run_prediction(spark, small_dir, scratch).collect()} == report


def test_large_run_is_written_by_several_tasks(spark, scratch):
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        rows = spark.range(0, 200_000, 1, 8).select(F.when(F.col("id") < 10, "small").otherwise("large").alias("run_id"), F.xxhash64("id").alias("x"))
        for _ in range(2):
            write_partitions(rows, f"{scratch}/runs", "run_id")
        write_partitions(rows.where("run_id = 'small'").limit(3), f"{scratch}/runs", "run_id")
        stored = spark.read.parquet(f"{scratch}/runs")
        assert {r["run_id"]: r["count"] for r in stored.groupBy("run_id").count().collect()} == {"small": 3, "large": 199_990}
        assert stored.where("run_id = 'large'").select("_metadata.file_path").distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)


def test_documents_that_repeat_a_key_are_used(spark):
    # Made-up documents for the test.
    entry = '{"time": 1700000000, "temperature": 1, "temperature": 2.5, "humidity": 0.5, "visibility": 9, "pressure": 1000, "precipIntensity": 0, "precipProbability": 0, "apparentTemperature": 1, "windSpeed": 1}'
    body = f'{{"latitude": 1, "latitude": 3, "longitude": 2, "hourly": {{"data": [{entry}]}}}}'
    docs = spark.createDataFrame([("2023-11-14/weather_X.json", None, body)], "path string, fetched_at timestamp_ntz, body string")
    assert weather.weather_doc_rejects(docs).count() == 0
    assert [(r["latitude"], r["temperature"]) for r in weather.load_weather_history(docs).collect()] == [(3.0, 2.5)]
    replies = spark.createDataFrame([("r", "X", body), ("r", "Y", body + " rest")], "run_id string, city string, body string")
    assert [(r["city"], r["temperature"]) for r in flatten_forecast_replies(replies).collect()] == [("X", 2.5)]


@pytest.mark.parametrize(("most", "tasks"), [(1_000_000, 1), (20, 2)])
def test_predictions_come_clustered_by_run(spark, monkeypatch, most, tasks):
    monkeypatch.setattr(forecast, "PREDICTIONS_PER_TASK", most)
    hours = [(f"2024-03-0{run}-00-00", "X", "2024-03-09", f"{hour:02d}:00", *[1.0] * 6) for run in range(1, 7) for hour in range(20)]
    rows = spark.createDataFrame(hours, "run_id string, city string, date string, time string, " + ", ".join(f"{m} double" for m in FORECAST_MEASURES))
    stations = spark.createDataFrame([(1, "A", "X", 10), (2, "B", "X", 10)], "station_id long, name string, city string, dock_count int")
    stats = training.weather_normalization_stats(rows)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        scored = forecast.score_forecasts(rows, stations, stats, *model.fixed_weights())
        found = scored.select("run_id", F.spark_partition_id().alias("task")).groupBy("run_id").agg(F.count("*"), F.count_distinct("task")).collect()
    finally:
        spark.conf.unset(coalesce)
    assert len(found) == 6 and all(r[1] == 40 and r[2] <= tasks + (tasks > 1) for r in found)
    assert max(r[2] for r in found) >= tasks


def test_training_export_is_compressed_and_whole(spark, small_dir, scratch):
    rows = plans.build_training_table(spark, small_dir, scratch)
    export = f"{scratch}/training_csv"
    assert {f.rsplit(".", 2)[1:] == ["csv", "gz"] for f in os.listdir(export) if f.startswith("part-")} == {True}
    assert spark.read.option("header", True).csv(export).count() == rows.count() > 0

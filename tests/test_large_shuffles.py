"""Shuffles of readings: one for each job, to as many tasks as the rows need (all rows made up for the tests)."""

import os

import pytest
from pyspark.sql import functions as F

from dockcast.operators import episodes, status
from dockcast.plans import training
from dockcast.schemas import STATUS_READINGS


@pytest.fixture(scope="module")
def landed(spark):
    rows = [(s, n % 3, 5, f"2024-01-{1 + n // 8:02d} {n % 8:02d}:00:01", "202402") for s in range(6) for n in range(40)]
    return spark.createDataFrame(rows + rows[:50], STATUS_READINGS)


def shuffles(df):
    """Shuffles in the plan before it runs."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_statistics_alone_do_not_store_the_joined_readings(spark, small_dir, scratch):
    version = training.save_fixed_model(spark, small_dir, scratch)
    assert os.path.isdir(version) and not os.path.exists(f"{scratch}/joined")


def test_episodes_keep_only_the_ends_of_runs(landed, monkeypatch):
    plans = []
    frame = type(landed)
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self: plans.append(shuffles(self)) or checkpoint(self))
    found = episodes.empty_station_episodes(status.parse_readings(landed, 5))
    assert found.agg(F.count("*"), F.sum("readings")).first()[:] == (84, 84)
    assert plans == [1]


def test_readings_of_a_station_and_day_are_dealt_to_one_task(landed):
    readings = status.parse_readings(landed, 5)
    placed = readings.groupBy("station_id", "date", F.spark_partition_id().alias("task")).count()
    assert readings.count() == 240
    assert placed.count() == 30
    assert shuffles(readings.groupBy("station_id", "date").count()) == 1


def test_copies_do_not_change_the_share_of_empty_stations(spark, landed):
    dimension = spark.createDataFrame([(s, "A") for s in range(6)], "station_id bigint, city string")
    weather = spark.createDataFrame([], "city string, ts timestamp_ntz, temperature double, precip_intensity double")
    share = lambda hourly: status.city_hourly_empty_share(hourly, dimension, weather, 5)
    copies = status.hourly_readings(status.timed_on_the_hour(landed))
    assert copies.count() == 290
    assert sorted(share(copies).collect()) == sorted(share(status.load_hourly_status(landed)).collect())


def test_names_are_looked_up_once_a_day_of_a_station(spark, landed, monkeypatch):
    stations = spark.createDataFrame([(s, "202402", f"S{s // 2}") for s in range(5)], "station_id bigint, release string, name string")
    readings, looked_up, named = status.parse_readings(landed, 5), [], status.named
    exact = status.daily_station_availability(readings, stations)
    monkeypatch.setattr(status, "named", lambda table, *a: looked_up.append(table.count()) or named(table, *a))
    sketched = status.sketched_availability(status.availability_sketches(readings, stations))
    others = ["date", "name", "no_bikes_share", "no_docks_share", "samples"]
    rows = lambda df: sorted(df.select(others).collect(), key=str)
    assert rows(sketched) == rows(exact) and len(rows(exact)) == 20
    assert looked_up == [30]

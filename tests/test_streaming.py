"""Streams over files that land in several rounds equal the batch jobs, across restarts."""

import os

import pyarrow.parquet as pq

from compare import normalised
from dockcast.plans import scoring
from dockcast.plans.common import hourly, readings
from dockcast.plans.weather import load_weather_history
from dockcast.sources.landing import landing_path
from dockcast.streaming.forecast import score_forecast_stream
from dockcast.streaming.status import stream_daily_availability_counts, stream_hourly_status
from dockcast.streaming.weather import stream_weather_history, streamed_weather_rejects
from dockcast.operators.weather import weather_doc_rejects
from dockcast.sources.landing import read_landing
from pyspark.sql import functions as F

TABLES = ["locations", "station_snapshots", "status_readings", "weather_docs", "forecast_rows", "trips", "daily_weather"]


def landing_copy(small_dir, scratch, streamed, parts):
    """A tables folder whose ``streamed`` table is a folder of ``parts`` slices in landing order;
    the other tables link to the small tables. Returns (folder, list of slice tables)."""
    tables = os.path.join(scratch, "tables")
    os.makedirs(tables)
    for t in TABLES:
        if t != streamed:
            os.symlink(landing_path(small_dir, t), landing_path(tables, t))
    source = pq.read_table(landing_path(small_dir, streamed))
    n = source.num_rows
    slices = [source.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]
    os.makedirs(landing_path(tables, streamed))
    return tables, slices


def land(tables, name, slices, upto, done):
    for i in range(done, upto):
        pq.write_table(slices[i], os.path.join(landing_path(tables, name), f"part-{i:03d}.parquet"))
    return upto


def same_rows(a, b):
    return normalised(a.collect()) == normalised(b.collect())


def test_hourly_status_stream_equals_batch(spark, small_dir, scratch):
    tables, slices = landing_copy(small_dir, scratch, "status_readings", 5)
    out = os.path.join(scratch, "out")
    done = land(tables, "status_readings", slices, 2, 0)
    stream_hourly_status(spark, tables, out, max_files_per_trigger=1)
    done = land(tables, "status_readings", slices, 5, done)
    got = stream_hourly_status(spark, tables, out, max_files_per_trigger=2)
    assert same_rows(got, hourly(spark, small_dir))
    again = stream_hourly_status(spark, tables, out)  # restart with nothing new
    assert same_rows(again, hourly(spark, small_dir))


def test_daily_counts_stream_equals_batch(spark, small_dir, scratch):
    tables, slices = landing_copy(small_dir, scratch, "status_readings", 4)
    out = os.path.join(scratch, "out")
    done = land(tables, "status_readings", slices, 1, 0)
    stream_daily_availability_counts(spark, tables, out)
    land(tables, "status_readings", slices, 4, done)
    got = stream_daily_availability_counts(spark, tables, out, max_files_per_trigger=1)
    want = (
        readings(spark, small_dir)
        .groupBy("station_id", F.to_date("reading_time").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(F.col("bikes_available") == 0, 1)).alias("no_bikes"),
            F.count(F.when(F.col("docks_available") == 0, 1)).alias("no_docks"),
        )
    )
    assert same_rows(got, want)


def test_weather_stream_equals_batch(spark, small_dir, scratch):
    tables, slices = landing_copy(small_dir, scratch, "weather_docs", 3)
    out = os.path.join(scratch, "out")
    done = land(tables, "weather_docs", slices, 1, 0)
    stream_weather_history(spark, tables, out)
    land(tables, "weather_docs", slices, 3, done)
    # A path delivered again later adds nothing.
    pq.write_table(slices[0], os.path.join(landing_path(tables, "weather_docs"), "part-again.parquet"))
    got = stream_weather_history(spark, tables, out)
    assert same_rows(got, load_weather_history(spark, small_dir, os.path.join(scratch, "batch")))
    rejects = weather_doc_rejects(read_landing(spark, small_dir, "weather_docs"))
    assert same_rows(streamed_weather_rejects(spark, out), rejects)


def test_forecast_stream_equals_batch_and_publishes_latest(spark, small_dir, scratch):
    tables, slices = landing_copy(small_dir, scratch, "forecast_rows", 4)
    out = os.path.join(scratch, "out")
    done = land(tables, "forecast_rows", slices, 2, 0)
    score_forecast_stream(spark, tables, out, max_files_per_trigger=1)
    land(tables, "forecast_rows", slices, 4, done)
    got = score_forecast_stream(spark, tables, out, max_files_per_trigger=1)
    batch_out = os.path.join(scratch, "batch")
    want = scoring.score_all_forecast_runs(spark, small_dir, batch_out)
    assert same_rows(got, want)
    latest = scoring.read_export(spark, os.path.join(out, "latest"))
    assert same_rows(latest, scoring.publish_latest(want, os.path.join(scratch, "export")))


def test_empty_run_keeps_previous_export(spark, small_dir, scratch):
    batch_out = os.path.join(scratch, "batch")
    stored = scoring.score_all_forecast_runs(spark, small_dir, batch_out)
    export = os.path.join(scratch, "export")
    first = scoring.publish_latest(stored, export).count()
    assert first > 0
    assert scoring.publish_latest(stored.where("false"), export).count() == 0
    assert scoring.read_export(spark, export).count() == first


def test_daily_counts_keep_one_state_row_per_station_and_day(spark, scratch):
    """Readings made up for the test, with unknown, negative and very large counts, land twice."""
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    plain = [(7, minute % 3, 5, f"2024-03-01 10:{minute:02d}:01", "202408") for minute in range(60)]
    odd = [(8, bikes, docks, "2024-03-01 10:00:00", "202408") for bikes in (0, -1, None, 1 << 23, 2**31 - 1) for docks in (0, None, -(2**31))]
    schema = "station_id long, bikes_available int, docks_available int, time string, release string"
    for rows in (plain[:40] + odd[:9], plain[20:] + odd[3:] + plain[:1]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing_path(tables, "status_readings"))
        got = stream_daily_availability_counts(spark, tables, out)
    assert sorted(tuple(r)[:1] + tuple(r)[2:] for r in got.collect()) == [(7, 60, 20, 0), (8, 15, 3, 5)]
    states = spark.read.format("state-metadata").load(f"{out}/_checkpoint").select("operatorId").collect()
    kept = [spark.read.format("statestore").option("operatorId", s[0]).load(f"{out}/_checkpoint").where("key.station_id = 7").count() for s in states]
    assert sum(kept) == 1

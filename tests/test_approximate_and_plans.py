"""Approximate aggregates stay within their rank and error bounds; plans stay in the JVM;
results do not depend on the session time zone."""

import io
import contextlib
from collections import defaultdict

from pyspark.sql import functions as F

from compare import normalised
from dockcast.functions import mdy_date
from dockcast.operators.trips import distinct_trips
from dockcast.plans import scoring, status, trips
from dockcast.operators.status import named_readings
from dockcast.plans.common import readings, stations
from dockcast.sources.landing import read_landing


def within_rank(values, q, got):
    """``got`` is a value whose 1-based rank r in ascending order has |r - q n| <= 0.01 n + 1."""
    values = sorted(values)
    n = len(values)
    if n == 0:
        return got is None
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_approx_trip_duration_quantiles(spark, small_dir):
    got = {r["date"]: r for r in trips.approx_trip_duration_quantiles(spark, small_dir).collect()}
    by_date = defaultdict(list)
    counts = defaultdict(int)
    rows = distinct_trips(read_landing(spark, small_dir, "trips")).select(
        mdy_date("start_date").alias("date"), "duration").collect()
    for r in rows:
        counts[r["date"]] += 1
        if r["duration"] is not None:
            by_date[r["date"]].append(r["duration"])
    assert set(got) == set(counts)
    for d, r in got.items():
        assert r["trips"] == counts[d]
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert within_rank(by_date[d], q, r[col]), (d, col)


def test_approx_daily_availability_medians(spark, small_dir):
    exact = {(r["date"], r["name"]): r for r in status.daily_station_availability(spark, small_dir).collect()}
    approx = status.approx_daily_availability(spark, small_dir).collect()
    assert len(approx) == len(exact)
    dated = readings(spark, small_dir).select("station_id", F.to_date("reading_time").alias("date"),
                                              "bikes_available", "docks_available")
    from dockcast.operators.status import assign_release, release_periods

    st = stations(spark, small_dir)
    named = assign_release(dated, "date", release_periods(st)).join(
        st.select("station_id", "release", "name"), ["station_id", "release"], "left")
    values = defaultdict(lambda: ([], []))
    for r in named.collect():
        b, d = values[(r["date"], r["name"])]
        if r["bikes_available"] is not None:
            b.append(r["bikes_available"])
        if r["docks_available"] is not None:
            d.append(r["docks_available"])
    for r in approx:
        key = (r["date"], r["name"])
        e = exact[key]
        assert (r["samples"], r["no_bikes_share"], r["no_docks_share"]) == (e["samples"], e["no_bikes_share"], e["no_docks_share"])
        b, d = values[key]
        assert within_rank(b, 0.5, r["bikes_median"]) and within_rank(d, 0.5, r["docks_median"])


def test_months_are_merged_from_days(spark, small_dir):
    named = named_readings(readings(spark, small_dir), stations(spark, small_dir)).withColumn("date", F.trunc("date", "month"))
    months = {(r["date"], r["name"]): r for r in named.groupBy("date", "name").agg(
        F.collect_list("bikes_available").alias("b"), F.collect_list("docks_available").alias("d"), F.count("*").alias("n")).collect()}
    merged = status.approx_monthly_availability(spark, small_dir).collect()
    assert len(merged) == len(months) and max(r["n"] for r in months.values()) > 1000
    for r in merged:
        own = months[r["date"], r["name"]]
        assert r["samples"] == own["n"] and r["no_bikes_share"] == (own["b"].count(0) / len(own["b"]) if own["b"] else None)
        assert within_rank(own["b"], 0.5, r["bikes_median"]) and within_rank(own["d"], 0.5, r["docks_median"])


def test_approx_distinct_zips(spark, small_dir):
    got = trips.approx_daily_distinct_zips(spark, small_dir).collect()
    exact = {r["date"]: r for r in trips.trips_with_daily_weather(spark, small_dir).groupBy("date").agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("zip").alias("zips")).collect()}
    for r in got:
        e = exact[r["date"]]
        assert r["trips"] == e["trips"]
        bound = 1 if e["zips"] < 20 else 0.05 * e["zips"]
        assert abs(r["distinct_zips"] - e["zips"]) <= bound


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_plans_stay_in_the_jvm_and_broadcast_stations(spark, small_dir, scratch):
    daily = status.daily_station_availability(spark, small_dir)
    text = plan_text(daily)
    assert "BroadcastHashJoin" in text
    for df in [daily, scoring.score_all_forecast_runs(spark, small_dir, scratch),
               status.empty_station_episodes(spark, small_dir), trips.trips_with_daily_weather(spark, small_dir)]:
        t = plan_text(df)
        assert "BatchEvalPython" not in t and "ArrowEvalPython" not in t
    scan = plan_text(status.hourly_empty_profile(spark, small_dir))
    assert "ReadSchema: struct<station_id:bigint,bikes_available:int,docks_available:int,time:string>" in scan


def test_results_do_not_depend_on_session_zone(spark, small_dir):
    base = normalised(status.load_hourly_status(spark, small_dir).collect())
    from dockcast.plans.common import weather

    wbase = normalised(weather(spark, small_dir).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert normalised(status.load_hourly_status(spark, small_dir).collect()) == base
        assert normalised(weather(spark, small_dir).collect()) == wbase
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_results_survive_repartition(spark, small_dir):
    from dockcast.operators import episodes
    from dockcast.operators import status as status_ops
    from dockcast.operators import training as training_ops

    raw = read_landing(spark, small_dir, "status_readings")
    st = stations(spark, small_dir)
    base = status_ops.daily_station_availability(status_ops.parse_readings(raw), st)
    shuffled = status_ops.daily_station_availability(status_ops.parse_readings(raw.repartition(7)), st)
    assert normalised(base.collect()) == normalised(shuffled.collect())
    eps = episodes.empty_station_episodes(status_ops.parse_readings(raw))
    eps7 = episodes.empty_station_episodes(status_ops.parse_readings(raw.repartition(5, "time")))
    assert normalised(eps.collect()) == normalised(eps7.collect())
    # Made-up training rows: the kept set must not depend on partitioning.
    rows = spark.createDataFrame(
        [(i % 9, f"2024-01-{1 + i % 28:02d} {i % 24:02d}:00", 0 if i % 5 == 0 else 3, 2, 1.0 if i % 5 == 0 else 0.0)
         for i in range(400)],
        "station_id bigint, t string, bikes_available int, docks_available int, label double",
    ).select("station_id", F.col("t").cast("timestamp_ntz").alias("ts"), "bikes_available", "docks_available", "label")
    kept = normalised(training_ops.balance_classes(rows, 42).collect())
    assert kept == normalised(training_ops.balance_classes(rows.repartition(6), 42).collect())

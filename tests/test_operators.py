"""Operators on small hand-built tables (all rows made up for the tests)."""

import datetime as dt
import json
import random

import pandas as pd

from dockcast.operators import backfill, board, episodes, model, status, training, trips, weather
from dockcast.schemas import STATUS_READINGS, TRIPS, WEATHER_DOCS


def test_hourly_status_keeps_both_layouts_and_same_minute_readings(spark):
    rows = [
        (2, 0, 27, "2013/08/29 12:00:01", "201402"),
        (2, 0, 27, "2013-08-29 12:00:01", "201408"),  # the same reading landed again
        (2, 0, 27, "2013-08-29 12:00:03", "201408"),  # a second reading in the same minute
        (2, 3, 24, "2013/08/29 12:01:01", "201402"),
        (41, None, 0, "2014-03-01 00:00:02", "201408"),
        (41, 5, 0, "NA", "201408"),
    ]
    df = spark.createDataFrame(rows, STATUS_READINGS)
    got = sorted(status.load_hourly_status(df).collect(), key=str)
    assert [tuple(r) for r in got] == sorted(
        [
            (2, dt.datetime(2013, 8, 29, 12, 0), 0, 27),
            (2, dt.datetime(2013, 8, 29, 12, 0), 0, 27),
            (41, dt.datetime(2014, 3, 1, 0, 0), None, 0),
        ],
        key=str,
    )


def test_exact_median_and_samples(spark):
    rows = [(1, v, 1, "2024-01-01 10:00:00" if v is None else f"2024-01-01 10:0{i}:00", "202402")
            for i, v in enumerate([1, 2, 3, 10, None])]
    snaps = spark.createDataFrame(
        [(1, "A", 1.0, 1.0, 10, "X", "1/1/2023", "202402")],
        "station_id bigint, name string, lat double, long double, dockcount int, landmark string, installation string, release string",
    )
    from dockcast.operators.stations import load_station_snapshots

    readings = status.parse_readings(spark.createDataFrame(rows, STATUS_READINGS))
    out = status.daily_station_availability(readings, load_station_snapshots(snaps)).first()
    assert out["bikes_median"] == 2.5 and out["samples"] == 5 and out["name"] == "A"


def weather_doc(entries, lat=37.3, lon=-121.9):
    return json.dumps({"latitude": lat, "longitude": lon, "hourly": {"data": entries}})


def entry(epoch, **over):
    e = {"time": epoch, "summary": "Clear", "precipIntensity": 0, "precipProbability": 0, "temperature": 60.0,
         "apparentTemperature": 60.0, "humidity": 0.5, "windSpeed": 3.0, "visibility": 10.0, "pressure": 1014.0}
    e.update(over)
    return {k: v for k, v in e.items() if v is not None}


def test_weather_documents(spark):
    fetched = dt.datetime(2024, 1, 1)
    docs = spark.createDataFrame(
        [
            ("2013-11-03/weather_San_Jose.json", fetched,
             weather_doc([entry(1383465600, temperature=50.0), entry(1383469200, temperature=51.0),
                          entry(1383472800, precipProbability=None), entry(1383476400, summary=None),
                          entry(1383480000, summary="Rain, then clear")])),
            ("2013-11-03/weather_San_Jose.json", fetched, weather_doc([entry(1383465600, temperature=50.0)])),
            ("2013-11-04/weather_San_Jose.json", fetched, "{}"),
            ("2013-11-05/weather_San_Jose.json", fetched, "null"),
            ("2013-11-06/weather_San_Jose.json", fetched, '{"hourly": null}'),
            ("2013-11-07/weather_San_Jose.json", fetched, '{"hourly": {"data": [{"time": 1'),
            ("2013-11-08/weather_San_Jose.json", fetched, '{"hourly": {"data": []}}'),
        ],
        WEATHER_DOCS,
    )
    hist = {r["ts"]: r for r in weather.load_weather_history(docs).collect()}
    # 01:00 twice: the earlier epoch wins; an entry lacking a measure is dropped.
    assert hist[dt.datetime(2013, 11, 3, 1, 0)]["temperature"] == 50.0
    assert len(hist) == 3
    assert hist[dt.datetime(2013, 11, 3, 3, 0)]["summary"] is None
    assert hist[dt.datetime(2013, 11, 3, 4, 0)]["summary"] == "Rain, then clear"
    rejects = {r["path"][:10]: r["reason"] for r in weather.weather_doc_rejects(docs).collect()}
    assert rejects == {"2013-11-04": "no_hourly_data", "2013-11-05": "no_hourly_data",
                       "2013-11-06": "no_hourly_data", "2013-11-07": "not_json", "2013-11-08": "no_hourly_data"}
    locs = spark.createDataFrame([("San_Jose", "San Jose", 37.3, -121.9)], "city string, display_name string, latitude double, longitude double")
    missing = backfill.missing_weather_days(docs, locs, "2013-11-03", "2013-11-05").collect()
    assert sorted(r["date"] for r in missing) == [dt.date(2013, 11, 4), dt.date(2013, 11, 5)]


def test_backfill_budget(spark):
    rows = [(dt.date(2024, 1, d), f"c{i}") for d, n in [(1, 5), (2, 5), (3, 1), (4, 8), (5, 1)] for i in range(n)]
    missing = spark.createDataFrame(rows, "date date, city string")
    locs = spark.createDataFrame([(f"c{i}", f"c{i}", 1.0, 2.0) for i in range(8)],
                                 "city string, display_name string, latitude double, longitude double")
    plan = backfill.weather_backfill_plan(missing, locs, budget=6).collect()
    assert {r["date"] for r in plan} == {dt.date(2024, 1, 1)}
    assert {r["requests_so_far"] for r in plan} == {5}
    assert plan[0]["target_path"].startswith("2024-01-01/weather_c")
    runs = {r["date"]: r["run"] for r in backfill.backfill_run_schedule(missing, budget=6).collect()}
    assert runs == {dt.date(2024, 1, d): run for d, run in [(1, 1), (2, 2), (3, 2), (4, 3), (5, 4)]}


def brute_force_episodes(pdf):
    out = []
    pdf = pdf[pdf.bikes_available.notna()].sort_values(
        ["station_id", "reading_time", "bikes_available", "docks_available"], na_position="first")
    for sid, g in pdf.groupby("station_id"):
        recs = list(g.itertuples())
        i = 0
        while i < len(recs):
            if recs[i].bikes_available == 0:
                j = i
                while j + 1 < len(recs) and recs[j + 1].bikes_available == 0:
                    j += 1
                rec = recs[j + 1].reading_time if j + 1 < len(recs) else None
                out.append((sid, recs[i].reading_time, recs[j].reading_time, j - i + 1, rec))
                i = j + 1
            else:
                i += 1
    return sorted(out, key=str)


def test_episodes_match_brute_force_across_midnight(spark):
    rng = random.Random(7)
    rows, seen = [], set()
    start = dt.datetime(2024, 1, 1, 20, 0)
    for sid in [1, 2, 70]:
        t = start
        for _ in range(400):
            t += dt.timedelta(minutes=rng.choice([1, 7, 30, 90, 240]))
            bikes = rng.choice([0, 0, 0, 1, 2, -1, None])
            docks = rng.choice([0, 5, None])
            key = (sid, t, bikes, docks)
            if key not in seen:
                seen.add(key)
                rows.append(key)
    df = spark.createDataFrame(rows, "station_id bigint, reading_time timestamp_ntz, bikes_available int, docks_available int")
    got = sorted((tuple(r) for r in episodes.empty_station_episodes(df).collect()), key=str)
    pdf = pd.DataFrame(rows, columns=["station_id", "reading_time", "bikes_available", "docks_available"])
    want = [(s, a.to_pydatetime(), b.to_pydatetime(), n, None if r is None else r.to_pydatetime())
            for s, a, b, n, r in brute_force_episodes(pdf)]
    assert got == sorted(want, key=str)


def test_z_features_and_feature_vector(spark):
    rows = [(sid, dt.datetime(2024, 1, 1 + i), 0 if i == 0 else 3, 5, 15, "X", t, 0.5, 1010.0, 7.0, 0.0, 2.0)
            for i, (sid, t) in enumerate([(0, 50.0), (99, 60.0), (100, 70.0)])]
    joined = spark.createDataFrame(
        rows,
        "station_id bigint, ts timestamp_ntz, bikes_available int, docks_available int, dock_count int, city string, "
        "temperature double, humidity double, pressure double, visibility double, precip_intensity double, wind_speed double",
    )
    stats = training.weather_normalization_stats(joined)
    rows = training.training_rows(joined, stats)
    by_id = {r["station_id"]: r for r in training.assemble_features(rows).join(rows, training.TRAINING_KEY).collect()}
    assert [round(by_id[i]["z_temperature"], 9) for i in (0, 99, 100)] == [1.0, 0.0, 1.0]
    assert {by_id[i]["z_humidity"] for i in by_id} == {0.0}
    assert by_id[0]["z_visibility"] == 0.0  # constant visibility: zero spread
    for sid, r in by_id.items():
        f = r["features"]
        assert len(f) == 113
        ones = [i for i in range(100) if f[i] == 1.0]
        assert ones == ([sid] if sid < 100 else [])
        assert f[106 + r["day_of_week"]] == 1.0 and sum(f[106:]) == 1.0
        assert f[100] == r["z_temperature"] and f[102] == r["z_visibility"] and f[103] == r["z_pressure"]


def test_balance_keeps_all_when_positives_dominate(spark):
    rows = [(i, dt.datetime(2024, 1, 1, i % 24), 0 if i < 8 else 3, 1, 1.0 if i < 8 else 0.0) for i in range(10)]
    df = spark.createDataFrame(rows, "station_id bigint, ts timestamp_ntz, bikes_available int, docks_available int, label double")
    assert training.balance_classes(df, 42).count() == 10


def test_sample_draw_is_md5_prefix(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 0, 0), 3, 4)],
                               "station_id bigint, ts timestamp_ntz, bikes_available int, docks_available int")
    import hashlib

    expected = int(hashlib.md5(b"42|1|2024-01-01 00:00|3|4").hexdigest()[:8], 16) / 2**32
    assert abs(df.select(training.sample_draw(42)).first()[0] - expected) < 1e-15


def test_prediction_rules(spark):
    cols = "station_id bigint, day_of_week int, " + ", ".join(f"{z} double" for z in training.VECTOR_WEATHER_ORDER)
    df = spark.createDataFrame([(5, 0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0), (5, 0, 1.0, None, 1.0, 1.0, 1.0, 1.0)], cols)
    zeros = df.select(model.predict([0.0] * 113, 0.0).alias("p")).collect()
    assert [r["p"] for r in zeros] == [0, None]
    w, b = model.fixed_weights()
    m = df.select(model.margin(w, b)).first()[0]
    x = [0.0] * 113
    x[5] = 1.0
    x[100:106] = [1.0] * 6
    x[106] = 1.0
    assert abs(m - (b + sum(wi * xi for wi, xi in zip(w, x)))) < 1e-12


def test_board_slots_across_midnight(spark):
    start = dt.datetime(2025, 9, 1, 18, 0)
    rows = []
    for h in range(13):
        for name, sid in [("A St", 1), ("B St", 2)]:
            if (h, name) == (3, "B St"):
                continue  # one cell absent
            rows.append(("r1", sid, start + dt.timedelta(hours=h), name, "North_Calder", 60.4 + h, 0.555, 9.5, 1016.5, 0.0, 4.5, 1 if h % 2 else 0))
    latest = spark.createDataFrame(
        rows,
        "run_id string, station_id bigint, ts timestamp_ntz, name string, city string, temperature double, "
        "humidity double, visibility double, pressure double, precip_intensity double, wind_speed double, prediction int",
    )
    slots = board.next_forecast_slots(latest).orderBy("slot").collect()
    assert len(slots) == 12
    assert [s["date_label"] for s in slots if s["date_label"]] == ["09/01", "09/02"]
    assert slots[0]["time_label"] == "06:00 PM" and slots[6]["time_label"] == "12:00 AM"
    cells = board.board_cells(latest)
    grid = {r["name"]: r for r in board.availability_board(cells, board.next_forecast_slots(latest)).collect()}
    assert grid["B St"]["slot_4"] is None and grid["A St"]["slot_1"] == "available"
    assert grid["A St"]["slot_2"] == "unavailable"
    strip = {r["slot"]: r for r in board.city_weather_strip(cells, board.next_forecast_slots(latest)).collect()}
    assert strip[1]["temperature"] == "60°F" and strip[1]["humidity"] == "56%" and strip[1]["pressure"] == "1017 mb"
    assert strip[1]["city_label"] == "North Calder"


def test_trips_zip_join_keeps_unmatched(spark):
    trips_df = spark.createDataFrame(
        [(1, 60, "8/6/2013 14:13", "A", 1, "8/6/2013 14:20", "B", 2, 9, "Subscriber", "94107", "201402"),
         (1, 60, "8/6/2013 14:13", "A", 1, "8/6/2013 14:20", "B", 2, 9, "Subscriber", "94107", "201402"),
         (2, None, "8/6/2013 9:00", "A", 1, "8/7/2013 9:00", "B", 2, 9, None, "nil", "201402"),
         (3, 30, "8/6/2013 9:00", "A", 1, "8/6/2013 9:10", "B", 2, 9, "Customer", "94107-1234", "201402")],
        TRIPS,
    )
    dw = spark.createDataFrame([("8/6/2013", 70, 94107), ("8/6/2013", 70, 94107)], "date string, mean_temperature_f int, zip bigint")
    got = {r["trip_id"]: r for r in trips.trips_with_daily_weather(trips_df, dw).collect()}
    assert len(got) == 3 and got[1]["mean_temperature_f"] == 70 and got[2]["zip"] is None
    assert got[1]["matched"] and not got[3]["matched"]
    flow = {(r["station_id"], r["date"]): r for r in trips.station_daily_trip_flow(trips_df).collect()}
    assert flow[(2, dt.date(2013, 8, 7))]["arrivals"] == 1 and flow[(1, dt.date(2013, 8, 6))]["departures"] == 3
    summary = trips.daily_trip_summary(trips_df).first()
    assert summary["trips"] == 3 and summary["median_duration"] == 45.0

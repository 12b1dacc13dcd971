"""Shortage tables by hand-worked values, and values that a session's time zone must not change."""

import datetime
import hashlib

import pytest
from pyspark.sql import functions as F

from dockcast.operators import board, shortages, trips, weather
from dockcast.operators.training import sample_draw

PREDICTED = "run_id string, station_id long, ts timestamp_ntz, name string, city string, prediction int"


def _at(hour: int, day: int = 1) -> datetime.datetime:
    return datetime.datetime(2025, 9, day, hour)


def test_alerts_are_hours_that_were_expected_to_have_bikes(spark):
    rows = [
        ("r1", 1, _at(8), "A", "x", 0), ("r2", 1, _at(8), "A", "x", None), ("r3", 1, _at(8), "A", "x", 1), ("r4", 1, _at(8), "A", "x", 1),
        ("r1", 1, _at(9), "A", "x", 0), ("r3", 1, _at(9), "A", "x", 1), ("r1", 2, _at(8), "B", "x", 1), ("r3", 2, _at(7), "B", "x", 1),
    ]
    got = shortages.new_shortage_alerts(spark.createDataFrame(rows, PREDICTED)).collect()
    assert [tuple(r) for r in got] == [("r3", 1, "A", "x", _at(8), 2)]


def test_nearest_alternative_has_a_position_and_bikes(spark):
    rows = [("r", 1, _at(8), "A", "x", 1), ("r", 2, _at(8), "B", "x", 0), ("r", 3, _at(8), "C", "x", 0), ("r", 4, _at(8), "D", "x", None), ("r", 5, _at(8), "E", "x", 0), ("r", 6, _at(8), "F", "y", 1), ("r", 7, _at(8), "G", "x", 1)]
    places = [(1, 0.0, 0.0), (2, 0.0, 2.0), (3, 0.0, -1.0), (4, 0.0, 0.1), (5, None, 0.1), (6, 0.0, 0.0), (7, None, None)]
    dimension = spark.createDataFrame(places, "station_id long, latitude double, longitude double")
    got = {r.station_id: r for r in shortages.nearest_available_station(spark.createDataFrame(rows, PREDICTED), dimension).collect()}
    assert got[1].alternative_id == 3 and got[1].distance_km == pytest.approx(6371 * 3.141592653589793 / 180)
    assert sorted(got) == [1, 6, 7] and got[6].alternative_id is None and got[7].distance_km is None


def test_relocations_follow_the_bike_and_skip_conflicts(spark):
    rows = [(1, 9, _at(8), _at(9), 10, 20), (2, 9, _at(10), _at(11), 20, 30), (3, 9, _at(12), _at(14), 40, 50), (4, 9, _at(13), _at(15), 60, 70), (5, 9, _at(16), _at(17), 80, 90), (6, 9, None, _at(18), 1, 1)]
    loaded = spark.createDataFrame(rows, "trip_id long, bike_id long, start_ts timestamp_ntz, end_ts timestamp_ntz, start_terminal long, end_terminal long")
    got = sorted(map(tuple, shortages.bike_relocations(loaded).collect()))
    assert got == [(3, 9, 30, 40, _at(11), _at(12)), (5, 9, 70, 80, _at(15), _at(16))]


def test_an_hour_counts_once_in_daily_usage(spark):
    none = spark.createDataFrame([], "trip_id long, start_date string, end_date string, start_terminal long, end_terminal long")
    hourly = spark.createDataFrame([(1, _at(8), 0), (1, _at(8), 0), (1, _at(8), 3), (1, _at(9), 2), (1, _at(10), None)], "station_id long, ts timestamp_ntz, bikes_available int")
    assert tuple(trips.station_daily_usage(none, hourly).first()) == (1, datetime.date(2025, 9, 1), 0, 0, 2, 1, 0.5)


def test_documents_are_judged_by_their_whole_text(spark):
    good = '{"latitude":1,"longitude":2,"hourly":{"data":[{"time":0}]}}'
    bodies = {"404 Not Found": "not_json", good: None, good + " stray": "not_json", "": "not_json", "null": "no_hourly_data", "{}": "no_hourly_data", '{"hourly":{"data":[]}}': "no_hourly_data", None: "not_json"}
    docs = spark.createDataFrame([(str(k), body) for k, body in enumerate(bodies)], "path string, body string")
    got = dict(map(tuple, weather.weather_doc_rejects(docs).collect()))
    assert got == {str(k): reason for k, reason in enumerate(bodies.values()) if reason}


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_texts_of_times_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        skipped = datetime.datetime(2025, 3, 30, 2)  # an hour that Berlin's clocks leave out
        rows = spark.createDataFrame([(1, skipped, 2, 3), (1, skipped.replace(hour=12), 2, 3)], "station_id long, ts timestamp_ntz, bikes_available int, docks_available int")
        slots = board.next_forecast_slots(rows).collect()
        assert [(s.date_label, s.time_label) for s in slots] == [("03/30", "02:00 AM"), (None, "12:00 PM")]
        draw = rows.where(F.hour("ts") == 2).select(sample_draw(42)).first()[0]
        assert draw == int(hashlib.md5(b"42|1|2025-03-30 02:00|2|3").hexdigest()[:8], 16) / 2**32
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

"""Column parsers and cleaners on hand-written values (all made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from dockcast.operators.status import load_hourly_status
from dockcast.functions import (
    city_key,
    city_label,
    clean_zip,
    date_time_ts,
    epoch_to_local,
    mdy_date,
    mdy_hm_timestamp,
    minute_floor,
    reading_time,
    rider_type,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_reading_time_accepts_both_layouts_only(spark):
    got = one_col(
        spark,
        ["2013/08/29 12:00:01", "2013-08-29 12:00:59", "2024-02-30 10:00:01", "NA", "", "10:00:01",
         "2024-01-01T10:00:00Z", "2024-01-01T10:00:00", None],
        reading_time,
    )
    assert got[:2] == [dt.datetime(2013, 8, 29, 12, 0, 1), dt.datetime(2013, 8, 29, 12, 0, 59)]
    assert got[2:] == [None] * 7


def test_minute_floor_keeps_wall_clock(spark):
    got = one_col(spark, ["2013/08/29 12:00:59"], lambda c: minute_floor(reading_time(c)))
    assert got == [dt.datetime(2013, 8, 29, 12, 0)]


def test_reading_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # 02:30 on the spring clock change does not exist in that zone, yet stays as written.
        got = one_col(spark, ["2024-03-10 02:30:00"], reading_time)
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert got == [dt.datetime(2024, 3, 10, 2, 30)]


def test_epoch_to_local_autumn_change(spark):
    got = one_col(spark, [1377759600, 1383465600, 1383469200], epoch_to_local, "bigint")
    assert got == [dt.datetime(2013, 8, 29, 0, 0), dt.datetime(2013, 11, 3, 1, 0), dt.datetime(2013, 11, 3, 1, 0)]


def test_mdy_date_ignores_time_and_bad_text(spark):
    got = one_col(spark, ["8/6/2013 14:13", "12/25/2023", "2/30/2023", "nil", None], mdy_date)
    assert got == [dt.date(2013, 8, 6), dt.date(2023, 12, 25), None, None, None]


def test_mdy_hm_timestamp(spark):
    got = one_col(spark, ["9/1/2023 3:07", "12/31/2023 23:59", "9/1/2023", "13/1/2023 1:00"], mdy_hm_timestamp)
    assert got == [dt.datetime(2023, 9, 1, 3, 7), dt.datetime(2023, 12, 31, 23, 59), None, None]


def test_clean_zip(spark):
    got = one_col(spark, ["94107", " 94107 ", "nil", "", None, "94107-1234", "9410", "rider declined"], clean_zip)
    assert got == [94107, 94107, None, None, None, None, 9410, None]


def test_rider_type(spark):
    got = one_col(spark, ["Subscriber", "SUBSCRIBER", "Customer ", "subscriber", None, "Other"], rider_type)
    assert got == ["Subscriber", "Subscriber", "Customer", "Subscriber", "Unknown", "Unknown"]


def test_city_key_and_label(spark):
    assert one_col(spark, ["San Jose", "North  Calder Bay"], city_key) == ["San_Jose", "North__Calder_Bay"]
    assert one_col(spark, ["North__Calder_Bay"], city_label) == ["North  Calder Bay"]


def test_date_time_ts(spark):
    df = spark.createDataFrame([("2025-09-01", "09:00"), ("2025-09-01", "9:00"), (None, "09:00")], "d string, t string")
    got = [r[0] for r in df.select(date_time_ts("d", "t")).collect()]
    assert got == [dt.datetime(2025, 9, 1, 9, 0), None, None]


def test_weekday_monday_is_zero(spark):
    df = spark.createDataFrame([(dt.date(2013, 8, 29),), (dt.date(2024, 1, 1),)], "d date")
    assert [r[0] for r in df.select(F.weekday("d")).collect()] == [3, 0]


def test_reading_times_are_parsed_once(spark):
    rows = spark.createDataFrame([(1, 2, 3, "2024/03/01 10:00:00", "r"), (1, 2, 3, "2024-03/01 10:00:00", "r")], "station_id long, bikes_available int, docks_available int, time string, release string")
    hourly = load_hourly_status(rows)
    assert hourly._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1
    assert hourly.count() == 1

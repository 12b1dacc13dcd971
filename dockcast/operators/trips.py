"""Trips and the shipped daily weather: typing, daily summaries, flows and zip matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.config import APPROX_DISTINCT_RSD, APPROX_PERCENTILE_ACCURACY
from dockcast.functions import clean_zip, mdy_date, mdy_hm_timestamp, rider_type
from dockcast.operators.joins import left_join_non_null, sized_broadcast


def distinct_trips(trips: DataFrame) -> DataFrame:
    """Each trip once; repeated deliveries of a trip are identical copies."""
    return trips.dropDuplicates(["trip_id"])


def load_trips(trips: DataFrame) -> DataFrame:
    """The typed trips table: real local start and end times and numeric zip codes."""
    return distinct_trips(trips).select(
        "trip_id",
        "duration",
        mdy_hm_timestamp("start_date").alias("start_ts"),
        "start_station",
        "start_terminal",
        mdy_hm_timestamp("end_date").alias("end_ts"),
        "end_station",
        "end_terminal",
        "bike_id",
        "subscriber_type",
        clean_zip("zip_code").alias("zip"),
        "release",
    )


def daily_trip_summary(trips: DataFrame) -> DataFrame:
    """Per start date: trips (null durations included) and the exact median duration.

    Trips whose start date cannot be read form one group with a null date.
    """
    return (
        distinct_trips(trips)
        .groupBy(mdy_date("start_date").alias("date"))
        .agg(F.count(F.lit(1)).alias("trips"), F.median("duration").cast("double").alias("median_duration"))
    )


def subscriber_daily_mix(trips: DataFrame) -> DataFrame:
    """Per start date and rider type (Subscriber, Customer or Unknown): trips and median duration."""
    return (
        distinct_trips(trips)
        .groupBy(mdy_date("start_date").alias("date"), rider_type("subscriber_type").alias("rider_type"))
        .agg(F.count(F.lit(1)).alias("trips"), F.median("duration").cast("double").alias("median_duration"))
    )


def approx_trip_duration_quantiles(trips: DataFrame) -> DataFrame:
    """Per start date: exact trip count and approximate p50, p90 and p99 of duration."""
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], APPROX_PERCENTILE_ACCURACY)
    return (
        distinct_trips(trips)
        .groupBy(mdy_date("start_date").alias("date"))
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
        .select("date", "trips", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def daily_weather_clean(daily_weather: DataFrame) -> DataFrame:
    """The shipped daily weather, typed: one row per zip and day.

    ``T`` (a trace) becomes 0.0 with ``trace`` true; empty ``events`` become null.
    """
    p = F.col("precipitation_in")
    return daily_weather.dropDuplicates(["zip", "date"]).select(
        "zip",
        mdy_date("date").alias("date"),
        "max_temperature_f",
        "mean_temperature_f",
        "min_temperature_f",
        "mean_humidity",
        "mean_visibility_miles",
        "mean_wind_speed_mph",
        F.when(p == "T", F.lit(0.0)).otherwise(p.try_cast("double")).alias("precipitation_in"),
        (p == "T").alias("trace"),
        F.when(F.col("events") != "", F.col("events")).alias("events"),
    )


def trips_with_daily_weather(trips: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Each distinct trip with the daily weather of its rider's zip and start date, if any.

    Also carries ``release`` and ``matched`` (a weather row exists, whatever its values).
    Trips with a null zip or date skip the join, so they cannot crowd one shuffle partition.
    """
    t = distinct_trips(trips).select(
        "trip_id",
        mdy_date("start_date").alias("date"),
        "start_station",
        clean_zip("zip_code").alias("zip"),
        "release",
    )
    w = (
        daily_weather.dropDuplicates(["zip", "date"])
        .select(
            F.col("zip").try_cast("int").alias("zip"),
            mdy_date("date").alias("date"),
            "mean_temperature_f",
            F.lit(True).alias("matched"),
        )
        .where(F.col("zip").isNotNull() & F.col("date").isNotNull())
    )
    joined = left_join_non_null(t, w, ["zip", "date"])
    return joined.select(
        "trip_id",
        "date",
        "start_station",
        "zip",
        "mean_temperature_f",
        "release",
        F.coalesce("matched", F.lit(False)).alias("matched"),
    )


def zip_match_rate(matched_trips: DataFrame) -> DataFrame:
    """Per release: trips, trips with a usable zip, trips matched to daily weather, and the share."""
    return matched_trips.groupBy("release").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("zip").alias("with_zip"),
        F.count(F.when(F.col("matched"), 1)).alias("matched"),
    ).select("*", (F.col("matched") / F.col("trips")).alias("match_share"))


def approx_daily_distinct_zips(trips: DataFrame) -> DataFrame:
    """Per start date: exact trip count and an estimate of distinct non-null rider zips (HyperLogLog++)."""
    return distinct_trips(trips).groupBy(mdy_date("start_date").alias("date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(clean_zip("zip_code"), APPROX_DISTINCT_RSD).alias("distinct_zips"),
    )


def station_daily_trip_flow(trips: DataFrame) -> DataFrame:
    """Per station and day: departures, arrivals and net change (arrivals - departures).

    Each trip yields its departure and its arrival in one pass; both are counted in one
    aggregation, one shuffle.
    """
    ends = F.array(
        F.struct(
            F.col("start_terminal").alias("station_id"),
            mdy_date("start_date").alias("date"),
            F.lit(1).alias("dep"),
            F.lit(0).alias("arr"),
        ),
        F.struct(
            F.col("end_terminal").alias("station_id"),
            mdy_date("end_date").alias("date"),
            F.lit(0).alias("dep"),
            F.lit(1).alias("arr"),
        ),
    )
    moves = distinct_trips(trips).select(F.explode(ends).alias("m")).select("m.*")
    return moves.groupBy("station_id", "date").agg(
        F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals")
    ).select("*", (F.col("arrivals") - F.col("departures")).alias("net"))


def daily_trips_vs_weather(loaded_trips: DataFrame, dimension: DataFrame, weather: DataFrame) -> DataFrame:
    """Per city and day with trips: trips, mean hourly temperature and hours with rain."""
    dim = sized_broadcast(dimension.select(F.col("station_id").alias("start_terminal"), "city"))
    per_day = (
        loaded_trips.where(F.col("start_ts").isNotNull())
        .join(dim, "start_terminal")
        .groupBy("city", F.to_date("start_ts").alias("date"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    daily = weather.groupBy("city", F.to_date("ts").alias("date")).agg(
        F.avg("temperature").alias("mean_temperature"),
        F.count(F.when(F.col("precip_intensity") > 0, 1)).alias("rain_hours"),
    )
    return per_day.join(daily, ["city", "date"], "left").select(
        "city", "date", "trips", "mean_temperature", F.coalesce("rain_hours", F.lit(0)).alias("rain_hours")
    )



def station_daily_usage(trips: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per station and day: departures and arrivals beside the hours at whose top the station
    was read, and those when a reading showed no bikes, to show where empty stations meet
    demand. An hour counts once, however many readings it has.

    Both sides are aggregated on (station_id, date) before a full outer join, so the join
    reuses their partitioning and shuffles nothing further; a side with no rows counts 0.
    """
    flow = station_daily_trip_flow(trips).drop("net")
    hours = (
        hourly.where(F.col("bikes_available").isNotNull())
        .groupBy("station_id", "ts")
        .agg(F.max(F.col("bikes_available") == 0).alias("empty"))
    )
    avail = hours.groupBy("station_id", F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("hours_read"), F.count_if("empty").alias("empty_hours")
    )
    joined = flow.join(avail, ["station_id", "date"], "full")
    counts = ["departures", "arrivals", "hours_read", "empty_hours"]
    return joined.select(
        "station_id",
        "date",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.try_divide(F.col("empty_hours").cast("double"), F.col("hours_read")).alias("empty_share"),
    )


def lost_trips(loaded_trips: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per station that was ever read without bikes: the trips that usually start there at the
    weekday and hour of its empty hours, beside those that did, to show where more bikes would pay.

    Usual departures are the mean over the station's hours with bikes. Empty hours whose weekday and
    hour have none of those are only counted, as ``unknown_hours``. Readings without a count or with
    a negative one say nothing. Trips and readings are counted by hour before they are joined.
    """
    hours = hourly.where("bikes_available >= 0").groupBy("station_id", "ts").agg(F.max(F.col("bikes_available") == 0).alias("empty"))
    hour = F.timestamp_add("MINUTE", -F.minute("start_ts"), F.col("start_ts")).alias("ts")
    departures = loaded_trips.select(F.col("start_terminal").alias("station_id"), hour).groupBy("station_id", "ts").agg(F.count(F.lit(1)).alias("departures"))
    made = F.coalesce("departures", F.lit(0))
    slots = (
        hours.join(departures, ["station_id", "ts"], "left")
        .groupBy("station_id", F.weekday("ts").alias("weekday"), F.hour("ts").alias("hour"))
        .agg(
            F.count_if("empty").alias("empty_hours"),
            F.count_if(~F.col("empty")).alias("stocked_hours"),
            F.sum(F.when(F.col("empty"), made).otherwise(0)).alias("actual"),
            F.sum(F.when(F.col("empty"), 0).otherwise(made)).alias("usual"),
        )
    )
    known = F.col("stocked_hours") > 0
    expected = F.when(known, F.col("empty_hours") * F.col("usual") / F.col("stocked_hours")).otherwise(0.0)
    return (
        slots.where("empty_hours > 0")
        .groupBy("station_id")
        .agg(
            F.sum("empty_hours").alias("empty_hours"),
            F.sum(F.when(known, 0).otherwise(F.col("empty_hours"))).alias("unknown_hours"),
            F.sum(expected).alias("expected_trips"),
            F.sum(F.when(known, F.col("actual")).otherwise(0)).alias("actual_trips"),
        )
    )

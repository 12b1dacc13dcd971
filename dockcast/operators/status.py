"""Dock readings: parsing, de-duplication, the hourly status table and availability summaries.

Readings are the largest table, and one station may send a large share of them. Nothing
here partitions readings by station alone: they are dealt by station and day, or city and hour,
summaries aggregate partially before their shuffle, and station attributes arrive through
a size-checked broadcast of the (small) station dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.config import SKETCH_SIZE
from dockcast.functions import minute_floor, reading_time
from dockcast.operators.joins import dealt, sized_broadcast

READING_KEY = ["station_id", "bikes_available", "docks_available", "reading_time"]


def timed_readings(status_readings: DataFrame) -> DataFrame:
    """Readings with a parseable time, copies included.

    The time is the only element of an exploded array, so that filters on it use the parsed value;
    on a plain column they would be moved below it and parse every text again.
    """
    parsed = F.explode(F.array(reading_time("time"))).alias("reading_time")
    return status_readings.select("station_id", "bikes_available", "docks_available", parsed).where(
        F.col("reading_time").isNotNull()
    )


def timed_on_the_hour(status_readings: DataFrame) -> DataFrame:
    """``timed_readings`` of minute 00. Both layouts have the minute at the same place, so the other
    times, about two thirds, needn't be parsed."""
    return timed_readings(status_readings.where(F.substring("time", 15, 2) == "00"))


def dated(readings: DataFrame) -> DataFrame:
    """``readings`` with their ``date``, which parsed ones have."""
    return readings if "date" in readings.columns else readings.withColumn("date", F.to_date("reading_time"))


def parse_readings(status_readings: DataFrame, tasks: int | None = None) -> DataFrame:
    """Readings with a parseable time and their date, each distinct reading once, whichever file it landed in.

    A reading is identified by station, both counts and its time to the second; copies that
    land days later in another release's file collapse into one. Readings come dealt by station
    and date to ``tasks`` tasks, so summaries of station-days need no other shuffle of them.
    """
    return dealt(dated(timed_readings(status_readings)), tasks, "station_id", "date").dropDuplicates(["date", *READING_KEY])


def hourly_readings(readings: DataFrame) -> DataFrame:
    """Readings taken in minute 00 of an hour, whatever the second, with ``ts`` the minute."""
    return readings.where(F.minute("reading_time") == 0).select(
        "station_id",
        minute_floor("reading_time").alias("ts"),
        "bikes_available",
        "docks_available",
    )


def load_hourly_status(status_readings: DataFrame, tasks: int | None = None) -> DataFrame:
    """The hourly status table: distinct readings from minute 00 of each hour.

    Both time layouts are parsed and neither release is dropped. Two different readings of
    one station in the same minute both stay. Filtering on the minute before removing copies
    keeps the de-duplication shuffle to about a third of the readings.
    """
    return hourly_readings(dealt(timed_on_the_hour(status_readings), tasks, *READING_KEY).dropDuplicates(READING_KEY))


def release_periods(stations: DataFrame) -> DataFrame:
    """The period of each release label ``yyyyMM``: from the day after the previous release's
    last day through the last day of its own month; the first is open before, the last after.

    One row per release, so it is always small enough to broadcast.
    """
    releases = stations.select("release").distinct()
    until = F.last_day(F.to_date(F.concat("release", F.lit("01")), "yyyyMMdd"))
    w = Window.orderBy("release")
    bounded = releases.select("release", until.alias("until"))
    return bounded.select(
        "release",
        F.lag("until").over(w).alias("after"),
        F.when(F.lead("release").over(w).isNotNull(), F.col("until")).alias("until"),
    )


def assign_release(df: DataFrame, date_col: str, periods: DataFrame) -> DataFrame:
    """Adds ``release``: the release whose period holds ``date_col``.

    The periods, one row per release, become a condition on the date, so no join is needed.
    """
    release = F.lit(None).cast("string")
    for p in sorted(periods.collect(), key=lambda p: p["release"], reverse=True):
        ends = F.lit(True) if p["until"] is None else F.col(date_col) <= F.lit(p["until"])
        release = F.when(ends & F.col(date_col).isNotNull(), F.lit(p["release"])).otherwise(release)
    return df.withColumn("release", release)


def _zero_share(c: str) -> Column:
    """Share of non-null values equal to 0; null when there are none."""
    return F.avg((F.col(c) == 0).cast("double"))


def named(table: DataFrame, stations: DataFrame) -> DataFrame:
    """``table`` of stations and dates with the name of the station in the release whose period holds
    the date, or null."""
    with_release = assign_release(table, "date", release_periods(stations))
    names = sized_broadcast(stations.select("station_id", "release", "name"))
    return with_release.join(names, ["station_id", "release"], "left")


def named_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """``readings`` (all distinct parsed ones) with their date and their station's name at that date."""
    return named(dated(readings).select("station_id", "bikes_available", "docks_available", "date"), stations)


def availability_sketches(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per day and station name, what is needed to summarise any number of days together: quantile
    sketches of bikes and docks of some hundred bytes, and counts.

    Each station's day is sketched before it gets its name, so that names are looked up once a day and
    not for every reading."""
    parts = []
    for name in ("bikes", "docks"):
        value = F.col(f"{name}_available")
        parts += [
            F.kll_sketch_agg_bigint(value.cast("long"), F.lit(SKETCH_SIZE)).alias(f"{name}_sketch"),
            F.count(value).alias(f"{name}_known"),
            F.count_if(value == 0).alias(f"no_{name}"),
        ]
    days = dated(readings).groupBy("station_id", "date").agg(*parts, F.count(F.lit(1)).alias("samples"))
    return merge_sketches(named(days, stations).drop("station_id", "release"), F.col("date"))


def merge_sketches(sketches: DataFrame, period: Column) -> DataFrame:
    """Sketches of days as sketches of longer periods, each dated with ``period``."""
    merged = [F.kll_merge_agg_bigint(c).alias(c) if c.endswith("_sketch") else F.sum(c).alias(c) for c in sketches.columns if c not in ("date", "name")]
    return sketches.groupBy(period.alias("date"), "name").agg(*merged)


def sketched_availability(sketches: DataFrame) -> DataFrame:
    """The availability summary from sketches: medians within about half a percent of the exact rank,
    everything else exact."""

    def median(name: str) -> Column:
        found = F.kll_sketch_get_quantile_bigint(f"{name}_sketch", F.lit(0.5))
        return F.when(F.col(f"{name}_known") > 0, found).cast("double").alias(f"{name}_median")

    def share(name: str) -> Column:
        return F.try_divide(F.col(f"no_{name}").cast("double"), F.col(f"{name}_known")).alias(f"no_{name}_share")

    return sketches.select("date", "name", median("bikes"), median("docks"), share("bikes"), share("docks"), "samples")


def daily_station_availability(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per day and station name: median bikes and docks, share with none, and samples.

    Readings are first counted by day, name and both values, which are few, and the medians are
    taken over those counts.
    """

    def share(c: str) -> Column:
        known = F.sum(F.when(F.col(c).isNotNull(), F.col("n")))
        return F.try_divide(F.sum(F.when(F.col(c) == 0, F.col("n")).when(F.col(c).isNotNull(), 0)).cast("double"), known)

    counted = named_readings(readings, stations).groupBy("date", "name", "bikes_available", "docks_available").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("date", "name").agg(
        F.percentile("bikes_available", 0.5, F.col("n")).alias("bikes_median"),
        F.percentile("docks_available", 0.5, F.col("n")).alias("docks_median"),
        share("bikes_available").alias("no_bikes_share"),
        share("docks_available").alias("no_docks_share"),
        F.sum("n").alias("samples"),
    )


def status_quality_report(status_readings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Counts of problems per release file before loading; a row may count in several columns.

    Rows are first grouped on all five columns (one shuffle of the readings, combined per
    task), so repeats and every check are counted on the grouped rows with their counts.
    """
    cols = ["station_id", "bikes_available", "docks_available", "time", "release"]
    grouped = status_readings.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    station_docks = snapshots.groupBy("station_id").agg(
        F.max("dockcount").alias("max_docks"), F.lit(True).alias("listed")
    )
    j = grouped.join(sized_broadcast(station_docks), "station_id", "left")
    b, d = F.col("bikes_available"), F.col("docks_available")

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("n")).otherwise(0)).cast("long")

    return j.groupBy("release").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.col("n") - 1).cast("long").alias("repeated"),
        count_if(reading_time("time").isNull()).alias("bad_time"),
        count_if(b.isNull() | d.isNull()).alias("null_counts"),
        count_if((b < 0) | (d < 0)).alias("negative_counts"),
        count_if(F.col("listed").isNull()).alias("unknown_station"),
        count_if(b.isNotNull() & d.isNotNull() & F.col("max_docks").isNotNull() & (b + d > F.col("max_docks"))).alias(
            "over_capacity"
        ),
    )


def quarantine_status_rows(status_readings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every reading row (all copies) that fails a check, with the first failing reason.

    Reasons in order: ``bad_time``, ``unknown_station``, ``null_count``, ``negative_count``.
    Rows passing every check give nothing, so the clean load and this table cover all rows.
    """
    listed = snapshots.select("station_id").distinct().select("station_id", F.lit(True).alias("_listed"))
    j = status_readings.join(sized_broadcast(listed), "station_id", "left")
    b, d = F.col("bikes_available"), F.col("docks_available")
    reason = (
        F.when(reading_time("time").isNull(), F.lit("bad_time"))
        .when(F.col("_listed").isNull(), F.lit("unknown_station"))
        .when(b.isNull() | d.isNull(), F.lit("null_count"))
        .when((b < 0) | (d < 0), F.lit("negative_count"))
    )
    return j.select(*status_readings.columns, reason.alias("reason")).where(F.col("reason").isNotNull())


def preview_status(hourly: DataFrame, n: int = 40) -> DataFrame:
    """The first ``n`` hourly readings by station, time and counts, nulls first.

    A top-k: each task keeps its own first ``n`` rows and only those are merged.
    """
    cols = ["station_id", "ts", "bikes_available", "docks_available"]
    return hourly.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def hourly_empty_profile(hourly: DataFrame) -> DataFrame:
    """Per station, weekday (0 = Monday) and hour of day: readings and shares with no bikes or docks."""
    return hourly.groupBy(
        "station_id",
        F.weekday("ts").alias("day_of_week"),
        F.hour("ts").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        _zero_share("bikes_available").alias("no_bikes_share"),
        _zero_share("docks_available").alias("no_docks_share"),
    )


def top_empty_stations(hourly: DataFrame, dimension: DataFrame, k: int = 10) -> DataFrame:
    """Per city, the ``k`` stations most often without bikes at the top of the hour.

    Order: share without bikes descending, readings descending, station_id ascending. The
    window sorts one row per station, never the readings themselves.
    """
    dim = sized_broadcast(dimension.select("station_id", "city", "name"))
    per_station = (
        hourly.where(F.col("bikes_available").isNotNull())
        .join(dim, "station_id")
        .groupBy("station_id", "city", "name")
        .agg(F.count(F.lit(1)).alias("readings"), _zero_share("bikes_available").alias("no_bikes_share"))
    )
    w = Window.partitionBy("city").orderBy(
        F.desc("no_bikes_share"), F.desc("readings"), F.asc("station_id")
    )
    ranked = per_station.select("*", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "city", "rank", "station_id", "name", "readings", "no_bikes_share"
    )


def city_hourly_empty_share(
    hourly: DataFrame, dimension: DataFrame, weather: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Per city and hour: reporting stations, stations with no bikes, their share, and the weather.

    Distinct stations are counted in two aggregation steps (per station, then per city and
    hour) rather than with a distinct-count aggregate. Copies of a reading change nothing, so
    ``hourly`` may hold them, and readings are shuffled once, to ``tasks`` tasks.
    """
    dim = sized_broadcast(dimension.select("station_id", "city"))
    known = hourly.where(F.col("bikes_available").isNotNull()).select("station_id", "ts", "bikes_available")
    per_station = (
        dealt(known.join(dim, "station_id"), tasks, "city", "ts")
        .groupBy("city", "ts", "station_id")
        .agg(F.max((F.col("bikes_available") == 0).cast("int")).alias("empty"))
    )
    per_hour = per_station.groupBy("city", "ts").agg(
        F.count(F.lit(1)).alias("stations"), F.sum("empty").cast("long").alias("empty_stations")
    )
    w = weather.select("city", "ts", "temperature", "precip_intensity")
    return per_hour.join(w, ["city", "ts"], "left").select(
        "city",
        "ts",
        "stations",
        "empty_stations",
        (F.col("empty_stations") / F.col("stations")).alias("empty_share"),
        "temperature",
        "precip_intensity",
    )


def weather_join_coverage(
    hourly: DataFrame, stations: DataFrame, dimension: DataFrame, weather: DataFrame
) -> DataFrame:
    """Per release period: hourly rows, those whose station is listed, and those that also
    find their city's weather for that hour."""
    periods = release_periods(stations)
    dated = hourly.select("station_id", "ts", F.to_date("ts").alias("date"))
    with_release = assign_release(dated, "date", periods)
    dim = sized_broadcast(dimension.select("station_id", "city", F.lit(True).alias("_listed")))
    located = with_release.join(dim, "station_id", "left")
    seen = weather.select("city", "ts", F.lit(True).alias("_weather"))
    matched = located.join(seen, ["city", "ts"], "left")
    return matched.groupBy("release").agg(
        F.count(F.lit(1)).alias("hourly_rows"),
        F.count("_listed").alias("with_station"),
        F.count(F.when(F.col("_listed") & F.col("_weather"), 1)).alias("with_weather"),
    ).select("*", (F.col("with_weather") / F.col("hourly_rows")).alias("weather_share"))

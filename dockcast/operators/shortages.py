"""What follows from predicted shortages: new alerts, the nearest alternative, and how the operator
already refills stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.operators.joins import sized_broadcast

EARTH_RADIUS_KM = 6371.0


def new_shortage_alerts(predictions: DataFrame) -> DataFrame:
    """Per run and station, the hours newly expected to have no bikes: the first and their number.

    An hour is new when the station's last known prediction for it, by an earlier run, was that
    there are bikes. Hours that no earlier run predicted raise no alert.
    """
    earlier = Window.partitionBy("station_id", "ts").orderBy("run_id")
    known = predictions.where(F.col("prediction").isNotNull())
    before = known.withColumn("before", F.lag("prediction").over(earlier))
    return (
        before.where((F.col("prediction") == 1) & (F.col("before") == 0))
        .groupBy("run_id", "station_id")
        .agg(
            F.max("name").alias("name"),
            F.max("city").alias("city"),
            F.min("ts").alias("first_ts"),
            F.count(F.lit(1)).alias("hours"),
        )
    )


def great_circle_km(lat1: Column, long1: Column, lat2: Column, long2: Column) -> Column:
    """Distance of two positions in degrees on a sphere."""
    half_lat, half_long = F.radians(lat2 - lat1) / 2, F.radians(long2 - long1) / 2
    chord = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_long), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))


def nearest_available_station(latest: DataFrame, dimension: DataFrame) -> DataFrame:
    """For each station and hour predicted to have no bikes, the closest station of the city that
    should have some; the smaller id wins at equal distance. Stations without a position are no
    alternative and have none.

    Only stations of one city and hour meet, so the join grows with the stations of a city.
    """
    places = sized_broadcast(dimension.select("station_id", "latitude", "longitude"))
    placed = latest.join(places, "station_id", "left")
    empty = placed.where("prediction = 1").select("station_id", "ts", "city", "name", "latitude", "longitude")
    others = placed.where("prediction = 0 and latitude is not null and longitude is not null").select(
        "ts",
        "city",
        F.col("station_id").alias("alternative_id"),
        F.col("name").alias("alternative_name"),
        F.col("latitude").alias("to_latitude"),
        F.col("longitude").alias("to_longitude"),
    )
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("to_latitude"), F.col("to_longitude"))
    both = F.col("alternative_id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    choice = F.when(both, F.struct(distance.alias("km"), "alternative_id", "alternative_name"))
    return (
        empty.join(others, ["city", "ts"], "left")
        .groupBy("station_id", "ts", "city", "name")
        .agg(F.min(choice).alias("nearest"))
        .select(
            "station_id",
            "ts",
            "city",
            "name",
            "nearest.alternative_id",
            "nearest.alternative_name",
            F.col("nearest.km").alias("distance_km"),
        )
    )


def bike_relocations(loaded_trips: DataFrame) -> DataFrame:
    """Bikes that were moved between stations without a ride: trips that start elsewhere than the
    bike's previous trip ended. A trip that starts before the previous one ended gives no row."""
    order = Window.partitionBy("bike_id").orderBy("start_ts", "trip_id")
    known = loaded_trips.where(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())
    before = known.select(
        "trip_id",
        "bike_id",
        F.lag("end_terminal").over(order).alias("from_terminal"),
        F.col("start_terminal").alias("to_terminal"),
        F.lag("end_ts").over(order).alias("moved_after"),
        F.col("start_ts").alias("moved_before"),
    )
    return before.where("from_terminal <> to_terminal and moved_before >= moved_after")

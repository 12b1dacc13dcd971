"""Declared schemas of the landing tables and of the curated tables the jobs write."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Landing tables, as delivered.
LOCATIONS = _schema(
    ("city", StringType()),
    ("display_name", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)

STATION_SNAPSHOTS = _schema(
    ("station_id", LongType()),
    ("name", StringType()),
    ("lat", DoubleType()),
    ("long", DoubleType()),
    ("dockcount", IntegerType()),
    ("landmark", StringType()),
    ("installation", StringType()),
    ("release", StringType()),
)

STATUS_READINGS = _schema(
    ("station_id", LongType()),
    ("bikes_available", IntegerType()),
    ("docks_available", IntegerType()),
    ("time", StringType()),
    ("release", StringType()),
)

WEATHER_DOCS = _schema(
    ("path", StringType()),
    ("fetched_at", TimestampNTZType()),
    ("body", StringType()),
)

FORECAST_ROWS = _schema(
    ("run_id", StringType()),
    ("city", StringType()),
    ("date", StringType()),
    ("time", StringType()),
    ("temperature", DoubleType()),
    ("humidity", DoubleType()),
    ("visibility", DoubleType()),
    ("pressure", DoubleType()),
    ("precip_intensity", DoubleType()),
    ("wind_speed", DoubleType()),
)

FORECAST_REPLIES = _schema(
    ("run_id", StringType()),
    ("city", StringType()),
    ("body", StringType()),
)

TRIPS = _schema(
    ("trip_id", LongType()),
    ("duration", LongType()),
    ("start_date", StringType()),
    ("start_station", StringType()),
    ("start_terminal", LongType()),
    ("end_date", StringType()),
    ("end_station", StringType()),
    ("end_terminal", LongType()),
    ("bike_id", LongType()),
    ("subscriber_type", StringType()),
    ("zip_code", StringType()),
    ("release", StringType()),
)

DAILY_WEATHER = _schema(
    ("date", StringType()),
    ("max_temperature_f", IntegerType()),
    ("mean_temperature_f", IntegerType()),
    ("min_temperature_f", IntegerType()),
    ("max_humidity", IntegerType()),
    ("mean_humidity", IntegerType()),
    ("mean_visibility_miles", IntegerType()),
    ("mean_wind_speed_mph", IntegerType()),
    ("precipitation_in", StringType()),
    ("cloud_cover", IntegerType()),
    ("events", StringType()),
    ("zip", LongType()),
)

LANDING = {
    "locations": LOCATIONS,
    "station_snapshots": STATION_SNAPSHOTS,
    "status_readings": STATUS_READINGS,
    "weather_docs": WEATHER_DOCS,
    "forecast_rows": FORECAST_ROWS,
    "forecast_replies": FORECAST_REPLIES,
    "trips": TRIPS,
    "daily_weather": DAILY_WEATHER,
}

# Curated tables.
STATIONS = _schema(
    ("station_id", LongType()),
    ("release", StringType()),
    ("name", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("dock_count", IntegerType()),
    ("city", StringType()),
    ("installed", DateType()),
)

HOURLY_STATUS = _schema(
    ("station_id", LongType()),
    ("ts", TimestampNTZType()),
    ("bikes_available", IntegerType()),
    ("docks_available", IntegerType()),
)

WEATHER_MEASURES = (
    "precip_intensity",
    "precip_probability",
    "temperature",
    "apparent_temperature",
    "humidity",
    "wind_speed",
    "visibility",
    "pressure",
)

HOURLY_WEATHER = _schema(
    ("city", StringType()),
    ("ts", TimestampNTZType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("summary", StringType()),
    *[(m, DoubleType()) for m in WEATHER_MEASURES],
)

# The legacy headerless fourteen-column weather CSV.
WEATHER_CSV = _schema(
    ("date", StringType()),
    ("city", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("time", StringType()),
    ("summary", StringType()),
    *[(m, DoubleType()) for m in WEATHER_MEASURES],
)

# The legacy headerless nine-column forecast CSV; measures in the model's column order.
FORECAST_MEASURES = (
    "temperature",
    "humidity",
    "visibility",
    "pressure",
    "precip_intensity",
    "wind_speed",
)

FORECAST_CSV = _schema(
    ("city", StringType()),
    ("date", StringType()),
    ("time", StringType()),
    *[(m, DoubleType()) for m in FORECAST_MEASURES],
)

WEATHER_STATS = _schema(
    ("temperature_mean", DoubleType()),
    ("humidity_mean", DoubleType()),
    ("pressure_mean", DoubleType()),
    ("temperature_sd", DoubleType()),
    ("humidity_sd", DoubleType()),
    ("pressure_sd", DoubleType()),
    ("visibility_sd", DoubleType()),
    ("precipitation_sd", DoubleType()),
    ("wind_speed_sd", DoubleType()),
)

PREDICTIONS = _schema(
    ("run_id", StringType()),
    ("station_id", LongType()),
    ("ts", TimestampNTZType()),
    ("name", StringType()),
    ("city", StringType()),
    ("dock_count", IntegerType()),
    *[(m, DoubleType()) for m in FORECAST_MEASURES],
    ("z_temperature", DoubleType()),
    ("z_humidity", DoubleType()),
    ("z_visibility", DoubleType()),
    ("z_pressure", DoubleType()),
    ("z_precipitation", DoubleType()),
    ("z_wind_speed", DoubleType()),
    ("day_of_week", IntegerType()),
    ("prediction", IntegerType()),
)


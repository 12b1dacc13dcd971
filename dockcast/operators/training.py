"""The training table and what the classifier reads: labels, normalised weather, features.

Statistics and sampling fractions are single-row aggregates referenced as scalar subqueries,
so every plan stays lazy and Spark evaluates each aggregate once, as a broadcast literal.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.config import STATION_SLOTS, WEEKDAYS
from dockcast.operators.joins import dealt, sized_broadcast

TRAINING_KEY = ["station_id", "ts", "bikes_available", "docks_available"]
MEASURES = ["temperature", "humidity", "pressure", "visibility", "precip_intensity", "wind_speed"]

# z column, source measure, statistic used as the centre (None: a fixed centre), its value,
# and the standard deviation used as the divisor.
Z_FEATURES = [
    ("z_temperature", "temperature", "temperature_mean", None, "temperature_sd"),
    ("z_humidity", "humidity", "humidity_mean", None, "humidity_sd"),
    ("z_pressure", "pressure", "pressure_mean", None, "pressure_sd"),
    ("z_visibility", "visibility", None, 10.0, "visibility_sd"),
    ("z_precipitation", "precip_intensity", None, 0.0, "precipitation_sd"),
    ("z_wind_speed", "wind_speed", None, 0.0, "wind_speed_sd"),
]

# Order of the weather features inside the feature vector (positions 100 to 105).
VECTOR_WEATHER_ORDER = [
    "z_temperature",
    "z_humidity",
    "z_visibility",
    "z_pressure",
    "z_precipitation",
    "z_wind_speed",
]

# What a linear model's margin is computed from, besides the station.
MARGIN_INPUTS = (*VECTOR_WEATHER_ORDER, "day_of_week")


def joined_readings(
    hourly: DataFrame, dimension: DataFrame, weather: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Hourly readings with their station's dock count and city and that city's weather at ``ts``.

    Unmatched readings drop; each (station_id, ts, bikes, docks) appears once, so ``hourly`` may
    hold copies. The station dimension is broadcast, and readings are shuffled once, on (city, ts), to ``tasks`` tasks:
    removing copies and the weather join both use that partitioning. Copies go before the weather
    is added, while rows are narrow, and the weather, the far smaller side, is hashed, so the
    readings needn't be sorted.
    """
    dim = sized_broadcast(dimension.select("station_id", "dock_count", "city"))
    w = dealt(weather.select("city", "ts", *MEASURES), tasks, "city", "ts")
    located = dealt(hourly.join(dim, "station_id"), tasks, "city", "ts")
    once = located.dropDuplicates(["city", "ts", "station_id", "bikes_available", "docks_available"])
    return once.join(w.hint("shuffle_hash"), ["city", "ts"]).select(*TRAINING_KEY, "dock_count", "city", *MEASURES)


def weather_normalization_stats(joined: DataFrame) -> DataFrame:
    """One row: means of temperature, humidity and pressure and sample standard deviations of
    all six measures, over the joined readings (so a city weighs by its station readings).

    A standard deviation over fewer than two rows is null; with no rows every column is null.
    """
    return joined.agg(
        F.avg("temperature").alias("temperature_mean"),
        F.avg("humidity").alias("humidity_mean"),
        F.avg("pressure").alias("pressure_mean"),
        F.stddev_samp("temperature").alias("temperature_sd"),
        F.stddev_samp("humidity").alias("humidity_sd"),
        F.stddev_samp("pressure").alias("pressure_sd"),
        F.stddev_samp("visibility").alias("visibility_sd"),
        F.stddev_samp("precip_intensity").alias("precipitation_sd"),
        F.stddev_samp("wind_speed").alias("wind_speed_sd"),
    )


def z_columns(stats: DataFrame) -> list[Column]:
    """The six normalised weather features ``|x - centre| / sd`` against a one-row ``stats``.

    The centre is the mean for temperature, humidity and pressure, 10 for visibility and 0 for
    precipitation and wind. A zero or null divisor gives 0; a null measure gives null.
    """
    s = stats.select(F.struct(*stats.columns)).scalar()
    cols = []
    for z, measure, mean_field, fixed, sd_field in Z_FEATURES:
        x = F.col(measure)
        centre = s[mean_field] if mean_field else F.lit(fixed)
        sd = s[sd_field]
        z_value = (
            F.when(x.isNull(), F.lit(None).cast("double"))
            .when(sd.isNull() | (sd == 0), F.lit(0.0))
            .otherwise(F.abs(x - centre) / sd)
        )
        cols.append(z_value.alias(z))
    return cols


def training_rows(joined: DataFrame, stats: DataFrame) -> DataFrame:
    """Labelled training rows: bikes must be known and not negative; label 1.0 means no bikes."""
    return joined.where(F.col("bikes_available") >= 0).select(
        *joined.columns,
        F.weekday("ts").alias("day_of_week"),
        *z_columns(stats),
        (F.col("bikes_available") == 0).cast("double").alias("label"),
    )


def class_balance(training: DataFrame) -> DataFrame:
    """Positives, negatives, total and their ratios (null where a divisor is 0)."""
    label = F.col("label")
    counts = training.agg(
        F.count(F.when(label == 1.0, 1)).alias("positives"),
        F.count(F.when(label == 0.0, 1)).alias("negatives"),
        F.count(F.lit(1)).alias("total"),
    )
    return counts.select(
        "*",
        F.try_divide(F.col("positives").cast("double"), F.col("total")).alias("positive_share"),
        F.try_divide(F.col("positives").cast("double"), F.col("negatives")).alias("positives_per_negative"),
    )


def sample_draw(seed: int) -> Column:
    """A reproducible uniform draw in [0, 1) per training row, from MD5 of
    ``seed|station_id|yyyy-MM-dd HH:mm|bikes|docks``. Depends on nothing but the row and seed."""
    text = F.concat_ws(
        "|",
        F.lit(str(seed)),
        F.col("station_id").cast("string"),
        F.substring(F.col("ts").cast("string"), 1, 16),
        F.col("bikes_available").cast("string"),
        F.col("docks_available").cast("string"),
    )
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)


def balance_classes(training: DataFrame, seed: int) -> DataFrame:
    """All label-1 rows, and each label-0 row with probability min(1, positives / negatives).

    The kept set depends only on the rows and the seed, never on order or partitioning.
    """
    balance = class_balance(training)
    fraction = balance.select(
        F.when(F.col("negatives") == 0, F.lit(1.0)).otherwise(
            F.least(F.lit(1.0), F.col("positives") / F.col("negatives"))
        )
    ).scalar()
    return training.where((F.col("label") == 1.0) | (sample_draw(seed) < fraction))


def feature_array() -> Column:
    """The classifier's input as an array of ``FEATURE_WIDTH`` doubles.

    Positions 0-99: one-hot station id (ids outside 0-99 set nothing); 100-105: the weather
    features in ``VECTOR_WEATHER_ORDER``; 106-112: one-hot weekday (0 = Monday). Built from
    ``array_repeat``, ``array_insert`` and ``concat`` rather than a lambda per position, so it
    stays inside generated code.
    """
    sid = F.col("station_id")

    def zeros(n: int) -> Column:
        return F.array_repeat(F.lit(0.0), n)

    station = F.when(
        (sid >= 0) & (sid < STATION_SLOTS),
        F.array_insert(zeros(STATION_SLOTS - 1), (sid + 1).cast("int"), F.lit(1.0)),
    ).otherwise(zeros(STATION_SLOTS))
    weather = F.array(*[F.col(name).cast("double") for name in VECTOR_WEATHER_ORDER])
    weekday = F.array_insert(zeros(WEEKDAYS - 1), F.col("day_of_week") + 1, F.lit(1.0))
    return F.concat(station, weather, weekday)


def assemble_features(training: DataFrame, sparse: bool = False) -> DataFrame:
    """Training rows as (key, label, features), the features as an array or, if ``sparse``, as a vector
    of the eight or so that aren't zero, which takes far less time to store. A vector has NaN for null."""
    if sparse:
        return feature_vectors(training, invalid="keep")
    return training.select(*TRAINING_KEY, "label", feature_array().alias("features"))


def feature_vectors(training: DataFrame, keep: tuple[str, ...] = (), invalid: str = "error") -> DataFrame:
    """Training rows as (key, label, features) for fitting: the values of ``assemble_features`` as
    sparse vectors, which hold the eight or so that aren't zero. Columns in ``keep`` come along.
    Null and NaN measures fail, since no model can be fitted to them, or with ``invalid="keep"`` become NaN.

    The encoder is told the numbers of stations and weekdays, not taught them, so vectors are equally
    long whatever the rows hold. The last category of each stands for none.
    """
    sid = F.col("station_id")
    slots = training.select(
        *TRAINING_KEY,
        "label",
        "day_of_week",
        *VECTOR_WEATHER_ORDER,
        F.when((sid >= 0) & (sid < STATION_SLOTS), sid).otherwise(STATION_SLOTS).cast("double").alias("station_slot"),
        F.col("day_of_week").cast("double").alias("weekday_slot"),
    )
    encoder = OneHotEncoder(inputCols=["station_slot", "weekday_slot"], outputCols=["station_vector", "weekday_vector"])
    last = training.sparkSession.createDataFrame([(float(STATION_SLOTS), float(WEEKDAYS))], "station_slot double, weekday_slot double")
    assembler = VectorAssembler(inputCols=["station_vector", *VECTOR_WEATHER_ORDER, "weekday_vector"], outputCol="features", handleInvalid=invalid)
    return assembler.transform(encoder.fit(last).transform(slots)).select(*TRAINING_KEY, "label", "features", *keep)

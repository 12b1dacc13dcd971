"""Weather documents: usability, flattening into hourly rows, rejects and daily extremes.

Bodies are parsed once with ``try_parse_json`` into a Variant in the scan's own stage, so
only compact hourly rows, never the raw documents, go through a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.config import LOCAL_TIMEZONE
from dockcast.functions import epoch_to_local

# Entry fields of an hourly weather document and their snake_case column names.
ENTRY_FIELDS = [
    ("summary", "summary", "string"),
    ("precipIntensity", "precip_intensity", "double"),
    ("precipProbability", "precip_probability", "double"),
    ("temperature", "temperature", "double"),
    ("apparentTemperature", "apparent_temperature", "double"),
    ("humidity", "humidity", "double"),
    ("windSpeed", "wind_speed", "double"),
    ("visibility", "visibility", "double"),
    ("pressure", "pressure", "double"),
]
REQUIRED = ["latitude", "longitude"] + [name for _, name, t in ENTRY_FIELDS if t == "double"]


def doc_city(path: Column | str = "path") -> Column:
    """The city key of a document path ``yyyy-MM-dd/weather_<city>.json``."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"weather_(.*)\.json$", 1)


def doc_date(path: Column | str = "path") -> Column:
    """The date of a document path, null when the path does not start with one."""
    p = F.col(path) if isinstance(path, str) else path
    return F.try_to_date(F.regexp_extract(p, r"^(\d{4}-\d{2}-\d{2})/", 1), "yyyy-MM-dd")


def _hourly_data(doc: Column) -> Column:
    return F.try_variant_get(doc, "$.hourly.data", "array<variant>")


def parsing(docs: DataFrame) -> DataFrame:
    """``docs``, whose session from now on parses JSON objects that repeat a key; the last value counts."""
    docs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return docs


def documents(body: Column | str) -> Column:
    """The JSON values in a body, one for a valid body. The parser ignores what follows a value,
    so the whole text is parsed as the content of an array."""
    text = F.col(body) if isinstance(body, str) else body
    return F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")


def doc_problem(body: Column | str = "body") -> Column:
    """Why a document is unusable: ``not_json``, ``no_hourly_data``, or null when usable.

    Usable means a JSON object whose ``hourly.data`` is a non-empty array. The body is parsed
    once: its values are bound as the only element of an array, and the reason is made of them.
    """

    def problem(docs: Column) -> Column:
        data = _hourly_data(F.get(docs, F.lit(0)))
        return F.when(docs.isNull() | (F.size(docs) != 1), F.lit("not_json")).when(
            data.isNull() | (F.size(data) == 0), F.lit("no_hourly_data")
        )

    return F.get(F.transform(F.array(documents(body)), problem), F.lit(0))


def weather_doc_rejects(docs: DataFrame) -> DataFrame:
    """One row per distinct unusable document path, with the reason."""
    reasons = F.filter(F.array(doc_problem("body")), lambda reason: reason.isNotNull())
    return parsing(docs).select("path", F.explode(reasons).alias("reason")).dropDuplicates(["path"])


def usable_doc_days(docs: DataFrame) -> DataFrame:
    """Distinct (date, city) that have a usable document."""
    return (
        parsing(docs).where(doc_problem("body").isNull())
        .select(doc_date("path").alias("date"), doc_city("path").alias("city"))
        .distinct()
    )


def weather_candidates(docs: DataFrame, tz: str = LOCAL_TIMEZONE) -> DataFrame:
    """Every hourly entry of every usable document, with its epoch and local hour ``ts``."""
    bodies = parsing(docs).select(doc_city("path").alias("city"), documents("body").alias("docs"))
    parsed = bodies.select("city", F.when(F.size("docs") == 1, F.get("docs", F.lit(0))).alias("doc"))
    entries = parsed.select(
        "city",
        F.try_variant_get("doc", "$.latitude", "double").alias("latitude"),
        F.try_variant_get("doc", "$.longitude", "double").alias("longitude"),
        F.explode(_hourly_data(F.col("doc"))).alias("e"),
    )
    epoch = F.try_variant_get("e", "$.time", "bigint")
    return entries.select(
        "city",
        epoch.alias("epoch"),
        epoch_to_local(epoch, tz).alias("ts"),
        "latitude",
        "longitude",
        *[F.try_variant_get("e", f"$.{src}", t).alias(name) for src, name, t in ENTRY_FIELDS],
    ).where(F.col("ts").isNotNull())


def load_weather_history(docs: DataFrame, tz: str = LOCAL_TIMEZONE) -> DataFrame:
    """One complete hourly weather row per city and local hour.

    Where a city has two entries for one local hour (the autumn clock change), only the
    smaller epoch is kept, and only then are rows lacking a coordinate or one of the eight
    measures dropped; ``summary`` may be null. Repeated documents give identical entries and
    collapse in the same grouping, so no shuffle of raw documents is needed.
    """
    cand = weather_candidates(docs, tz)
    value_cols = ["latitude", "longitude", *[name for _, name, _ in ENTRY_FIELDS]]
    first = cand.groupBy("city", "ts").agg(F.min(F.struct("epoch", *value_cols)).alias("w"))
    complete = " AND ".join(f"w.{c} IS NOT NULL" for c in REQUIRED)
    return first.where(complete).select(
        "city",
        "ts",
        "w.latitude",
        "w.longitude",
        "w.summary",
        *[f"w.{name}" for _, name, t in ENTRY_FIELDS if t == "double"],
    )


def daily_weather_extremes(weather: DataFrame) -> DataFrame:
    """Per local calendar date and city: lowest and highest temperature and pressure."""
    return weather.groupBy(F.to_date("ts").alias("date"), "city").agg(
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.min("pressure").alias("min_pressure"),
        F.max("pressure").alias("max_pressure"),
    )


def weather_csv_rows(weather: DataFrame) -> DataFrame:
    """Hourly weather in the legacy fourteen-column order, with date and time as text."""
    return weather.select(
        F.substring(F.col("ts").cast("string"), 1, 10).alias("date"),
        "city",
        "latitude",
        "longitude",
        F.substring(F.col("ts").cast("string"), 12, 5).alias("time"),
        "summary",
        "precip_intensity",
        "precip_probability",
        "temperature",
        "apparent_temperature",
        "humidity",
        "wind_speed",
        "visibility",
        "pressure",
    )

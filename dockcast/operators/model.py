"""The linear no-bikes classifier: margin expression, training, evaluation and storage.

Scoring never ships a model into Python: the weights become literals of one SQL expression,
``b + w[station] + sum(w[100 + k] * z_k) + w[106 + weekday]``, evaluated by the JVM. The same
expression serves fixed weights and a trained ``LinearSVCModel``'s coefficients.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.ml.classification import LinearSVC, LinearSVCModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from dockcast.config import FEATURE_WIDTH, STATION_SLOTS, WEATHER_FEATURES
from dockcast.operators.training import VECTOR_WEATHER_ORDER
from dockcast.schemas import WEATHER_STATS
from dockcast.sources.tables import read_if_exists

#: Names of the versions of a model store, each added once its files are complete.
VERSIONS = StructType([StructField("version", StringType()), StructField("inputs", StringType())])


def fixed_weights() -> tuple[list[float], float]:
    """Fixed weights for checking scoring without training: w[i] = ((7 i) mod 11 - 5) / 8
    for each feature position i, and intercept -0.25."""
    return [((7 * i) % 11 - 5) / 8 for i in range(FEATURE_WIDTH)], -0.25


def margin(weights: list[float], intercept: float) -> Column:
    """``w . x + b`` over the feature layout, from station_id, the z columns and day_of_week.

    Null when any weather feature is null.
    """
    if len(weights) != FEATURE_WIDTH:
        raise ValueError(f"expected {FEATURE_WIDTH} weights, got {len(weights)}")
    w = F.array(*[F.lit(float(x)) for x in weights])
    sid = F.col("station_id")
    station_term = F.when((sid >= 0) & (sid < STATION_SLOTS), F.get(w, sid.cast("int"))).otherwise(F.lit(0.0))
    weather_term = None
    for offset, name in enumerate(VECTOR_WEATHER_ORDER):
        term = F.col(name) * F.lit(float(weights[STATION_SLOTS + offset]))
        weather_term = term if weather_term is None else weather_term + term
    day_term = F.coalesce(F.get(w, F.col("day_of_week") + STATION_SLOTS + WEATHER_FEATURES), F.lit(0.0))
    return F.lit(float(intercept)) + station_term + weather_term + day_term


def predict(weights: list[float], intercept: float) -> Column:
    """1 when the margin is above 0, 0 otherwise (a margin of exactly 0 gives 0), null when
    a weather feature is null."""
    m = margin(weights, intercept)
    return F.when(m > 0, F.lit(1)).when(m.isNotNull(), F.lit(0)).cast("int")


def training_error(scored: DataFrame) -> DataFrame:
    """Rows, misclassified rows and their share (null with no rows) of a scored table."""
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("prediction").cast("double") != F.col("label"), 1)).alias("errors"),
    ).select("*", F.try_divide(F.col("errors").cast("double"), F.col("rows")).alias("training_error"))


def as_vector(features: DataFrame) -> Column:
    """The column ``features``, an array or a vector, as a vector."""
    is_array = isinstance(features.schema["features"].dataType, ArrayType)
    return (array_to_vector("features") if is_array else F.col("features")).alias("features")


def fit_linear_svc(features: DataFrame, max_iter: int = 100, reg_param: float = 0.01) -> LinearSVCModel:
    """A linear SVM with intercept (hinge loss, L2 penalty) on ``features`` (arrays or vectors) and ``label``.

    Features are used as they are, without standardisation, so the fitted weights apply to
    the same feature values the margin expression uses.
    """
    labels = {r[0] for r in features.select("label").distinct().collect()}
    if labels != {0.0, 1.0}:
        raise ValueError(
            f"training needs rows of both labels 0 and 1, found {sorted(labels)}; nothing was saved"
        )
    vectors = features.select(as_vector(features), "label")
    svc = LinearSVC(maxIter=max_iter, regParam=reg_param, fitIntercept=True, standardization=False)
    return svc.fit(vectors)


def model_weights(model: LinearSVCModel) -> tuple[list[float], float]:
    return [float(x) for x in model.coefficients.toArray()], float(model.intercept)


def new_version(root: str) -> str:
    """A new, never reused version folder under a model store root."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{root.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def save_model(version: str, stats: DataFrame, model: LinearSVCModel | None = None,
               weights: tuple[list[float], float] | None = None, inputs: str | None = None) -> str:
    """Stores weather statistics with a model under ``version``; returns ``version``.

    ``model`` is a fitted ``LinearSVCModel``; ``weights`` stores plain linear weights instead.
    ``inputs`` says what the statistics were made from. Each version is written once and never
    overwritten, and listed when all of it is stored, so a failed run leaves older versions intact.
    """
    spark = stats.sparkSession
    stats.coalesce(1).write.mode("errorifexists").parquet(f"{version}/stats")
    if model is not None:
        model.save(f"{version}/model")
        weights = model_weights(model)
    if weights is None:
        raise ValueError("give a model or weights")
    w, b = weights
    spark.createDataFrame([(w, b)], "coefficients array<double>, intercept double").coalesce(1).write.mode(
        "errorifexists"
    ).parquet(f"{version}/weights")
    root, _, name = version.rpartition("/")
    spark.createDataFrame([(name, inputs)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return version


def latest_version(spark: SparkSession, root: str, inputs: str | None = None) -> str | None:
    """The newest version stored whole under a model store root, made from ``inputs`` if given; None if
    there is none."""
    known = read_if_exists(spark, f"{root.rstrip('/')}/versions", VERSIONS)
    if known is not None and inputs is not None:
        known = known.where(F.col("inputs") == inputs)
    name = known.agg(F.max("version")).first()[0] if known is not None else None
    return f"{root.rstrip('/')}/{name}" if name else None


def load_stats(spark: SparkSession, version: str) -> DataFrame:
    """The stored weather statistics of a model version."""
    return spark.read.schema(WEATHER_STATS).parquet(f"{version}/stats")


def load_weights(spark: SparkSession, version: str) -> tuple[list[float], float]:
    """The stored linear weights of a model version (one small row)."""
    row = spark.read.parquet(f"{version}/weights").first()
    return [float(x) for x in row["coefficients"]], float(row["intercept"])


def load_model(version: str) -> LinearSVCModel:
    """The stored ``LinearSVCModel`` of a trained version."""
    return LinearSVCModel.load(f"{version}/model")

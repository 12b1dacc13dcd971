"""Training jobs: the training table, its statistics, class balance, sampling, features,
the fitted no-bikes classifier and its store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.config import DEFAULT_SEED
from dockcast.operators import model as model_ops
from dockcast.operators import training as ops
from dockcast.operators.joins import tasks_for
from dockcast.operators.status import hourly_readings, timed_on_the_hour
from dockcast.plans.common import dimension, landing, out_dir, weather
from dockcast.sources.landing import landing_fingerprint
from dockcast.sources.tables import export_csv, write_table


def joined_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings joined to station and weather."""
    landed = landing(spark, tables_dir, "status_readings")
    readings = hourly_readings(timed_on_the_hour(landed))
    return ops.joined_readings(readings, dimension(spark, tables_dir), weather(spark, tables_dir), tasks_for(landed))


def training_stats(spark: SparkSession, tables_dir: str, work: str) -> DataFrame:
    """The statistics alone, stored under ``work``; the joined readings aren't stored for them."""
    return write_table(ops.weather_normalization_stats(joined_readings(spark, tables_dir)), f"{work}/stats")


def training_table(spark: SparkSession, tables_dir: str, work: str) -> tuple[DataFrame, DataFrame]:
    """(training rows, statistics) for the landing tables in ``tables_dir``. The statistics are
    computed once and stored, so training rows and saved models use the same values; both start
    from the joined readings as stored under ``work``."""
    joined = write_table(joined_readings(spark, tables_dir), f"{work}/joined")
    stats = write_table(ops.weather_normalization_stats(joined), f"{work}/stats")
    return ops.training_rows(joined, stats), stats


def build_training_table(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Writes the labelled training table and exports it as gzipped CSV with a header."""
    target = out_dir(spark, tables_dir, "build_training_table", out)
    rows, _ = training_table(spark, tables_dir, target)
    stored = write_table(rows, f"{target}/training")
    export_csv(stored, f"{target}/training_csv", header=True, compression="gzip")
    return stored


def weather_normalization_stats(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Computes the weather statistics, stores them with the fixed-weight model version
    that uses them, and returns the stored row."""
    return model_ops.load_stats(spark, save_fixed_model(spark, tables_dir, out))


def _inputs(spark: SparkSession, tables_dir: str) -> str:
    """What statistics and models are made from, in a few characters."""
    return landing_fingerprint(spark, tables_dir, "status_readings", "station_snapshots", "weather_docs")


def save_fixed_model(spark: SparkSession, tables_dir: str, out: str | None = None) -> str:
    """Stores new training statistics with the fixed weights; returns the version."""
    store, inputs = out_dir(spark, tables_dir, "fixed_models", out), _inputs(spark, tables_dir)
    stats = training_stats(spark, tables_dir, store)
    return model_ops.save_model(model_ops.new_version(f"{store}/fixed"), stats, weights=model_ops.fixed_weights(), inputs=inputs)


def fixed_model(spark: SparkSession, tables_dir: str, out: str | None = None) -> str:
    """The newest version with the fixed weights and the statistics of the landing tables as they are;
    one is made only if there is none, at first and after the tables changed."""
    store = out_dir(spark, tables_dir, "fixed_models", out)
    return model_ops.latest_version(spark, f"{store}/fixed", _inputs(spark, tables_dir)) or save_fixed_model(spark, tables_dir, out)


def trained_model(spark: SparkSession, tables_dir: str, out: str | None = None) -> str:
    """The newest version trained on the landing tables as they are; the classifier is trained only if
    there is none, at first and after the tables changed."""
    store = out_dir(spark, tables_dir, "train_no_bikes_model", out)
    return model_ops.latest_version(spark, f"{store}/models", _inputs(spark, tables_dir)) or train_model(spark, tables_dir, out)[0]


def class_balance(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Readings with and without bikes in the training table and their ratios."""
    rows, _ = training_table(spark, tables_dir, out_dir(spark, tables_dir, "class_balance", out))
    return ops.class_balance(rows)


def balance_classes(
    spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, out: str | None = None
) -> DataFrame:
    """The reproducibly down-sampled training rows (key columns and label)."""
    rows, _ = training_table(spark, tables_dir, out_dir(spark, tables_dir, "balance_classes", out))
    return ops.balance_classes(rows, seed).select(*ops.TRAINING_KEY, "label")


def assemble_features(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Each training row with its 113 features as a sparse vector."""
    rows, _ = training_table(spark, tables_dir, out_dir(spark, tables_dir, "assemble_features", out))
    return ops.assemble_features(rows, sparse=True)


def training_error(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, out: str | None = None) -> DataFrame:
    """Share of balanced training rows misclassified by the fixed weights."""
    rows, _ = training_table(spark, tables_dir, out_dir(spark, tables_dir, "training_error", out))
    weights, intercept = model_ops.fixed_weights()
    sampled = ops.balance_classes(rows, seed)
    return model_ops.training_error(sampled.select("label", model_ops.predict(weights, intercept).alias("prediction")))


def train_model(
    spark: SparkSession, tables_dir: str, out: str | None = None, seed: int = DEFAULT_SEED
) -> tuple[str, DataFrame]:
    """Trains and stores the classifier; returns (model version path, one-row report).

    The training table is exported as gzipped CSV; the sampled feature table is written before the
    fit, so the optimiser's iterations re-read stored files instead of re-running joins.
    Fails with a clear error, saving nothing, when either label is absent.
    """
    target, inputs = out_dir(spark, tables_dir, "train_no_bikes_model", out), _inputs(spark, tables_dir)
    rows, stats = training_table(spark, tables_dir, target)
    training = write_table(rows, f"{target}/training")
    export_csv(training, f"{target}/training_csv", header=True, compression="gzip")
    balance = ops.class_balance(training).first()
    if not balance["positives"] or not balance["negatives"]:
        raise ValueError(
            f"cannot train: {balance['positives']} rows without bikes and {balance['negatives']} with bikes; "
            "both labels are needed"
        )
    features = write_table(ops.feature_vectors(ops.balance_classes(training, seed), ops.MARGIN_INPUTS), f"{target}/features")
    model = model_ops.fit_linear_svc(features)
    version = model_ops.save_model(model_ops.new_version(f"{target}/models"), stats, model=model, inputs=inputs)
    scored = model.transform(features.select("features", "label"))
    report = scored.agg(
        F.count(F.when(F.col("label") == 1.0, 1)).alias("sampled_positives"),
        F.count(F.when(F.col("label") == 0.0, 1)).alias("sampled_negatives"),
        F.avg((F.col("prediction") != F.col("label")).cast("double")).alias("training_error"),
    ).select(
        F.lit(balance["positives"]).cast("long").alias("positives"),
        F.lit(balance["negatives"]).cast("long").alias("negatives"),
        "sampled_positives",
        "sampled_negatives",
        "training_error",
    )
    return version, report


def train_no_bikes_model(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Trains and saves the no-bikes classifier; reports class counts and training error."""
    _, report = train_model(spark, tables_dir, out)
    return report


def model_store_roundtrip(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Loads the saved model with its statistics, training one only if none exists, and checks them.

    One row: the version, the reloaded intercept and weight count, the reloaded statistics,
    and how many sampled rows the reloaded model and the stored weights score differently. Both score
    the stored features, which hold what either needs, so nothing is joined.
    """
    target = out_dir(spark, tables_dir, "train_no_bikes_model", out)
    version = trained_model(spark, tables_dir, out)
    reloaded = model_ops.load_model(version)
    weights, intercept = model_ops.load_weights(spark, version)
    features = spark.read.parquet(f"{target}/features")
    expected = model_ops.predict(weights, intercept)
    mismatches = reloaded.transform(features).agg(F.count_if(F.col("prediction").cast("int") != expected).alias("mismatches"))
    stats = model_ops.load_stats(spark, version)
    return mismatches.select(
        F.lit(version).alias("version"),
        F.lit(intercept).alias("intercept"),
        F.lit(len(weights)).alias("weights"),
        *[stats.select(c).scalar().alias(c) for c in stats.columns],
        "mismatches",
    )

"""How well the no-bikes model predicts readings of a release it has never seen."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.config import DEFAULT_SEED
from dockcast.operators import model as model_ops
from dockcast.operators import training as ops
from dockcast.operators.joins import tasks_for
from dockcast.operators.stations import latest_station_dimension
from dockcast.plans.common import out_dir
from dockcast.plans.etl import run_etl
from dockcast.schemas import STATIONS
from dockcast.sources.tables import read_table, write_table

BACKTEST = (
    "release string, train_rows bigint, test_rows bigint, positives bigint, caught bigint, "
    "false_alarms bigint, balanced_error double"
)


def release_of(ts: str, releases: list[str]) -> Column:
    """The release whose period holds ``ts``: a release named yyyyMM ends with that month, and the
    last one takes whatever is later."""
    *earlier, last = sorted(releases)
    found = F.lit(last)
    for release in reversed(earlier):
        ends = F.last_day(F.to_date(F.lit(f"{release}01"), "yyyyMMdd"))
        found = F.when(F.to_date(ts) <= ends, F.lit(release)).otherwise(found)
    return found


def backtest_release(joined: DataFrame, release: str, work: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Trains on the rows of all releases before ``release`` and judges that release's predictions.

    ``joined`` holds joined readings with their ``release``. Statistics, balancing and fit see the
    earlier rows only. Gives one row; where those lack a label there is no model, and what depends
    on predictions is null.
    """
    before, tested = (joined.where(c).drop("release") for c in (F.col("release") < release, F.col("release") == release))
    stats = write_table(ops.weather_normalization_stats(before), f"{work}/stats")
    known = ops.training_rows(before, stats)
    balance = ops.class_balance(known).first()
    prediction = F.lit(None).cast("int")
    if balance["positives"] and balance["negatives"]:
        features = write_table(ops.feature_vectors(ops.balance_classes(known, seed)), f"{work}/features")
        prediction = model_ops.predict(*model_ops.model_weights(model_ops.fit_linear_svc(features)))
        judged = F.lit(True)
    else:
        judged = F.lit(None).cast("boolean")
    empty, alarm = F.col("label") == 1.0, F.col("prediction") == 1
    counts = ops.training_rows(tested, stats).select("label", prediction.alias("prediction")).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(empty).alias("positives"),
        F.count_if(empty & alarm).alias("caught"),
        F.count_if(~empty & alarm).alias("false_alarms"),
    )
    missed = F.try_divide((F.col("positives") - F.col("caught")).cast("double"), F.col("positives"))
    false_share = F.try_divide(F.col("false_alarms").cast("double"), F.col("test_rows") - F.col("positives"))
    return counts.select(
        F.lit(release).alias("release"),
        F.lit(balance["total"]).cast("long").alias("train_rows"),
        "test_rows",
        "positives",
        F.when(judged, F.col("caught")).alias("caught"),
        F.when(judged, F.col("false_alarms")).alias("false_alarms"),
        F.when(judged, (missed + false_share) / 2).alias("balanced_error"),
    ).where("test_rows > 0")


def backtest_no_bikes_model(spark: SparkSession, tables_dir: str, out: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Tests the no-bikes model on each release after the first, trained on all earlier ones.

    Starts from the curated tables that the landing run stores and saves no model, so the one
    used for scoring stays as it is. One fit per release; only their names reach the driver.
    """
    target = out_dir(spark, tables_dir, "backtest_no_bikes_model", out)
    run_etl(spark, tables_dir, target)
    stations = read_table(spark, f"{target}/stations", STATIONS)
    releases = sorted(r[0] for r in stations.select("release").distinct().collect() if r[0])
    if len(releases) < 2:
        return spark.createDataFrame([], BACKTEST)
    hourly, weather = (read_table(spark, f"{target}/{name}") for name in ("status", "weather"))
    joined = ops.joined_readings(hourly, latest_station_dimension(stations), weather, tasks_for(hourly))
    dated = write_table(joined.withColumn("release", release_of("ts", releases)), f"{target}/joined", partition_by=["release"])
    return reduce(DataFrame.unionByName, [backtest_release(dated, r, f"{target}/{r}", seed) for r in releases[1:]])

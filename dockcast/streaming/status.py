"""Dock readings as a stream: the hourly status table and running daily counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType, TimestampNTZType

from dockcast.functions import minute_floor
from dockcast.operators.status import READING_KEY, timed_readings
from dockcast.plans.common import out_dir
from dockcast.schemas import STATUS_READINGS
from dockcast.sources.landing import stream_landing
from dockcast.sources.tables import read_if_exists
from dockcast.streaming.common import run, write_batch

# Stored hourly status: the table's columns plus the reading time to the second (which
# tells a repeat from a second reading in the same minute) and the partition columns.
STORED_STATUS = StructType(
    [
        STATUS_READINGS["station_id"],
        StructField("ts", TimestampNTZType()),
        STATUS_READINGS["bikes_available"],
        STATUS_READINGS["docks_available"],
        StructField("reading_time", TimestampNTZType()),
        StructField("batch_id", LongType()),
        StructField("day", DateType()),
    ]
)

# Bits of each count that a reading's packed number holds; 17 more hold the second of the day.
COUNT_BITS = 23

# Daily counts as stored, apart for each range of counts that readings are packed in.
DAILY_COUNTS = StructType(
    [
        StructField("station_id", LongType()),
        StructField("date", DateType()),
        StructField("bikes_above", IntegerType()),
        StructField("docks_above", IntegerType()),
        StructField("readings", LongType()),
        StructField("no_bikes", LongType()),
        StructField("no_docks", LongType()),
        StructField("batch_id", LongType()),
    ]
)


def hourly_status_writer(spark: SparkSession, table: str):
    """The micro-batch function that appends new hourly readings to ``table``.

    A reading already stored by an earlier batch is left out, however late its copy lands:
    the batch is anti-joined with the stored readings of the same days only. The table is
    partitioned by day and the batch's days (a handful, or one per day of history at most)
    filter the stored partitions, so the lookup reads just those days.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.minute("reading_time") == 0).dropDuplicates(READING_KEY)
        new = new.select(*READING_KEY, F.to_date("reading_time").alias("day"))
        stored = read_if_exists(spark, table, STORED_STATUS)
        if stored is not None:
            days = [r[0] for r in new.select("day").distinct().collect()]
            seen = stored.where((F.col("batch_id") != batch_id) & F.col("day").isin(days))
            same = [F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}")) for c in READING_KEY]
            new = new.alias("n").join(seen.select(*READING_KEY).alias("s"), same, "left_anti")
        rows = new.select(
            "station_id",
            minute_floor("reading_time").alias("ts"),
            "bikes_available",
            "docks_available",
            "reading_time",
            "day",
        )
        write_batch(rows, table, batch_id, partition_by=["day"])

    return write


def stream_hourly_status(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    trigger_once: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingests dock readings as a stream into the hourly status table.

    After all input is processed, in any batches and across stops and restarts, the table
    holds exactly the rows of the batch hourly load; nothing is dropped for lateness.
    """
    target = out_dir(spark, tables_dir, "stream_hourly_status", out)
    table = f"{target}/status"
    stream = timed_readings(stream_landing(spark, tables_dir, "status_readings", max_files_per_trigger))
    run(stream.writeStream.foreachBatch(hourly_status_writer(spark, table)), f"{target}/_checkpoint", trigger_once)
    stored = read_if_exists(spark, table, STORED_STATUS)
    if stored is None:
        return spark.createDataFrame([], "station_id bigint, ts timestamp_ntz, bikes_available int, docks_available int")
    return stored.select("station_id", "ts", "bikes_available", "docks_available")


def _packed() -> Column:
    """A reading of a known station and day as one number: the second of the day and the low bits of
    both counts. Two readings with equal ``_above`` are equal exactly if their numbers are."""
    time = F.col("reading_time")
    second = F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
    packed = F.shiftleft(second.cast("long"), 2 * COUNT_BITS)
    for name, place in (("bikes_available", 0), ("docks_available", COUNT_BITS)):
        low = F.coalesce(F.col(name), F.lit(0)).bitwiseAND(F.lit((1 << COUNT_BITS) - 1))
        packed = packed.bitwiseOR(F.shiftleft(low.cast("long"), place))
    return packed


def _above() -> list[Column]:
    """What ``_packed`` leaves out: the high bits of both counts, nearly always 0, or null for an
    unknown count."""
    return [F.shiftright(f"{name}_available", COUNT_BITS).alias(f"{name}_above") for name in ("bikes", "docks")]


def _zeros(above: str, place: int) -> Column:
    """How many of the packed readings in ``seen`` have a count of 0 at bit ``place``."""
    mask = F.lit(((1 << COUNT_BITS) - 1) << place)
    zeros = F.size(F.filter("seen", lambda packed: packed.bitwiseAND(mask) == 0))
    return F.when(F.col(above) == 0, zeros).otherwise(0).cast("long")


def stream_daily_availability_counts(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    trigger_once: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running daily counts of readings, empty and full readings per station from the stream.

    The distinct readings of each station and day are Spark state kept in the checkpoint, eight bytes
    a reading; each batch writes the counts it changed, and the table's current value of a key is its
    newest write.
    """
    target = out_dir(spark, tables_dir, "stream_daily_availability_counts", out)
    table = f"{target}/counts"
    stream = timed_readings(stream_landing(spark, tables_dir, "status_readings", max_files_per_trigger))
    counts = (
        stream.groupBy("station_id", F.to_date("reading_time").alias("date"), *_above())
        .agg(F.collect_set(_packed()).alias("seen"))
        .select(
            "station_id",
            "date",
            "bikes_above",
            "docks_above",
            F.size("seen").cast("long").alias("readings"),
            _zeros("bikes_above", 0).alias("no_bikes"),
            _zeros("docks_above", COUNT_BITS).alias("no_docks"),
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    run(counts.writeStream.outputMode("update").foreachBatch(write), f"{target}/_checkpoint", trigger_once)
    stored = read_if_exists(spark, table, DAILY_COUNTS)
    if stored is None:
        return spark.createDataFrame([], DAILY_COUNTS).drop("bikes_above", "docks_above", "batch_id")
    newest = F.max_by(F.struct("readings", "no_bikes", "no_docks"), F.col("batch_id")).alias("c")
    current = stored.groupBy("station_id", "date", "bikes_above", "docks_above").agg(newest)
    totals = [F.sum(f"c.{name}").alias(name) for name in ("readings", "no_bikes", "no_docks")]
    return current.groupBy("station_id", "date").agg(*totals)

"""Empty-station episodes: maximal runs of consecutive readings with no bikes.

A window over a station's whole history would put every reading of a busy station into one
task. Instead the runs are found in two levels:

1. Within each (station, day) bucket, a window finds the first and last reading of each run and of
   the bucket; the others are dropped at once. Runs that neither start at the bucket's first reading nor end at its last are complete.
2. Only runs that touch a bucket edge (at most two per station-day) are stitched across
   consecutive buckets of the same station, using one summary row per station-day.

The first level's output is checkpointed, so the readings are scanned and sorted once.

Both levels are bounded by the readings of one station-day, or by days per station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockcast.operators.status import dated


def empty_station_episodes(readings: DataFrame) -> DataFrame:
    """One row per episode: station_id, started, ended, readings, recovered.

    ``readings`` are distinct parsed readings. Within a station they are ordered by time,
    then bikes ascending, then docks ascending with nulls first. Any reading other than
    bikes = 0 (including -1) ends an episode; ``recovered`` is the time of the next reading,
    null if there is none. Late rows are placed by their time.

    The readings are read once: the first level reduces them to a compact segment table
    (one row per run and one per station-day), which is checkpointed to the shared folder
    before the stitching level reads it twice.
    """
    r = dated(readings).where(F.col("bikes_available").isNotNull()).select(
        "station_id",
        "reading_time",
        "bikes_available",
        "docks_available",
        F.col("date").alias("day"),
        (F.col("bikes_available") == 0).alias("empty"),
    )
    order = [F.col("reading_time"), F.col("bikes_available"), F.col("docks_available").asc_nulls_first()]
    w = Window.partitionBy("station_id", "day").orderBy(*order)
    before, after = F.lag("empty").over(w), F.lead("empty").over(w)
    placed = r.select(
        "station_id",
        "day",
        "reading_time",
        "empty",
        F.row_number().over(w).alias("pos"),
        before.alias("before"),
        after.alias("after"),
        F.lead("reading_time").over(w).alias("next_time"),
    )
    # Only a run's first and last reading and those of the station-day count from here on.
    starts = F.col("empty") & ~F.coalesce("before", F.lit(False))
    ends = F.col("empty") & ~F.coalesce("after", F.lit(False))
    marks = placed.where(F.col("before").isNull() | F.col("after").isNull() | starts | ends)
    along = Window.partitionBy("station_id", "day").orderBy("pos")
    w_all = Window.partitionBy("station_id", "day")
    with_run = marks.select(
        "*",
        F.sum(starts.cast("int")).over(along).alias("run"),
        F.min("reading_time").over(w_all).alias("first_time"),
        F.min_by("empty", "pos").over(w_all).alias("first_empty"),
        F.max_by("empty", "pos").over(w_all).alias("last_empty"),
    )
    # Segments: each run of empty readings, and one row (run -1) for the non-empty readings
    # of a station-day; every row carries its station-day's first and last reading.
    segments = (
        with_run.groupBy("station_id", "day", F.when(F.col("empty"), F.col("run")).otherwise(-1).alias("run"))
        .agg(
            F.min("reading_time").alias("started"),
            F.max("reading_time").alias("ended"),
            (F.max("pos") - F.min("pos") + 1).cast("long").alias("readings"),
            F.max_by("next_time", "pos").alias("recovered"),
            (F.min("pos") == 1).alias("touches_start"),
            F.bool_or(F.col("after").isNull()).alias("touches_end"),
            F.first("first_time").alias("first_time"),
            F.first("first_empty").alias("first_empty"),
            F.first("last_empty").alias("last_empty"),
        )
        .checkpoint()
    )

    wb = Window.partitionBy("station_id").orderBy("day")
    edges = segments.dropDuplicates(["station_id", "day"]).select(
        "station_id",
        "day",
        F.coalesce(F.lag("last_empty").over(wb), F.lit(False)).alias("prev_last_empty"),
        F.lead("first_time").over(wb).alias("next_first_time"),
        F.lead("first_empty").over(wb).alias("next_first_empty"),
    )
    runs = segments.where(F.col("run") >= 0)
    inner = runs.where(~F.col("touches_start") & ~F.col("touches_end")).select(
        "station_id", "started", "ended", "readings", "recovered"
    )

    edge_runs = runs.where(F.col("touches_start") | F.col("touches_end")).join(edges, ["station_id", "day"])
    continues = F.col("touches_start") & F.col("prev_last_empty")
    recovered = F.coalesce(
        F.col("recovered"),
        F.when(F.col("touches_end") & ~F.col("next_first_empty"), F.col("next_first_time")),
    )
    we = Window.partitionBy("station_id").orderBy("day", "started")
    chained = edge_runs.select(
        "station_id",
        "day",
        "started",
        "ended",
        "readings",
        recovered.alias("recovered"),
        F.sum(F.when(continues, 0).otherwise(1)).over(we).alias("episode"),
    )
    stitched = chained.groupBy("station_id", "episode").agg(
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
        F.sum("readings").cast("long").alias("readings"),
        F.max_by("recovered", F.struct("day", "started")).alias("recovered"),
    ).drop("episode")
    return inner.unionByName(stitched)

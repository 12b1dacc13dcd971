"""Station jobs: the typed stations table, the current dimension, versions and changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dockcast.operators import stations as ops
from dockcast.plans.common import landing, out_dir
from dockcast.plans.common import stations as loaded_stations
from dockcast.schemas import STATIONS
from dockcast.sources.tables import read_if_exists, write_table

# Stored station history: the versions by the release that opened them, and the stations each release
# lists, with a hash of their rows.
VERSIONS = StructType(
    [STATIONS["station_id"], StructField("first_release", StringType())] + [STATIONS[c] for c in ops.STATION_COLUMNS]
)
LISTED = StructType([STATIONS["station_id"], StructField("row_hash", LongType()), STATIONS["release"]])


def load_station_snapshots(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Loads every release's station rows into the typed stations table (replacing it)."""
    target = out_dir(spark, tables_dir, "load_station_snapshots", out)
    return write_table(loaded_stations(spark, tables_dir), f"{target}/stations")


def latest_station_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per station, from the newest release that lists it."""
    return ops.latest_station_dimension(loaded_stations(spark, tables_dir))


def distinct_station_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct version of every station across releases."""
    return ops.distinct_station_versions(landing(spark, tables_dir, "station_snapshots"))


def city_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city placed at the mean position of its station versions."""
    versions = ops.distinct_station_versions(landing(spark, tables_dir, "station_snapshots"))
    return ops.city_centroids(versions)


def station_release_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations that appeared, were renamed, moved or re-docked between releases."""
    return ops.station_release_changes(loaded_stations(spark, tables_dir))


def _hashed(stations: DataFrame) -> DataFrame:
    """(station_id, row_hash, release) of typed station rows. Hashing skips nulls, so where they are is
    hashed too."""
    columns = ["station_id", *ops.STATION_COLUMNS]
    return stations.select("station_id", F.xxhash64(*columns, *[F.isnull(c) for c in columns]).alias("row_hash"), "release")


def _contents(hashed: DataFrame) -> dict[str, tuple]:
    """The number of rows of each release and the sum of their hashes, whatever their order."""
    total = F.sum(F.col("row_hash").cast("decimal(38,0)"))
    return {r[0]: (r[1], r[2]) for r in hashed.groupBy("release").agg(F.count("*"), total).collect()}


def merge_release(spark: SparkSession, history_path: str, release: str, release_rows: DataFrame) -> None:
    """Adds one release to the history at ``history_path``.

    Only the release's own folders are written: first the versions it opens, then the stations it
    lists. Until the second is there the release counts as not merged, so a failed write leaves the
    history as it was.
    """
    stored = read_if_exists(spark, f"{history_path}/versions", VERSIONS)
    before = spark.createDataFrame([], VERSIONS) if stored is None else stored.where(F.col("first_release") < release)
    opened = ops.opened_versions(before, release_rows).drop("first_release")
    write_table(opened, f"{history_path}/versions/first_release={release}")
    write_table(_hashed(release_rows).drop("release"), f"{history_path}/listed/release={release}")


def station_version_history(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Dated station versions, from a stored history to which only new and changed releases are added.

    From the first release on whose rows are not those that were merged, all are merged again; one
    that is gone is merged as empty. Two numbers a release are all that is taken to the driver.
    """
    history_path = f"{out_dir(spark, tables_dir, 'station_version_history', out)}/history"
    stations = loaded_stations(spark, tables_dir)
    listed = read_if_exists(spark, f"{history_path}/listed", LISTED)
    now, merged = _contents(_hashed(stations)), {} if listed is None else _contents(listed)
    releases = sorted(now.keys() | merged.keys())
    first = next((k for k, release in enumerate(releases) if now.get(release) != merged.get(release)), len(releases))
    for release in releases[first:]:
        merge_release(spark, history_path, release, stations.where(F.col("release") == release))
    versions, listed = (read_if_exists(spark, f"{history_path}/{t}", schema) for t, schema in (("versions", VERSIONS), ("listed", LISTED)))
    if versions is None or listed is None:
        versions, listed = spark.createDataFrame([], VERSIONS), spark.createDataFrame([], LISTED)
    return ops.dated_versions(versions, listed)

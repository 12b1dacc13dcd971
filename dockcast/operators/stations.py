"""Station snapshots: typed loading, the current dimension, versions and release changes.

Snapshots are small next to the readings (one row per station per release), so windows
partitioned by station here see a handful of rows each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.functions import city_key, mdy_date

STATION_COLUMNS = ["name", "latitude", "longitude", "dock_count", "city", "installed"]


def load_station_snapshots(snapshots: DataFrame) -> DataFrame:
    """One typed row per (station_id, release); lines delivered twice count once.

    ``city`` is the landmark with every space written as an underscore (the weather key);
    ``installed`` is the installation text read as month/day/year, null when unreadable.
    Names are kept exactly as stored.
    """
    return snapshots.dropDuplicates(["station_id", "release"]).select(
        "station_id",
        "release",
        "name",
        F.col("lat").alias("latitude"),
        F.col("long").alias("longitude"),
        F.col("dockcount").alias("dock_count"),
        city_key("landmark").alias("city"),
        mdy_date("installation").alias("installed"),
    )


def latest_station_dimension(stations: DataFrame) -> DataFrame:
    """One row per station_id from its greatest release (release labels sort in time order).

    A grouped ``max_by`` aggregates partially before the shuffle, so each task ships at most
    one row per station.
    """
    cols = ["release", *STATION_COLUMNS]
    latest = F.max_by(F.struct(*cols), F.col("release")).alias("s")
    return stations.groupBy("station_id").agg(latest).select("station_id", *[f"s.{c}" for c in cols])


def distinct_station_versions(snapshots: DataFrame) -> DataFrame:
    """The set union of all releases' snapshot rows without the release column.

    A station unchanged across releases gives one row; a renamed, moved or re-docked station
    one row per version. Nulls compare equal and names compare exactly.
    """
    cols = ["station_id", "name", "lat", "long", "dockcount", "landmark", "installation"]
    return snapshots.select(*cols).distinct().select(
        *cols[:-1], mdy_date("installation").alias("installed")
    )


def city_centroids(versions: DataFrame) -> DataFrame:
    """Mean station position per landmark over distinct station versions."""
    return versions.groupBy("landmark").agg(
        F.avg("lat").alias("latitude"),
        F.avg("long").alias("longitude"),
        F.count(F.lit(1)).alias("versions"),
    )


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def station_release_changes(stations: DataFrame) -> DataFrame:
    """Per station and release: new, renamed, moved or re-docked against its previous listed release.

    Names are compared after trimming surrounding white space; a null differs from a value.
    Rows with nothing to report are left out.
    """
    w = Window.partitionBy("station_id").orderBy("release")

    def prev(c: Column | str) -> Column:
        return F.lag(c).over(w)

    is_new = F.lag("release").over(w).isNull()
    trimmed = F.regexp_replace("name", r"^\s+|\s+$", "")
    flagged = stations.select(
        "station_id",
        "release",
        is_new.alias("is_new"),
        (~is_new & _differs(trimmed, prev(trimmed))).alias("name_changed"),
        (
            ~is_new
            & (_differs(F.col("latitude"), prev("latitude")) | _differs(F.col("longitude"), prev("longitude")))
        ).alias("location_changed"),
        (~is_new & _differs(F.col("dock_count"), prev("dock_count"))).alias("docks_changed"),
    )
    return flagged.where("is_new OR name_changed OR location_changed OR docks_changed")


def _version_key() -> Column:
    return F.struct(*STATION_COLUMNS)


def opened_versions(versions: DataFrame, release_rows: DataFrame) -> DataFrame:
    """The versions that a release opens: its stations that are new or differ from the newest of
    ``versions``, which holds those of earlier releases. Equal nulls are no difference."""
    newest = versions.groupBy("station_id").agg(
        F.max_by(_version_key(), F.col("first_release")).alias("before"), F.lit(True).alias("known")
    )
    compared = release_rows.join(newest, "station_id", "left")
    changed = F.col("known").isNull() | _differs(_version_key(), F.col("before"))
    return compared.where(changed).select("station_id", F.col("release").alias("first_release"), *STATION_COLUMNS)


def dated_versions(versions: DataFrame, listed: DataFrame) -> DataFrame:
    """``versions`` with ``last_release``, the last release that listed the station before its next
    version. ``listed`` holds the stations of every merged release; a version of a release that is
    not among them counts as never written."""
    opened = versions.select("station_id", "first_release", F.lit(True).alias("opened"))
    listings = listed.select("station_id", F.col("release").alias("first_release")).join(
        opened, ["station_id", "first_release"], "left"
    )
    w = Window.partitionBy("station_id").orderBy("first_release")
    opens = F.when(F.col("opened"), F.col("first_release"))
    placed = listings.select(
        "station_id", F.col("first_release").alias("release"), F.last(opens, ignorenulls=True).over(w).alias("first_release")
    )
    ends = placed.groupBy("station_id", "first_release").agg(F.max("release").alias("last_release"))
    return versions.join(ends, ["station_id", "first_release"]).select(
        "station_id", "first_release", "last_release", *STATION_COLUMNS
    )

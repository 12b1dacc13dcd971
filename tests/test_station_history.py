"""The stored station history grows by new releases only (stations made up for the tests)."""

import glob
import os

import pytest

from dockcast.plans import stations
from dockcast.schemas import LANDING


def deliver(spark, folder, *rows):
    """A landing folder with (station, name, release) rows."""
    full = [(k, name, 37.0, -122.0, 15, "Bay Town", "8/6/2023", release) for k, name, release in rows]
    spark.createDataFrame(full, LANDING["station_snapshots"]).write.mode("overwrite").parquet(f"{folder}/station_snapshots.parquet")


def history(spark, folder):
    rows = stations.station_version_history(spark, folder, out=f"{folder}/out").collect()
    return sorted((r["station_id"], r["name"], r["first_release"], r["last_release"]) for r in rows)


def stored_files(folder):
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{folder}/out/history/*/*/*.parquet")}


FIRST = [(1, "Oak", "202401"), (2, "Elm", "202401"), (1, "Oak", "202402"), (2, "Ash", "202402")]
NEXT = [(1, "Oak", "202403"), (2, "Elm", "202403"), (3, None, "202403")]


def test_new_release_leaves_stored_files_alone(spark, scratch):
    deliver(spark, scratch, *FIRST)
    assert history(spark, scratch) == [(1, "Oak", "202401", "202402"), (2, "Ash", "202402", "202402"), (2, "Elm", "202401", "202401")]
    before = stored_files(scratch)
    history(spark, scratch)
    assert stored_files(scratch) == before
    deliver(spark, scratch, *FIRST, *NEXT)
    assert history(spark, scratch) == [
        (1, "Oak", "202401", "202403"), (2, "Ash", "202402", "202402"), (2, "Elm", "202401", "202401"), (2, "Elm", "202403", "202403"), (3, None, "202403", "202403")]
    assert before.items() <= stored_files(scratch).items()


def test_failed_merge_keeps_the_old_history(spark, scratch, monkeypatch):
    deliver(spark, scratch, *FIRST)
    old = history(spark, scratch)
    deliver(spark, scratch, *FIRST, *NEXT)
    write = stations.write_table

    def fail_on_listed(df, path):
        if "/listed/" in path:
            raise OSError("disk full")
        return write(df, path)

    monkeypatch.setattr(stations, "write_table", fail_on_listed)
    with pytest.raises(OSError):
        history(spark, scratch)
    monkeypatch.undo()
    deliver(spark, scratch, *FIRST)
    assert history(spark, scratch) == old
    deliver(spark, scratch, *FIRST, *NEXT)
    assert len(history(spark, scratch)) == 5


def test_late_older_release_and_empty_table(spark, scratch):
    deliver(spark, scratch, *FIRST[2:])
    history(spark, scratch)
    deliver(spark, scratch, *FIRST)
    assert history(spark, scratch) == [(1, "Oak", "202401", "202402"), (2, "Ash", "202402", "202402"), (2, "Elm", "202401", "202401")]
    deliver(spark, f"{scratch}/none")
    assert history(spark, f"{scratch}/none") == []


def test_rows_that_change_in_a_merged_release_reach_the_history(spark, scratch):
    deliver(spark, scratch, *FIRST, *NEXT)
    history(spark, scratch)
    before = stored_files(scratch)
    corrected = [*FIRST[:3], (2, "Elm", "202402"), (4, "Fir", "202402"), *NEXT]
    deliver(spark, scratch, *corrected)
    want = [(1, "Oak", "202401", "202403"), (2, "Elm", "202401", "202403"), (3, None, "202403", "202403"), (4, "Fir", "202402", "202402")]
    assert history(spark, scratch) == want
    kept = {path: time for path, time in before.items() if "release=202401" in path}
    assert kept and kept.items() <= stored_files(scratch).items()
    deliver(spark, scratch, *corrected[:5])
    assert history(spark, scratch) == [(1, "Oak", "202401", "202402"), (2, "Elm", "202401", "202402"), want[3]]
